"""Tests that a retrained model is served only if it beats the current model and its release is fully published."""

import json
from unittest import mock

import pytest

from frostline.errors import MissingInputError, MissingModelError
from frostline.models.learners import BoostingSettings, ForestSettings
from frostline.models.service import StagedRelease
from frostline.plans.inputs import load_serving_models
from frostline.plans.upkeep import retrain_and_promote
from frostline.schemas import PREDICTED_HOURS
from tests.support import SIMPLE_MODELS, append_to_tables, make_dataframe, shipment, utc

SMALL_MODEL_SETTINGS = {
    "classifier": ForestSettings(trees=5, max_depth=3),
    "regressor": BoostingSettings(trees=1, max_depth=2),
}


def history(short_transit_shelf_life_hr: float) -> list[dict]:
    """Build shipments that the simple classifier predicts correctly, received in descending ID order."""
    short_transit = {"remaining_shelf_life_hr": short_transit_shelf_life_hr}
    long_transit = {
        "transit_duration_hr": 30.0,
        "spoilage_risk": "High",
        "remaining_shelf_life_hr": 3.0,
    }
    return [
        shipment(
            -n,
            received_at=utc(2025, 3, 11, 0, n),
            **(long_transit if n % 2 else short_transit)
        )
        for n in range(51)
    ]


def test_promotion_is_per_task_and_interrupted_run_keeps_serving_models(
    spark, tmp_path
):
    def predict_with_serving_models():
        shipments_df = make_dataframe(spark, "shipments", [shipment(1)])
        return (
            load_serving_models(spark, data_dir, serving_dir)
            .score(shipments_df)
            .select("p_high", PREDICTED_HOURS)
            .first()
        )

    data_dir = append_to_tables(
        tmp_path / "data", shipments=history(34.0), model_trees=SIMPLE_MODELS
    )
    serving_dir = str(tmp_path / "service")
    risk_decision, shelf_life_decision = retrain_and_promote(
        spark, data_dir, serving_dir, **SMALL_MODEL_SETTINGS
    ).collect()
    assert (
        risk_decision[:4] == ("classification", 40, 11, pytest.approx(2 / 3))
        and not risk_decision.promoted
    )
    assert shelf_life_decision == ("regression", 40, 11, 4.0, 0.0, True)
    assert predict_with_serving_models() == (0.25, 34.0)
    saved_decisions = json.loads(
        (tmp_path / "service" / "decisions" / "000001.json").read_text()
    )
    assert shelf_life_decision.asDict().items() <= saved_decisions["regression"].items()

    new_data_dir = append_to_tables(tmp_path / "later", shipments=history(40.0))
    with mock.patch.object(
        StagedRelease, "publish", side_effect=InterruptedError
    ), pytest.raises(InterruptedError):
        retrain_and_promote(
            spark,
            new_data_dir,
            serving_dir,
            model_dir=serving_dir,
            **SMALL_MODEL_SETTINGS
        )
    assert predict_with_serving_models() == (0.25, 34.0)


def test_latest_shipments_are_held_out_from_training(spark, tmp_path):
    shipments = history(34.0)
    shipments[40:] = [
        row | {"remaining_shelf_life_hr": row["remaining_shelf_life_hr"] + 100}
        for row in shipments[40:]
    ]
    data_dir = append_to_tables(
        tmp_path, shipments=shipments, model_trees=SIMPLE_MODELS
    )
    _, shelf_life_decision = retrain_and_promote(
        spark, data_dir, **SMALL_MODEL_SETTINGS
    ).collect()
    assert shelf_life_decision.new_score == 100.0


def test_missing_models_or_training_rows_raise_descriptive_errors(spark, tmp_path):
    with pytest.raises(MissingModelError, match="no model_trees"):
        retrain_and_promote(spark, append_to_tables(tmp_path, shipments=[shipment(1)]))
    with pytest.raises(MissingInputError, match="no usable shipments to train on"):
        retrain_and_promote(
            spark, append_to_tables(tmp_path, model_trees=SIMPLE_MODELS)
        )
