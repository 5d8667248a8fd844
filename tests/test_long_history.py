"""Tests that histories too large for MLlib's cache train the same trees on all rows without using that cache."""

import random
from dataclasses import replace
from datetime import date

import numpy as np
import pytest
from pyspark.ml import Estimator

from frostline.fitting import binning, growing
from frostline.models import learners
from frostline.models.learners import TASKS, BoostingSettings, ForestSettings
from frostline.plans import upkeep
from frostline.plans.inputs import load_usable_shipments
from frostline.runtime import materialize, run_concurrently
from tests.support import copy_tables, append_to_tables, shipment, utc

FOREST = ForestSettings(trees=3, max_depth=3)
BOOSTING = BoostingSettings(trees=2, max_depth=2)
FOREST_STUMP = ForestSettings(trees=1, max_depth=1)
BOOSTED_STUMP = BoostingSettings(trees=1, max_depth=1)
STUMP_PARAM_GRID = {"trees": (1,), "max_depth": (1,)}


@pytest.fixture(scope="module")
def history_dir(tmp_path_factory) -> str:
    """Write synthetic shipments whose remaining shelf life depends on product, temperature excursion and random noise."""
    rng, shipments = random.Random(7), []
    for shipment_id in range(900):
        product = rng.choice(["Kale", "Milk", "Plums", None])
        excursion = rng.uniform(0, 40)
        month = 1 + shipment_id % 9
        remaining_hours = (
            {"Kale": 50, "Milk": 65}.get(product, 90) - excursion + rng.gauss(0, 15)
        )
        overrides = {
            "product_category": product,
            "temp_excursion_hours": excursion,
            "distance_km": rng.uniform(9, 900),
        }
        overrides |= {"date": date(2025, month, 2), "received_at": utc(2025, month, 3)}
        risk = (
            "High"
            if remaining_hours < 45
            else "Medium" if remaining_hours < 55 else "Low"
        )
        shipments.append(
            shipment(
                shipment_id,
                **overrides,
                remaining_shelf_life_hr=remaining_hours,
                spoilage_risk=risk,
            )
        )
    return append_to_tables(tmp_path_factory.mktemp("history"), shipments=shipments)


def force_long_history_path(monkeypatch):
    """Force the long-history training path and fail the test if an MLlib estimator is fitted."""
    monkeypatch.setattr(learners, "MLLIB_ROWS", 0)
    monkeypatch.setattr(
        Estimator,
        "fit",
        lambda *_: pytest.fail("a long history went into MLlib's cache"),
    )


def collect_predictions(model, df) -> np.ndarray:
    return np.array(
        [
            y
            for _, y in sorted(
                model.predict(df, "y").select("shipment_id", "y").collect()
            )
        ]
    )


def spy_on_concurrency(monkeypatch, module) -> list[int]:
    concurrency_limits = []

    def run_and_record(spark, actions, at_once=8):
        concurrency_limits.append(at_once)
        return run_concurrently(spark, actions, at_once)

    monkeypatch.setattr(module, "run_concurrently", run_and_record)
    monkeypatch.setattr(binning, "ROWS_PER_TASK", 900)
    monkeypatch.setattr("pyspark.SparkContext.defaultParallelism", 2)
    return concurrency_limits


def test_promotes_models_trained_on_long_history(
    spark, history_dir, sample_dir, tmp_path, monkeypatch
):
    force_long_history_path(monkeypatch)
    copy_tables(history_dir, tmp_path / "data", "shipments")
    data_dir = copy_tables(sample_dir, tmp_path / "data", "model_trees")
    decisions = upkeep.retrain_and_promote(
        spark, data_dir, str(tmp_path / "out"), None, FOREST, BOOSTING
    ).collect()
    assert [(row.task, row.train_rows, row.promoted) for row in decisions] == [
        (task, 720, True) for task in TASKS
    ]


@pytest.fixture
def unsampled(monkeypatch):
    """Disable bootstrap sampling in both MLlib and the custom trainer, so every tree uses each row once."""
    original_as_params = ForestSettings.as_params
    monkeypatch.setattr(
        ForestSettings,
        "as_params",
        lambda settings: original_as_params(settings) | {"bootstrap": False},
    )
    monkeypatch.setattr(growing, "_BOOTSTRAP", np.ones_like(growing._BOOTSTRAP))


def spy_on_packing(monkeypatch) -> list:
    recorded_blocks = []
    original_blocks = binning.Binning.blocks

    def pack_and_record(*args):
        recorded_blocks.append(result := original_blocks(*args))
        return result

    monkeypatch.setattr(binning.Binning, "blocks", pack_and_record)
    return recorded_blocks
