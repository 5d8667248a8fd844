"""Model maintenance jobs: monitor feature drift, and retrain and promote models that outperform the serving ones."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from frostline.errors import FrostlineError
from frostline.functions.features import is_complete
from frostline.functions.numeric import all_of
from frostline.models.bundle import ModelBundle
from frostline.models.learners import (
    CLASSIFICATION,
    REGRESSION,
    TASKS,
    BoostingSettings,
    ForestSettings,
    fit_models,
)
from frostline.models.predictor import Predictor
from frostline.models.service import (
    CompositePredictor,
    StagedRelease,
    load_models,
    resolve_model_folders,
)
from frostline.models.training_set import TRAINING_COLUMNS, TrainingSet
from frostline.models.tuning import best_of, task_score
from frostline.operators.drift import compute_monthly_drift
from frostline.operators.integrity import ARRIVAL_ORDER
from frostline.operators.ranking import with_row_number
from frostline.operators.shuffle_sizes import (
    materialize_with_sized_shuffle,
    shuffles_sized_for,
)
from frostline.plans.inputs import load_usable_shipments
from frostline.runtime import materialize, resolve_output_dir, create_small_dataframe
from frostline.schemas import (
    BOOLEAN,
    DOUBLE,
    LONG,
    ROUTE,
    SCORING_SCHEMA,
    TEXT,
    build_schema,
)
from frostline.sources.tables import read_table

_DECISIONS = build_schema(
    task=TEXT,
    train_rows=LONG,
    test_rows=LONG,
    current_score=DOUBLE,
    new_score=DOUBLE,
    promoted=BOOLEAN,
)


def upload_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure monthly drift per feature between uploaded loads and historical shipments from the same season."""
    history_df = materialize_with_sized_shuffle(
        load_usable_shipments(spark, data_dir)
        .select("date", *SCORING_SCHEMA.names)
        .drop(*ROUTE)
    )
    return compute_monthly_drift(
        history_df, read_table(spark, data_dir, "batch_rows").filter(is_complete())
    )


def retrain_and_promote(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model_dir: str | None = None,
    classifier: ForestSettings = ForestSettings(),
    regressor: BoostingSettings = BoostingSettings(),
) -> DataFrame:
    """Retrain both models and promote each only if it outperforms the serving model on the latest 20% of shipments.

    The output directory retains every release and promotion decision. Use it as the ``model_dir`` for scoring jobs
    and for the next run of this job.
    """
    serving_dirs = resolve_model_folders(spark, model_dir or data_dir)
    current = load_models(spark, serving_dirs)
    release = StagedRelease(spark, resolve_output_dir(spark, output_dir))
    history_df, split_sizes = _split_by_arrival_time(
        load_usable_shipments(spark, data_dir)
    )
    dataset = TrainingSet.of_split(history_df)
    holdout_df = history_df.filter(col("split") == "test")
    models = fit_models(
        dataset.train, {CLASSIFICATION: classifier, REGRESSION: regressor}
    )
    candidate = ModelBundle.save(release.candidate, *models, dataset.encoder)

    predictions = {
        "current_score": current.with_raw_predictions(holdout_df, *TASKS),
        "new_score": candidate.regressor.predict(
            candidate.classifier.predict(dataset.test, CLASSIFICATION), REGRESSION
        ),
    }
    metric_exprs = [task_score(task, col(task)).alias(task) for task in TASKS]
    metric_rows = {
        name: df.agg(*metric_exprs).first() for name, df in predictions.items()
    }
    scores = {
        task: {name: row[task] for name, row in metric_rows.items()} for task in TASKS
    }
    promoted = {task: best_of(task, scores[task]) == "new_score" for task in TASKS}

    selected_dirs = {
        task: (
            release.candidate
            if promoted[task]
            else release.retain(task, serving_dirs[task])
        )
        for task in TASKS
    }
    expected_predictor = CompositePredictor(
        *(candidate if promoted[task] else current for task in TASKS)
    )
    _require_same_predictions(
        load_models(spark, selected_dirs), expected_predictor, holdout_df
    )
    decisions = {
        task: {"task": task, **split_sizes, **scores[task], "promoted": promoted[task]}
        for task in TASKS
    }
    release.publish(selected_dirs, decisions)
    return create_small_dataframe(spark, decisions.values(), _DECISIONS)


def _split_by_arrival_time(shipments_df: DataFrame) -> tuple[DataFrame, dict[str, int]]:
    """Return the materialized shipments with the last 20% to arrive marked ``test``, and each split's row count."""
    with shuffles_sized_for(
        projected_df := shipments_df.select(*TRAINING_COLUMNS, "received_at")
    ):
        numbered_df = materialize(
            with_row_number(projected_df, "arrival", ARRIVAL_ORDER)
        )
    total_rows = numbered_df.count()
    train_rows = total_rows * 4 // 5
    split_col = (
        when(col("arrival") <= train_rows, "train").otherwise("test").alias("split")
    )
    return numbered_df.select(*TRAINING_COLUMNS, split_col), {
        "train_rows": train_rows,
        "test_rows": total_rows - train_rows,
    }


def _require_same_predictions(
    reloaded: Predictor, expected: Predictor, loads_df: DataFrame
) -> None:
    reloaded_cols = [f"{task}_again" for task in TASKS]
    comparison_df = reloaded.with_raw_predictions(
        expected.with_raw_predictions(loads_df, *TASKS), *reloaded_cols
    )
    if mismatch_count := comparison_df.filter(
        ~all_of(col(a).eqNullSafe(col(b)) for a, b in zip(TASKS, reloaded_cols))
    ).count():
        raise FrostlineError(
            f"the saved winners predict {mismatch_count:,} shipments differently, so none was published"
        )
