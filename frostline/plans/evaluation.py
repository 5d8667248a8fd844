"""Jobs that evaluate the saved models against shipments with inspection results."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col

from frostline.functions.dates import format_month
from frostline.functions.risk import is_high_risk
from frostline.models.learners import TASKS
from frostline.models.saved import (
    CLASSIFIERS,
    LIFE_BOOSTED,
    REGRESSORS,
    RISK_FOREST,
    predicted_class,
    predicted_hours,
    predicted_probabilities,
    probability_of_high,
)
from frostline.models.summary import SUMMARY_FILE, TrainingSummary
from frostline.operators import evaluation
from frostline.operators.versions import get_usable_shipments
from frostline.plans.inputs import load_saved_models, load_shipment_records
from frostline.runtime import materialize, resolve_output_dir, create_small_dataframe
from frostline.schemas import BOOLEAN, DOUBLE, TEXT, build_schema
from frostline.sources import files
from frostline.sources.tables import read_table

PredictionFn = Callable[[str], Column]


def _score_usable_shipments(
    spark: SparkSession, data_dir: str, predictions: Mapping[str, PredictionFn]
) -> DataFrame:
    """Return the usable shipments with one prediction column per requested model, named after the model.

    Records are scored before deduplication, so that its shuffle carries predictions rather than features.
    """
    records_df = load_saved_models(spark, data_dir, list(predictions)).with_outputs(
        load_shipment_records(spark, data_dir)
    )
    return get_usable_shipments(
        records_df.withColumns(
            {
                model: prediction_fn(model)
                for model, prediction_fn in predictions.items()
            }
        )
    )


def _get_prediction_columns(model_names: Sequence[str]) -> dict[str, Column]:
    return {model: col(model) for model in model_names}


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the confusion matrix for each saved classifier."""
    scored_df = _score_usable_shipments(
        spark, data_dir, dict.fromkeys(CLASSIFIERS, predicted_class)
    )
    return evaluation.confusion_matrix(scored_df, _get_prediction_columns(CLASSIFIERS))


def classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-class and averaged precision, recall and F1, plus accuracy, for each saved classifier."""
    scored_df = _score_usable_shipments(
        spark, data_dir, dict.fromkeys(CLASSIFIERS, predicted_class)
    )
    return evaluation.classification_report(
        scored_df, _get_prediction_columns(CLASSIFIERS)
    )


def roc_auc_ovr(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact one-vs-rest ROC AUC for each saved classifier."""
    scored_df = _score_usable_shipments(
        spark, data_dir, dict.fromkeys(CLASSIFIERS, predicted_probabilities)
    )
    return evaluation.roc_auc_ovr(scored_df, _get_prediction_columns(CLASSIFIERS))


def _get_high_risk_scores_and_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return _score_usable_shipments(
        spark, data_dir, {RISK_FOREST: probability_of_high}
    ).select(
        format_month("date").alias("month"),
        col(RISK_FOREST).alias("score"),
        is_high_risk().alias("is_positive"),
    )


def approx_monthly_auc(
    spark: SparkSession, data_dir: str, tolerance: float = evaluation.AUC_TOLERANCE
) -> DataFrame:
    """Estimate the serving classifier's monthly ROC AUC for the high-risk class, to within ``tolerance``."""
    return evaluation.bounded_auc(
        _get_high_risk_scores_and_labels(spark, data_dir), ["month"], tolerance
    )


def alert_threshold_tradeoff(
    spark: SparkSession, data_dir: str, steps: int = evaluation.THRESHOLD_STEPS
) -> DataFrame:
    """Compare true and false positives for high-risk alerts across a range of probability thresholds."""
    return evaluation.threshold_tradeoff(
        _get_high_risk_scores_and_labels(spark, data_dir), steps
    )


def regression_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each saved regressor's error metrics against the actual remaining shelf life."""
    scored_df = _score_usable_shipments(
        spark, data_dir, dict.fromkeys(REGRESSORS, predicted_hours)
    )
    return evaluation.regression_metrics(scored_df, _get_prediction_columns(REGRESSORS))


def select_best_models(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Select the best saved model per task, by macro F1 for classification and by RMSE for regression.

    Writes the selected models and all their metrics to ``training_summary.json``.
    """
    prediction_fns = dict.fromkeys(
        CLASSIFIERS, predicted_probabilities
    ) | dict.fromkeys(REGRESSORS, predicted_hours)
    label_cols = (evaluation.ACTUAL_RISK, evaluation.ACTUAL_HOURS)
    scored_df = materialize(
        _score_usable_shipments(spark, data_dir, prediction_fns).select(
            *label_cols, *prediction_fns
        )
    )
    summary = TrainingSummary.measure(
        scored_df,
        _get_prediction_columns(CLASSIFIERS),
        _get_prediction_columns(REGRESSORS),
    )
    files.write_json(
        spark,
        f"{resolve_output_dir(spark, output_dir)}/{SUMMARY_FILE}",
        summary.as_document(),
    )
    score_rows = [
        (model, task, score, model == summary.best(task))
        for task in TASKS
        for model, score in summary.scores(task).items()
    ]
    return create_small_dataframe(
        spark,
        score_rows,
        build_schema(model=TEXT, task=TEXT, score=DOUBLE, is_best=BOOLEAN),
    )


def model_quality_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down the serving models' errors by product and month to identify underperforming segments."""
    return evaluation.segment_quality(
        _score_usable_shipments(
            spark,
            data_dir,
            {RISK_FOREST: predicted_class, LIFE_BOOSTED: predicted_hours},
        ),
        by=["product_category", format_month("date").alias("month")],
        risk=col(RISK_FOREST),
        hours=col(LIFE_BOOSTED),
    )


def formula_baseline_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the serving regressor's error with the formula and mean baselines for each product."""
    scored_df = _score_usable_shipments(
        spark, data_dir, {LIFE_BOOSTED: predicted_hours}
    )
    return evaluation.baseline_errors(
        scored_df, read_table(spark, data_dir, "products"), col(LIFE_BOOSTED)
    )
