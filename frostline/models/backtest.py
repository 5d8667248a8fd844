"""Walk-forward backtesting of the classifier, training only on data available at each point in time."""

from __future__ import annotations

from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, isnotnull, trunc, when

from frostline.fitting.binning import max_concurrent_fits
from frostline.functions.dates import utc_day
from frostline.functions.metrics import ClassMetrics
from frostline.functions.risk import argmax_class
from frostline.models.learners import CLASSIFICATION, Settings, fit_model
from frostline.models.training_set import TrainingSet
from frostline.runtime import collect_bounded, run_concurrently, create_small_dataframe
from frostline.schemas import DOUBLE, LONG, TEXT, build_schema

_MAX_QUARTERS = 4 * 10_000
_RESULT_SCHEMA = build_schema(
    quarter=TEXT,
    train_rows=LONG,
    test_rows=LONG,
    macro_f1=DOUBLE,
    high_recall=DOUBLE,
    medium_recall=DOUBLE,
)


def backtest_by_quarter(shipments: DataFrame, settings: Settings) -> DataFrame:
    """Return metrics per calendar quarter for a classifier trained on the shipments available before that quarter.

    A shipment is available once it has been both dispatched and received. Categorical levels and route scores are
    also refitted for each quarter. Quarters with no training data are skipped.
    """
    dated = shipments.filter(isnotnull("date")).withColumns(
        {
            "quarter": trunc("date", "quarter"),
            "known_on": greatest("date", utc_day("received_at")),
        }
    )
    quarters = collect_bounded(
        dated.groupBy("quarter").agg(F.min("known_on")), _MAX_QUARTERS, "quarters"
    )
    min_known_on = min((known_on for _, known_on in quarters), default=date.max)
    backtests = [
        partial(_backtest_quarter, dated, start, settings)
        for start, _ in sorted(quarters)
        if min_known_on < start
    ]
    spark = shipments.sparkSession
    return create_small_dataframe(
        spark,
        run_concurrently(spark, backtests, max_concurrent_fits(spark, dated.count())),
        _RESULT_SCHEMA,
    )


def _backtest_quarter(dated: DataFrame, start: date, settings: Settings) -> tuple:
    split = when(col("known_on") < start, "train").when(col("quarter") == start, "test")
    dataset = TrainingSet.of_split(
        dated.withColumn("split", split).filter(isnotnull("split"))
    )
    predictions = fit_model(dataset.train, CLASSIFICATION, settings).predict(
        dataset.test, "probabilities"
    )
    metrics = ClassMetrics(col("spoilage_risk"), col("predicted_risk"))
    metrics_df = predictions.withColumn(
        "predicted_risk", argmax_class(col("probabilities"))
    ).agg(
        metrics.rows,
        metrics.macro_f1(),
        metrics.recall("High"),
        metrics.recall("Medium"),
    )
    return (
        f"{start.year}-Q{(start.month + 2) // 3}",
        dataset.train.count(),
        *metrics_df.first(),
    )
