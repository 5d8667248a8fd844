"""Incremental count maintenance: each correction retracts the previous version's counts, avoiding a full recompute."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    expr,
    inline,
    isnotnull,
    isnull,
    lead,
    lit,
    struct,
    when,
)

from frostline.functions.dates import format_month, utc_day
from frostline.functions.numeric import any_of
from frostline.functions.risk import is_high_risk
from frostline.operators.reports import HIGH_COUNT, TOTAL
from frostline.operators.versions import keep_latest, filter_by_incoming_keys

TREND_DELTA_COLUMNS = ("total_change", "high_change")


def net_counts(
    df: DataFrame, keys: Sequence[str], count_columns: Sequence[str]
) -> DataFrame:
    """Sum signed counts per key, dropping keys whose counts all net to zero."""
    summed = df.groupBy(*keys).agg(*(F.sum(name).alias(name) for name in count_columns))
    return summed.filter(any_of(col(name) != 0 for name in count_columns))


def _signed_counts(
    sign: int, count_columns: Sequence[str], label_column: str = "spoilage_risk"
) -> list[Column]:
    """Return one shipment's signed contribution to the total and high-risk counts."""
    total_column, high_risk_column = count_columns
    return [
        lit(sign).alias(total_column),
        when(is_high_risk(label_column), sign).otherwise(0).alias(high_risk_column),
    ]


def apply_count_corrections(
    published: DataFrame, existing: DataFrame, incoming: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Update the ``published`` total and high-risk counts of ``existing`` shipments with ``incoming`` versions.

    ``existing`` and ``incoming`` each hold one row per shipment. Versions no newer than the existing one are ignored.
    """
    count_columns = (TOTAL, HIGH_COUNT)
    previous = existing.select(
        "shipment_id", struct(*keys, "spoilage_risk", "received_at").alias("old")
    )
    is_newer = isnull("old") | (col("received_at") > col("old.received_at"))
    delta_entries = array(
        struct(*keys, *_signed_counts(1, count_columns)),
        struct(
            *(f"old.{key}" for key in keys),
            *_signed_counts(-1, count_columns, "old.spoilage_risk"),
        ),
    )
    upserts = incoming.join(previous, "shipment_id", "left").filter(is_newer)
    deltas = upserts.select(
        inline(F.slice(delta_entries, 1, when(isnull("old"), 1).otherwise(2)))
    )
    return net_counts(
        published.select(*keys, *count_columns).unionByName(deltas), keys, count_columns
    )


def last_of_each_delivery(versions: DataFrame) -> DataFrame:
    """Return the latest version of each shipment within each delivery."""
    return keep_latest(versions, ["shipment_id", "as_of"])


def delivered_versions(records: DataFrame) -> DataFrame:
    """Return each shipment's latest ``month`` and risk label per monthly delivery (``as_of``)."""
    return last_of_each_delivery(
        records.select(
            "shipment_id",
            format_month(utc_day("received_at")).alias("as_of"),
            format_month("date").alias("month"),
            "spoilage_risk",
            "received_at",
        )
    )


def build_trend_changelog(existing: DataFrame, incoming: DataFrame) -> DataFrame:
    """Build the signed trend changelog entries for the ``incoming`` delivered versions.

    A version counts toward its month from its own delivery until the shipment's next one. Each incoming version
    is added, and an existing version's retraction is moved if an incoming one now supersedes it. This makes
    out-of-order and duplicate deliveries safe. A shipment has one version per arrival month, which bounds the
    size of each window partition.
    """
    version_window = Window.partitionBy("shipment_id").orderBy("received_at", "is_new")
    versions = (
        filter_by_incoming_keys(existing, incoming, ["shipment_id"])
        .withColumn("is_new", lit(False))
        .unionByName(incoming.withColumn("is_new", lit(True)))
    )
    previous_valid_to = expr("lead(if(is_new, NULL, as_of)) IGNORE NULLS").over(
        version_window
    )
    intervals = versions.withColumns(
        {
            "entered": when(col("is_new"), col("as_of")).otherwise(previous_valid_to),
            "left": lead("as_of").over(version_window),
        }
    )
    delta_entries = array(
        struct(col("entered").alias("as_of"), *_signed_counts(1, TREND_DELTA_COLUMNS)),
        struct(col("left").alias("as_of"), *_signed_counts(-1, TREND_DELTA_COLUMNS)),
    )
    return intervals.select("month", inline(delta_entries)).filter(isnotnull("as_of"))


def trend_log(deltas: DataFrame) -> DataFrame:
    """Return the net deltas per delivery and month, with the month's running totals after each delivery."""
    cumulative_window = Window.partitionBy("month").orderBy("as_of")
    return net_counts(deltas, ["as_of", "month"], TREND_DELTA_COLUMNS).select(
        "as_of",
        "month",
        F.sum("total_change").over(cumulative_window).alias(TOTAL),
        F.sum("high_change").over(cumulative_window).alias(HIGH_COUNT),
        *TREND_DELTA_COLUMNS,
    )


def aggregate_trend_changelog(changelog: DataFrame) -> DataFrame:
    """Sum the changelog into current monthly counts, omitting months with no remaining shipments."""
    deltas = changelog.select("month", *TREND_DELTA_COLUMNS).toDF(
        "month", TOTAL, HIGH_COUNT
    )
    return net_counts(deltas, ["month"], [TOTAL, HIGH_COUNT])
