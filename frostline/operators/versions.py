"""Deduplicate resent, corrected and late-arriving records to one row per key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, max_by, row_number, struct

from frostline.errors import KeyViolationError
from frostline.functions.features import is_usable

_MAX_IDS_IN_ERROR = 5


def top_n_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str], n: int
) -> DataFrame:
    """Return the first ``n`` rows per key, with a 1-based ``position`` column.

    Spark applies the limit within each input partition before the shuffle (a partial ``WindowGroupLimit``,
    by default for ``n`` up to 1,000), so each task shuffles only a few rows even for a heavily skewed key.
    """
    position = row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("position", position).filter(col("position") <= n)


def keep_first(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Return the first row per key, sorted by ``order_by``."""
    return top_n_per_key(df, keys, order_by, 1).drop("position")


def keep_latest(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str] = ("received_at",)
) -> DataFrame:
    """Return the row with the greatest ``order_by`` values per key, dropping any duplicates of it."""
    return keep_first(df, keys, [desc(name) for name in order_by])


def filter_by_incoming_keys(
    stored_df: DataFrame, incoming_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the stored rows whose key is in ``incoming_df``. Repeated incoming keys are shuffled once per task."""
    return stored_df.join(incoming_df.select(*keys).distinct(), list(keys), "left_semi")


def require_unambiguous_versions(records: DataFrame) -> None:
    """Raise if a shipment has conflicting records with the same ``received_at``, making deduplication arbitrary."""
    conflicts_df = (
        records.distinct()
        .groupBy("shipment_id", "received_at")
        .count()
        .filter(col("count") > 1)
    )
    if (
        examples := conflicts_df.select("shipment_id")
        .distinct()
        .orderBy("shipment_id")
        .take(_MAX_IDS_IN_ERROR)
    ):
        ids = ", ".join(str(row.shipment_id) for row in examples)
        raise KeyViolationError(
            f"records that arrived together disagree about a shipment, such as: {ids}"
        )


def latest_shipments(records: DataFrame) -> DataFrame:
    """Return the latest record for each shipment."""
    return keep_latest(records, ["shipment_id"])


def get_latest_trips(records: DataFrame) -> DataFrame:
    """Return the latest record for each trip."""
    return keep_latest(records, ["trip_id"])


def get_usable_shipments(records: DataFrame) -> DataFrame:
    """Return the latest record for each shipment if that record is usable for training.

    The usability flag is computed before the shuffle, so columns the caller does not need can be pruned from it.
    """
    return (
        latest_shipments(records.withColumn("is_usable", is_usable()))
        .filter("is_usable")
        .drop("is_usable")
    )


def latest_with_first_arrival(versions: DataFrame) -> DataFrame:
    """Return each shipment's full latest version, with the earliest ``first_received_at`` across its versions."""
    value_cols = [
        name
        for name in versions.columns
        if name not in ("shipment_id", "first_received_at")
    ]
    merged_df = versions.groupBy("shipment_id").agg(
        max_by(struct(*value_cols), "received_at").alias("latest"),
        F.min("first_received_at").alias("first_received_at"),
    )
    return merged_df.select("shipment_id", "latest.*", "first_received_at")
