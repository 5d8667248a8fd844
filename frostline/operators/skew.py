"""Skew-resistant joins that handle hot keys explicitly, regardless of the session configuration."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import broadcast, explode, lit, pmod, sequence, xxhash64

MAX_BROADCAST_ROWS = 200_000

# A stream's join keys are not known in advance, so the entire lookup table is replicated this many times.
_STREAM_SALTS = 16

_SKEW_JOIN_SWITCHES = (
    "spark.sql.adaptive.enabled",
    "spark.sql.adaptive.skewJoin.enabled",
    "spark.sql.adaptive.forceOptimizeSkewedJoin",
)


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the initial number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def estimate_size_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate in bytes, which is based on file sizes for stored data."""
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def is_auto_broadcast(df: DataFrame) -> bool:
    """Return whether the estimated size is within the session's auto-broadcast join threshold."""
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return estimate_size_bytes(df) <= threshold


def session_splits_hot_keys(spark: SparkSession) -> bool:
    """Return whether AQE skew handling is forced for all joins and shuffle block sizes can reveal the skew."""
    get_conf = spark.conf.get
    has_few_partitions = get_shuffle_partitions(spark) <= int(
        get_conf("spark.shuffle.minNumPartitionsToHighlyCompress", "2000")
    )
    detects_skewed_blocks = (
        has_few_partitions
        or float(get_conf("spark.shuffle.accurateBlockSkewedFactor", "-1")) > 0
    )
    return detects_skewed_blocks and all(
        get_conf(name).lower() == "true" for name in _SKEW_JOIN_SWITCHES
    )


def salted_join(
    rows: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    salt_cols: Sequence[Column | str],
    how: str = "inner",
) -> DataFrame:
    """Join ``rows`` to ``lookup_df``, which has one row per key, salting the keys with a hash of ``salt_cols``.

    For batch input, each lookup row is replicated only for the salts its key uses, so rare keys are barely
    replicated while hot keys are spread across partitions. ``how`` must be an inner, left, semi or anti join.
    """
    num_salts = (
        _STREAM_SALTS if rows.isStreaming else get_shuffle_partitions(rows.sparkSession)
    )
    salted_df = rows.withColumn("_salt", pmod(xxhash64(*salt_cols), lit(num_salts)))
    if rows.isStreaming:
        replicated_df = lookup_df.withColumn(
            "_salt", explode(sequence(lit(0), lit(num_salts - 1).cast("long")))
        )
    else:
        replicated_df = (
            salted_df.select(*keys, "_salt").distinct().join(lookup_df, list(keys))
        )
    return salted_df.join(replicated_df, [*keys, "_salt"], how).drop("_salt")


def is_broadcastable(df: DataFrame) -> bool:
    """Return whether a stored table has few enough rows to broadcast, assuming its rows are narrow."""
    return df.count() <= MAX_BROADCAST_ROWS


def lookup_join(
    rows: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    salt_cols: Sequence[Column | str],
    how: str = "inner",
) -> DataFrame:
    """Broadcast a small stored ``lookup_df`` to avoid shuffling ``rows``; otherwise fall back to ``salted_join``."""
    if is_broadcastable(lookup_df):
        return rows.join(broadcast(lookup_df), list(keys), how)
    return salted_join(rows, lookup_df, keys, salt_cols, how)
