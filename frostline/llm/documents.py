"""Helpers for reading the standard corpus columns and passing a caller's other columns through unchanged."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    isnotnull,
    lit,
    make_valid_utf8,
    min_by,
    regexp_replace,
    struct,
    trim,
    xxhash64,
)

from frostline.operators.skew import is_broadcastable
from frostline.runtime import materialize


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<name>.parquet`` from the data directory."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def sanitized_text() -> Column:
    """Return the ``text`` column as valid UTF-8, with nulls replaced by empty strings."""
    return coalesce(make_valid_utf8(col("text").cast("string")), lit(""))


def select_id_and_text(docs: DataFrame) -> DataFrame:
    """Select only ``doc_id`` and ``text``, to avoid name collisions with an operator's internal columns."""
    return docs.select(
        col("doc_id").cast("long").alias("doc_id"), sanitized_text().alias("text")
    )


def wrap_rows(docs: DataFrame) -> DataFrame:
    """Return ``doc_id`` and a ``row`` struct of all input columns; unwrap with ``select("row.*")``."""
    return docs.select(
        col("doc_id").cast("long").alias("doc_id"), struct("*").alias("row")
    )


def normalize_whitespace(text: Column) -> Column:
    """Collapse each run of whitespace to a single space and trim the result."""
    return trim(regexp_replace(text, r"\s(?:\s+|(?<! ))", " "))


def _materialize_ids(ids: DataFrame) -> DataFrame:
    materialized = materialize(ids.select("doc_id"))
    return broadcast(materialized) if is_broadcastable(materialized) else materialized


def exclude_ids(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """Anti-join ``docs`` with ``ids`` on ``doc_id``, keeping rows with null ids and preserving all input columns."""
    return (
        wrap_rows(docs)
        .join(_materialize_ids(ids), "doc_id", "left_anti")
        .select("row.*")
    )


def deduplicate_by_id(docs: DataFrame) -> DataFrame:
    """Keep one row per non-null ``doc_id``, choosing the text that sorts first. Only duplicates are grouped."""
    rows = wrap_rows(docs)
    duplicate_ids = _materialize_ids(
        rows.groupBy("doc_id").count().filter((col("count") > 1) & isnotnull("doc_id"))
    )
    if not duplicate_ids.count():
        return docs
    min_text_row = min_by("row", coalesce("row.text", lit(""))).alias("row")
    deduplicated = (
        rows.join(duplicate_ids, "doc_id", "left_semi")
        .groupBy("doc_id")
        .agg(min_text_row)
    )
    return (
        rows.join(duplicate_ids, "doc_id", "left_anti")
        .unionByName(deduplicated)
        .select("row.*")
    )


def sample_by_hash(df: DataFrame, sample_size: int, seed: int) -> DataFrame:
    """Return the ``sample_size`` rows with the smallest hashes, ordered by hash.

    Rows well above the expected hash cutoff are filtered out first, so that each task does not send a full sample.
    """
    row_hash = xxhash64(lit(seed), *df.columns)
    fraction = min((2 * sample_size + 100) / max(df.count(), 1), 1.0)
    return (
        df.filter(row_hash / 2.0**64 + 0.5 <= fraction)
        .orderBy(row_hash)
        .limit(sample_size)
    )


def clean_binary_labels(labels: DataFrame, label_col: str) -> DataFrame:
    """Return one ``label`` of 0 or 1 per ``doc_id``. Other values and null ids are dropped; conflicts resolve to 0."""
    cleaned = labels.select(
        col("doc_id").cast("long").alias("doc_id"),
        col(label_col).cast("int").alias("label"),
    )
    cleaned = cleaned.filter(isnotnull("doc_id") & col("label").isin(0, 1))
    return cleaned.groupBy("doc_id").agg(F.min("label").alias("label"))
