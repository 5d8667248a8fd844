"""Detect history file records that share a shipment ID but have conflicting values."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import concat_ws, count, count_distinct, isnotnull, when

from frostline.operators.skew import lookup_join
from frostline.runtime import materialize
from frostline.schemas import SHIPMENT_SCHEMA

_RECORD_KEY = ("file_id", "record_no")


def _name_if_conflicting(column: str) -> Column:
    """Build an aggregate that returns the column name if it has multiple distinct values, including null."""
    has_partial_nulls = count(column).between(1, count("*") - 1)
    return when(has_partial_nulls | (F.min(column) != F.max(column)), column)


def find_conflicting_records(records: DataFrame) -> DataFrame:
    """Return stored records whose shipment ID has multiple ``versions``, along with the ``differing_columns``.

    ``within_file`` flags records that conflict with another version in the same file, which arrival order cannot resolve.
    """
    records_with_id = records.filter(isnotnull("shipment_id")).select(
        *_RECORD_KEY, *SHIPMENT_SCHEMA.names
    )
    differing_columns = concat_ws(
        ",", *map(_name_if_conflicting, SHIPMENT_SCHEMA.names[1:])
    ).alias("differing_columns")
    version_counts = (
        records_with_id.drop(*_RECORD_KEY)
        .distinct()
        .groupBy("shipment_id")
        .agg(count("*").alias("versions"), differing_columns)
    )
    conflicts = materialize(
        lookup_join(
            records_with_id,
            materialize(version_counts.filter("versions > 1")),
            ["shipment_id"],
            _RECORD_KEY,
        )
    )

    join_keys = ["file_id", "shipment_id"]
    within_file_flags = (
        conflicts.drop("record_no")
        .distinct()
        .groupBy(*join_keys)
        .agg((count("*") > 1).alias("within_file"))
    )
    return lookup_join(
        conflicts, materialize(within_file_flags), join_keys, _RECORD_KEY
    ).select(*conflicts.columns, "within_file")


def count_conflicts_per_file(conflicts: DataFrame, files: DataFrame) -> DataFrame:
    """Count the shipment IDs with conflicting versions within each of the ``files``."""
    grouped_by_file = conflicts.filter("within_file").groupBy("file_id")
    conflict_counts = grouped_by_file.agg(
        count_distinct("shipment_id").alias("conflicting_ids")
    )
    return files.join(conflict_counts, "file_id", "left").fillna(0, "conflicting_ids")
