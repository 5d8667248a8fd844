"""Group records into monthly deliveries, the unit of ingestion for incremental jobs."""

from __future__ import annotations

from collections.abc import Container, Iterator

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql.functions import add_months, col, unix_date

from frostline.functions.dates import format_month, utc_midnight, utc_month
from frostline.functions.numeric import any_of
from frostline.runtime import collect_bounded

# Deliveries per batch when processing a backlog. Larger batches need fewer rewrites but more reprocessing on restart.
DELIVERIES_PER_STEP = 12

_MAX_DELIVERIES = 12 * 10_000


def _arrived_in(arrival_column: str, delivery: Row) -> Column:
    """Build a range predicate on the raw timestamp so the Parquet scan can use it to skip files."""
    return (col(arrival_column) >= utc_midnight(delivery.first_day)) & (
        col(arrival_column) < utc_midnight(delivery.day_after)
    )


def iter_pending_deliveries(
    records: DataFrame,
    arrival_column: str,
    processed: Container[str],
    per_step: int = DELIVERIES_PER_STEP,
) -> Iterator[tuple[list[str], DataFrame]]:
    """Yield (delivery names, records) for each batch of deliveries not yet ``processed``, oldest first.

    A delivery contains all records from one UTC month of ``arrival_column`` and is named ``YYYY-MM``.
    """
    months = records.select(utc_month(arrival_column).alias("month")).distinct()
    deliveries = months.select(
        format_month("month").alias("name"),
        unix_date("month").alias("first_day"),
        unix_date(add_months("month", 1)).alias("day_after"),
    )
    delivery_rows = collect_bounded(deliveries, _MAX_DELIVERIES, "monthly deliveries")
    pending = sorted(
        (row for row in delivery_rows if row.name not in processed),
        key=lambda row: row.first_day,
    )
    for start in range(0, len(pending), per_step):
        batch = pending[start : start + per_step]
        batch_records = records.filter(
            any_of(_arrived_in(arrival_column, delivery) for delivery in batch)
        )
        yield [delivery.name for delivery in batch], batch_records
