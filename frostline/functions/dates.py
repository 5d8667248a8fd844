"""Date bucketing expressions that are independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    date_from_unix_date,
    floor,
    lit,
    substring_index,
    timestamp_seconds,
    trunc,
    unix_seconds,
)

_SECONDS_PER_DAY = 86_400


def format_month(date: Column | str) -> Column:
    """Format a date as ``YYYY-MM``. Unlike ``date_format``, this avoids an implicit cast to timestamp."""
    date_col = col(date) if isinstance(date, str) else date
    return substring_index(date_col.cast("string"), "-", 2)


def utc_day(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(
        floor(unix_seconds(timestamp) / _SECONDS_PER_DAY).cast("int")
    )


def utc_month(timestamp: Column | str) -> Column:
    """Return the first day of a timestamp's UTC month."""
    return trunc(utc_day(timestamp), "month")


def utc_midnight(epoch_day: int) -> Column:
    """Return the timestamp of midnight UTC on ``epoch_day``, given in days since the Unix epoch."""
    return timestamp_seconds(lit(epoch_day * _SECONDS_PER_DAY))
