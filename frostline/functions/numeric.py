"""Null-preserving arithmetic with results that are reproducible across engines and partitionings."""

from __future__ import annotations

import operator
from collections.abc import Iterable
from decimal import Decimal
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    ceil,
    coalesce,
    floor,
    greatest,
    lit,
    nanvl,
    nullif,
    raise_error,
    rint,
    try_divide,
    try_sum,
    when,
)

# Doubles this large have no fractional part, and ``floor`` could overflow its 64-bit result.
_MAX_SAFE_INTEGER = float(2**53)

# Magnitude limits for exact means: values are summed as integers below the first and as decimals below the second.
_LARGEST_SHORT_VALUE = 1e5
_LARGEST_EXACT_VALUE = 1e24


def sum_columns(columns: Iterable[Column]) -> Column:
    """Return the row-wise sum of the columns."""
    return reduce(operator.add, columns)


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine the conditions with logical AND."""
    return reduce(operator.and_, conditions)


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine the conditions with logical OR."""
    return reduce(operator.or_, conditions)


def nan_to_null(value: Column) -> Column:
    """Replace NaN with null, since Spark compares NaN as greater than every number."""
    return nanvl(value, lit(None).cast("double"))


def clip_lower(value: Column, lower: float) -> Column:
    """Return ``max(lower, value)``. Unlike ``greatest``, this preserves nulls."""
    return when(value < lower, lower).otherwise(value)


def clip(value: Column, lower: float, upper: float) -> Column:
    """Clip ``value`` to the inclusive range ``[lower, upper]``, preserving nulls."""
    return when(value < lower, lower).when(value > upper, upper).otherwise(value)


def ratio_or_zero(numerator: Column, denominator: Column) -> Column:
    """Return ``numerator / denominator``, or 0 if the denominator is 0 or either input is null."""
    return coalesce(try_divide(numerator, denominator), lit(0.0))


def round_half_up(value: Column, decimals: int) -> Column:
    """Round half up by computing ``floor(value * 10^decimals + 0.5) / 10^decimals`` in double precision."""
    scale = float(10**decimals)
    scaled = value * scale + 0.5
    return (
        when(F.abs(scaled) < _MAX_SAFE_INTEGER, floor(scaled).cast("double")).otherwise(
            scaled
        )
        / scale
    )


def percentage(count: Column, total: Column) -> Column:
    """Return ``count`` as a percentage of ``total``, rounded half up to one decimal place; null if ``total`` is 0."""
    return (
        call_function(
            "div", count.cast("long") * 2000 + total, nullif(total * 2, lit(0))
        )
        / 10.0
    )


def _exact_sum(value: Column) -> tuple[Column, Column]:
    """Aggregate the sum as two decimals: an integer part and a small fractional part with scale 20.

    Decimal arithmetic is slow, so multiples of 0.001 (nearly all values) take an integer fast path. The integer
    part is null on overflow.
    """
    thousandths = rint(value * 1000)
    use_fast_path = (thousandths / 1000 == value) & (
        F.abs(value) < _LARGEST_SHORT_VALUE
    )
    fast_sum = try_sum(when(use_fast_path, thousandths).otherwise(0).cast("long"))
    slow_value = when(~use_fast_path, value)
    slow_integer_sum = F.sum(rint(slow_value).try_cast("decimal(25,0)"))
    slow_fraction = slow_value.try_cast("decimal(37,20)") - rint(slow_value).try_cast(
        "decimal(17,0)"
    )
    slow_fraction_sum = F.sum(slow_fraction.cast("decimal(23,20)"))
    fast_fraction = (fast_sum % 1000).cast("decimal(3,0)") * lit(Decimal("0.001"))
    integer_part = coalesce(slow_integer_sum, lit(0)) + call_function(
        "div", fast_sum, lit(1000)
    )
    in_range = F.max(F.abs(value)) < _LARGEST_EXACT_VALUE
    return (
        when(in_range, integer_part),
        coalesce(slow_fraction_sum, lit(0)) + fast_fraction,
    )


def exact_mean(value: Column) -> Column:
    """Aggregate the mean of the non-null values, rounded half away from zero to one decimal place.

    The sum uses decimals, so the result does not depend on the order in which partitions are merged. Magnitudes of
    1e24 or more cannot be summed as decimals and raise an error instead of producing an inexact mean.
    """
    integer_part, fraction = _exact_sum(value)
    count = F.count(value)
    floor_twentieths = integer_part * 20 + floor(fraction * 20)
    # Rounding to tenths only requires the absolute sum truncated to a multiple of 1/20.
    numerator = (
        greatest(floor_twentieths, -(integer_part * 20 + ceil(fraction * 20))) + count
    )
    abs_mean = ((numerator - numerator % (count * 2)) / (count * 20)).cast("double")
    overflow = when(count > 0, raise_error("values are too large for an exact mean"))
    return (
        when(floor_twentieths >= 0, abs_mean)
        .when(floor_twentieths < 0, 0.0 - abs_mean)
        .otherwise(overflow)
    )
