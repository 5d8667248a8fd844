"""Row-level model features derived from a shipment's scoring columns. NaN is treated as missing throughout."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import col, concat, expr, isnotnull, lit, try_divide, when

from frostline.functions.exposure import humidity_deviation
from frostline.functions.numeric import nan_to_null
from frostline.schemas import RISK_CLASSES

# Numeric model features, in feature vector order. They follow the one-hot indicators.
MEASURED_FEATURES = (
    "distance_km",
    "transit_duration_hr",
    "ambient_temp_c",
    "humidity_pct",
    "effective_transit_temp_c",
    "temp_excursion_hours",
    "base_shelf_life_hr",
)
DERIVED_FEATURES = (
    "transit_vs_shelf_life_ratio",
    "humidity_deviation",
    "temp_out_of_band",
)
ROUTE_FEATURE = "route_risk_score"

ROW_FEATURES = MEASURED_FEATURES + DERIVED_FEATURES


def _number(name: str) -> Column:
    return nan_to_null(col(name))


def route_key(
    origin: Column | str = "origin", destination: Column | str = "destination"
) -> Column:
    """Build the ``origin_destination`` key, or null if either is null. Keys can collide if a name contains ``_``."""
    return concat(origin, lit("_"), destination)


def transit_ratio(transit_hours: Column, base_shelf_life: Column) -> Column:
    """Return the transit time as a fraction of the base shelf life, or null if the base shelf life is 0."""
    return try_divide(transit_hours, base_shelf_life)


def temp_out_of_band(temp: Column, safe_min: Column, safe_max: Column) -> Column:
    """Return 1 if the temperature violates a non-null bound of the safe band, otherwise 0."""
    return when((temp < safe_min) | (temp > safe_max), 1).otherwise(0)


def derived_features() -> dict[str, Column]:
    """Return the three derived feature expressions, keyed by column name."""
    expressions = (
        transit_ratio(_number("transit_duration_hr"), _number("base_shelf_life_hr")),
        humidity_deviation(_number("humidity_pct")),
        temp_out_of_band(
            _number("effective_transit_temp_c"),
            _number("safe_temp_min_c"),
            _number("safe_temp_max_c"),
        ),
    )
    return dict(zip(DERIVED_FEATURES, expressions))


def is_complete() -> Column:
    """Return whether a row can be scored: all measured features are present and the base shelf life is nonzero."""
    all_present_sql = " AND ".join(
        f"{name} IS NOT NULL AND NOT isnan({name})" for name in MEASURED_FEATURES
    )
    return expr(f"{all_present_sql} AND base_shelf_life_hr <> 0")


def _has_valid_label() -> Column:
    return isnotnull("spoilage_risk") & col("spoilage_risk").isin(*RISK_CLASSES)


def _has_shelf_life_target() -> Column:
    return _number("remaining_shelf_life_hr").isNotNull()


def is_usable() -> Column:
    """Return whether a row is usable for training: it is complete and has both targets. Never null."""
    return is_complete() & _has_valid_label() & _has_shelf_life_target()


def unusable_reason() -> Column:
    """Return the first reason a row is excluded from training, or null if it is usable."""
    return (
        when(~is_complete(), "incomplete")
        .when(~_has_valid_label(), "no_valid_label")
        .when(~_has_shelf_life_target(), "no_remaining_hours")
    )
