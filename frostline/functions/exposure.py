"""Physical model of cargo temperature in transit and the resulting loss of shelf life.

Every function returns null when a required input is null, so a failed lookup is never mistaken for a safe shipment.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, try_divide, when

from frostline.functions.numeric import clip_lower, clip, round_half_up

# Parameters of the shelf-life model.
DEFAULT_STOP_HR = 3.0
BASELINE_HUMIDITY_PCT = 65.0
EXCURSION_WEIGHT = 3.0
HANDLING_RANGE = (0.55, 1.6)
CONSUMED_RANGE = (0.0, 1.5)


def _or_default(value: Column | None, default: float) -> Column:
    return lit(default) if value is None else coalesce(value, lit(default))


def transit_duration(
    distance: Column, speed: Column, stop_hours: Column | None = None
) -> Column:
    """Return driving time plus stop time in hours, or null if the speed is not positive."""
    return when(
        speed > 0,
        try_divide(distance, speed) + _or_default(stop_hours, DEFAULT_STOP_HR),
    )


def effective_temp(
    ambient: Column,
    protection: Column,
    safe_min: Column,
    safe_max: Column,
    offset: Column | None = None,
) -> Column:
    """Interpolate the cargo temperature from ambient to the safe band's midpoint by ``protection`` (0 to 1)."""
    return (
        ambient * (1 - protection)
        + (safe_min + safe_max) / 2 * protection
        + _or_default(offset, 0.0)
    )


def excursion_severity(temp: Column, safe_min: Column, safe_max: Column) -> Column:
    """Return the degrees above or below the safe band, or 0 within it (bounds inclusive)."""
    degrees = (
        when(temp > safe_max, temp - safe_max)
        .when(temp < safe_min, safe_min - temp)
        .otherwise(0.0)
    )
    return when(temp.isNotNull() & safe_min.isNotNull() & safe_max.isNotNull(), degrees)


def excursion_hours(severity: Column, transit_hours: Column) -> Column:
    """Return the exposure outside the safe band, in units of 10 degree-hours."""
    return severity * (transit_hours / 10)


def humidity_deviation(humidity: Column) -> Column:
    """Return the percentage points of humidity above the baseline, floored at 0."""
    return clip_lower(humidity - BASELINE_HUMIDITY_PCT, 0.0)


def humidity_stress(humidity: Column) -> Column:
    """Return the humidity deviation in units of 10 percentage points, as used by the shelf-life model."""
    return humidity_deviation(humidity) / 10


def consumed_fraction(
    transit_hours: Column,
    excursion: Column,
    stress: Column,
    base_shelf_life: Column,
    sensitivity: Column,
    handling: Column | None = None,
) -> Column:
    """Return the fraction of base shelf life consumed by time, temperature and humidity, scaled by handling."""
    time_loss = try_divide(transit_hours, base_shelf_life)
    temperature_loss = (
        try_divide(excursion, base_shelf_life) * sensitivity * EXCURSION_WEIGHT
    )
    humidity_loss = stress / 100 * sensitivity
    handling_factor = clip(_or_default(handling, 1.0), *HANDLING_RANGE)
    return clip(
        (time_loss + temperature_loss + humidity_loss) * handling_factor,
        *CONSUMED_RANGE,
    )


def hours_left(base_shelf_life: Column, consumed: Column) -> Column:
    """Return the modelled remaining shelf life in hours, unrounded and floored at 0."""
    return clip_lower(base_shelf_life * (1 - consumed), 0.0)


def remaining_shelf_life(
    base_shelf_life: Column, consumed: Column, adjustment: Column | None = None
) -> Column:
    """Return the remaining hours after the inspector's adjustment, floored at 0 and rounded to one decimal place."""
    return round_half_up(
        clip_lower(
            hours_left(base_shelf_life, consumed) + _or_default(adjustment, 0.0), 0.0
        ),
        1,
    )
