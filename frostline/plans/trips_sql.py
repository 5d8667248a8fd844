"""DuckDB SQL for weather lookups and trip assessments."""

from frostline.plans.inputs_sql import (
    CURRENT_TRIPS,
    EXCURSION_DEGREES,
    build_query,
    risk_class_sql,
    round_half_up_sql,
)


def _first_number_sql(series_name: str) -> str:
    json_args = f"document, '$.daily.{series_name}[0]'"
    return f"if(json_type({json_args}) IN ('BIGINT', 'UBIGINT', 'DOUBLE'), json_extract({json_args})::DOUBLE, NULL)"


def _fallback_temperature_sql(lat: str, lon: str) -> str:
    remainder = f"({lat} + {lon}) % 3"
    return f"normal_temp_c + if({remainder} < 0, {remainder} + 3, {remainder}) - 1"


WEATHER_READINGS_CTE = f"""
parsed AS (
    SELECT response_id, lat, lon, date, fetched_at,
        floor(100 * lat + 0.5e0)::BIGINT AS lat_cell, floor(100 * lon + 0.5e0)::BIGINT AS lon_cell,
        temperature IS NOT NULL AND humidity IS NOT NULL AS is_valid,
        if(is_valid, temperature, NULL) AS temperature_c, if(is_valid, humidity, NULL) AS humidity_pct
    FROM (
        SELECT *, {_first_number_sql("temperature_2m_mean")} AS temperature,
            {_first_number_sql("relative_humidity_2m_mean")} AS humidity
        FROM (SELECT DISTINCT ON (response_id) *, if(json_valid(body), body, NULL) AS document
              FROM weather_responses))),
readings AS (
    SELECT DISTINCT ON (lat_cell, lon_cell, date) * FROM parsed
    WHERE is_valid AND lat IS NOT NULL AND lon IS NOT NULL AND date IS NOT NULL
    ORDER BY lat_cell, lon_cell, date, fetched_at, response_id)"""

_MIDPOINTS_CTE = """
midpoints AS (
    SELECT origin, destination, distance_km,
        origin_lat + origin_lon + dest_lat + dest_lon IS NOT NULL AS is_located,
        if(is_located, (origin_lat + dest_lat) / 2, NULL) AS mid_lat,
        if(is_located, (origin_lon + dest_lon) / 2, NULL) AS mid_lon,
        floor(100 * mid_lat + 0.5e0)::BIGINT AS lat_cell, floor(100 * mid_lon + 0.5e0)::BIGINT AS lon_cell
    FROM routes)"""

CARGO_JOINS = """
    LEFT JOIN products USING (product_category) LEFT JOIN vehicles USING (vehicle_type)
    LEFT JOIN packaging USING (packaging_quality)"""

TRIP_CONTEXT = f"{CURRENT_TRIPS}, {_MIDPOINTS_CTE}, {WEATHER_READINGS_CTE}"


def _build_trip_weather_query(readings: str) -> str:
    return f"""
    SELECT t.*, distance_km, fetched_at,
        CASE WHEN mid_lat IS NULL OR t.date IS NULL THEN 'none' WHEN is_valid THEN 'observed' ELSE 'normals' END
            AS weather_source,
        coalesce(temperature_c, {_fallback_temperature_sql("mid_lat", "mid_lon")}) AS ambient_temp_c,
        if(weather_source = 'normals', normal_humidity_pct, r.humidity_pct) AS humidity_pct
    FROM current_trips t LEFT JOIN midpoints USING (origin, destination)
    LEFT JOIN {readings} r USING (lat_cell, lon_cell, date)
    LEFT JOIN climate_normals ON month_no = month(t.date)"""


def assessments(cte_name: str, readings: str = "readings") -> str:
    """Build a CTE that assesses the current trips using the given weather readings. Must follow ``TRIP_CONTEXT``."""
    return f"""
{cte_name}_exposure AS (
    SELECT *,
        if(avg_speed_kmph > 0, distance_km / avg_speed_kmph + coalesce(stop_overhead_hr, 3), NULL) AS transit,
        control_quality * pack_quality AS k,
        ambient_temp_c * (1 - k) + (safe_temp_min_c + safe_temp_max_c) / 2 * k + coalesce(sensor_offset_c, 0)
            AS effective_transit_temp_c,
        ({EXCURSION_DEGREES}) * (transit / 10) AS excursion
    FROM ({_build_trip_weather_query(readings)}) {CARGO_JOINS}),
{cte_name}_life AS (
    SELECT *,
        (transit / base_shelf_life_hr + excursion / base_shelf_life_hr * sensitivity * 3
            + greatest(0, humidity_pct - 65) / 10 / 100 * sensitivity)
            * least(1.6e0, greatest(0.55e0, coalesce(handling_factor, 1))) AS consumed,
        greatest(0, base_shelf_life_hr * (1 - least(1.5e0, greatest(0, consumed)))) AS hours_left,
        if(consumed IS NULL, NULL, {round_half_up_sql("greatest(0, hours_left + coalesce(life_adjustment_hr, 0))", 1)})
            AS remaining
    FROM {cte_name}_exposure),
{cte_name} AS (
    SELECT trip_id AS shipment_id, date, origin, destination, distance_km,
        product_category, vehicle_type, packaging_quality,
        {round_half_up_sql("avg_speed_kmph", 1)} AS avg_speed_kmph, {round_half_up_sql("transit", 2)} AS transit_duration_hr,
        {round_half_up_sql("ambient_temp_c", 1)} AS ambient_temp_c, {round_half_up_sql("humidity_pct", 1)} AS humidity_pct,
        {round_half_up_sql("effective_transit_temp_c", 1)} AS effective_transit_temp_c, safe_temp_min_c, safe_temp_max_c,
        {round_half_up_sql("excursion", 2)} AS temp_excursion_hours, base_shelf_life_hr,
        remaining AS remaining_shelf_life_hr, {risk_class_sql("remaining / base_shelf_life_hr")} AS spoilage_risk,
        received_at, fetched_at
    FROM {cte_name}_life)"""


ASSESS_TRIPS = build_query(
    TRIP_CONTEXT,
    assessments("assessed"),
    "SELECT * EXCLUDE (received_at, fetched_at) FROM assessed",
)

TRIP_LOOKUPS = build_query(
    _MIDPOINTS_CTE,
    f"""SELECT trip_id, received_at, distance_km, mid_lat, mid_lon, base_shelf_life_hr,
        safe_temp_min_c, safe_temp_max_c, sensitivity, control_quality, pack_quality
    FROM trips LEFT JOIN midpoints USING (origin, destination) {CARGO_JOINS}""",
)

PARSE_WEATHER_RESPONSES = build_query(
    WEATHER_READINGS_CTE,
    "SELECT response_id, lat_cell, lon_cell, date, is_valid, temperature_c, humidity_pct FROM parsed",
)

WEATHER_KEYS_NEEDED = build_query(
    TRIP_CONTEXT,
    """needed AS (
        SELECT lat_cell, lon_cell, date, count(*) AS trips
        FROM current_trips JOIN midpoints USING (origin, destination)
        WHERE is_located AND date IS NOT NULL GROUP BY ALL)""",
    """SELECT lat_cell, lon_cell, date, trips, count(response_id) AS responses,
        CASE WHEN responses = 0 THEN 'missing' WHEN bool_or(is_valid) THEN 'cached' ELSE 'failed' END AS status
    FROM needed LEFT JOIN parsed USING (lat_cell, lon_cell, date) GROUP BY 1, 2, 3, 4""",
)

TRIP_WEATHER = build_query(
    TRIP_CONTEXT,
    f"SELECT trip_id, weather_source, ambient_temp_c, humidity_pct FROM ({_build_trip_weather_query('readings')})",
)

CLIMATE_FALLBACK_ERROR = build_query(
    WEATHER_READINGS_CTE,
    f"""errors AS (
        SELECT month_no::INT AS month_no, {_fallback_temperature_sql("lat", "lon")} - temperature_c AS degrees,
            normal_humidity_pct - humidity_pct AS points
        FROM readings JOIN climate_normals ON month_no = month(date))""",
    """SELECT month_no, count(*) AS readings, avg(degrees) AS temp_bias_c, avg(abs(degrees)) AS temp_mae_c,
        avg(points) AS humidity_bias_pct, avg(abs(points)) AS humidity_mae_pct
    FROM errors GROUP BY 1""",
)
