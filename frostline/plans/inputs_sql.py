"""Shared DuckDB SQL helpers and common table expressions (CTEs) for job inputs."""


def build_query(*parts: str) -> str:
    """Build a query from one or more CTEs followed by a final SELECT."""
    *ctes, final_select = parts
    return f"WITH RECURSIVE {','.join(ctes)}\n{final_select}"


def round_half_up_sql(value: str, places: int) -> str:
    """Return SQL that rounds a double to ``places`` decimal places, with ties toward positive infinity."""
    return f"floor(({value}) * 1e{places} + 0.5e0) / 1e{places}"


def percentage_sql(numerator: str, denominator: str) -> str:
    """Return SQL for one count as a percentage of another, rounded half up to one decimal place using integer math."""
    return f"((2000 * ({numerator}) + ({denominator})) // (2 * ({denominator})))::DOUBLE / 10"


def risk_class_sql(remaining_fraction: str) -> str:
    """Return SQL that maps the remaining fraction of base shelf life to a risk class."""
    return f"""CASE WHEN {remaining_fraction} < 0.15e0 THEN 'High' WHEN {remaining_fraction} < 0.4e0 THEN 'Medium'
        WHEN {remaining_fraction} >= 0.4e0 THEN 'Low' END"""


HIGH_COUNT = "count(*) FILTER (spoilage_risk = 'High')"
RISK_COUNTS = f"count(*) AS total_shipments, {HIGH_COUNT} AS high_risk_count"
HIGH_PCT = f"{percentage_sql(HIGH_COUNT, 'count(*)')} AS high_risk_pct"
MONTH = "strftime(date, '%Y-%m')"

SCORING_COLUMNS = """
    origin, destination, distance_km, product_category, vehicle_type, packaging_quality, transit_duration_hr,
    ambient_temp_c, humidity_pct, effective_transit_temp_c, safe_temp_min_c, safe_temp_max_c,
    temp_excursion_hours, base_shelf_life_hr"""

EXCURSION_DEGREES = """CASE
    WHEN effective_transit_temp_c > safe_temp_max_c THEN effective_transit_temp_c - safe_temp_max_c
    WHEN effective_transit_temp_c < safe_temp_min_c THEN safe_temp_min_c - effective_transit_temp_c
    WHEN effective_transit_temp_c IS NOT NULL THEN 0 END"""

IS_COMPLETE = """(
    distance_km IS NOT NULL AND transit_duration_hr IS NOT NULL AND ambient_temp_c IS NOT NULL
    AND humidity_pct IS NOT NULL AND effective_transit_temp_c IS NOT NULL
    AND temp_excursion_hours IS NOT NULL AND coalesce(base_shelf_life_hr, 0) <> 0)"""

CURRENT_SHIPMENTS = """
current_shipments AS (
    SELECT DISTINCT ON (shipment_id) * FROM shipments ORDER BY shipment_id, received_at DESC)"""

USABLE_SHIPMENTS = f"""{CURRENT_SHIPMENTS},
usable AS (
    SELECT * FROM current_shipments
    WHERE {IS_COMPLETE} AND remaining_shelf_life_hr IS NOT NULL
        AND spoilage_risk IN ('High', 'Medium', 'Low'))"""

CURRENT_TRIPS = """
current_trips AS (SELECT DISTINCT ON (trip_id) * FROM trips ORDER BY trip_id, received_at DESC)"""

_NUMERIC_COLUMNS = "COLUMNS('(.*_(?:km|hr|c|pct|hours))$')"
UPLOADED_LOADS = rf"""
uploaded AS (
    SELECT batch_id, line_no, uploaded_at, consignment_ref, origin, destination, product_category,
        vehicle_type, packaging_quality, if(isnan({_NUMERIC_COLUMNS}), NULL, {_NUMERIC_COLUMNS}) AS '\1'
    FROM batch_rows)"""
