"""DuckDB SQL for the warehouse dimensions, CSV export and reports."""

from frostline.plans.inputs_sql import (
    CURRENT_SHIPMENTS,
    HIGH_PCT,
    RISK_COUNTS,
    build_query,
)
from frostline.plans.reports_sql import build_stacked_reports_cte
from frostline.plans.trips_sql import TRIP_CONTEXT, assessments

PRODUCT_DIMENSION = """
SELECT DISTINCT product_category, base_shelf_life_hr, safe_temp_min_c, safe_temp_max_c FROM shipments"""

ROUTE_DIMENSION = """
SELECT row_number() OVER (ORDER BY min((received_at, shipment_id))) AS route_id, origin, destination, distance_km
FROM shipments GROUP BY origin, destination, distance_km"""

EXPORT_SHIPMENTS_CSV = build_query(
    CURRENT_SHIPMENTS,
    """SELECT * EXCLUDE (received_at) REPLACE (
        nullif(origin, '') AS origin, nullif(destination, '') AS destination,
        nullif(product_category, '') AS product_category, nullif(vehicle_type, '') AS vehicle_type,
        nullif(packaging_quality, '') AS packaging_quality, nullif(spoilage_risk, '') AS spoilage_risk)
    FROM current_shipments""",
)

BUILD_WAREHOUSE_AND_REPORTS = build_query(
    CURRENT_SHIPMENTS,
    """voted AS (
        SELECT *, (-count(*) OVER product, min(shipment_id) OVER product) AS product_rank,
            (-count(*) OVER route, min(shipment_id) OVER route) AS route_rank
        FROM current_shipments
        WINDOW product AS (PARTITION BY product_category, base_shelf_life_hr, safe_temp_min_c, safe_temp_max_c),
            route AS (PARTITION BY origin, destination, distance_km))""",
    """loaded AS (
        SELECT * FROM voted
        QUALIFY (product_category IS NULL OR rank() OVER (PARTITION BY product_category ORDER BY product_rank) = 1)
            AND (origin IS NULL OR destination IS NULL
                OR rank() OVER (PARTITION BY origin, destination ORDER BY route_rank) = 1))""",
    build_stacked_reports_cte("loaded"),
    "SELECT * FROM stacked",
)

TRIPS_TO_ROUTE_REPORT = build_query(
    TRIP_CONTEXT,
    assessments("assessed"),
    f"""SELECT nullif(origin, '') AS origin, nullif(destination, '') AS destination, {RISK_COUNTS},
        count(*) - count(spoilage_risk) AS unassessed_count, {HIGH_PCT}
    FROM assessed GROUP BY 1, 2 ORDER BY high_risk_pct DESC""",
)
