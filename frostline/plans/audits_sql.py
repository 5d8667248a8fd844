"""DuckDB reference queries for the shipment record audits."""

from frostline.plans.inputs_sql import CURRENT_SHIPMENTS, build_query, risk_class_sql

KEY_VIOLATIONS = """
SELECT * FROM (
    SELECT 'repeated_id' AS rule, shipment_id::VARCHAR AS key1, NULL::VARCHAR AS key2,
        count(*) AS variants, count(*) AS affected_rows
    FROM shipments GROUP BY shipment_id
    UNION ALL
    SELECT 'product_parameters', product_category, NULL,
        count(DISTINCT (base_shelf_life_hr, safe_temp_min_c, safe_temp_max_c)), count(*)
    FROM shipments WHERE product_category IS NOT NULL GROUP BY product_category
    UNION ALL
    SELECT 'route_distance', origin, destination, count(DISTINCT [distance_km]), count(*)
    FROM shipments WHERE origin IS NOT NULL AND destination IS NOT NULL GROUP BY origin, destination)
WHERE variants >= 2"""

ORPHAN_SHIPMENTS = build_query(
    CURRENT_SHIPMENTS,
    """SELECT shipment_id, date, origin, destination, product_category
    FROM current_shipments ANTI JOIN products USING (product_category) WHERE product_category IS NOT NULL""",
)

MASTER_DATA_MISMATCHES = build_query(
    CURRENT_SHIPMENTS,
    """compared AS (
        SELECT shipment_id, 'distance_km' AS field, s.distance_km AS recorded_value, r.distance_km AS master_value
        FROM current_shipments s JOIN routes r USING (origin, destination)
        UNION ALL
        SELECT shipment_id, unnest(['base_shelf_life_hr', 'safe_temp_min_c', 'safe_temp_max_c']),
            unnest([s.base_shelf_life_hr, s.safe_temp_min_c, s.safe_temp_max_c]),
            unnest([p.base_shelf_life_hr, p.safe_temp_min_c, p.safe_temp_max_c])
        FROM current_shipments s JOIN products p USING (product_category))""",
    "SELECT * FROM compared WHERE master_value IS NOT NULL AND recorded_value IS DISTINCT FROM master_value",
)

LABEL_CONTRADICTIONS = build_query(
    CURRENT_SHIPMENTS,
    f"""SELECT shipment_id, product_category, base_shelf_life_hr, remaining_shelf_life_hr, spoilage_risk,
        {risk_class_sql("remaining_shelf_life_hr / nullif(base_shelf_life_hr, 0)")} AS hours_risk
    FROM current_shipments WHERE spoilage_risk IN ('High', 'Medium', 'Low') AND hours_risk <> spoilage_risk""",
)

LOAD_COUNTS = """
SELECT count(*) AS input_rows, count(DISTINCT shipment_id) AS shipments,
    count(DISTINCT (product_category, base_shelf_life_hr, safe_temp_min_c, safe_temp_max_c)) AS products,
    count(DISTINCT (origin, destination, distance_km)) AS routes
FROM shipments"""
