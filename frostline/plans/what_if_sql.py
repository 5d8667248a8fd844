"""DuckDB SQL for what-if analysis of shipment plans."""

from frostline.plans.inputs_sql import EXCURSION_DEGREES, SCORING_COLUMNS, build_query
from frostline.plans.models_sql import TOP_DRIVERS_CTE, build_scored_cte
from frostline.plans.scoring_sql import RECOMMENDED_ACTION
from frostline.plans.trips_sql import CARGO_JOINS

_VALIDATED_PLANS_CTE = f"""
checked AS (
    SELECT p.*, nullif(concat_ws(',',
        if(sensitivity IS NULL, 'unknown_product', NULL),
        if(control_quality IS NULL, 'unknown_vehicle', NULL),
        if(pack_quality IS NULL, 'unknown_packaging', NULL),
        if(distance_km >= 1, NULL, 'bad_distance'),
        if(avg_speed_kmph >= 10, NULL, 'bad_speed'),
        if(ambient_temp_c IS NULL, 'bad_ambient', NULL),
        if(humidity_pct BETWEEN 0 AND 100, NULL, 'bad_humidity')), '') AS broken_rules
    FROM shipment_plans p {CARGO_JOINS}),
valid_plans AS (SELECT * FROM checked WHERE broken_rules IS NULL)"""


def _build_expanded_plans_cte(plans_table: str) -> str:
    return f"""
expanded AS (
    SELECT *, 'Custom' AS origin, 'Custom' AS destination,
        if(avg_speed_kmph > 0, distance_km / avg_speed_kmph + coalesce(stop_overhead_hr, 3), NULL)
            AS transit_duration_hr,
        control_quality * pack_quality AS k,
        ambient_temp_c * (1 - k) + (safe_temp_min_c + safe_temp_max_c) / 2 * k AS effective_transit_temp_c,
        ({EXCURSION_DEGREES}) * (transit_duration_hr / 10) AS temp_excursion_hours
    FROM {plans_table} {CARGO_JOINS})"""


VALIDATE_PLANS = build_query(
    _VALIDATED_PLANS_CTE,
    "SELECT plan_id, broken_rules IS NULL AS is_valid, broken_rules AS reasons FROM checked",
)

EXPAND_PLANS = build_query(
    _build_expanded_plans_cte("shipment_plans"),
    f"SELECT plan_id, {SCORING_COLUMNS} FROM expanded",
)

SCORE_PLANS = build_query(
    _VALIDATED_PLANS_CTE,
    _build_expanded_plans_cte("valid_plans"),
    build_scored_cte("expanded"),
    TOP_DRIVERS_CTE,
    f"""SELECT plan_id, spoilage_risk, predicted_remaining_shelf_life_hr,
        CASE spoilage_risk WHEN 'High' THEN 'red' WHEN 'Medium' THEN 'orange' ELSE 'green' END AS color,
        {RECOMMENDED_ACTION}, string_agg(feature, '|' ORDER BY position) AS drivers
    FROM scored JOIN reasons USING (load_no) GROUP BY ALL""",
)

PLAN_EQUIPMENT_OPTIONS = build_query(
    _VALIDATED_PLANS_CTE,
    """with_each_vehicle AS (
        SELECT * RENAME (vehicle_type AS planned_vehicle, packaging_quality AS planned_packaging),
            unnest((SELECT list(vehicle_type) FROM vehicles)) AS vehicle_type
        FROM valid_plans)""",
    """with_each_pair AS (
        SELECT *, unnest((SELECT list(packaging_quality) FROM packaging)) AS packaging_quality
        FROM with_each_vehicle)""",
    _build_expanded_plans_cte("with_each_pair"),
    build_scored_cte("expanded"),
    """planned AS (
        SELECT plan_id, spoilage_risk AS planned_risk FROM scored
        WHERE vehicle_type = planned_vehicle AND packaging_quality = planned_packaging)""",
    """least_protective AS (
        SELECT DISTINCT ON (plan_id) *, count(*) OVER (PARTITION BY plan_id) AS options
        FROM scored WHERE spoilage_risk = 'Low' ORDER BY plan_id, k, vehicle_type, packaging_quality)""",
    """SELECT plan_id, planned_risk, coalesce(options, 0)::INT AS low_options,
        vehicle_type, packaging_quality, p_low
    FROM planned LEFT JOIN least_protective USING (plan_id)""",
)

PLAN_EXPEDITE_SPEED = build_query(
    _VALIDATED_PLANS_CTE,
    """speeds AS (
        SELECT *, planned_speed_kmph + 5 * step AS avg_speed_kmph
        FROM (SELECT * RENAME (avg_speed_kmph AS planned_speed_kmph), unnest(range(90 // 5)) AS step
              FROM valid_plans)
        WHERE step = 0 OR avg_speed_kmph <= 90)""",
    _build_expanded_plans_cte("speeds"),
    build_scored_cte("expanded"),
    """SELECT plan_id, planned_speed_kmph,
        min(avg_speed_kmph) FILTER (spoilage_risk <> 'High') AS needed_speed_kmph,
        arg_min(spoilage_risk, step) FILTER (spoilage_risk <> 'High') AS new_risk
    FROM scored GROUP BY 1, 2 HAVING arg_min(spoilage_risk, step) = 'High'""",
)
