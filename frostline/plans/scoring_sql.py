"""DuckDB SQL for scoring uploaded loads and generating alerts."""

from frostline.plans.ingest_sql import build_typed_records_cte
from frostline.plans.inputs_sql import (
    HIGH_COUNT,
    HIGH_PCT,
    UPLOADED_LOADS,
    build_query,
    risk_class_sql,
)
from frostline.plans.models_sql import build_scored_cte
from frostline.schemas import SCORING_SCHEMA

RECOMMENDED_ACTION = """CASE spoilage_risk
    WHEN 'High' THEN 'expedite_or_reroute' WHEN 'Medium' THEN 'monitor' WHEN 'Low' THEN 'none' END AS action"""

SCORED_BATCHES = f"{UPLOADED_LOADS}, {build_scored_cte('uploaded')}"

SCORE_BATCHES = build_query(
    SCORED_BATCHES,
    f"""SELECT batch_id, line_no, spoilage_risk, p_high, p_low, p_medium, predicted_remaining_shelf_life_hr,
        {RECOMMENDED_ACTION}
    FROM scored""",
)

BATCH_KPIS = build_query(
    SCORED_BATCHES,
    f"""SELECT batch_id, count(*) AS total_shipments, count(*) - count(spoilage_risk) AS unscored,
        {HIGH_COUNT} AS high_risk_count, {HIGH_PCT}
    FROM scored GROUP BY 1""",
)

HIGH_RISK_ALERTS = build_query(
    SCORED_BATCHES,
    """SELECT batch_id, line_no,
        row_number() OVER (PARTITION BY batch_id ORDER BY predicted_remaining_shelf_life_hr, line_no) AS urgency,
        consignment_ref, origin, destination, product_category, predicted_remaining_shelf_life_hr
    FROM scored WHERE spoilage_risk = 'High'""",
)

BATCH_REPORT_ROWS = build_query(
    SCORED_BATCHES,
    f"""SELECT batch_id, row_number() OVER (PARTITION BY batch_id ORDER BY line_no)::INT AS position,
        left(product_category, 35) AS product, spoilage_risk,
        printf('%.1f', predicted_remaining_shelf_life_hr) AS shelf_life_text,
        count(*) OVER batch AS total_shipments, {HIGH_COUNT} OVER batch AS high_risk_count
    FROM scored WINDOW batch AS (PARTITION BY batch_id) QUALIFY position <= 50""",
)

CLASS_HOURS_DISAGREEMENT = build_query(
    SCORED_BATCHES,
    f"""SELECT batch_id, line_no, spoilage_risk, predicted_remaining_shelf_life_hr,
        {risk_class_sql("predicted_remaining_shelf_life_hr / base_shelf_life_hr")} AS hours_risk,
        hours_risk = 'High' AS missed_alert
    FROM scored WHERE hours_risk <> spoilage_risk""",
)

SCORE_UPLOADED_FILES = build_query(
    build_typed_records_cte("scoring", SCORING_SCHEMA),
    build_scored_cte("typed"),
    "SELECT file_id, record_no, product_category, spoilage_risk, predicted_remaining_shelf_life_hr FROM scored",
)

REROUTE_HIGH_RISK_LOADS = build_query(
    SCORED_BATCHES,
    """candidates AS MATERIALIZED (
        SELECT s.*, r.destination AS hub, r.distance_km AS hub_distance_km, least(3, transit_duration_hr) AS stop,
            (transit_duration_hr - stop) * r.distance_km / s.distance_km + stop AS new_transit
        FROM scored s LEFT JOIN routes r ON r.origin = s.origin AND r.destination <> s.origin
            AND r.destination IS DISTINCT FROM s.destination AND r.distance_km > 0 AND r.distance_km < s.distance_km
        WHERE spoilage_risk = 'High'
        QUALIFY row_number() OVER (PARTITION BY load_no ORDER BY r.distance_km, r.destination) = 1)""",
    """rerouted AS MATERIALIZED (
        SELECT batch_id, line_no, predicted_remaining_shelf_life_hr AS old_remaining_hr, hub, hub_distance_km,
            hub_distance_km AS distance_km, new_transit AS transit_duration_hr,
            if(c.transit_duration_hr = 0, temp_excursion_hours,
                temp_excursion_hours * new_transit / c.transit_duration_hr) AS temp_excursion_hours,
            product_category, vehicle_type, packaging_quality, ambient_temp_c, humidity_pct, effective_transit_temp_c,
            safe_temp_min_c, safe_temp_max_c, base_shelf_life_hr
        FROM candidates c)""",
    f"""SELECT batch_id, line_no, old_remaining_hr, hub, hub_distance_km, spoilage_risk AS new_risk,
        predicted_remaining_shelf_life_hr AS new_remaining_hr,
        if(spoilage_risk IN ('Medium', 'Low'), 'reroute', 'expedite') AS action
    FROM ({build_query(build_scored_cte("rerouted"), "FROM scored")})""",
)

RETURN_SCORED_FILES = build_query(
    build_typed_records_cte("scoring", SCORING_SCHEMA),
    build_scored_cte("typed"),
    """layouts AS (
        SELECT file_id, header || [name FOR name IN ['spoilage_risk', 'predicted_remaining_shelf_life_hr']
            IF NOT list_contains(header, name)] AS names
        FROM files WHERE kind = 'scoring' AND status = 'ok')""",
    """SELECT file_id, 0::BIGINT AS line_no, names AS fields FROM layouts
    UNION ALL
    SELECT file_id, row_number() OVER (PARTITION BY file_id ORDER BY record_no),
        [coalesce(CASE place
            WHEN list_position(names, 'spoilage_risk') THEN spoilage_risk
            WHEN list_position(names, 'predicted_remaining_shelf_life_hr')
                THEN printf('%.1f', predicted_remaining_shelf_life_hr)
            ELSE fields[place] END, '') FOR place IN range(1, len(names) + 1)]
    FROM scored JOIN records USING (file_id, record_no) JOIN layouts USING (file_id)""",
)
