"""DuckDB SQL for the expected results of the incremental jobs, computed as a single batch."""

from frostline.plans.inputs_sql import (
    CURRENT_SHIPMENTS,
    MONTH,
    RISK_COUNTS,
    UPLOADED_LOADS,
    build_query,
)
from frostline.plans.models_sql import build_scored_cte
from frostline.plans.trips_sql import TRIP_CONTEXT, assessments

UPSERT_SHIPMENTS = build_query(
    CURRENT_SHIPMENTS,
    "arrivals AS (SELECT shipment_id, min(received_at) AS first_received_at FROM shipments GROUP BY 1)",
    "SELECT * FROM current_shipments JOIN arrivals USING (shipment_id)",
)

REFRESH_MONTHLY_TREND = build_query(
    "records AS (SELECT *, strftime(make_timestamp(epoch_us(received_at)), '%Y-%m') AS delivery FROM shipments)",
    """deliveries AS (
        SELECT delivery AS as_of, lead(delivery) OVER (ORDER BY delivery) AS next_delivery
        FROM records GROUP BY delivery)""",
    f"""trends AS (
        SELECT as_of, next_delivery, {MONTH} AS month, {RISK_COUNTS}
        FROM (SELECT DISTINCT ON (as_of, shipment_id) * FROM deliveries JOIN records ON delivery <= as_of
              ORDER BY as_of, shipment_id, received_at DESC)
        GROUP BY ALL)""",
    """sides AS (
        SELECT as_of, month, total_shipments AS total, high_risk_count AS high, 1 AS side FROM trends
        UNION ALL SELECT next_delivery, month, total_shipments, high_risk_count, -1 FROM trends)""",
    """SELECT as_of, month,
        sum(if(side = 1, total, 0))::BIGINT AS total_shipments, sum(if(side = 1, high, 0))::BIGINT AS high_risk_count,
        sum(side * total)::BIGINT AS total_change, sum(side * high)::BIGINT AS high_change
    FROM sides WHERE as_of IS NOT NULL GROUP BY 1, 2 HAVING total_change <> 0 OR high_change <> 0""",
)

UPSERT_LATEST_PREDICTIONS = build_query(
    UPLOADED_LOADS,
    build_scored_cte("uploaded"),
    """SELECT DISTINCT ON (consignment_ref)
        consignment_ref, batch_id, line_no, uploaded_at, spoilage_risk, predicted_remaining_shelf_life_hr
    FROM scored WHERE consignment_ref IS NOT NULL AND spoilage_risk IS NOT NULL
    ORDER BY consignment_ref, uploaded_at DESC, batch_id DESC, line_no DESC""",
)

BACKFILL_LATE_WEATHER = build_query(
    TRIP_CONTEXT,
    assessments("provisional", readings="(FROM readings LIMIT 0)"),
    assessments("informed"),
    """SELECT shipment_id AS trip_id,
        p.ambient_temp_c AS old_ambient_temp_c, i.ambient_temp_c AS new_ambient_temp_c,
        p.remaining_shelf_life_hr AS old_remaining_hr, i.remaining_shelf_life_hr AS new_remaining_hr,
        p.spoilage_risk AS old_risk, i.spoilage_risk AS new_risk,
        p.spoilage_risk IS DISTINCT FROM i.spoilage_risk AS risk_changed
    FROM provisional p JOIN informed i USING (shipment_id) WHERE i.fetched_at > i.received_at""",
)
