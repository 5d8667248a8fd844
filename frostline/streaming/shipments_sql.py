"""DuckDB SQL batch queries that compute the expected final output of the shipment streams."""

from frostline.plans.ingest_sql import build_typed_records_cte
from frostline.plans.inputs_sql import build_query
from frostline.plans.reports_sql import ROUTE_WISE_RISK
from frostline.plans.trips_sql import WEATHER_READINGS_CTE, TRIP_CONTEXT, assessments
from frostline.schemas import SHIPMENT_SCHEMA

STREAM_ASSESS_TRIPS = build_query(
    TRIP_CONTEXT, assessments("assessed"), "SELECT * EXCLUDE (fetched_at) FROM assessed"
)

STREAM_WEATHER_CACHE = build_query(
    WEATHER_READINGS_CTE,
    "SELECT lat_cell, lon_cell, date, response_id, temperature_c, humidity_pct FROM readings",
)

STREAM_ROUTE_RISK = ROUTE_WISE_RISK

STREAM_LOAD_SHIPMENT_FILES = build_query(
    build_typed_records_cte("history", SHIPMENT_SCHEMA),
    f"""SELECT DISTINCT ON (shipment_id) {", ".join(SHIPMENT_SCHEMA.names)}, file_id, record_no
    FROM typed WHERE shipment_id IS NOT NULL
    ORDER BY shipment_id, received_at DESC, file_id DESC, record_no DESC""",
)
