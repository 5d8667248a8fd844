"""Streaming jobs that maintain the shipment history, weather cache and route report.

Corrections can arrive months late and must not be dropped, so these streams use no watermark. State is kept
in the stored tables rather than in Spark's state store.
"""

from __future__ import annotations

from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from frostline.functions.dates import format_month, utc_day
from frostline.operators import corrections, versions, weather
from frostline.operators.assessment import assess
from frostline.operators.reports import with_high_risk_pct
from frostline.plans.incremental import ASSESSMENTS
from frostline.plans.inputs import load_trip_context
from frostline.runtime import (
    materialized,
    resolve_output_dir,
    run_concurrently,
    scratch_tables,
)
from frostline.schemas import (
    DATE,
    DOUBLE,
    LONG,
    ROUTE,
    SHIPMENT_SCHEMA,
    TEXT,
    TIMESTAMP,
    build_schema,
)
from frostline.sources import inbox
from frostline.sources.store import StoredTable, TableStore, TableVersion
from frostline.streaming.runner import TriggerConfig, merge_stream, upsert_stream

WEATHER_CACHE = StoredTable(
    "weather_cache",
    build_schema(
        lat_cell=LONG,
        lon_cell=LONG,
        date=DATE,
        response_id=LONG,
        temperature_c=DOUBLE,
        humidity_pct=DOUBLE,
        fetched_at=TIMESTAMP,
    ),
    keys=weather.WEATHER_KEY,
    resolve=weather.earliest_readings,
    partition=lambda: format_month("date"),
    rows_move=False,
)

COUNTED_SHIPMENTS = StoredTable(
    "counted_shipments",
    build_schema(
        shipment_id=LONG,
        origin=TEXT,
        destination=TEXT,
        spoilage_risk=TEXT,
        received_at=TIMESTAMP,
    ),
    keys=["shipment_id"],
    resolve=versions.latest_shipments,
    partition=lambda: format_month(utc_day("received_at")),
)
ROUTE_REPORT = StoredTable(
    "route_report",
    build_schema(
        origin=TEXT,
        destination=TEXT,
        total_shipments=LONG,
        high_risk_count=LONG,
        high_risk_pct=DOUBLE,
    ),
)

FILED_SHIPMENTS = StoredTable(
    "shipments",
    build_schema(SHIPMENT_SCHEMA, file_id=LONG, record_no=LONG, received_at=TIMESTAMP),
    keys=["shipment_id"],
    resolve=lambda df: versions.keep_latest(
        df, ["shipment_id"], ["received_at", "file_id", "record_no"]
    ),
    partition=lambda: format_month("date"),
)
REJECTED_FILES = StoredTable(
    "rejected_files",
    build_schema(
        file_id=LONG,
        file_name=TEXT,
        received_at=TIMESTAMP,
        reason=TEXT,
        missing_columns=TEXT,
    ),
    keys=["file_id"],
    resolve=lambda df: df.distinct(),
    partition=lambda: format_month(utc_day("received_at")),
    rows_move=False,
)
QUARANTINE = StoredTable(
    "quarantine",
    build_schema(
        file_id=LONG, record_no=LONG, received_at=TIMESTAMP, reason=TEXT, line=TEXT
    ),
    keys=["file_id", "record_no"],
    resolve=lambda df: df.distinct(),
    partition=lambda: format_month(utc_day("received_at")),
    rows_move=False,
)


def stream_assess_trips(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Assess incoming trips and upsert the latest version of each into the ``assessments`` table.

    Weather responses are parsed once at startup, and each micro-batch joins only the readings for its trip
    dates. Between runs, ``backfill_late_weather`` can update the same table with late-arriving responses.
    """
    context = load_trip_context(spark, data_dir)
    store_dir = resolve_output_dir(spark, output_dir)
    with materialized(context.readings) as readings_df:

        def merge_batch(store: TableStore, trips_df: DataFrame) -> list[TableVersion]:
            batch_context = replace(
                context, readings=weather.on_days_of(readings_df, trips_df)
            )
            return [
                store.merge(
                    ASSESSMENTS,
                    assess(versions.get_latest_trips(trips_df), batch_context),
                    is_costly=True,
                )
            ]

        store = merge_stream(
            pace.read(spark, data_dir, "trips"), store_dir, merge_batch, pace
        )
    return store.read(ASSESSMENTS).drop("weather_source")


def stream_weather_cache(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Upsert the earliest valid response for each grid cell and date into the ``weather_cache`` table."""
    valid_df = weather.valid_responses(pace.read(spark, data_dir, "weather_responses"))
    return upsert_stream(
        valid_df, resolve_output_dir(spark, output_dir), WEATHER_CACHE, pace
    ).drop("fetched_at")


def stream_route_risk(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Incrementally update ``route_report``, retracting a shipment's previous counts when it is corrected.

    ``counted_shipments`` holds the version of each shipment that the report includes. Both tables are
    committed together, so reprocessing a record is idempotent.
    """

    def merge_batch(store: TableStore, batch_df: DataFrame) -> list[TableVersion]:
        with scratch_tables() as materialize:
            incoming_df = materialize(versions.latest_shipments(batch_df))
            existing_df, previous_report_df = store.read(COUNTED_SHIPMENTS), store.read(
                ROUTE_REPORT
            )
            if store.folders(COUNTED_SHIPMENTS):
                existing_df = materialize(
                    store.earlier_versions(COUNTED_SHIPMENTS, incoming_df)
                )
            report_df = with_high_risk_pct(
                corrections.apply_count_corrections(
                    previous_report_df, existing_df, incoming_df, ROUTE
                )
            )
            writes = [
                partial(
                    store.merge, COUNTED_SHIPMENTS, incoming_df, earlier=existing_df
                ),
                partial(store.replace, ROUTE_REPORT, report_df),
            ]
            return run_concurrently(batch_df.sparkSession, writes)

    shipments_df = pace.read(spark, data_dir, "shipments").select(
        *COUNTED_SHIPMENTS.schema.names
    )
    return merge_stream(
        shipments_df, resolve_output_dir(spark, output_dir), merge_batch, pace
    ).read(ROUTE_REPORT)


def stream_load_shipment_files(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Upsert records from history files into the ``shipments`` table as the files arrive in the inbox.

    Deduplication keeps each shipment's last record from the latest file. Unreadable files go to
    ``rejected_files``, and records that are malformed or have no ID go to ``quarantine``, each with a reason.
    """

    def merge_batch(store: TableStore, files_df: DataFrame) -> list[TableVersion]:
        parsed_df = inbox.parse_records(files_df, "history", require_id=True)
        with materialized(
            parsed_df.select(*FILED_SHIPMENTS.schema.names, "defect", "line")
        ) as records_df:
            writes = [
                partial(store.merge, FILED_SHIPMENTS, inbox.sound_records(records_df)),
                partial(store.merge, QUARANTINE, inbox.quarantined_records(records_df)),
                partial(
                    store.merge,
                    REJECTED_FILES,
                    inbox.rejected_files(files_df, "history"),
                ),
            ]
            return run_concurrently(files_df.sparkSession, writes)

    history_files_df = pace.read(spark, data_dir, "inbox_files").filter(
        "kind = 'history'"
    )
    store = merge_stream(
        history_files_df, resolve_output_dir(spark, output_dir), merge_batch, pace
    )
    return store.read(FILED_SHIPMENTS).drop("received_at")
