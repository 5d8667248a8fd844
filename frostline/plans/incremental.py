"""Incremental jobs that merge new data into stored tables instead of rebuilding them.

Rerunning a job with the same ``output_dir`` resumes from its last commit and reads only new or modified input
files. Deliveries may be out of order, partial or duplicated: every merge is idempotent and keeps the same row
per key regardless of arrival order.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull, isnull, unix_millis

from frostline.functions.dates import format_month, utc_day
from frostline.functions.features import is_complete
from frostline.operators import assessment, corrections, versions
from frostline.operators.deliveries import DELIVERIES_PER_STEP, iter_pending_deliveries
from frostline.plans import inputs
from frostline.runtime import (
    collect_bounded,
    materialize,
    materialized,
    resolve_output_dir,
    run_concurrently,
    scratch_tables,
    create_small_dataframe,
)
from frostline.schemas import (
    BOOLEAN,
    DOUBLE,
    LONG,
    TABLE_SCHEMAS,
    TEXT,
    TIMESTAMP,
    build_schema,
)
from frostline.sources.store import StoredTable, TableStore, TableVersion
from frostline.sources.tables import read_table, list_table_files

MAX_NEW_FILES = 5_000_000

APPLIED_FILES = StoredTable(
    "applied_files", build_schema(path=TEXT, length=LONG, modified_at_ms=LONG)
)

SHIPMENTS = StoredTable(
    "shipments",
    build_schema(TABLE_SCHEMAS["shipments"], first_received_at=TIMESTAMP),
    keys=["shipment_id"],
    resolve=versions.latest_with_first_arrival,
    partition=lambda: format_month("date"),
)

DELIVERED_VERSIONS = StoredTable(
    "delivered_versions",
    build_schema(
        shipment_id=LONG,
        as_of=TEXT,
        month=TEXT,
        spoilage_risk=TEXT,
        received_at=TIMESTAMP,
    ),
    keys=["shipment_id", "as_of"],
    resolve=corrections.last_of_each_delivery,
    partition=lambda: col("as_of"),
    rows_move=False,
)
MONTHLY_TREND = StoredTable(
    "monthly_trend",
    build_schema(month=TEXT, total_shipments=LONG, high_risk_count=LONG),
)
TREND_LOG = StoredTable(
    "trend_log",
    build_schema(
        build_schema(as_of=TEXT),
        MONTHLY_TREND.schema,
        total_change=LONG,
        high_change=LONG,
    ),
)

LATEST_PREDICTIONS = StoredTable(
    "latest_predictions",
    build_schema(
        consignment_ref=TEXT,
        batch_id=LONG,
        line_no=LONG,
        uploaded_at=TIMESTAMP,
        spoilage_risk=TEXT,
        predicted_remaining_shelf_life_hr=DOUBLE,
    ),
    keys=["consignment_ref"],
    resolve=lambda df: versions.keep_latest(
        df, ["consignment_ref"], ["uploaded_at", "batch_id", "line_no"]
    ),
    partition=lambda: format_month(utc_day("uploaded_at")),
)

ASSESSMENTS = StoredTable(
    "assessments",
    build_schema(TABLE_SCHEMAS["shipments"], weather_source=TEXT),
    keys=["shipment_id"],
    resolve=assessment.best_informed,
    partition=lambda: format_month("date"),
)
REASSESSMENTS = StoredTable(
    "reassessments",
    build_schema(
        trip_id=LONG,
        received_at=TIMESTAMP,
        old_ambient_temp_c=DOUBLE,
        new_ambient_temp_c=DOUBLE,
        old_remaining_hr=DOUBLE,
        new_remaining_hr=DOUBLE,
        old_risk=TEXT,
        new_risk=TEXT,
        risk_changed=BOOLEAN,
    ),
)


def _merge_new_files(
    store: TableStore,
    data_dir: str,
    table_name: str,
    merge_fn: Callable[[DataFrame], Iterable[TableVersion]],
    per_step: int,
) -> None:
    """Apply ``merge_fn`` to the deliveries in a table's unprocessed files and commit the resulting table versions.

    Each delivery is recorded with a digest of the input file listing, so it is skipped only when a run resumes on
    exactly the same files. The files are marked as applied once all their deliveries have been committed.
    """
    spark = store.spark
    file_key_cols = APPLIED_FILES.schema.names
    files_df = (
        list_table_files(spark, data_dir, table_name)
        .select("path", "length", unix_millis("modified_at"))
        .toDF(*file_key_cols)
    )
    new_files_df = files_df.join(store.read(APPLIED_FILES), file_key_cols, "left_anti")
    if not (
        new_files := sorted(
            collect_bounded(new_files_df, MAX_NEW_FILES, f"new files of {table_name}")
        )
    ):
        return
    paths = [file.path for file in new_files]
    files_digest = hashlib.sha256(repr(new_files).encode()).hexdigest()
    if table_name == "shipments":
        records_df = inputs.load_shipment_records(spark, data_dir, paths)
        arrival_col = "received_at"
    else:
        records_df = read_table(spark, data_dir, table_name, paths)
        arrival_col = "uploaded_at"

    applied_deliveries = {
        name for name, digest in store.applied.items() if digest == files_digest
    }
    for delivery_names, batch_df in iter_pending_deliveries(
        records_df, arrival_col, applied_deliveries, per_step
    ):
        store.commit(
            merge_fn(batch_df), applied=dict.fromkeys(delivery_names, files_digest)
        )
    store.commit(
        [
            store.append(
                APPLIED_FILES,
                create_small_dataframe(spark, new_files, APPLIED_FILES.schema),
            )
        ]
    )


def upsert_shipments(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    per_step: int = DELIVERIES_PER_STEP,
) -> DataFrame:
    """Upsert the monthly deliveries of new, late and corrected records into the ``shipments`` table.

    Returns the updated table, with each shipment's latest version and the time it was first received.
    """
    store = TableStore(spark, resolve_output_dir(spark, output_dir))

    def merge_batch(batch_df: DataFrame) -> list[TableVersion]:
        return [
            store.merge(
                SHIPMENTS, batch_df.withColumn("first_received_at", col("received_at"))
            )
        ]

    _merge_new_files(store, data_dir, "shipments", merge_batch, per_step)
    return store.read(SHIPMENTS)


def refresh_monthly_trend(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    per_step: int = DELIVERIES_PER_STEP,
) -> DataFrame:
    """Incrementally refresh ``monthly_trend`` and return ``trend_log``, the changelog per delivery.

    Only the shipments included in a delivery are reprocessed.
    """
    store = TableStore(spark, resolve_output_dir(spark, output_dir))

    def merge_batch(batch_df: DataFrame) -> list[TableVersion]:
        with materialized(corrections.delivered_versions(batch_df)) as incoming:
            write_tasks = [
                partial(store.merge, DELIVERED_VERSIONS, incoming),
                partial(_update_monthly_trend, store, incoming),
            ]
            merged_version, trend_versions = run_concurrently(spark, write_tasks)
        return [merged_version, *trend_versions]

    _merge_new_files(store, data_dir, "shipments", merge_batch, per_step)
    return store.read(TREND_LOG)


def _update_monthly_trend(store: TableStore, incoming: DataFrame) -> list[TableVersion]:
    changes_df = corrections.build_trend_changelog(
        store.read(DELIVERED_VERSIONS), incoming
    )
    existing_log_df = store.read(TREND_LOG).select(*changes_df.columns)
    log_version = store.replace(
        TREND_LOG, corrections.trend_log(existing_log_df.unionByName(changes_df))
    )
    return [
        log_version,
        store.replace(
            MONTHLY_TREND,
            corrections.aggregate_trend_changelog(store.read(TREND_LOG, log_version)),
        ),
    ]


def upsert_latest_predictions(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model_dir: str | None = None,
    per_step: int = DELIVERIES_PER_STEP,
) -> DataFrame:
    """Score new uploads and upsert each consignment's most recent prediction into ``latest_predictions``.

    Incomplete rows are skipped, leaving the previous prediction unchanged.
    """
    store = TableStore(spark, resolve_output_dir(spark, output_dir))
    models = inputs.load_serving_models(spark, data_dir, model_dir)

    def merge_batch(batch_df: DataFrame) -> list[TableVersion]:
        scored_df = models.score(
            batch_df.filter(isnotnull("consignment_ref") & is_complete())
        )
        return [store.merge(LATEST_PREDICTIONS, scored_df, is_costly=True)]

    _merge_new_files(store, data_dir, "batch_rows", merge_batch, per_step)
    return store.read(LATEST_PREDICTIONS)


def backfill_late_weather(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Reassess trips with late-arriving weather readings and return their old and new values.

    A trip is first written to ``assessments`` using the weather available when its record arrived. Assessments
    that fell back to climate normals are replaced once a reading is available, and logged in ``reassessments``.
    Trips whose assessment is final are not reprocessed.
    """
    store = TableStore(spark, resolve_output_dir(spark, output_dir))
    context = inputs.load_trip_context(spark, data_dir)
    version_keys = ["trip_id", "received_at"]
    has_prior_log = bool(store.folders(REASSESSMENTS))

    def join_assessments(
        df: DataFrame, assessments_df: DataFrame, how: str = "left_semi"
    ) -> DataFrame:
        return df.join(
            assessments_df.withColumnRenamed("shipment_id", "trip_id"),
            version_keys,
            how,
        )

    existing_df = store.read(ASSESSMENTS).select(
        "shipment_id", "received_at", col("weather_source").alias("assessed_on")
    )
    is_new = isnull("assessed_on")
    was_provisional = col("assessed_on") == "normals"
    pending_df = join_assessments(
        inputs.current_trips(spark, data_dir), existing_df, "left"
    ).filter(is_new | was_provisional)
    with scratch_tables() as write_scratch_table:
        trips_df = materialize(
            assessment.with_trip_context(pending_df, context, write_scratch_table)
        )
    new_trips_df = assessment.as_known_on_arrival(trips_df.filter(is_new))
    # Incoming trips are already unique, so a merge is only needed once the table has rows.
    write_fn = store.merge if store.folders(ASSESSMENTS) else store.replace
    store.commit(
        [write_fn(ASSESSMENTS, assessment.grade_trips(new_trips_df, context.normals))]
    )

    provisional_df = store.read(ASSESSMENTS).filter(col("weather_source") == "normals")
    has_unused_reading = isnotnull("reading") & (
        was_provisional | ~assessment.had_reading_on_arrival()
    )
    backfill_df = trips_df.filter(has_unused_reading).dropna(subset=version_keys)
    reassessed_df = materialize(assessment.grade_trips(backfill_df, context.normals))
    write_tasks = [
        partial(store.merge, ASSESSMENTS, reassessed_df),
        partial(
            store.append,
            REASSESSMENTS,
            assessment.assessment_changes(provisional_df, reassessed_df),
        ),
    ]
    store.commit(run_concurrently(spark, write_tasks))

    # Only log entries from earlier runs can refer to superseded trip versions, so skip the join if there are none.
    log_df = store.read(REASSESSMENTS)
    return (
        join_assessments(log_df, store.read(ASSESSMENTS)) if has_prior_log else log_df
    ).drop("received_at")
