"""Streaming jobs that score in-transit loads as they are uploaded.

``model_dir`` points to a trained model bundle. If omitted, the models saved in the data directory are used.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from frostline.functions.dates import format_month, utc_day
from frostline.functions.risk import is_high_risk
from frostline.operators.reports import TOTAL, risk_counts, with_high_risk_pct
from frostline.operators.versions import keep_latest
from frostline.plans.inputs import load_serving_models
from frostline.runtime import resolve_output_dir
from frostline.schemas import DATE, DOUBLE, LONG, PREDICTED_HOURS, TEXT, build_schema
from frostline.sources.store import StoredTable
from frostline.streaming.runner import TriggerConfig, upsert_stream

_DAY_AND_PRODUCT = ("day", "product_category")

# Daily totals increase monotonically, so the row with the highest total is the latest.
DAILY_KPIS = StoredTable(
    "daily_kpis",
    build_schema(
        day=DATE,
        product_category=TEXT,
        total_shipments=LONG,
        high_risk_count=LONG,
        high_risk_pct=DOUBLE,
    ),
    keys=_DAY_AND_PRODUCT,
    resolve=lambda df: keep_latest(df, _DAY_AND_PRODUCT, [TOTAL]),
    partition=lambda: format_month("day"),
    rows_move=False,
)


def _score_upload_stream(
    spark: SparkSession, data_dir: str, model_dir: str | None, pace: TriggerConfig
) -> DataFrame:
    return load_serving_models(spark, data_dir, model_dir).score(
        pace.read(spark, data_dir, "batch_rows")
    )


def stream_high_risk_alerts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model_dir: str | None = None,
    pace: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Append one row to the ``alerts`` log for each uploaded load that is predicted high risk.

    Spark's file sink logs the files of each micro-batch, so alerts are written exactly once across restarts.
    """
    base_dir = resolve_output_dir(spark, output_dir)
    high_risk_df = _score_upload_stream(spark, data_dir, model_dir, pace).filter(
        is_high_risk()
    )
    alerts_df = high_risk_df.select(
        "batch_id",
        "line_no",
        "uploaded_at",
        "consignment_ref",
        "p_high",
        PREDICTED_HOURS,
    )
    pace.run(
        alerts_df.writeStream.format("parquet").option("path", f"{base_dir}/alerts"),
        base_dir,
    )
    return spark.read.schema(alerts_df.schema).parquet(f"{base_dir}/alerts")


def stream_daily_kpis(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model_dir: str | None = None,
    pace: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Upsert total and predicted high-risk load counts per UTC upload day and product into ``daily_kpis``.

    There is no watermark, so late uploads are still counted. The state holds two counters per day and product.
    """
    scored_df = _score_upload_stream(spark, data_dir, model_dir, pace).withColumn(
        "day", utc_day("uploaded_at")
    )
    kpis_df = with_high_risk_pct(
        scored_df.groupBy(*_DAY_AND_PRODUCT).agg(*risk_counts())
    )
    return upsert_stream(
        kpis_df, resolve_output_dir(spark, output_dir), DAILY_KPIS, pace
    )
