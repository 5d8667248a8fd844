"""Dashboard reports, computed from the latest record for each shipment."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from frostline.operators import reports
from frostline.plans.inputs import current_shipments
from frostline.runtime import resolve_output_dir
from frostline.sources.csv_files import export_csv
from frostline.sources.tables import read_table


def route_wise_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank routes by their percentage of high-risk shipments."""
    return reports.ROUTE_RISK_REPORT.of(current_shipments(spark, data_dir))


def product_wise_loss_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank products by high-risk shipment count and report their mean remaining shelf life on arrival."""
    return reports.PRODUCT_LOSS_REPORT.of(current_shipments(spark, data_dir))


def monthly_risk_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count total and high-risk shipments by dispatch month, including late-arriving records."""
    return reports.MONTHLY_TREND_REPORT.of(current_shipments(spark, data_dir))


def vehicle_packaging_effectiveness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank vehicle and packaging combinations by their percentage of high-risk shipments."""
    return reports.EQUIPMENT_REPORT.of(current_shipments(spark, data_dir))


def report_previews(
    spark: SparkSession, data_dir: str, rows: int = reports.PREVIEW_ROWS
) -> DataFrame:
    """Return the top rows of the route, product, monthly and equipment reports, each in its own sort order."""
    return reports.report_previews(
        reports.stacked_reports(current_shipments(spark, data_dir)), rows
    )


def risk_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count shipments per raw risk label, which also exposes misspelled labels."""
    return reports.risk_distribution(current_shipments(spark, data_dir))


def route_month_risk_heatmap(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compare each route's monthly high-risk percentage with its overall percentage to reveal seasonal risk.

    Writes ``route_month_risk_heatmap.csv`` for the dashboard.
    """
    heatmap_df = reports.route_month_heatmap(current_shipments(spark, data_dir))
    return export_csv(
        heatmap_df,
        f"{resolve_output_dir(spark, output_dir)}/route_month_risk_heatmap.csv",
    )


def product_monthly_loss_trend(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute each product's month-over-month trend in remaining shelf life and high-risk shipments.

    Writes ``product_monthly_loss_trend.csv`` for the dashboard.
    """
    trend_df = reports.compute_product_monthly_trend(current_shipments(spark, data_dir))
    return export_csv(
        trend_df,
        f"{resolve_output_dir(spark, output_dir)}/product_monthly_loss_trend.csv",
    )


def equipment_risk_reduction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each product's reduction in high-risk rate relative to the lowest-quality vehicle and packaging."""
    vehicles_df = read_table(spark, data_dir, "vehicles")
    packaging_df = read_table(spark, data_dir, "packaging")
    return reports.equipment_risk_reduction(
        current_shipments(spark, data_dir), vehicles_df, packaging_df
    )


def excursion_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count warm and cold temperature excursions per product and vehicle, and report their severity in degrees."""
    return reports.excursion_profile(current_shipments(spark, data_dir))


def shelf_life_loss_by_cause(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute each product's expected loss of shelf life to time, temperature and humidity."""
    return reports.compute_loss_by_cause(
        current_shipments(spark, data_dir), read_table(spark, data_dir, "products")
    )


def approx_shelf_life_quantiles(
    spark: SparkSession, data_dir: str, rank_error: float = reports.QUANTILE_RANK_ERROR
) -> DataFrame:
    """Estimate the median and tail quantiles of remaining shelf life per product, since the mean hides the spread."""
    return reports.estimate_shelf_life_quantiles(
        current_shipments(spark, data_dir), rank_error
    )
