"""Data quality audits of the flat shipment records, for pre-load validation and post-load reconciliation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from frostline.operators import integrity
from frostline.plans.inputs import current_shipments
from frostline.sources.tables import read_table


def key_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """List key violations that would fail a load of the raw records: duplicate IDs, conflicting products and routes."""
    return integrity.key_violations(read_table(spark, data_dir, "shipments"))


def orphan_shipments(spark: SparkSession, data_dir: str) -> DataFrame:
    """List current shipments whose product is missing from the product master."""
    products_df = read_table(spark, data_dir, "products")
    orphans_df = integrity.orphan_shipments(
        current_shipments(spark, data_dir), products_df
    )
    return orphans_df.select(
        "shipment_id", "date", "origin", "destination", "product_category"
    )


def master_data_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """List shipment distances, base shelf lives and safe temperature limits that differ from the master data."""
    products_df = read_table(spark, data_dir, "products")
    routes_df = read_table(spark, data_dir, "routes")
    return integrity.master_mismatches(
        current_shipments(spark, data_dir), products_df, routes_df
    )


def label_contradictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """List shipments whose risk label and remaining shelf life disagree, giving the two models inconsistent targets."""
    contradictions_df = integrity.label_contradictions(
        current_shipments(spark, data_dir)
    )
    detail_cols = (
        "base_shelf_life_hr",
        "remaining_shelf_life_hr",
        "spoilage_risk",
        "hours_risk",
    )
    return contradictions_df.select("shipment_id", "product_category", *detail_cols)


def load_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the raw records and the distinct shipments, product rows and route rows among them."""
    return integrity.load_counts(read_table(spark, data_dir, "shipments"))


def approx_load_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct shipment and route counts per monthly delivery and overall, shuffling only sketches."""
    return integrity.estimated_load_counts(read_table(spark, data_dir, "shipments"))
