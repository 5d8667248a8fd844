"""Schemas for all input tables, and column groups shared across jobs."""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

BOOLEAN = BooleanType()
INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()
TEXT = StringType()
DATE = DateType()
TIMESTAMP = TimestampType()


def build_schema(*base_schemas: StructType, **columns: DataType) -> StructType:
    """Build a schema from the fields of ``base_schemas``, followed by ``columns``."""
    base_fields = [field for schema in base_schemas for field in schema]
    return StructType(
        base_fields
        + [StructField(name, data_type) for name, data_type in columns.items()]
    )


# Class indices, model outputs and probability columns all follow this order.
RISK_CLASSES = ("High", "Low", "Medium")
PROBABILITY_COLUMNS = ("p_high", "p_low", "p_medium")
PREDICTED_HOURS = "predicted_remaining_shelf_life_hr"

ROUTE = ("origin", "destination")
PRODUCT_PARAMETERS = ("base_shelf_life_hr", "safe_temp_min_c", "safe_temp_max_c")
CATEGORY_COLUMNS = ("product_category", "vehicle_type", "packaging_quality")

SHIPMENT_SCHEMA = build_schema(
    shipment_id=LONG,
    date=DATE,
    origin=TEXT,
    destination=TEXT,
    distance_km=DOUBLE,
    product_category=TEXT,
    vehicle_type=TEXT,
    packaging_quality=TEXT,
    avg_speed_kmph=DOUBLE,
    transit_duration_hr=DOUBLE,
    ambient_temp_c=DOUBLE,
    humidity_pct=DOUBLE,
    effective_transit_temp_c=DOUBLE,
    safe_temp_min_c=DOUBLE,
    safe_temp_max_c=DOUBLE,
    temp_excursion_hours=DOUBLE,
    base_shelf_life_hr=DOUBLE,
    remaining_shelf_life_hr=DOUBLE,
    spoilage_risk=TEXT,
)

# Scoring requires every shipment column except the ID, date, speed and inspection results.
_NON_SCORING_COLUMNS = (
    "shipment_id",
    "date",
    "avg_speed_kmph",
    "remaining_shelf_life_hr",
    "spoilage_risk",
)
SCORING_SCHEMA = StructType(
    [field for field in SHIPMENT_SCHEMA if field.name not in _NON_SCORING_COLUMNS]
)

TREE_NODE_SCHEMA = build_schema(
    feature=TEXT,
    threshold=DOUBLE,
    left_node=INT,
    right_node=INT,
    cover=DOUBLE,
    outputs=ArrayType(DOUBLE),
)

TABLE_SCHEMAS = {
    "shipments": build_schema(SHIPMENT_SCHEMA, received_at=TIMESTAMP),
    "trips": build_schema(
        trip_id=LONG,
        date=DATE,
        origin=TEXT,
        destination=TEXT,
        product_category=TEXT,
        vehicle_type=TEXT,
        packaging_quality=TEXT,
        avg_speed_kmph=DOUBLE,
        stop_overhead_hr=DOUBLE,
        sensor_offset_c=DOUBLE,
        handling_factor=DOUBLE,
        life_adjustment_hr=DOUBLE,
        received_at=TIMESTAMP,
    ),
    "weather_responses": build_schema(
        response_id=LONG,
        lat=DOUBLE,
        lon=DOUBLE,
        date=DATE,
        fetched_at=TIMESTAMP,
        body=TEXT,
    ),
    "routes": build_schema(
        origin=TEXT,
        destination=TEXT,
        origin_lat=DOUBLE,
        origin_lon=DOUBLE,
        dest_lat=DOUBLE,
        dest_lon=DOUBLE,
        distance_km=DOUBLE,
    ),
    "shipment_plans": build_schema(
        plan_id=LONG,
        product_category=TEXT,
        vehicle_type=TEXT,
        packaging_quality=TEXT,
        distance_km=DOUBLE,
        avg_speed_kmph=DOUBLE,
        ambient_temp_c=DOUBLE,
        humidity_pct=DOUBLE,
        stop_overhead_hr=DOUBLE,
    ),
    "batch_rows": build_schema(
        build_schema(batch_id=LONG, line_no=LONG, uploaded_at=TIMESTAMP),
        SCORING_SCHEMA,
        consignment_ref=TEXT,
        remarks=TEXT,
    ),
    "inbox_files": build_schema(
        file_id=LONG, kind=TEXT, file_name=TEXT, received_at=TIMESTAMP, content=TEXT
    ),
    "model_trees": build_schema(
        tree_id=LONG, model=TEXT, nodes=ArrayType(TREE_NODE_SCHEMA)
    ),
    "products": build_schema(
        product_category=TEXT,
        base_shelf_life_hr=DOUBLE,
        safe_temp_min_c=DOUBLE,
        safe_temp_max_c=DOUBLE,
        sensitivity=DOUBLE,
    ),
    "vehicles": build_schema(vehicle_type=TEXT, control_quality=DOUBLE),
    "packaging": build_schema(packaging_quality=TEXT, pack_quality=DOUBLE),
    "climate_normals": build_schema(
        month_no=LONG, normal_temp_c=DOUBLE, normal_humidity_pct=DOUBLE
    ),
}
