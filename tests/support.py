"""Helpers for building small tables and for comparing results."""

from __future__ import annotations

import csv
import math
import uuid
from collections import Counter
from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager
from datetime import UTC, date, datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from frostline.schemas import TABLE_SCHEMAS

VALID_SHIPMENT = {
    "date": date(2025, 3, 10),
    "origin": "Alder",
    "destination": "Birch",
    "distance_km": 400.0,
    "product_category": "Milk & Dairy",
    "vehicle_type": "Refrigerated Truck",
    "packaging_quality": "Standard",
    "avg_speed_kmph": 50.0,
    "transit_duration_hr": 11.0,
    "ambient_temp_c": 25.0,
    "humidity_pct": 60.0,
    "effective_transit_temp_c": 7.0,
    "safe_temp_min_c": 2.0,
    "safe_temp_max_c": 8.0,
    "temp_excursion_hours": 0.0,
    "base_shelf_life_hr": 48.0,
    "remaining_shelf_life_hr": 37.0,
    "spoilage_risk": "Low",
    "received_at": datetime(2025, 3, 11, tzinfo=UTC),
}


def create_local_session(checkpoint_dir: Path) -> SparkSession:
    """Create a small local SparkSession. The time zone is far from UTC to expose results that depend on it."""
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "America/Los_Angeles")
        .config("spark.checkpoint.dir", str(checkpoint_dir))
        .config("spark.driver.memory", "4g")
        .config(
            "spark.driver.extraJavaOptions",
            "-XX:+UseParallelGC -XX:ReservedCodeCacheSize=512m",
        )
        .config("spark.sql.artifact.isolation.enabled", "false")
        .config("spark.sql.codegen.cache.maxEntries", "5000")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.retainedStages", "1000000")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


def utc(*parts: int) -> datetime:
    """Build a UTC datetime from year, month, day and optional time components."""
    return datetime(*parts, tzinfo=UTC)


def shipment(shipment_id: int, **changes: object) -> dict:
    """Build a valid shipment record with the given field overrides."""
    return VALID_SHIPMENT | {"shipment_id": shipment_id} | changes


def make_stump(
    feature: str,
    threshold: float,
    left_outputs: list[float],
    right_outputs: list[float],
) -> list[dict]:
    """Return the nodes of a decision tree with a single split."""
    root = {
        "feature": feature,
        "threshold": threshold,
        "left_node": 1,
        "right_node": 2,
        "cover": 2.0,
    }
    return [
        root,
        {"cover": 1.0, "outputs": left_outputs},
        {"cover": 1.0, "outputs": right_outputs},
    ]


# Predict Low risk and 30 hours of shelf life for transit times up to 20 hours, otherwise High risk and 7 hours.
SIMPLE_MODELS = [
    {
        "tree_id": 1,
        "model": "risk_forest",
        "nodes": make_stump(
            "transit_duration_hr", 20, [0.25, 0.75, 0], [0.75, 0, 0.25]
        ),
    },
    {
        "tree_id": 2,
        "model": "life_boosted",
        "nodes": make_stump("transit_duration_hr", 20, [30], [7]),
    },
]


def to_arrow_table(table: str, rows: Iterable[Mapping]) -> pa.Table:
    """Convert rows to an Arrow table with the named input table's schema. Missing columns are null."""
    return pa.Table.from_pylist(list(rows), to_arrow_schema(TABLE_SCHEMAS[table]))


def make_dataframe(
    spark: SparkSession, table: str, rows: Iterable[Mapping]
) -> DataFrame:
    """Create a DataFrame from rows using the named input table's schema."""
    return spark.createDataFrame(to_arrow_table(table, rows))


def append_to_tables(data_dir: Path, **tables: Iterable[Mapping]) -> str:
    """Append one Parquet file to each named table in ``data_dir`` and return the directory path."""
    for table, rows in tables.items():
        table_dir = data_dir / f"{table}.parquet"
        table_dir.mkdir(parents=True, exist_ok=True)
        # Write to a hidden file and rename it, so a running stream never reads a partial file.
        pq.write_table(to_arrow_table(table, rows), table_dir / ".draft")
        (table_dir / ".draft").rename(
            table_dir / f"part-{len(list(table_dir.iterdir()))}.parquet"
        )
    return str(data_dir)


def read_table_rows(data_dir: str, table: str) -> list[dict]:
    """Read the rows of an input table without Spark."""
    return pq.read_table(f"{data_dir}/{table}.parquet").to_pylist()


def copy_tables(source_dir: str, data_dir: Path, *tables: str) -> str:
    """Copy the named tables from ``source_dir`` into ``data_dir`` and return the destination path."""
    return append_to_tables(
        data_dir, **{table: read_table_rows(source_dir, table) for table in tables}
    )


@contextmanager
def row_counts(spark: SparkSession) -> Iterator[Counter]:
    """Count the rows ``read`` from files and ``shuffled`` by the block's Spark jobs. Counts are populated on exit."""
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    counts = Counter()
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        yield counts
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    for stage_id in {
        stage_id
        for job_id in tracker.getJobIdsForGroup(job_group)
        for stage_id in tracker.getJobInfo(job_id).stageIds
    }:
        metrics = sc._jsc.sc().statusStore().lastStageAttempt(stage_id)
        counts.update(
            read=metrics.inputRecords(), shuffled=metrics.shuffleWriteRecords()
        )


def read_csv_rows(csv_dir: Path) -> list[dict[str, str]]:
    """Read the rows of an exported CSV directory in file order, without Spark."""
    rows = []
    for part_path in sorted(csv_dir.glob("part-*.csv")):
        with part_path.open(encoding="utf-8", newline="") as csv_file:
            rows += csv.DictReader(csv_file)
    return rows


def run_sql(query: str, data_dir: str, **dataframes: DataFrame) -> pa.Table:
    """Run a DuckDB query over the tables in ``data_dir`` and any named Spark DataFrames."""
    with duckdb.connect() as connection:
        for table in TABLE_SCHEMAS:
            path = Path(data_dir) / f"{table}.parquet"
            if path.exists():
                connection.read_parquet(
                    str(path / "*" if path.is_dir() else path)
                ).create_view(table)
        for name, df in dataframes.items():
            connection.register(name, df.toArrow())
        return connection.sql(query).to_arrow_table()


def _sort_key(value: object) -> tuple:
    if isinstance(value, list):
        return True, [_sort_key(item) for item in value]
    return value is not None, (
        float(f"{value:.7g}") if isinstance(value, float) else value
    )


def _is_close(found: object, expected: object) -> bool:
    if isinstance(found, list | tuple) and isinstance(expected, list | tuple):
        return len(found) == len(expected) and all(map(_is_close, found, expected))
    if isinstance(found, float) and isinstance(expected, float):
        return math.isclose(found, expected, rel_tol=1e-9, abs_tol=1e-11)
    return found == expected


def _sorted_rows(table: pa.Table) -> list[tuple]:
    """Return rows sorted by non-float columns first, so floating-point error cannot reorder them."""
    columns = sorted(
        table.columns, key=lambda column: pa.types.is_floating(column.type)
    )
    return sorted(
        zip(*(column.to_pylist() for column in columns)),
        key=lambda row: list(map(_sort_key, row)),
    )


def _column_types(table: pa.Table) -> list[tuple[str, int]]:
    return [(field.name, field.type.id) for field in table.schema]


def assert_same_rows(found: DataFrame, expected: DataFrame | pa.Table) -> None:
    """Assert equal column names, types and rows, ignoring row order and within floating-point tolerance."""
    tables = [
        data.toArrow() if isinstance(data, DataFrame) else data
        for data in (found, expected)
    ]
    assert _column_types(tables[0]) == _column_types(
        tables[1]
    ), f"{tables[0].schema}\n--- expected:\n{tables[1].schema}"
    actual_rows, expected_rows = map(_sorted_rows, tables)
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        assert _is_close(
            actual_row, expected_row
        ), f"found {actual_row}\nexpected {expected_row}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"found {len(actual_rows)} rows, expected {len(expected_rows)}"
