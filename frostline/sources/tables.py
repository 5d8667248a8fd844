"""Write Parquet tables, and read input tables from a data directory by column name with their declared types."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql.functions import (
    bit_xor,
    col,
    count,
    element_at,
    make_valid_utf8,
    split,
    xxhash64,
)
from pyspark.sql.streaming import DataStreamReader

from frostline.errors import MissingInputError
from frostline.runtime import create_small_dataframe
from frostline.schemas import SHIPMENT_SCHEMA, TABLE_SCHEMAS
from frostline.sources import files
from frostline.sources.csv_files import read_csv
from frostline.sources.standard_masters import STANDARD_MASTERS

# Session flags, both false by default. The first declares that no CSV table contains quoted line breaks. The
# second falls back to the standard master data when a master table is missing from the data directory.
SPLITTABLE_CSV_SETTING = "spark.frostline.splittableCsv"
STANDARD_MASTERS_SETTING = "spark.frostline.standardMasters"


def write_table(
    df: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Overwrite the Parquet table at ``path`` and read it back."""
    df.write.mode("overwrite").option("partitionOverwriteMode", "static").parquet(
        path, partitionBy=partition_by
    )
    return df.sparkSession.read.schema(df.schema).parquet(path)


def has_parquet_table(spark: SparkSession, data_dir: str, name: str) -> bool:
    """Return whether ``<name>.parquet`` exists in the data directory."""
    return files.exists(spark, f"{data_dir}/{name}.parquet")


def _is_setting_enabled(spark: SparkSession, setting: str) -> bool:
    return spark.conf.get(setting, "false").lower() == "true"


def find_table_path(spark: SparkSession, data_dir: str, name: str) -> str | None:
    """Return the first existing path of ``<name>.parquet``, ``<name>.csv`` and, for ``inbox_files``, ``inbox/``."""
    candidates = [
        f"{name}.parquet",
        f"{name}.csv",
        *(["inbox"] if name == "inbox_files" else []),
    ]
    return next(
        (
            f"{data_dir}/{entry}"
            for entry in candidates
            if files.exists(spark, f"{data_dir}/{entry}")
        ),
        None,
    )


def _require_table_path(spark: SparkSession, data_dir: str, name: str) -> str:
    if path := find_table_path(spark, data_dir, name):
        return path
    hint = (
        f"; set {STANDARD_MASTERS_SETTING} to use the standard one"
        if name in STANDARD_MASTERS
        else ""
    )
    raise MissingInputError(f"{data_dir} has no table {name}{hint}")


def read_table(
    spark: SparkSession, data_dir: str, name: str, file_paths: Sequence[str] = ()
) -> DataFrame:
    """Read an input table, optionally restricted to ``file_paths``, a subset of ``list_table_files``."""
    if (
        name in STANDARD_MASTERS
        and _is_setting_enabled(spark, STANDARD_MASTERS_SETTING)
        and not find_table_path(spark, data_dir, name)
    ):
        return create_small_dataframe(
            spark, STANDARD_MASTERS[name], TABLE_SCHEMAS[name]
        )
    path = _require_table_path(spark, data_dir, name)
    escaped_paths = list(map(files.as_pattern, file_paths))
    if path.endswith(".parquet"):
        if escaped_paths and files.is_directory(spark, path):
            return _conform_to_schema(
                spark.read.option("basePath", path).parquet(*escaped_paths), name
            )
        return _conform_to_schema(spark.read.parquet(path), name)
    if path.endswith(".csv"):
        return _read_csv_table(spark, escaped_paths or path, name)
    return _read_inbox_folder(spark.read, path)


def list_table_files(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """List the ``path``, ``length`` and ``modified_at`` of each file in a table."""
    return files.list_data_files(spark, _require_table_path(spark, data_dir, name))


def compute_input_fingerprint(
    spark: SparkSession, data_dir: str, names: Sequence[str] = tuple(TABLE_SCHEMAS)
) -> str:
    """Hash the tables' file metadata to detect added, removed or rewritten files without reading any rows."""
    paths = [path for name in names if (path := find_table_path(spark, data_dir, name))]
    file_stats = (
        files.list_data_files(spark, *paths)
        .agg(count("*"), bit_xor(xxhash64("*")))
        .first()
        if paths
        else ()
    )
    return ":".join(map(str, file_stats))


def _conform_to_schema(df: DataFrame, name: str) -> DataFrame:
    """Select and cast the declared columns. Raise if one is missing, since Parquet would read it as all null."""
    schema = TABLE_SCHEMAS[name]
    missing_cols = [column for column in schema.names if column not in df.columns]
    if missing_cols:
        raise MissingInputError(
            f"the table {name} lacks the columns {', '.join(missing_cols)}"
        )
    return df.selectExpr(
        *(f"CAST({f.name} AS {f.dataType.simpleString()}) AS {f.name}" for f in schema)
    )


def _read_csv_table(spark: SparkSession, path: str | list[str], name: str) -> DataFrame:
    """Read a CSV table. Shipment files without a ``received_at`` column use the file modification time."""
    splittable = _is_setting_enabled(spark, SPLITTABLE_CSV_SETTING)
    if name != "shipments":
        return read_csv(spark, path, TABLE_SCHEMAS[name], splittable=splittable)
    df = read_csv(spark, path, SHIPMENT_SCHEMA, keep_extras=True, splittable=splittable)
    received_at_col = (
        "received_at"
        if "received_at" in df.columns
        else "_metadata.file_modification_time"
    )
    return df.select(
        *SHIPMENT_SCHEMA.names,
        col(received_at_col).cast("timestamp").alias("received_at"),
    )


def _read_inbox_folder(
    reader: DataFrameReader | DataStreamReader, inbox_dir: str
) -> DataFrame:
    """Read the CSV files in the ``history`` and ``scoring`` subdirectories as ``inbox_files`` rows."""
    binary_file_schema = (
        "path string, modificationTime timestamp, length long, content binary"
    )
    files_df = reader.load(
        inbox_dir,
        "binaryFile",
        binary_file_schema,
        recursiveFileLookup=True,
        pathGlobFilter="*.csv",
    )
    path_parts = split("path", "/")
    return files_df.select(
        xxhash64("path", "modificationTime").alias("file_id"),
        element_at(path_parts, -2).alias("kind"),
        element_at(path_parts, -1).alias("file_name"),
        col("modificationTime").alias("received_at"),
        make_valid_utf8(col("content").cast("string")).alias("content"),
    )


def stream_table(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int
) -> DataFrame:
    """Stream a Parquet table or the ``inbox`` directory, processing each file once regardless of its age."""
    reader = spark.readStream.options(
        maxFilesPerTrigger=files_per_batch, maxFileAge="36500d"
    )
    if has_parquet_table(spark, data_dir, name):
        # The file source requires a literal path to be a directory, but a glob can also match a single file.
        return reader.schema(TABLE_SCHEMAS[name]).parquet(
            f"{data_dir}/{{{name}.parquet}}"
        )
    if name == "inbox_files" and files.exists(spark, f"{data_dir}/inbox"):
        return _read_inbox_folder(reader, f"{data_dir}/inbox")
    raise MissingInputError(f"{data_dir} has no Parquet table {name}")
