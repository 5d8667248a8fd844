"""Write lossless CSV exports for other tools, and read CSV files by header name."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from frostline.errors import MissingInputError
from frostline.functions.csv_text import parse_field
from frostline.runtime import materialize
from frostline.schemas import SCORING_SCHEMA, SHIPMENT_SCHEMA

# Quoted line breaks make a file unsplittable, so files are kept small enough for one task each.
ROWS_PER_FILE = 1_000_000

_CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def write_csv(df: DataFrame, path: str) -> None:
    """Overwrite the CSV directory at ``path``. Sort order is preserved across part files in filename order."""
    writer = df.write.mode("overwrite").options(
        **_CSV_OPTIONS, maxRecordsPerFile=ROWS_PER_FILE
    )
    writer.csv(
        path,
        emptyValue="",
        lineSep="\n",
        timestampFormat="yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    )


def export_csv(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as CSV and return a materialized copy that can be reused without recomputation."""
    materialized_df = materialize(df)
    write_csv(materialized_df, path)
    return materialized_df


def _escaped_column(name: str) -> Column:
    return col("`" + name.replace("`", "``") + "`")


def read_csv(
    spark: SparkSession,
    path: str | list[str],
    schema: StructType,
    keep_extras: bool = False,
    splittable: bool = False,
) -> DataFrame:
    """Read the columns in ``schema`` by header name. With ``keep_extras``, append other columns as strings.

    All files under ``path`` must have the same header. A mismatch fails the read instead of mapping columns by
    position. Use the inbox to ingest files with differing headers.

    By default each file is read by a single task, since quoted fields may contain line breaks. Set ``splittable``
    only if none do; this lets Spark split a large file across tasks.
    """
    raw_df = spark.read.options(
        **_CSV_OPTIONS, multiLine=not splittable, enforceSchema=False
    ).csv(path)
    missing_cols = [name for name in schema.names if name not in raw_df.columns]
    if missing_cols:
        raise MissingInputError(f"{path} lacks the columns {', '.join(missing_cols)}")
    typed_cols = [
        parse_field(col(field.name), field.dataType).alias(field.name)
        for field in schema
    ]
    extra_cols = [
        _escaped_column(name)
        for name in raw_df.columns
        if keep_extras and name not in schema.names
    ]
    return raw_df.select(*typed_cols, *extra_cols)


def write_shipments(shipments_df: DataFrame, path: str) -> None:
    """Overwrite a shipment CSV with a header and the 19 shipment columns in schema order."""
    write_csv(shipments_df.select(*SHIPMENT_SCHEMA.names), path)


def read_shipments(
    spark: SparkSession, path: str, splittable: bool = False
) -> DataFrame:
    """Read the 19 typed columns of a shipment CSV."""
    return read_csv(spark, path, SHIPMENT_SCHEMA, splittable=splittable)


def read_scoring_batch(
    spark: SparkSession, path: str, splittable: bool = False
) -> DataFrame:
    """Read the 14 typed scoring columns of an uploaded CSV, followed by any extra columns."""
    return read_csv(
        spark, path, SCORING_SCHEMA, keep_extras=True, splittable=splittable
    )
