"""Spark runtime utilities: session setup, shared scratch storage, bounded collects and concurrent actions."""

from __future__ import annotations

import io
import logging
import re
import tempfile
import threading
import uuid
import weakref
import zipfile
from collections.abc import Callable, Iterable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import ExitStack, contextmanager
from pathlib import Path
from typing import TypeVar

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from frostline.errors import FrostlineError, TooLargeError
from frostline.sources import files

log = logging.getLogger(__name__)

T = TypeVar("T")

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"
_shared_dir_lock = threading.RLock()
_contexts_with_package = weakref.WeakSet()

SESSION_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    # Let adaptive query execution handle skewed keys in lookup joins, which is cheaper than salting.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Above 2,000 shuffle partitions Spark records average block sizes, which would hide the skew.
    "spark.shuffle.accurateBlockSkewedFactor": "5",
    # Recording a Python call site for every column expression makes plans several times slower to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}


def build_session(app_name: str) -> SparkSession:
    """Build a session for a CLI job. Master, memory and shuffle partitions come from ``spark-submit``."""
    return (
        SparkSession.builder.appName(app_name)
        .config(map=SESSION_SETTINGS)
        .getOrCreate()
    )


def get_shared_dir(spark: SparkSession) -> str:
    """Return the directory shared by all executors, and use it for MLlib checkpoints if none is set.

    On a cluster, ``spark.checkpoint.dir`` is required. Only local sessions fall back to a temporary directory.
    """
    sc = spark.sparkContext
    with _shared_dir_lock:
        shared_dir = (
            spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
        )
        if not shared_dir:
            if not re.fullmatch(r"local(\[.*\])?", sc.master):
                raise FrostlineError(
                    f"set {SHARED_FOLDER_SETTING} to a folder that all executors can reach"
                )
            shared_dir = tempfile.mkdtemp(prefix="frostline-")
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(shared_dir)
    return shared_dir.rstrip("/")


def resolve_output_dir(spark: SparkSession, output_dir: str | None) -> str:
    """Return ``output_dir``, defaulting to a unique path under the shared directory."""
    if output_dir:
        return str(output_dir).rstrip("/")
    default_dir = f"{get_shared_dir(spark)}/output-{uuid.uuid4().hex}"
    log.info("no output folder was named, so %s is used", default_dir)
    return default_dir


def ship_package(spark: SparkSession) -> None:
    """Distribute this package once per application so executors can import it without having it installed."""
    package_dir = Path(__file__).parent
    sc = spark.sparkContext
    with _shared_dir_lock:
        # If the package is not a directory, it was already submitted as an archive.
        if sc in _contexts_with_package or not package_dir.is_dir():
            return
        with zipfile.ZipFile(
            buffer := io.BytesIO(), "w", zipfile.ZIP_DEFLATED, strict_timestamps=False
        ) as archive:
            for source_file in sorted(package_dir.rglob("*.py")):
                archive.write(source_file, source_file.relative_to(package_dir.parent))
        zip_path = files.qualify_path(
            spark, f"{get_shared_dir(spark)}/{package_dir.name}-{uuid.uuid4().hex}.zip"
        )
        files.write_bytes(spark, zip_path, buffer.getvalue())
        _delete_on_exit(spark, zip_path)
        sc.addPyFile(zip_path)
        _contexts_with_package.add(sc)


def _delete_on_exit(spark: SparkSession, own_path: str) -> None:
    fs, hadoop_path = files.get_fs_and_path(spark, own_path)
    fs.deleteOnExit(hadoop_path)


def _write_scratch(rows: DataFrame) -> tuple[str, DataFrame]:
    spark = rows.sparkSession
    scratch_dir = f"{get_shared_dir(spark)}/scratch-{uuid.uuid4().hex}"
    rows.write.mode("errorifexists").parquet(scratch_dir)
    return scratch_dir, spark.read.schema(rows.schema).parquet(scratch_dir)


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to Parquet in the shared directory and read them back, so they are computed only once.

    Unlike a cache, the copy survives executor loss. It also allows column pruning and provides size statistics
    for join planning. Each call writes to a new directory, which is deleted when the application exits.
    """
    scratch_dir, materialized_df = _write_scratch(rows)
    _delete_on_exit(rows.sparkSession, scratch_dir)
    return materialized_df


@contextmanager
def materialized(rows: DataFrame) -> Iterator[DataFrame]:
    """Like ``materialize``, but delete the copy on context exit so loops and streams do not accumulate files."""
    scratch_dir, materialized_df = _write_scratch(rows)
    try:
        yield materialized_df
    finally:
        fs, hadoop_path = files.get_fs_and_path(rows.sparkSession, scratch_dir)
        fs.delete(hadoop_path, True)


@contextmanager
def scratch_folder(spark: SparkSession) -> Iterator[str]:
    """Create a temporary directory under the shared directory and delete it on context exit."""
    scratch_dir = f"{get_shared_dir(spark)}/scratch-{uuid.uuid4().hex}"
    fs, hadoop_path = files.get_fs_and_path(spark, scratch_dir)
    fs.mkdirs(hadoop_path)
    try:
        yield scratch_dir
    finally:
        fs.delete(hadoop_path, True)


@contextmanager
def scratch_tables() -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield a function that materializes intermediate DataFrames, all of which are deleted on context exit."""
    with ExitStack() as stack:
        yield lambda rows: stack.enter_context(materialized(rows))


def create_small_dataframe(
    spark: SparkSession, rows: Iterable[Sequence | dict], schema: StructType
) -> DataFrame:
    """Create a small DataFrame from sequences or dicts, with size statistics available to the optimizer."""
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row, strict=True))
        for row in rows
    ]
    return spark.createDataFrame(pa.Table.from_pylist(records, to_arrow_schema(schema)))


def collect_bounded(rows: DataFrame, max_rows: int, description: str) -> list[Row]:
    """Collect ``rows`` to the driver, raising ``TooLargeError`` rather than truncating above ``max_rows``."""
    collected = rows.limit(max_rows + 1).collect()
    if len(collected) > max_rows:
        raise TooLargeError(f"there are more than {max_rows:,} {description}")
    return collected


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], T]], at_once: int = 8
) -> list[T]:
    """Run independent Spark actions in a thread pool and return their results in input order."""
    with ThreadPoolExecutor(at_once) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        try:
            return [future.result() for future in futures]
        finally:
            pool.shutdown(cancel_futures=True)
