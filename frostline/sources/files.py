"""Small-file I/O and directory listing on any Hadoop-compatible file system."""

from __future__ import annotations

import json
import re
import uuid
from typing import Any

from pyspark.sql import DataFrame, SparkSession


def get_fs_and_path(spark: SparkSession, path: str) -> tuple[Any, Any]:
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for ``path``."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(str(path))
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    fs, hadoop_path = get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def is_directory(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` is a directory."""
    fs, hadoop_path = get_fs_and_path(spark, path)
    return fs.getFileStatus(hadoop_path).isDirectory()


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including the file system scheme."""
    fs, hadoop_path = get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def is_same_path(spark: SparkSession, first_path: str, second_path: str) -> bool:
    """Return whether two relative or absolute paths resolve to the same location."""
    return qualify_path(spark, first_path) == qualify_path(spark, second_path)


def list_names(spark: SparkSession, directory: str) -> list[str]:
    """Return the sorted entry names in a directory, or an empty list if it does not exist."""
    fs, hadoop_path = get_fs_and_path(spark, directory)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def as_pattern(path: str) -> str:
    """Escape glob characters so ``path`` matches literally, since Spark readers treat every path as a glob."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


def list_data_files(spark: SparkSession, *paths: str) -> DataFrame:
    """List the ``path``, ``length`` and ``modified_at`` of all data files under ``paths`` without opening them."""
    files_df = spark.read.load(list(paths), "binaryFile", recursiveFileLookup=True)
    return files_df.selectExpr("path", "length", "modificationTime AS modified_at")


def copy(spark: SparkSession, source: str, target: str) -> None:
    """Copy a file or directory from ``source`` to ``target``."""
    hadoop_conf = spark._jsc.hadoopConfiguration()
    spark._jvm.org.apache.hadoop.fs.FileUtil.copy(
        *get_fs_and_path(spark, source),
        *get_fs_and_path(spark, target),
        False,
        hadoop_conf,
    )


def read_json(spark: SparkSession, path: str) -> Any:
    """Read and parse a JSON file."""
    fs, hadoop_path = get_fs_and_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return json.loads(bytes(stream.readAllBytes()))
    finally:
        stream.close()


def read_completion_marker(spark: SparkSession, path: str) -> dict:
    """Read a job's JSON completion marker. Return an empty dict if it is missing or invalid (unfinished job)."""
    try:
        return read_json(spark, path) if exists(spark, path) else {}
    except ValueError:
        return {}


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Write a small file, overwriting any existing one."""
    fs, hadoop_path = get_fs_and_path(spark, path)
    stream = fs.create(hadoop_path, True)
    try:
        stream.write(content)
    finally:
        stream.close()


def write_json(spark: SparkSession, path: str, content: Any) -> None:
    """Write a JSON file, overwriting any existing one."""
    write_bytes(
        spark, path, (json.dumps(content, indent=2, ensure_ascii=False) + "\n").encode()
    )


def write_json_atomic(spark: SparkSession, path: str, content: Any) -> None:
    """Create a JSON file atomically by renaming a temporary file. ``path`` must not already exist."""
    temp_path = f"{path}.{uuid.uuid4().hex}.draft"
    write_json(spark, temp_path, content)
    fs, hadoop_path = get_fs_and_path(spark, path)
    if fs.exists(hadoop_path) or not fs.rename(
        get_fs_and_path(spark, temp_path)[1], hadoop_path
    ):
        raise FileExistsError(f"{path} was written by another run in the meantime")
