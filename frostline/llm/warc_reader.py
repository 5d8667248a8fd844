"""Parallel reader for WARC archives of any size that verifies record boundaries by following the record chain.

A task that starts mid-archive cannot distinguish a real record from one embedded in a payload. Each task therefore
only lists the candidate records in its byte range, along with the offset at which each implies the next record
begins. The real records are those reachable from offset 0. Pointer jumping finds them at two levels: within a
range it computes each candidate's exit offset, and across an archive's exits it finds each range's entry offset.
"""

from __future__ import annotations

import io
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_prepend,
    arrays_zip,
    col,
    explode,
    inline,
    lit,
    sequence,
)
from pyspark.sql.pandas.types import from_arrow_schema

from frostline.errors import FrostlineError
from frostline.llm import warc_records
from frostline.llm.arrays import search_sorted, run_start_mask
from frostline.llm.warc_writer import payload_digest
from frostline.operators.skew import get_shuffle_partitions
from frostline.runtime import materialize, ship_package

_BATCH_BYTES = 1 << 21
_TASK_BYTES = 1 << 30
_FIELDS_TYPE = pa.map_(pa.string(), pa.string())
_CANDIDATES_SCHEMA = pa.schema(
    {"path": pa.string(), "start": pa.int64()}
    | dict.fromkeys(["offsets", "successors", "exits"], pa.list_(pa.int64()))
)
_RECORDS_SCHEMA = pa.schema(
    {
        "path": pa.string(),
        "offset": pa.int64(),
        "fields": _FIELDS_TYPE,
        "http_fields": _FIELDS_TYPE,
        "payload": pa.binary(),
        "payload_digest": pa.string(),
    }
)


class CorruptArchiveError(FrostlineError):
    """Raised when the record chain does not reach the end of the archive."""


def _successor_indices(offsets: np.ndarray, successors: np.ndarray) -> np.ndarray:
    """Return the index of each candidate's successor in the sorted offsets, or its own index if not found."""
    positions, found = search_sorted(offsets, successors)
    return np.where(found, positions, np.arange(len(offsets)))


def find_chain_exits(offsets: np.ndarray, successors: np.ndarray) -> np.ndarray:
    """Return, for each candidate, the first offset on its chain that is not one of these candidates."""
    jump = _successor_indices(offsets, successors)
    for _ in range(len(offsets).bit_length()):
        jump = jump[jump]
    return successors[jump]


def reachable_mask(
    offsets: np.ndarray, successors: np.ndarray, entry: int
) -> np.ndarray:
    """Return a mask of the candidates reachable from offset ``entry``. Each iteration doubles the hops covered."""
    jump = _successor_indices(offsets, successors)
    reachable = offsets == entry
    for _ in range(len(offsets).bit_length()):
        reachable[jump[reachable]] = True
        jump = jump[jump]
    return reachable


def _list_candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for split in (row for batch in batches for row in batch.to_pylist()):
        with warc_records.open_archive(split["path"]) as archive:
            links = warc_records.iter_candidate_links(
                archive, split["length"], split["start"], split["end"]
            )
            offsets, successors = np.fromiter(links, (np.int64, 2)).T
        split |= {
            "offsets": offsets,
            "successors": successors,
            "exits": find_chain_exits(offsets, successors),
        }
        yield pa.RecordBatch.from_pylist([split], _CANDIDATES_SCHEMA)


def _filter_reachable_crossings(crossings):
    crossings = crossings.sort_by("entry")
    return crossings.filter(
        reachable_mask(crossings["entry"].to_numpy(), crossings["exit"].to_numpy(), 0)
    )


def _resolve_entry_offsets(candidates: DataFrame) -> DataFrame:
    """Return each range's verified ``entry`` and ``exit`` offsets. An archive's group has about one row per range."""
    exits = candidates.select(
        "path", explode(array_distinct(array_prepend("exits", 0))).alias("entry")
    )
    crossings = candidates.select("path", inline(arrays_zip("offsets", "exits"))).toDF(
        "path", "entry", "exit"
    )
    crossings = crossings.join(exits.distinct(), ["path", "entry"], "left_semi")
    return crossings.groupBy("path").applyInArrow(
        _filter_reachable_crossings, "path string, entry long, exit long"
    )


def _record_to_row(fields: dict[str, str], block: bytes) -> dict:
    stream = io.BytesIO(block)
    is_http = fields.get("content-type", "").lower().startswith("application/http")
    row = {
        "fields": fields,
        "http_fields": warc_records.read_header_fields(stream) if is_http else None,
    }
    return row | {
        "payload": (payload := stream.read()),
        "payload_digest": payload_digest(payload),
    }


def _read_verified_records(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for split in (row for batch in batches for row in batch.to_pylist()):
        links = np.array([split["offsets"], split["successors"]])
        links = links[:, reachable_mask(*links, split["entry"])]
        batch_bounds = [
            *np.flatnonzero(run_start_mask(links[0] // _BATCH_BYTES)),
            links.shape[1],
        ]
        with warc_records.open_archive(split["path"]) as archive:
            for start, end in pairwise(batch_bounds):
                rows = [
                    {"path": split["path"], "offset": offset} | _record_to_row(*record)
                    for offset, successor in links[:, start:end].T.tolist()
                    for record in warc_records.read_records(archive, offset, successor)
                ]
                yield pa.RecordBatch.from_pylist(rows, _RECORDS_SCHEMA)


def task_count(num_ranges: int, range_bytes: int, width: int) -> int:
    """Return the task count: one per range up to ``width``, with more only to keep each task to about 1 GiB."""
    return max(1, min(num_ranges, max(width, num_ranges * range_bytes // _TASK_BYTES)))


def read_warc(
    spark: SparkSession, path: str, range_bytes: int = 1 << 24, strict: bool = True
) -> DataFrame:
    """Read the records of the ``.warc`` and ``.warc.gz`` archives at ``path``, in splits of ``range_bytes``.

    Each row has ``path``, ``offset``, the WARC header ``fields`` keyed by lowercase name, ``http_fields`` if the block
    is an HTTP message, the ``payload`` after the headers, and a ``payload_digest`` computed from the bytes read. Empty
    files and directories yield no records. A corrupt or truncated archive raises an error; if ``strict`` is false,
    the records before the corruption are returned instead.
    """
    ship_package(spark)
    archives = spark.read.load(
        path, "binaryFile", pathGlobFilter="*.{warc,warc.gz}"
    ).select("path", "length")
    archives = archives.where(col("length") > 0)
    starts = explode(sequence(lit(0).cast("long"), col("length") - 1, lit(range_bytes)))
    splits = archives.select("*", starts.alias("start")).withColumn(
        "end", col("start") + range_bytes
    )
    # These rows are tiny but each triggers a large read, so Spark must not coalesce their partitions.
    num_tasks = task_count(
        splits.count(),
        range_bytes,
        max(get_shuffle_partitions(spark), spark.sparkContext.defaultParallelism),
    )
    splits = splits.repartition(num_tasks, "path", "start")
    candidates = materialize(
        splits.mapInArrow(_list_candidates, from_arrow_schema(_CANDIDATES_SCHEMA))
    )
    entries = materialize(_resolve_entry_offsets(candidates))

    if strict:
        chain_ends = archives.join(
            entries.groupBy("path").agg(F.max("exit").alias("end")), "path", "left"
        ).fillna(0)
        if corrupt_archive := chain_ends.where(col("end") != col("length")).first():
            raise CorruptArchiveError(
                f"{corrupt_archive.path} has no whole record at byte {corrupt_archive.end:,}"
            )
    entries = entries.withColumn("start", col("entry") - col("entry") % range_bytes)
    verified = candidates.join(entries, ["path", "start"])
    verified = verified.select("path", "offsets", "successors", "entry").repartition(
        num_tasks, "path", "entry"
    )
    return verified.mapInArrow(
        _read_verified_records, from_arrow_schema(_RECORDS_SCHEMA)
    )
