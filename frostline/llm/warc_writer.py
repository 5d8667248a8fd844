"""Write pages to WARC archives, deduplicating identical payloads with revisit records."""

from __future__ import annotations

import base64
import hashlib
import uuid
from collections.abc import Iterator
from datetime import UTC, datetime
from itertools import chain

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    length,
    lit,
    make_valid_utf8,
    sha2,
    unhex,
    when,
)

from frostline.errors import FrostlineError
from frostline.llm import warc_records
from frostline.operators.skew import lookup_join
from frostline.runtime import materialized, ship_package
from frostline.sources import files

PAGE_ID_FIELD = "Page-ID"
ORIGINAL_PAGE_ID_FIELD = "Refers-To-Page-ID"

# Standard WARC profile URI for a revisit record whose payload is identical to that of the referenced record.
_IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)


def payload_digest(payload: bytes) -> str:
    """Return the payload's Base32-encoded SHA-1 digest, as used in WARC headers."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _page_to_record(page: dict, date: str, compress: bool) -> bytes:
    payload = page["payload"]
    original_id = page["original"]
    digest = payload_digest(payload)

    def make_record_id(page_id: int | None) -> str:
        return f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{date}/{page_id}/{digest}').urn}>"

    fields = {
        "WARC-Type": "response" if original_id is None else "revisit",
        "WARC-Record-ID": make_record_id(page["page_id"]),
        "WARC-Date": date,
        "WARC-Target-URI": page["url"] or "about:blank",
        "WARC-Payload-Digest": f"sha1:{digest}",
        PAGE_ID_FIELD: page["page_id"],
        "Content-Type": "application/http; msgtype=response",
    }
    http_fields = {
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": len(payload),
    }
    http_header = warc_records.serialize_header("HTTP/1.1 200 OK", http_fields)
    if original_id is None:
        return warc_records.serialize_record(fields, http_header + payload, compress)
    fields |= {
        "WARC-Profile": _IDENTICAL_PAYLOAD_PROFILE,
        "WARC-Refers-To": make_record_id(original_id),
    }
    return warc_records.serialize_record(
        fields | {ORIGINAL_PAGE_ID_FIELD: original_id}, http_header, compress
    )


def write_warc(
    pages: DataFrame,
    output_dir: str,
    min_revisit_bytes: int = 0,
    compress: bool = True,
    captured_at: datetime | None = None,
) -> int:
    """Write one record per (``page_id``, ``url``, ``html``) row to a new directory and return the record count.

    Among pages with identical payloads of at least ``min_revisit_bytes``, the one with the highest ID is written as
    the response and the rest as revisits of it. Each task writes one archive to a hidden temporary file and then
    renames it, so failed or retried tasks leave no partial or duplicate archives.

    A null ``html`` becomes an empty payload and a null ``url`` becomes ``about:blank``. Duplicate rows are all
    written, and a page with a null ID is always a response. Other columns are ignored.
    """
    spark = pages.sparkSession
    if files.list_names(spark, output_dir):
        raise FrostlineError(
            f"{output_dir} is not empty, and its archives would mix with the new ones"
        )
    ship_package(spark)
    output_uri = files.qualify_path(spark, output_dir)
    suffix = ".warc.gz" if compress else ".warc"
    date = f"{(captured_at or datetime.now()).astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}"

    def write_archive(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (page for batch in batches for page in batch.to_pylist())
        if (first_row := next(rows, None)) is None:
            return
        (fs, base_dir), task, num_written = (
            warc_records.resolve_file_system(output_uri),
            TaskContext.get(),
            0,
        )
        filename = f"part-{task.partitionId():06d}{suffix}"
        fs.create_dir(base_dir)
        with fs.open_output_stream(
            temp_path := f"{base_dir}/.{filename}.{task.taskAttemptId()}", None, 1 << 20
        ) as archive:
            for num_written, page in enumerate(chain([first_row], rows), start=1):
                archive.write(_page_to_record(page, date, compress))
        fs.move(temp_path, f"{base_dir}/{filename}")
        yield pa.record_batch({"records": [num_written]})

    payloads = pages.select(
        col("page_id").cast("long").alias("page_id"),
        make_valid_utf8(col("url").cast("string")).alias("url"),
        coalesce(col("html").cast("binary"), lit(b"")).alias("payload"),
    ).withColumn("content", unhex(sha2("payload", 256)))
    id_ranges = payloads.filter(length("payload") >= min_revisit_bytes).groupBy(
        "content"
    )
    id_ranges = id_ranges.agg(
        F.min("page_id").alias("first_id"), F.max("page_id").alias("last_id")
    )
    with materialized(
        id_ranges.filter(col("first_id") < col("last_id")).drop("first_id")
    ) as duplicates:
        original_id = when(col("page_id") < col("last_id"), col("last_id")).alias(
            "original"
        )
        joined = lookup_join(payloads, duplicates, ["content"], ["page_id"], "left")
        archive_counts = joined.select(
            "page_id", "url", "payload", original_id
        ).mapInArrow(write_archive, "records long")
        record_count = archive_counts.agg(F.sum("records")).collect()[0][0] or 0
    files.write_json(spark, f"{output_dir}/_SUCCESS", {"records": record_count})
    return record_count
