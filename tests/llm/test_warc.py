"""Tests that WARC archives round-trip exactly, regardless of split boundaries or records embedded in payloads."""

import base64
import gzip
import hashlib
import random

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit, when

from frostline.errors import FrostlineError
from frostline.llm.warc_reader import (
    CorruptArchiveError,
    find_chain_exits,
    reachable_mask,
    read_warc,
    task_count,
)
from frostline.llm.warc_writer import write_warc
from frostline.operators import skew
from tests.llm.corpora import to_multiset, generate_text, with_edge_case_rows


def build_warc_record(name: str, block: bytes) -> bytes:
    header = f"WARC/1.0\r\nwarc-type:resource\r\nName: {name}\r\n\tfolded\r\nContent-Length: {len(block)}\r\n\r\n"
    return header.encode() + block + b"\r\n\r\n"


# Synthetic payloads that mimic WARC data: a full record chain, a record that ends with its enclosing record, and invalid headers.
EMBEDDED_RECORDS = (
    "\r\n\r\n" + (build_warc_record("quoted", b"not a record") * 3).decode()
)
FALSE_BOUNDARY_PAYLOADS = [
    EMBEDDED_RECORDS,
    EMBEDDED_RECORDS[4:],
    EMBEDDED_RECORDS[:-4],
    EMBEDDED_RECORDS.replace(": 12", ": 99999"),
    "\r\n\r\nWARC/1.1\r\n" * 40,
]


def pages(spark, rows, url="https://example.org/a b\r\nWARC-Type: forged"):
    df = spark.createDataFrame(list(rows), "page_id long, html string")
    url_col = when(col("page_id") % 2 == 0, url)
    return df.withColumns(
        {"url": url_col, "payload": lit(1), "content": lit(2), "original": lit(3)}
    ).coalesce(2)


@pytest.mark.parametrize(
    ("compress", "range_bytes", "min_revisit_bytes", "broadcast_rows"),
    [(False, 2_001, 0, 200_000), (True, 1_003, 10, -1), (True, 1 << 24, 0, 200_000)],
)
def test_write_read_round_trip(
    spark,
    tmp_path,
    monkeypatch,
    compress,
    range_bytes,
    min_revisit_bytes,
    broadcast_rows,
):
    monkeypatch.setattr(skew, "MAX_BROADCAST_ROWS", broadcast_rows)
    rows = with_edge_case_rows(
        [*FALSE_BOUNDARY_PAYLOADS, *["<p>one page under many addresses</p>"] * 20]
    )
    output_dir = str(tmp_path / "a b%20c")
    assert write_warc(
        pages(spark, rows), output_dir, min_revisit_bytes, compress
    ) == len(rows)
    records = read_warc(spark, output_dir, range_bytes).collect()

    expected = []
    for page_id, html in rows:
        payload = (html or "").encode()
        last_id = max(
            i
            for i, other_html in rows
            if i is not None and (other_html or "") == (html or "")
        )
        is_revisit = (
            page_id not in (None, last_id) and len(payload) >= min_revisit_bytes
        )
        expected.append(
            (
                str(page_id),
                payload,
                "revisit" if is_revisit else "response",
                is_revisit and str(last_id),
            )
        )
    actual = []
    records_by_id = {record.fields["warc-record-id"]: record for record in records}
    for record in records:
        fields = record.fields
        payload_record = records_by_id.get(fields.get("warc-refers-to"), record)
        assert payload_record is record or record.payload == b""
        assert (
            payload_record.payload_digest
            == base64.b32encode(hashlib.sha1(payload_record.payload).digest()).decode()
        )
        assert fields["warc-payload-digest"] == f"sha1:{payload_record.payload_digest}"
        assert fields["warc-target-uri"] in (
            "about:blank",
            "https://example.org/a b%0D%0AWARC-Type: forged",
        )
        original_page_id = (
            payload_record is not record and payload_record.fields["page-id"]
        )
        actual.append(
            (
                str(fields.get("page-id")),
                bytes(payload_record.payload),
                fields["warc-type"],
                original_page_id,
            )
        )
    assert to_multiset(actual) == to_multiset(expected)


@pytest.mark.parametrize("name", ["other.warc", "other.warc.gz"])
@pytest.mark.parametrize("range_bytes", [17, 100])
def test_reads_third_party_archives_with_nested_archives(
    spark, tmp_path, name, range_bytes
):
    def encode_record(record):
        return (
            gzip.compress(record, compresslevel=0) if name.endswith(".gz") else record
        )

    blocks = [
        b"",
        b"\r\n\r\n" + encode_record(build_warc_record("inner", b"\xff\0")) * 2,
        b"last\r\n",
    ]
    members = [encode_record(build_warc_record("outer", block)) for block in blocks]
    (tmp_path / name).write_bytes(b"".join(members))
    (tmp_path / f"empty-{name}").touch()
    records = read_warc(spark, str(tmp_path), range_bytes).collect()
    assert sorted(
        (record.offset, record.fields["name"], record.payload) for record in records
    ) == [
        (len(b"".join(members[:index])), "outer folded", block)
        for index, block in enumerate(blocks)
    ]


def test_reads_payload_spanning_multiple_byte_ranges(spark, tmp_path):
    rows = [(1, generate_text(random.Random(0), 500_000)), (2, "short")]
    write_warc(pages(spark, rows).coalesce(1), str(tmp_path))
    payloads_df = read_warc(spark, str(tmp_path), range_bytes=1 << 18).select(
        col("payload").cast("string")
    )
    assert to_multiset(payloads_df) == to_multiset([html] for _, html in rows)


@pytest.mark.parametrize("sound_records", [0, 2])
def test_corruption_raises_if_strict_and_drops_later_records_otherwise(
    spark, tmp_path, sound_records
):
    record = build_warc_record("sound", b"payload")
    (tmp_path / "cut.warc").write_bytes(
        record * sound_records + record[:-9] + record * 2
    )
    with pytest.raises(
        CorruptArchiveError,
        match=f"cut.warc has no whole record at byte {len(record) * sound_records}",
    ):
        read_warc(spark, str(tmp_path), range_bytes=100)
    assert (
        read_warc(spark, str(tmp_path), range_bytes=100, strict=False).count()
        == sound_records
    )


def test_empty_input_writes_no_records_and_non_empty_directory_is_rejected(
    spark, tmp_path
):
    assert write_warc(pages(spark, []), str(tmp_path)) == 0
    assert read_warc(spark, str(tmp_path)).collect() == []
    with pytest.raises(FrostlineError, match="not empty"):
        write_warc(pages(spark, []), str(tmp_path))


@given(st.dictionaries(st.integers(0, 60), st.integers(1, 4)), st.integers(0, 5))
def test_pointer_jumping_matches_sequential_traversal(lengths, entry_offset):
    def traverse(offset):
        return (
            [offset, *traverse(offset + lengths[offset])]
            if offset in lengths
            else [offset]
        )

    offsets = np.array(sorted(lengths), np.int64)
    successors = offsets + np.array([lengths[offset] for offset in offsets], np.int64)
    assert (
        offsets[reachable_mask(offsets, successors, entry_offset)].tolist()
        == traverse(entry_offset)[:-1]
    )
    assert find_chain_exits(offsets, successors).tolist() == [
        traverse(offset)[-1] for offset in offsets
    ]


@pytest.mark.parametrize(
    ("ranges", "tasks"), [(0, 1), (5, 5), (1_000, 200), (6_400_000, 100_000)]
)
def test_task_count_batches_ranges_for_large_archives(ranges, tasks):
    assert task_count(ranges, range_bytes=1 << 24, width=200) == tasks
