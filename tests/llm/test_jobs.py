"""Test the corpus jobs end to end, checking derived columns and comparing with reference SQL where available."""

import random
import zlib

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from frostline.llm import jobs, jobs_sql
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    to_multiset,
    mutate_text,
    generate_text,
    words_of,
)
from tests.support import assert_same_rows, read_table_rows


@pytest.fixture(scope="module")
def odd_texts():
    rng = random.Random(0)
    original = generate_text(rng, 120)
    return [
        *EDGE_CASE_TEXTS * 2,
        *(mutate_text(rng, original, num_edits) for num_edits in range(6)),
        original.upper(),
    ]


@pytest.fixture(scope="module")
def odd_dir(tmp_path_factory, odd_texts):
    data_dir = tmp_path_factory.mktemp("odd-corpus")
    ids = range(len(odd_texts))
    pq.write_table(
        pa.table({"doc_id": ids, "text": odd_texts, "size": odd_texts}),
        data_dir / "documents.parquet",
    )
    pq.write_table(
        pa.table({"page_id": ids, "url": odd_texts, "html": odd_texts}),
        data_dir / "pages.parquet",
    )
    pq.write_table(
        pa.table({"doc_id": [0, 30], "quality": [None, 1]}), data_dir / "labels.parquet"
    )
    return str(data_dir)


@pytest.mark.parametrize("folder", ["sample_dir", "odd_dir"])
@pytest.mark.parametrize(
    "name", ["near_duplicate_classes", "repeated_passage_removal", "archive_round_trip"]
)
def test_job_matches_reference_sql(request, spark, name, folder):
    data_dir = request.getfixturevalue(folder)
    with duckdb.connect() as connection:
        for table in ("documents", "pages"):
            connection.read_parquet(f"{data_dir}/{table}.parquet").create_view(table)
        expected = connection.sql(getattr(jobs_sql, name.upper())).to_arrow_table()
    assert_same_rows(getattr(jobs, name)(spark, data_dir), expected)


def test_packed_pieces_include_token_id_checksum(spark, odd_dir, odd_texts):
    tokenizer = Tokenizer.from_file(jobs.tokenizer_path(jobs.PACKING_TOKENIZER))
    encoded = [
        [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        for text in odd_texts
    ]
    pieces = jobs.packed_pieces(spark, odd_dir, capacity=100).collect()
    assert sum(piece.length for piece in pieces) == sum(map(len, encoded))
    for piece in pieces:
        ids = encoded[piece.doc_id][piece.start : piece.start + piece.length]
        assert piece.ids_crc32 == zlib.crc32(
            b"".join(token.to_bytes(4, "little") for token in ids)
        )


def test_shard_assignments_include_text_size_and_checksum(spark, odd_dir, odd_texts):
    encoded = [(text or "").encode() for text in odd_texts]
    expected = (
        (doc_id, len(text) + 1, zlib.crc32(text), "bytes", None)
        for doc_id, text in enumerate(encoded)
    )
    assert to_multiset(
        jobs.shard_assignments(spark, odd_dir).drop("shard", "slot")
    ) == to_multiset(expected)


@pytest.mark.parametrize("job", [jobs.word_piece_counts, jobs.quality_verdicts])
def test_counts_words_for_every_document(spark, odd_dir, odd_texts, job):
    expected = ((doc_id, len(words_of(text))) for doc_id, text in enumerate(odd_texts))
    assert to_multiset(job(spark, odd_dir).select("doc_id", "n_words")) == to_multiset(
        expected
    )


def test_flags_exactly_the_documents_containing_benchmark_items(
    spark, larger_sample_dir
):
    docs = read_table_rows(larger_sample_dir, "documents")
    items = read_table_rows(larger_sample_dir, "benchmark")
    expected = [
        (doc["doc_id"], any(item["text"] in doc["text"] for item in items))
        for doc in docs
    ]
    assert any(is_contaminated for _, is_contaminated in expected)
    assert to_multiset(
        jobs.benchmark_contamination(spark, larger_sample_dir).drop("coverage")
    ) == to_multiset(expected)
