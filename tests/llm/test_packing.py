"""Test that packed sequences contain exactly the tokenizer's token IDs and waste little capacity."""

import random
from collections import defaultdict
from itertools import accumulate
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from frostline.llm.encoding import encoder_for
from frostline.llm.jobs import PACKING_TOKENIZER, tokenizer_path
from frostline.llm.packing import BestFitPacker, assemble_sequences, pack_documents
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    to_multiset,
    documents,
    generate_text,
    with_edge_case_rows,
)

RARE_CHARS = "\x1c\x85\xa0\N{OGHAM SPACE MARK}\N{EM SPACE}\N{IDEOGRAPHIC SPACE}\N{COMBINING ACUTE ACCENT}"
FRAGMENTS = [*"abZé×ж雪7'., \t\n\r", *RARE_CHARS, "'s", "'ll", " the", "<|endoftext|>"]


@pytest.fixture(scope="module")
def tokenizer_file():
    return tokenizer_path(PACKING_TOKENIZER)


@pytest.fixture(scope="module", params=[PACKING_TOKENIZER, "word_bpe_49k.json"])
def encoder_and_tokenizer(request):
    tokenizer_json = Path(tokenizer_path(request.param)).read_text(encoding="utf-8")
    return encoder_for(tokenizer_json), Tokenizer.from_str(tokenizer_json)


@settings(max_examples=400)
@given(
    st.lists(
        st.lists(st.sampled_from(FRAGMENTS)).map("".join)
        | st.sampled_from(EDGE_CASE_TEXTS[1:]),
        min_size=1,
    )
)
def test_token_ids_match_reference_tokenizer(encoder_and_tokenizer, texts):
    encoder, tokenizer = encoder_and_tokenizer
    expected = [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]
    assert [
        ids.tolist() for ids in encoder.encode(pa.array(texts, pa.large_string()))
    ] == expected


@given(st.lists(st.integers(1, 20), max_size=80), st.integers(1, 5))
def test_packer_picks_best_fit_bin_and_closes_fullest_first(lengths, max_open):
    packer, open_capacities, used_by_bin = (
        BestFitPacker(20, max_open),
        [],
        defaultdict(int),
    )
    for length in lengths:
        remaining = min(
            (remaining for remaining in open_capacities if remaining >= length),
            default=20,
        )
        bin_id, offset = packer.place(length)
        assert offset == used_by_bin[bin_id] == 20 - remaining
        used_by_bin[bin_id] += length
        if remaining < 20:
            open_capacities.remove(remaining)
        if remaining > length:
            open_capacities = [
                *sorted(open_capacities)[len(open_capacities) == max_open :],
                remaining - length,
            ]


def test_pieces_reconstruct_documents_and_are_packed_contiguously(
    spark, tokenizer_file
):
    rng, capacity = random.Random(0), 64
    texts = [generate_text(rng, rng.randint(1, 40)) for _ in range(150)] + [
        generate_text(rng, 20_000)
    ]
    rows = with_edge_case_rows(
        texts + [" the" * num_tokens for num_tokens in (62, 63, 64, 127, 128)]
    )
    pieces_df = pack_documents(
        documents(spark, rows),
        tokenizer_file,
        end_id=0,
        capacity=capacity,
        block_bytes=40_000,
    )

    tokenizer = Tokenizer.from_file(tokenizer_file)
    expected = []
    for doc_id, text in rows:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        for piece, end in enumerate(reversed(range(len(ids), 0, -capacity))):
            start = max(end - capacity, 0)
            expected.append((doc_id, piece, start, end - start, tuple(ids[start:end])))
    actual = sorted(pieces_df.collect(), key=lambda piece: piece.offset)
    assert to_multiset(
        (*piece[:4], tuple(piece.ids)) for piece in actual
    ) == to_multiset(expected)

    sequences = assemble_sequences(pieces_df).collect()
    assert {sequence.sequence_id for sequence in sequences} == {
        piece.sequence_id for piece in actual
    }
    for sequence in sequences:
        seq_pieces = [
            piece for piece in actual if piece.sequence_id == sequence.sequence_id
        ]
        assert [*sequence.offsets, len(sequence.ids)] == list(
            accumulate((piece.length for piece in seq_pieces), initial=0)
        )
        assert (
            sequence.ids == [token for piece in seq_pieces for token in piece.ids]
            and len(sequence.ids) <= capacity
        )


def test_packing_is_efficient_and_independent_of_partitioning(
    spark, larger_sample_dir, tokenizer_file
):
    docs = spark.read.parquet(f"{larger_sample_dir}/documents.parquet")
    input_dfs = (docs, docs.repartition(7))
    pieces, repartitioned_pieces = (
        pack_documents(df, tokenizer_file, 0).drop("ids").collect() for df in input_dfs
    )
    assert to_multiset(pieces) == to_multiset(repartitioned_pieces)
    assert (
        len({piece.sequence_id for piece in pieces})
        < 1.03 * sum(piece.length for piece in pieces) / 2048
    )


def test_empty_input_returns_no_rows(spark, tokenizer_file):
    assert (
        pack_documents(documents(spark, []), tokenizer_file, end_id=0).collect() == []
    )
