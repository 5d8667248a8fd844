"""Tests for the array helpers against pure-Python reference implementations."""

import numpy as np
import pyarrow as pa
from hypothesis import given
from hypothesis import strategies as st

from frostline.llm import arrays
from frostline.llm.text import Words, chunks
from tests.llm.corpora import EDGE_CASE_TEXTS, words_of

TEXTS = st.lists(
    st.text("ab\0é雪 \t\n\r\x0b\x0c\x1c\xa0", max_size=40)
    | st.sampled_from(EDGE_CASE_TEXTS[1:]),
    max_size=8,
)


@given(TEXTS, st.integers(1, 100))
def test_chunks_preserve_all_words_in_order(texts, chunk_bytes):
    actual = []
    for words in map(
        Words, chunks(pa.array(["skipped", *texts], pa.string())[1:], chunk_bytes)
    ):
        word_strings = words.as_strings().to_pylist()
        actual += [
            word_strings[start:end]
            for start, end in zip(words.bounds, words.bounds[1:])
        ]
    assert actual == list(map(words_of, texts))


@given(st.lists(st.text("a\0", min_size=1, max_size=26), min_size=1))
def test_word_hashes_match_only_for_equal_words(words):
    hashes = Words(pa.array([" ".join(words)], pa.large_string())).hashes().tolist()
    assert len(set(words)) == len(set(hashes)) == len(set(zip(words, hashes)))


@given(st.lists(st.integers(0, 2), max_size=40), st.integers(1, 12))
def test_sliding_window_functions_match_reference(values, width):
    windows = [
        tuple(values[start : start + width]) for start in range(len(values) - width + 1)
    ]
    hashes = arrays.karp_rabin(
        arrays.mix64(np.array(values, np.uint64)), width
    ).tolist()
    assert len(hashes) == len(windows) and len(set(windows)) == len(set(hashes)) == len(
        set(zip(windows, hashes))
    )
    assert arrays.sliding_minimum(np.array(values), width).tolist() == list(
        map(min, windows)
    )


@given(st.lists(st.lists(st.integers(-9, 9), max_size=3), max_size=8))
def test_row_sums_handles_empty_rows(rows):
    flat_values = np.array(sum(rows, []), np.int64)
    offsets = arrays.lengths_to_offsets([len(row) for row in rows])
    assert arrays.row_sums(flat_values, offsets).tolist() == list(map(sum, rows))
