"""Per-document text statistics used by the quality rules."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf
from pyspark.sql.types import LongType, StructField, StructType

from frostline.llm.arrays import (
    window_coverage_mask,
    karp_rabin,
    mix64,
    run_start_mask,
    row_sums,
    find_true_runs,
)
from frostline.llm.text import Words, between, chunks, is_alphanumeric

REPEAT_WINDOW = 5
SYMBOLS = "#*$%&|<>"

STATISTICS = {
    "n_words": "runs of anything but ASCII white space",
    "word_chars": "code points in words",
    "n_symbols": f"characters out of {SYMBOLS}",
    "n_dup_lines": "lines with a word that equal an earlier line",
    "n_repeat_words": f"words in {REPEAT_WINDOW}-word windows that the text has twice or more, the first included",
    "n_lines": "lines with a word",
    "n_upper": "ASCII capitals",
    "n_punctuation": "ASCII characters in words that are neither letters nor digits",
    "n_bare_words": "words of nothing but such punctuation",
}

_IS_SYMBOL = np.isin(np.arange(256), list(SYMBOLS.encode()))


def _count_repeated_words(words: Words) -> np.ndarray:
    starts = words.window_starts(REPEAT_WINDOW)
    window_hashes = karp_rabin(words.hashes(), REPEAT_WINDOW)[starts] + mix64(
        words.owners[starts].view(np.uint64)
    )
    order = np.argsort(window_hashes)
    duplicate_indices = np.flatnonzero(~run_start_mask(window_hashes[order]))
    repeated_starts = starts[
        order[np.concatenate([duplicate_indices - 1, duplicate_indices])]
    ]
    return row_sums(
        window_coverage_mask(repeated_starts, REPEAT_WINDOW, len(words)), words.bounds
    )


def _count_lines_and_duplicates(words: Words) -> tuple[np.ndarray, np.ndarray]:
    starts, ends = find_true_runs(words.data != ord("\n"))
    has_word = np.searchsorted(words.starts, ends) > np.searchsorted(
        words.starts, starts
    )
    starts, ends = starts[has_word], ends[has_word]
    offsets = np.searchsorted(starts, words.byte_bounds).tolist()
    data = words.data.tobytes()
    lines = [data[start:end] for start, end in zip(starts.tolist(), ends.tolist())]
    counts = np.diff(offsets)
    return counts, counts - [
        len(set(lines[start:end])) for start, end in zip(offsets, offsets[1:])
    ]


def _compute_statistics(words: Words) -> pa.StructArray:
    def count_per_text(byte_mask: np.ndarray) -> np.ndarray:
        return np.diff(np.searchsorted(np.flatnonzero(byte_mask), words.byte_bounds))

    n_lines, n_dup_lines = _count_lines_and_duplicates(words)
    alphanumeric = is_alphanumeric(words.data)
    continuation_bytes = count_per_text(words.data & 0xC0 == 0x80)
    statistics = {
        "n_words": words.counts,
        "word_chars": row_sums(words.ends - words.starts, words.bounds)
        - continuation_bytes,
        "n_symbols": count_per_text(_IS_SYMBOL[words.data]),
        "n_dup_lines": n_dup_lines,
        "n_repeat_words": _count_repeated_words(words),
        "n_lines": n_lines,
        "n_upper": count_per_text(between(words.data, "A", "Z")),
        "n_punctuation": count_per_text(words.in_word & ~alphanumeric),
        "n_bare_words": row_sums(
            ~np.logical_or.reduceat(alphanumeric, words.starts), words.bounds
        ),
    }
    return pa.StructArray.from_arrays(
        [statistics[name] for name in STATISTICS], list(STATISTICS)
    )


def measure(texts: pa.Array) -> pa.Array:
    """Compute the ``STATISTICS`` of each text and return them as a struct array."""
    empty = pa.array([], pa.struct(dict.fromkeys(STATISTICS, pa.int64())))
    return pa.concat_arrays(
        [empty, *(_compute_statistics(Words(chunk)) for chunk in chunks(texts))]
    )


def text_statistics(text: Column) -> Column:
    """Return a struct column with the ``STATISTICS`` of ``text``, which must not be null."""
    return arrow_udf(
        measure, StructType([StructField(name, LongType()) for name in STATISTICS])
    )(text)
