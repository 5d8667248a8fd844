"""Exact substring deduplication: remove long passages found in an earlier document, using a count-min prefilter.

1. Each block of documents counts its word windows in a count-min sketch, and the sketches are merged.
2. Only windows with an estimated count above one are fingerprinted and grouped, to find the first document that
   contains each. The sketch never underestimates, so no duplicate window is missed.
3. The words covered by the later occurrences are removed.

The sketch keys each window by its minimizer, the smallest hash among its n-grams of half the window length. Equal
windows have equal minimizers, so the estimates remain upper bounds. Adjacent windows usually share a minimizer too,
which makes the sketch more than ten times smaller for 50-word windows.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from frostline.llm.arrays import (
    lengths_to_offsets,
    window_coverage_mask,
    karp_rabin,
    mix64,
    run_start_mask,
    ranges,
    row_sums,
    sliding_minimum,
    find_true_runs,
)
from frostline.llm.blocks import DocumentBlocks
from frostline.llm.count_min import CountMinSketch
from frostline.llm.text import Words, chunks, to_string_array

_BYTES_PER_WORD = 6
_CANDIDATES_SCHEMA = (
    "position long, doc_id long, high long, low long, windows long, beaten boolean"
)
_RESULT_SCHEMA = "doc_id long, text string, n_words long, n_removed long, removed array<struct<start: long, length: long>>"


def _compute_minimizers(
    hashes: np.ndarray, starts: np.ndarray, window: int
) -> np.ndarray:
    ngram_length = (window + 1) // 2
    return sliding_minimum(karp_rabin(hashes, ngram_length), window - ngram_length + 1)[
        starts
    ]


def _distinct_minimizers_per_document(window: int, block: pa.Table) -> np.ndarray:
    results = []
    for words in map(Words, chunks(block["text"])):
        starts = words.window_starts(window)
        minimizers = _compute_minimizers(words.hashes(), starts, window)
        doc_indices = words.owners[starts]
        is_run_start = run_start_mask(minimizers, doc_indices)
        order = np.argsort(minimizers[is_run_start], kind="stable")
        minimizers = minimizers[is_run_start][order]
        doc_indices = doc_indices[is_run_start][order]
        results.append(minimizers[run_start_mask(minimizers, doc_indices)])
    return np.concatenate(results)


def _merge_local_duplicate_runs(candidates: pa.Table) -> pa.Table:
    """Flag windows that also occur under a smaller id in the block as ``beaten``, and merge each run into one row."""
    positions, ids, high, low = (column.to_numpy() for column in candidates.columns)
    order = np.argsort(high, kind="stable")
    is_group_start = run_start_mask(high[order], low[order])
    is_duplicate = np.zeros(len(order), bool)
    is_duplicate[order] = (
        ids[order] > ids[order[is_group_start]][np.cumsum(is_group_start) - 1]
    )
    run_starts = np.flatnonzero(
        ~is_duplicate
        | run_start_mask(is_duplicate, positions - np.arange(len(positions)))
    )
    runs = candidates.take(run_starts).append_column(
        "windows", pa.array(np.diff(run_starts, append=len(positions)))
    )
    return runs.append_column("beaten", pa.array(is_duplicate[run_starts]))


def _find_candidate_windows(
    window: int, sketch: CountMinSketch, block: pa.Table, counters: pa.Table
) -> pa.Table:
    """Return the windows estimated to occur in more than one document, with their word positions in the block.

    ``high`` and ``low`` form a 128-bit fingerprint. ``windows`` is the number of consecutive windows a row represents,
    so each additional copy of a text or passage within a block adds only one row, regardless of its length.
    """
    estimate = sketch.estimator(counters)
    candidates = []
    word_offset = 0
    row_offset = 0
    for words in map(Words, chunks(block["text"])):
        starts, hashes = words.window_starts(window), words.hashes()
        minimizers = _compute_minimizers(hashes, starts, window)
        is_run_start = run_start_mask(minimizers)
        starts = starts[
            (estimate(minimizers[is_run_start]) > 1)[np.cumsum(is_run_start) - 1]
        ]
        high, low = (
            mix64(karp_rabin(h, window)[starts]).view(np.int64)
            for h in (hashes, words.hashes(seed=1))
        )
        ids = block["doc_id"].take(row_offset + words.owners[starts])
        candidates.append(
            pa.table(
                {
                    "position": word_offset + starts,
                    "doc_id": ids,
                    "high": high,
                    "low": low,
                }
            )
        )
        word_offset = word_offset + len(words)
        row_offset = row_offset + len(words.counts)
    return _merge_local_duplicate_runs(pa.concat_tables(candidates).drop_null())


def _remove_words(words: Words, remove_mask: np.ndarray) -> pa.Table:
    """Remove the masked words and their trailing whitespace, and return the remaining texts and the removed spans."""
    starts = np.flatnonzero(remove_mask & run_start_mask(remove_mask, words.owners))
    doc_indices = words.owners[starts]
    run_ends = find_true_runs(remove_mask)[1]
    ends = np.minimum(
        run_ends[np.searchsorted(run_ends, starts, "right")],
        words.bounds[doc_indices + 1],
    )

    separators = words.byte_bounds[1:] - 1
    byte_starts = words.starts[starts]
    byte_lengths = (
        np.minimum(
            np.append(words.starts, len(words.data))[ends], separators[doc_indices]
        )
        - byte_starts
    )
    keep_mask = np.ones(len(words.data), bool)
    keep_mask[separators] = keep_mask[ranges(byte_starts, byte_lengths)] = False

    span_bounds = np.searchsorted(starts, words.bounds)
    sizes = np.diff(words.byte_bounds) - 1 - row_sums(byte_lengths, span_bounds)
    spans = pa.StructArray.from_arrays(
        [starts - words.bounds[doc_indices], ends - starts], ["start", "length"]
    )
    return pa.table(
        {
            "text": to_string_array(
                words.data[keep_mask], lengths_to_offsets(sizes)
            ).cast(pa.string()),
            "n_words": words.counts,
            "n_removed": row_sums(ends - starts, span_bounds),
            "removed": pa.ListArray.from_arrays(
                pa.array(span_bounds, pa.int32()), spans
            ),
        }
    )


def _remove_windows(window: int, block: pa.Table, repeats: pa.Table) -> pa.Table:
    positions = np.sort(
        ranges(repeats["position"].to_numpy(), repeats["windows"].to_numpy())
    )
    results, word_offset = [], 0
    for words in map(Words, chunks(block["text"])):
        start, end = np.searchsorted(positions, [word_offset, word_offset + len(words)])
        results.append(
            _remove_words(
                words,
                window_coverage_mask(
                    positions[start:end] - word_offset, window, len(words)
                ),
            )
        )
        word_offset += len(words)
    return pa.concat_tables(results).add_column(0, "doc_id", block["doc_id"])


def remove_repeated_passages(
    docs: DataFrame,
    window: int = 50,
    sketch_depth: int = 3,
    sketch_width: int = 1 << 22,
    block_bytes: int | None = None,
) -> DataFrame:
    """Remove every sequence of ``window`` consecutive words that also occurs in a document with a smaller id.

    Texts are split on ASCII whitespace, and words must match exactly. Duplicates are detected on the original input,
    not on the text left after removal. The sketch dimensions and ``block_bytes`` affect performance, never the result.

    Returns one row per input row with ``doc_id``, the remaining ``text``, ``n_words`` before removal, ``n_removed``,
    and the ``removed`` spans, measured in words. A null text is treated as empty. Repeats within one document, or
    between rows with the same id, are kept. A row with a null id loses no words and causes no removals from other
    rows. Other columns are ignored.
    """
    if window < 1:
        raise ValueError("a window needs at least one word")
    blocks = DocumentBlocks.of(docs, block_bytes)
    expected_minimizers = blocks.total_bytes / _BYTES_PER_WORD * 4 / (window + 3)
    sketch = CountMinSketch.for_keys(expected_minimizers, sketch_depth, sketch_width)
    counters = sketch.merged(blocks, partial(_distinct_minimizers_per_document, window))
    candidates_df = blocks.apply_with(
        counters, partial(_find_candidate_windows, window, sketch), _CANDIDATES_SCHEMA
    )

    # Rows flagged ``beaten`` are known duplicates, so partition them separately: at most one document per block per group.
    by_fingerprint = Window.partitionBy(
        "high", "low", when(col("beaten"), col("doc_id"))
    )
    duplicates_df = (
        candidates_df.withColumn("first_id", F.min("doc_id").over(by_fingerprint))
        .filter(col("beaten") | (col("doc_id") > col("first_id")))
        .select("block", "position", "windows")
    )
    return blocks.apply_with(
        duplicates_df, partial(_remove_windows, window), _RESULT_SCHEMA
    ).drop("block")
