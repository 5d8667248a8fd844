"""Vectorized word tokenization and hashing on UTF-8 bytes, without creating Python strings."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import cached_property
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from frostline.llm.arrays import (
    lengths_to_offsets,
    mix64,
    run_start_mask,
    ranges,
    row_sums,
    find_true_runs,
)

CHUNK_BYTES = 1 << 19

_LOW_BYTE_MASKS = np.array([256**count - 1 for count in range(9)], np.uint64)


def chunks(
    texts: pa.Array | pa.ChunkedArray, chunk_bytes: int = CHUNK_BYTES
) -> Iterator[pa.LargeStringArray]:
    """Yield consecutive chunks of whole texts, about ``chunk_bytes`` each, to keep intermediate arrays small."""
    sizes = pc.binary_length(texts).to_numpy() + 1
    chunk_starts = np.flatnonzero(
        run_start_mask(lengths_to_offsets(sizes)[:-1] // chunk_bytes)
    )
    for start, end in pairwise([*chunk_starts.tolist(), len(texts)]):
        chunk = texts[start:end].cast(pa.large_string())
        yield chunk.combine_chunks() if isinstance(chunk, pa.ChunkedArray) else chunk


def utf8(texts: pa.LargeStringArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated UTF-8 bytes of the texts and each text's offsets into them."""
    _, offsets_buffer, data = texts.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_string_array(data: np.ndarray, offsets: np.ndarray) -> pa.LargeStringArray:
    """Build a string array from the bytes in ``data`` and their ``offsets``; the inverse of ``utf8``."""
    return pa.LargeStringArray.from_buffers(
        len(offsets) - 1, pa.py_buffer(offsets), pa.py_buffer(data)
    )


def between(data: np.ndarray, first: str, last: str) -> np.ndarray:
    """Return a mask of the bytes in the ASCII range from ``first`` to ``last``, inclusive."""
    return data - np.uint8(ord(first)) <= ord(last) - ord(first)


def is_not_space(data: np.ndarray) -> np.ndarray:
    """Return a mask of the bytes other than space, tab, line feed, vertical tab, form feed and carriage return."""
    return ~((data == ord(" ")) | between(data, "\t", "\r"))


def is_alphanumeric(data: np.ndarray) -> np.ndarray:
    """Return a mask of ASCII letters, ASCII digits and all bytes of non-ASCII characters."""
    return (
        between(data, "a", "z")
        | between(data, "A", "Z")
        | between(data, "0", "9")
        | (data >= 0x80)
    )


class Words:
    """A tokenized chunk of texts, where a word is a maximal run of bytes for which ``in_word`` is true.

    ``data`` holds each text followed by a line feed, and ``byte_bounds`` holds the byte offsets of the texts. Words
    are indexed across the whole chunk: word ``i`` is ``data[starts[i]:ends[i]]``, and ``bounds`` holds the word
    offsets of the texts.
    """

    def __init__(
        self,
        texts: pa.LargeStringArray,
        in_word: Callable[[np.ndarray], np.ndarray] = is_not_space,
    ):
        empty, line_feed = pa.array(["", "\n"], pa.large_string())
        self.data, self.byte_bounds = utf8(
            pc.binary_join_element_wise(texts, empty, line_feed)
        )
        self.in_word = in_word(self.data)
        self.starts, self.ends = find_true_runs(self.in_word)
        self.bounds = np.searchsorted(self.starts, self.byte_bounds)
        self.counts = np.diff(self.bounds)

    def __len__(self) -> int:
        return len(self.starts)

    @cached_property
    def owners(self) -> np.ndarray:
        """The index of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    def window_starts(self, width: int) -> np.ndarray:
        """Return the start index of every window of ``width`` words that lies within a single text."""
        return ranges(self.bounds[:-1], np.maximum(self.counts - width + 1, 0))

    def as_strings(self) -> pa.LargeStringArray:
        """Return the words as an Arrow string array."""
        return to_string_array(
            self.data[self.in_word], lengths_to_offsets(self.ends - self.starts)
        )

    def hashes(self, seed: int = 0) -> np.ndarray:
        """Return a 64-bit hash of each word."""
        return self.hash_spans(self.starts, self.ends, seed)

    def hash_spans(
        self, starts: np.ndarray, ends: np.ndarray, seed: int = 0
    ) -> np.ndarray:
        """Return a 64-bit hash of each span of ``data``, reading it in 8-byte blocks."""
        padded = np.concatenate([self.data, np.zeros(8, np.uint8)])
        uint64_view = np.ndarray(len(self.data), "<u8", padded, strides=(1,))
        lengths = ends - starts
        hashes = mix64(
            uint64_view[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)], seed
        ) + lengths.view(np.uint64)

        long_spans = np.flatnonzero(lengths > 8)
        extra_blocks = (lengths[long_spans] - 1) // 8
        span_ids = np.repeat(long_spans, extra_blocks)
        offsets = 8 * ranges(np.ones_like(extra_blocks), extra_blocks)
        blocks = (
            uint64_view[starts[span_ids] + offsets]
            & _LOW_BYTE_MASKS[np.minimum(lengths[span_ids] - offsets, 8)]
        )
        hashes[long_spans] += row_sums(
            mix64(blocks ^ mix64(offsets.view(np.uint64), seed)),
            lengths_to_offsets(extra_blocks),
            np.uint64,
        )
        return mix64(hashes, seed)
