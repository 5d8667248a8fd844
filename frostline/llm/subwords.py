"""Feature hashing for text: words, word bigrams, character n-grams and one end-of-text token."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from frostline.llm.arrays import lengths_to_offsets, karp_rabin, mix64, row_sums
from frostline.llm.text import Words

# Sentinel for the whitespace around a word: the first value beyond the Unicode code point range.
_WORD_BOUNDARY = 0x110000
_GRAMS_AT_ONCE = 1 << 20


@dataclass(frozen=True)
class SubwordHasher:
    """Hashes text features into ``2 ** bucket_bits`` buckets, using character n-grams of the given ``gram_lengths``."""

    bucket_bits: int = 18
    gram_lengths: tuple[int, ...] = (3, 4)

    def buckets(
        self, texts: pa.LargeStringArray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield batches of bucket indices, one per feature occurrence, with each text's offsets into the batch."""
        for hashes, offsets in self._hashes(Words(texts)):
            yield (hashes >> np.uint64(64 - self.bucket_bits)).view(np.int64), offsets

    def _hashes(self, words: Words) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        yield np.zeros(len(words.counts), np.uint64), np.arange(len(words.bounds))
        hashes = words.hashes()
        yield hashes, words.bounds

        # Hash a bigram by the difference of its word hashes, so all doubled words share an embedding, even unseen ones.
        bigram_starts = words.window_starts(2)
        yield mix64(hashes[bigram_starts + 1] - hashes[bigram_starts]), np.searchsorted(
            bigram_starts, words.bounds
        )
        yield from self._gram_hashes(words)

    def _gram_hashes(self, words: Words) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        is_first_byte = words.data & 0xC0 != 0x80
        text_offsets = lengths_to_offsets(
            row_sums(is_first_byte, words.byte_bounds, np.int32)
        )
        in_word = np.concatenate([[False], words.in_word[is_first_byte]])
        code_points = np.frombuffer(
            (" " + words.data.tobytes().decode()).encode("utf-32-le"), np.uint32
        )
        for batch_start in range(0, len(code_points), _GRAMS_AT_ONCE):
            batch = slice(
                batch_start,
                batch_start + _GRAMS_AT_ONCE + max(self.gram_lengths, default=0),
            )
            char_hashes = mix64(
                np.where(in_word[batch], code_points[batch], _WORD_BOUNDARY).astype(
                    np.uint64
                )
            )
            for length in self.gram_lengths:
                ngrams = karp_rabin(char_hashes, length)[:_GRAMS_AT_ONCE]
                inside_one_word = np.ones(len(ngrams), bool)
                for position in range(batch_start + 1, batch_start + length - 1):
                    inside_one_word &= in_word[position : position + len(ngrams)]
                starts = np.flatnonzero(inside_one_word)
                yield ngrams[starts], np.searchsorted(
                    starts, text_offsets - batch_start
                )
