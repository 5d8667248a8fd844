"""Word shingle sets, Jaccard similarity, and blocking keys such that any two similar sets share at least one key."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import cached_property, lru_cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from frostline.llm.arrays import distinct, karp_rabin, mix64
from frostline.llm.text import Words, chunks


@lru_cache(maxsize=64)
def _partition_hash_range(band: int, count: int) -> tuple[np.ndarray, np.ndarray]:
    """Split the hash range into ``count`` equal partitions and return the lower bound and key salt of each."""
    indices = np.arange(count, dtype=np.uint64)
    return indices * np.uint64(2**64 // count), mix64(indices, seed=band)


@dataclass(frozen=True)
class JaccardSimilarity:
    """Matches two texts if the Jaccard index of their ``shingle_words``-word shingle sets is at least ``threshold``.

    Texts are split on ASCII whitespace, and ASCII letters are lowercased. A text shorter than one shingle yields a
    single shingle of all its words. Shingles are stored as 64-bit hashes.
    """

    shingle_words: int = 5
    threshold: float = 0.8

    def __post_init__(self):
        if self.shingle_words < 1 or not 0 < self.threshold <= 1:
            raise ValueError(
                "a shingle needs a word, and the threshold must be above 0 and at most 1"
            )

    @cached_property
    def _ratio(self) -> tuple[int, int]:
        return Fraction(self.threshold).limit_denominator(10**6).as_integer_ratio()

    def links(self, overlap: np.ndarray, size_sum: np.ndarray) -> np.ndarray:
        """Return whether set pairs with the given overlap and sum of sizes match, using exact integer arithmetic."""
        numerator, denominator = self._ratio
        return denominator * overlap >= numerator * (size_sum - overlap)

    def most_differing(self, size: int) -> int:
        """Return the maximum size of the symmetric difference between a set of ``size`` shingles and any match."""
        numerator, denominator = self._ratio
        return size * (denominator - numerator) // numerator

    def sets(self, texts: pa.Array | pa.ChunkedArray) -> Iterator[np.ndarray]:
        """Yield the distinct shingle hashes of each text in ascending order."""
        for chunk in chunks(texts):
            words = Words(pc.ascii_lower(chunk))
            hashes = words.hashes()
            shingles = mix64(karp_rabin(hashes, self.shingle_words))
            for start, end in pairwise(words.bounds.tolist()):
                if end - start >= self.shingle_words:
                    yield distinct(shingles[start : end - self.shingle_words + 1])
                else:
                    yield mix64(karp_rabin(hashes[start:end], max(end - start, 1)))

    def part_keys(
        self, shingles: np.ndarray
    ) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Yield (band, keys, non-empty mask) for each size band that could contain a match of equal or larger size.

        Band ``b`` covers set sizes below 2^b. It splits the hash range into more partitions than two matching sets
        in the band can differ in, and each key hashes a set's shingles in one partition. This allows prefix
        filtering: under any global key order, two matching sets share one of their first ``most_differing + 1`` keys.
        """
        size = len(shingles)
        prefix_sums = np.zeros(size + 1, np.uint64)
        np.cumsum(shingles, out=prefix_sums[1:])
        for band in range(
            size.bit_length(), (size + self.most_differing(size)).bit_length() + 1
        ):
            lower_bounds, salts = _partition_hash_range(
                band, 5 * self.most_differing(2**band) // 4 + 2
            )
            offsets = np.append(np.searchsorted(shingles, lower_bounds), size)
            yield band, prefix_sums[offsets[1:]] - prefix_sums[
                offsets[:-1]
            ] + salts, offsets[1:] > offsets[:-1]
