"""Set similarity join over the shingle sets of one tile, using a bitmap filter (Sandes, Teodoro and Melo, 2017).

Each shingle toggles one bit of its set's signature. Shared shingles cancel out under XOR, so the Hamming distance
between two signatures is at most the size of the sets' symmetric difference. This gives an upper bound on the
overlap, and the exact intersection is computed only for pairs that pass the bound.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np

from frostline.llm.arrays import lengths_to_offsets, search_sorted, ranges, row_sums
from frostline.llm.shingles import JaccardSimilarity

_BITS_PER_SHINGLE = 4


class BitmapTile:
    """Sorted, non-empty shingle sets of similar size and their bitmap signatures, indexed in input order."""

    def __init__(self, sets: Sequence[np.ndarray], similarity: JaccardSimilarity):
        self._sets, self._similarity = sets, similarity
        self.sizes = np.array([len(shingles) for shingles in sets])
        self._shingles, self._starts = (
            np.concatenate(sets),
            lengths_to_offsets(self.sizes)[:-1],
        )
        num_words = _BITS_PER_SHINGLE * int(self.sizes.max()) // 64 + 1
        signatures = np.zeros(len(sets) * num_words, np.uint64)
        word_idx = np.repeat(np.arange(len(sets)) * num_words, self.sizes) + (
            self._shingles % num_words
        ).view(np.int64)
        np.bitwise_xor.at(
            signatures, word_idx, np.uint64(1) << (self._shingles >> np.uint64(58))
        )
        self._signatures = signatures.reshape(len(sets), num_words)

    def overlap_bounds(self, index: int, candidates: np.ndarray) -> np.ndarray:
        """Return an upper bound on the overlap between the set at ``index`` and each candidate."""
        hamming = np.bitwise_count(
            self._signatures[candidates] ^ self._signatures[index]
        ).sum(axis=1, dtype=np.int64)
        size = self.sizes[index]
        sizes = self.sizes[candidates]
        return np.minimum((size + sizes - hamming) // 2, np.minimum(size, sizes))

    def partners(
        self, index: int, candidates: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the candidates that are similar to the set at ``index``, and their exact overlaps with it."""
        is_similar = self._similarity.links
        size = self.sizes[index]
        candidates = candidates[
            is_similar(
                self.overlap_bounds(index, candidates), size + self.sizes[candidates]
            )
        ]
        if not len(candidates):
            return candidates, candidates
        sizes = self.sizes[candidates]
        is_shared = search_sorted(
            self._sets[index], self._shingles[ranges(self._starts[candidates], sizes)]
        )[1]
        overlaps = row_sums(is_shared, lengths_to_offsets(sizes))
        is_match = is_similar(overlaps, size + sizes)
        return candidates[is_match], overlaps[is_match]

    def all_links(self) -> Iterator[tuple[int, int, int]]:
        """Yield ``(lower index, higher index, overlap)`` for every similar pair."""
        for index in range(len(self.sizes) - 1):
            for neighbor, overlap in zip(
                *self.partners(index, np.arange(index + 1, len(self.sizes)))
            ):
                yield index, neighbor, overlap

    def roots(self) -> np.ndarray:
        """Return the lowest index in each set's connected component. Visited sets are not retested as candidates."""
        roots = np.full(len(self.sizes), -1)
        unvisited = np.arange(len(self.sizes))
        while len(unvisited):
            root, unvisited = unvisited[0], unvisited[1:]
            roots[root], frontier = root, [root]
            while frontier and len(unvisited):
                neighbors, _ = self.partners(frontier.pop(), unvisited)
                roots[neighbors] = root
                frontier.extend(neighbors.tolist())
                unvisited = unvisited[roots[unvisited] < 0]
        return roots
