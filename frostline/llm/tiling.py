"""Greedy string tiling with running Karp-Rabin matching (Wise, 1993), on arrays of word hashes."""

from __future__ import annotations

import heapq
from collections import defaultdict
from itertools import chain
from typing import NamedTuple

import numpy as np

from frostline.llm.arrays import (
    search_sorted,
    karp_rabin,
    sliding_minimum,
    find_true_runs,
)

INITIAL_SEARCH_LENGTH = 16


class Tile(NamedTuple):
    """A sequence of words common to an item and a document. Both starts are zero-based word offsets."""

    item_start: int
    doc_start: int
    length: int


def _hash_unmarked_windows(
    words: np.ndarray, unmarked: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    starts = np.flatnonzero(sliding_minimum(unmarked, width))
    return starts, karp_rabin(words, width)[starts]


def _previous_unmarked_word(
    words: np.ndarray, unmarked: np.ndarray, start: int
) -> int | None:
    return words.item(start - 1) if start and unmarked[start - 1] else None


def _find_maximal_matches(
    item: np.ndarray,
    item_unmarked: np.ndarray,
    doc: np.ndarray,
    doc_unmarked: np.ndarray,
    width: int,
) -> list[tuple[int, int, int]]:
    """Return all maximal matches of at least ``width`` unmarked words, as (-length, item start, doc start)."""
    item_starts, item_hashes = _hash_unmarked_windows(item, item_unmarked, width)
    doc_starts, doc_hashes = _hash_unmarked_windows(doc, doc_unmarked, width)
    # Also index starts by their preceding word, so that those that only continue a match can be skipped in bulk.
    starts_by_hash = defaultdict(lambda: defaultdict(list))
    for start, window_hash in zip(item_starts.tolist(), item_hashes.tolist()):
        starts_by_hash[window_hash][
            _previous_unmarked_word(item, item_unmarked, start)
        ].append(start)

    matches = []
    in_item = search_sorted(np.sort(item_hashes), doc_hashes)[1]
    for d, window_hash in zip(
        doc_starts[in_item].tolist(), doc_hashes[in_item].tolist()
    ):
        prev_word = _previous_unmarked_word(doc, doc_unmarked, d)
        match_starts = (
            starts
            for word, starts in starts_by_hash[window_hash].items()
            if word is None or word != prev_word
        )
        for i in chain.from_iterable(match_starts):
            max_len = min(len(item) - i, len(doc) - d)
            is_match = (
                (item[i : i + max_len] == doc[d : d + max_len])
                & item_unmarked[i : i + max_len]
                & doc_unmarked[d : d + max_len]
            )
            matches.append((-int(np.argmin(np.append(is_match, False))), i, d))
    return matches


def greedy_string_tiling(
    item: np.ndarray, doc: np.ndarray, min_match: int
) -> list[Tile]:
    """Repeatedly mark the longest match of unmarked words as a tile, until no match has at least ``min_match`` words.

    Ties are broken by the earliest start in the item, then in the document. The search length is halved after each
    scan, so that long tiles are marked before short matches are enumerated.
    """
    item_unmarked = np.ones(len(item), bool)
    doc_unmarked = np.ones(len(doc), bool)
    tiles = []
    search_length = max(INITIAL_SEARCH_LENGTH, min_match)
    while item_unmarked.sum() >= min_match:
        matches = _find_maximal_matches(
            item, item_unmarked, doc, doc_unmarked, search_length
        )
        heapq.heapify(matches)
        while matches:
            neg_length, i, d = heapq.heappop(matches)
            length = -neg_length
            unmarked = item_unmarked[i : i + length] & doc_unmarked[d : d + length]
            if length >= search_length and unmarked.all():
                item_unmarked[i : i + length] = doc_unmarked[d : d + length] = False
                tiles.append(Tile(i, d, length))
            elif unmarked.any():
                for start, end in zip(
                    *(edges.tolist() for edges in find_true_runs(unmarked))
                ):
                    if end - start >= search_length:
                        heapq.heappush(matches, (start - end, i + start, d + start))
        if search_length == min_match:
            break
        search_length = max(search_length // 2, min_match)
    return tiles
