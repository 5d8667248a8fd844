"""Shared NumPy utilities for hashing and for ragged arrays stored as flat values plus offsets."""

from __future__ import annotations

import numpy as np

# The multipliers of the SplitMix64 finalizer, and 2^64 divided by the golden ratio.
_MIX_MULTIPLIER_1 = np.uint64(0xBF58476D1CE4E5B9)
_MIX_MULTIPLIER_2 = np.uint64(0x94D049BB133111EB)
_GOLDEN_GAMMA = 0x9E3779B97F4A7C15


def mix64(values: np.ndarray, seed: int = 0) -> np.ndarray:
    """Hash uint64 values with the seeded, bijective SplitMix64 finalizer."""
    mixed = values + np.uint64((seed + 1) * _GOLDEN_GAMMA % 2**64)
    mixed ^= mixed >> np.uint64(30)
    mixed *= _MIX_MULTIPLIER_1
    mixed ^= mixed >> np.uint64(27)
    mixed *= _MIX_MULTIPLIER_2
    mixed ^= mixed >> np.uint64(31)
    return mixed


def karp_rabin(values: np.ndarray, width: int) -> np.ndarray:
    """Compute the polynomial hash of each sliding window of ``width`` values by combining half-window hashes."""
    if width == 1:
        return values
    half = width // 2
    half_hashes = karp_rabin(values, half)
    hashes = (
        half_hashes[:-half] * np.uint64(pow(_GOLDEN_GAMMA, half, 2**64))
        + half_hashes[half:]
    )
    return (
        hashes[:-1] * np.uint64(_GOLDEN_GAMMA) + values[width - 1 :]
        if width % 2
        else hashes
    )


def sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """Return the minimum of each sliding window of ``width`` values."""
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = np.minimum(values[:-step], values[step:])
        current_width += step
    return values


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert row lengths to start offsets, followed by the total length."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``arange(start, start + length)`` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def row_sums(
    values: np.ndarray, offsets: np.ndarray, dtype: type = np.int64
) -> np.ndarray:
    """Sum each row of a ragged array; empty rows sum to 0."""
    non_empty = np.flatnonzero(np.diff(offsets))
    sums = np.zeros(len(offsets) - 1, dtype)
    sums[non_empty] = np.add.reduceat(
        values[: offsets[-1]], offsets[non_empty], dtype=dtype
    )
    return sums


def run_start_mask(*columns: np.ndarray) -> np.ndarray:
    """Return a mask that is true at the first position and wherever any column differs from its previous value."""
    is_run_start = np.zeros(len(columns[0]), bool)
    is_run_start[:1] = True
    for column in columns:
        is_run_start[1:] |= column[1:] != column[:-1]
    return is_run_start


def distinct(values: np.ndarray) -> np.ndarray:
    """Return the distinct values in ascending order."""
    sorted_values = np.sort(values)
    return sorted_values[run_start_mask(sorted_values)]


def search_sorted(
    sorted_values: np.ndarray, queries: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Binary search an ascending array, returning each query's position and a mask of the queries found."""
    if not len(sorted_values):
        return np.zeros(queries.shape, np.int64), np.zeros(queries.shape, bool)
    positions = np.minimum(
        np.searchsorted(sorted_values, queries), len(sorted_values) - 1
    )
    return positions, sorted_values[positions] == queries


def window_coverage_mask(starts: np.ndarray, width: int, length: int) -> np.ndarray:
    """Return a mask of ``length`` positions that is true inside any window ``[start, start + width)``."""
    window_ends = np.zeros(length, np.int64)
    window_ends[starts] = starts + width
    return np.maximum.accumulate(window_ends) > np.arange(length)


def find_true_runs(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and exclusive end indices of each run of true values."""
    edges = np.flatnonzero(np.diff(mask, prepend=False, append=False))
    return edges[0::2].copy(), edges[1::2].copy()
