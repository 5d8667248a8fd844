"""A distributed count-min sketch that scales with the corpus and is never collected on a single node.

The sketch is partitioned into segments of ``depth`` rows by ``width`` counters. A key hashes to one segment and
to one counter in each of its rows; the minimum of those counters never underestimates the key's true count. Each
document block builds a local sketch and shuffles only its non-zero counters. These are summed per segment, and
each block receives the totals of its own counters that exceed one. A hot key present in every document costs
only one entry per block and sketch row.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from frostline.llm.arrays import search_sorted, mix64, run_start_mask
from frostline.llm.blocks import DocumentBlocks

_COUNTERS_SCHEMA = "segment long, cells array<int>, counts array<int>"
_MAX_COUNT = np.iinfo(np.int32).max


def _pack_counters(
    group_col: str, groups: np.ndarray, cells: np.ndarray, counts: np.ndarray
) -> pa.Table:
    """Pack counters into list columns, with one row per run of equal ``groups`` values."""
    run_starts = np.flatnonzero(run_start_mask(groups))
    offsets = pa.array(np.append(run_starts, len(groups)), pa.int32())
    lists = [
        pa.ListArray.from_arrays(
            offsets, np.minimum(values, _MAX_COUNT).astype(np.int32)
        )
        for values in (cells, counts)
    ]
    return pa.table([groups[run_starts], *lists], [group_col, "cells", "counts"])


def _unpack_counters(
    table: pa.Table, group_col: str
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Flatten the output of ``_pack_counters`` back into group, cell and count arrays."""
    groups = np.repeat(
        table[group_col].to_numpy(), pc.list_value_length(table["cells"]).to_numpy()
    )
    return (
        groups,
        pc.list_flatten(table["cells"]).to_numpy(),
        pc.list_flatten(table["counts"]).to_numpy(),
    )


def _merge_segment(key, sketches):
    blocks, cells, counts = _unpack_counters(sketches, "block")
    counter_indices = np.unique(cells, return_inverse=True)[1]
    totals = np.bincount(counter_indices, counts)[counter_indices]
    is_repeated = totals > 1
    merged = _pack_counters(
        "block", blocks[is_repeated], cells[is_repeated], totals[is_repeated]
    )
    return merged.add_column(1, "segment", pa.repeat(key[0], len(merged)))


@dataclass(frozen=True)
class CountMinSketch:
    """Dimensions of a segmented count-min sketch; ``depth * width`` must be less than 2^31."""

    segments: int
    depth: int
    width: int

    @classmethod
    def for_keys(
        cls,
        expected_keys: float,
        depth: int,
        width: int,
        entries_per_segment: int = 1 << 20,
    ) -> CountMinSketch:
        """Size a sketch so that one task can merge each segment and the error rate is independent of corpus size."""
        return cls(
            max(1, math.ceil(expected_keys * depth / entries_per_segment)), depth, width
        )

    def _counters(self, keys: np.ndarray) -> np.ndarray:
        """Return the global counter indices of the keys, with shape ``(depth, len(keys))``."""
        first_row = mix64(keys) % self.segments * self.depth
        rows = [
            (first_row + row) * self.width + mix64(keys, row + 1) % self.width
            for row in range(self.depth)
        ]
        return np.stack(rows).view(np.int64)

    def merged(
        self, blocks: DocumentBlocks, extract_keys: Callable[[pa.Table], np.ndarray]
    ) -> DataFrame:
        """Count keys across all blocks and return the merged counters that each ``block`` needs."""

        def build_local_sketch(block: pa.Table) -> pa.Table:
            counters, counts = np.unique(
                self._counters(extract_keys(block)), return_counts=True
            )
            return _pack_counters(
                "segment", *np.divmod(counters, self.depth * self.width), counts
            )

        by_segment = blocks.apply(build_local_sketch, _COUNTERS_SCHEMA).groupBy(
            "segment"
        )
        return by_segment.applyInArrow(
            _merge_segment, f"block long, {_COUNTERS_SCHEMA}"
        )

    def estimator(self, block_counters: pa.Table) -> Callable[[np.ndarray], np.ndarray]:
        """Build a function that estimates the counts of a block's keys from that block's rows of ``merged``."""
        segments, cells, counts = _unpack_counters(
            block_counters.sort_by("segment"), "segment"
        )
        repeated_counters = segments * (self.depth * self.width) + cells

        def estimate(keys: np.ndarray) -> np.ndarray:
            positions, found = search_sorted(repeated_counters, self._counters(keys))
            values = np.ones(found.shape, np.int64)
            values[found] = counts[positions[found]]
            return values.min(axis=0)

        return estimate
