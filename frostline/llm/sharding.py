"""Range partitioning into shards of near-equal byte size, using histogram sort (Kale and Krishnan, 1993).

Probe keys split the key space into histogram bins, and exact row and byte counts are aggregated for each bin. A bin
that contains an unresolved shard boundary is refined with more probes. Only counts are shuffled until every boundary
is within tolerance; then the rows are shuffled once. The same counts split each shard into ranges and give each
range its first slot, so that many tasks can process one shard in parallel.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections.abc import Sequence
from itertools import accumulate
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    coalesce,
    lit,
    octet_length,
    struct,
    xxhash64,
)

from frostline.operators.skew import get_shuffle_partitions
from frostline.runtime import materialized, ship_package

_PROBES_PER_CELL = 128
_RANGES_PER_PARTITION = 8


class _KeyRange(NamedTuple):
    """A histogram bin between two probes. Each key packs a group and a tie-breaker into one unsigned integer."""

    first_key: int
    last_key: int
    rows: int
    size: int

    @property
    def has_several_groups(self) -> bool:
        return _extract_group(self.first_key) < _extract_group(self.last_key)


def _number(group: int, tie_breaker: int) -> int:
    return (group + 2**63) << 64 | (tie_breaker + 2**63)


def _extract_group(key: int) -> int:
    return key >> 64


def _bucket_index(boundaries: Sequence[int]) -> Column:
    """Return a column with the number of sorted ``boundaries`` that are less than or equal to the row's key."""
    boundary_bytes = np.array([boundary.to_bytes(16) for boundary in boundaries], "S16")

    def find_bucket(group: pa.Array, tie_breaker: pa.Array) -> pa.Array:
        keys = np.column_stack([group, tie_breaker]).view(np.uint64) ^ np.uint64(2**63)
        return pa.array(
            np.searchsorted(
                boundary_bytes, keys.astype(">u8").view("S16").ravel(), "right"
            ),
            pa.int32(),
        )

    return arrow_udf(find_bucket, "int")("key.group", "key.tie")


def _refine_cells(
    keys_df: DataFrame, bins: list[_KeyRange], probes_by_bin: dict[int, int]
) -> list[_KeyRange]:
    """Split the selected bins at evenly spaced probes, in one pass over the keys, and return the updated histogram."""
    probes = set()
    for index, count in probes_by_bin.items():
        first, end = bins[index].first_key, bins[index].last_key + 1
        probes.update(
            first + (end - first) * step // count for step in range(count + 1)
        )
    grouped = keys_df.withColumn(
        "cell", _bucket_index(sorted(probes - {2**128}))
    ).groupBy("cell")
    bin_stats = grouped.agg(
        F.min("key"), F.max("key"), F.count("*"), F.sum("size")
    ).collect()
    new_bins = [
        _KeyRange(_number(*first), _number(*last), rows, size)
        for _, first, last, rows, size in bin_stats
    ]
    last_keys = [bin_.last_key for bin_ in bins]
    refined_bins = [
        bin_
        for bin_ in new_bins
        if bisect_left(last_keys, bin_.first_key) in probes_by_bin
    ]
    return sorted(
        refined_bins
        + [bin_ for index, bin_ in enumerate(bins) if index not in probes_by_bin]
    )


def _choose_splitters(
    bins: list[_KeyRange], num_shards: int, target_error: float, max_error: float
) -> tuple[list[int], set[int]]:
    """Return the best start key so far for each shard after the first, and the indices of the bins to refine.

    Boundaries are placed between groups and refined until they are within ``target_error`` bytes of their target.
    A group is split only if the error would otherwise exceed ``max_error``.
    """
    offsets = list(accumulate((bin_.size for bin_ in bins), initial=0))
    inner_edges = (
        edge
        for edge in range(1, len(bins))
        if _extract_group(bins[edge - 1].last_key)
        < _extract_group(bins[edge].first_key)
    )
    group_edges = [0, *inner_edges, len(bins)]
    all_edges = range(len(offsets))

    def find_nearest_edge(edges: Sequence[int], target: float) -> int:
        index = bisect_left(edges, target, key=offsets.__getitem__)
        return min(
            edges[max(index - 1, 0) : index + 1],
            key=lambda edge: abs(offsets[edge] - target),
        )

    splitters, unresolved = [], set()
    for target in (offsets[-1] * shard / num_shards for shard in range(1, num_shards)):
        edge, target_bin = (
            find_nearest_edge(group_edges, target),
            bisect_left(offsets, target) - 1,
        )
        if (
            abs(offsets[edge] - target) > target_error
            and bins[target_bin].has_several_groups
        ):
            unresolved.add(target_bin)
        if abs(offsets[edge] - target) > max_error:
            first, end = (
                bisect_left(offsets, target + sign * max_error) for sign in (-1, 1)
            )
            nearby_bins = range(max(first - 1, 0), min(end, len(bins)))
            unresolved.update(i for i in nearby_bins if bins[i].has_several_groups)
            edge = find_nearest_edge(all_edges, target)
        if abs(offsets[edge] - target) > max_error:
            unresolved.add(target_bin)
        splitters.append(bins[edge].first_key if edge < len(bins) else 2**128)
    return sorted(splitters), {
        i for i in unresolved if bins[i].first_key < bins[i].last_key
    }


def _plan_ranges(
    keys_df: DataFrame, num_shards: int, tolerance: float
) -> list[tuple[int, int, int]]:
    """Return (first key, shard, first slot) for consecutive key ranges, each small enough for one task."""
    row_count, total_size, max_row_size, min_key, max_key = keys_df.agg(
        F.count("*"), F.sum("size"), F.max("size"), F.min("key"), F.max("key")
    ).first()
    if not row_count:
        return [(0, 0, 0)]
    target_error = tolerance * total_size / num_shards / 2
    max_error = max(target_error, max_row_size / 2)
    range_size = max(
        total_size
        / (_RANGES_PER_PARTITION * get_shuffle_partitions(keys_df.sparkSession)),
        2 * max_row_size,
    )

    bins = [_KeyRange(_number(*min_key), _number(*max_key), row_count, total_size)]
    splitters, unresolved = _choose_splitters(bins, num_shards, target_error, max_error)
    while unresolved:
        bins = _refine_cells(keys_df, bins, dict.fromkeys(unresolved, _PROBES_PER_CELL))
        splitters, unresolved = _choose_splitters(
            bins, num_shards, target_error, max_error
        )
    # Shard boundaries are final at this point, so they do not depend on the number of shuffle partitions.
    while oversized := [
        i
        for i, bin_ in enumerate(bins)
        if bin_.size > range_size and bin_.first_key < bin_.last_key
    ]:
        bins = _refine_cells(
            keys_df, bins, {i: int(4 * bins[i].size / range_size) for i in oversized}
        )

    ranges, shard, slot, current_size = [], -1, 0, 0
    for bin_ in bins:
        if (bin_shard := bisect_right(splitters, bin_.first_key)) > shard:
            shard, slot = bin_shard, 0
        if slot == 0 or current_size + bin_.size > range_size:
            ranges.append((bin_.first_key, shard, slot))
            current_size = 0
        slot = slot + bin_.rows
        current_size = current_size + bin_.size
    return ranges


def assign_shards(
    docs: DataFrame,
    num_shards: int,
    group: Column | None = None,
    tolerance: float = 0.002,
) -> DataFrame:
    """Add or replace the ``size``, ``shard`` and ``slot`` columns; ``slot`` is a gapless row index within the shard.

    A row's size is the UTF-8 byte length of its text plus 1; a null text counts as empty. Rows are ordered by
    ``group``, a 64-bit integer that defaults to a hash of the text, and then by ``doc_id``, with nulls first in both.
    A shard's size deviates from the mean by at most the fraction ``tolerance``, or by the largest row's size if that
    is greater. A group is split only when needed to meet this bound. Rows with the same group and id stay in one
    shard, in arbitrary order, regardless of their total size. Small inputs may leave some shards empty.
    """
    if num_shards < 1:
        raise ValueError("there must be at least one shard")
    ship_package(docs.sparkSession)
    text = coalesce(F.col("text").cast("string"), lit(""))
    key_cols = {
        "group": xxhash64(text) if group is None else group,
        "tie": F.col("doc_id"),
    }
    key = struct(
        *(
            coalesce(col.cast("long"), lit(-(2**63))).alias(name)
            for name, col in key_cols.items()
        )
    )
    size = octet_length(text).cast("long") + 1
    keyed_df = docs.select(
        struct("*").alias("row"), key.alias("key"), size.alias("size")
    )
    with materialized(keyed_df.drop("row")) as keys_df:
        first_keys, range_shards, first_slots = zip(
            *_plan_ranges(keys_df, num_shards, tolerance)
        )

    # Safe to broadcast: there are only a few ranges per shuffle partition and per shard, regardless of input size.
    ranges = pa.table(
        {
            "range": range(len(first_keys)),
            "shard": range_shards,
            "first_slot": first_slots,
        }
    )
    row_number = F.row_number().over(
        Window.partitionBy("range").orderBy("key.group", "key.tie")
    )
    ranked_df = (
        keyed_df.withColumn("range", _bucket_index(first_keys[1:]))
        .withColumn("in_range", row_number - 1)
        .join(broadcast(docs.sparkSession.createDataFrame(ranges)), "range")
    )
    row = (
        F.col("row")
        .withField("size", F.col("size"))
        .withField("shard", F.col("shard").cast("int"))
    )
    return ranked_df.select(
        row.withField("slot", F.col("first_slot") + F.col("in_range")).alias("row")
    ).select("row.*")


def write_shards(sharded_df: DataFrame, path: str) -> None:
    """Write the output of ``assign_shards`` to a new directory, partitioned by ``shard``, without another shuffle."""
    sharded_df.sortWithinPartitions("shard", "slot").write.parquet(
        path, partitionBy="shard"
    )
