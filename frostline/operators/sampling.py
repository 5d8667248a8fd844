"""Exact-size random splits that are independent of row order, partitioning and cluster size.

Each row gets a seeded 64-bit hash of its ID, and distinct IDs never collide. Exact split sizes then require
only the k-th smallest hash in each class. A few passes of small histograms find it (radix select), after which
the split is a per-row comparison, so the rows themselves are never sorted or shuffled. The input is scanned
once per pass and should be cheap to read.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Callable
from fractions import Fraction
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, shiftright, when, xxhash64

from frostline.functions.numeric import sum_columns, any_of
from frostline.runtime import collect_bounded

DEFAULT_SEED = 42
DEFAULT_TEST_FRACTION = 0.2
DEFAULT_NUM_FOLDS = 3

_BITS_PER_PASS = 10
_MAX_HISTOGRAM_ROWS = 1_000_000

Histogram = dict[object, list[tuple[int, int]]]


class _RankLocation(NamedTuple):
    """The location of a target hash: its bucket's bit prefix, its rank within the bucket, and the bucket size."""

    prefix: int
    rank: int
    draws: int


def _build_prefix_histogram(hashes: DataFrame, shift: int) -> Histogram:
    """Return sorted (prefix, count) pairs per stratum, where a prefix is the hash without its lowest ``shift`` bits."""
    counts = hashes.groupBy("stratum", shiftright("draw", shift)).count()
    histogram = defaultdict(list)
    for stratum, prefix, count in collect_bounded(
        counts, _MAX_HISTOGRAM_ROWS, "sampling buckets"
    ):
        histogram[stratum].append((prefix, count))
    return {stratum: sorted(buckets) for stratum, buckets in histogram.items()}


def _locate_rank(buckets: list[tuple[int, int]], rank: int) -> _RankLocation:
    for prefix, count in buckets:
        if rank <= count:
            return _RankLocation(prefix, rank, count)
        rank -= count
    raise RuntimeError("the rows changed while they were being split")


def _assign_stratified_buckets(
    df: DataFrame,
    stratum: Column,
    row_hash: Column,
    get_boundary_ranks: Callable[[dict], dict[object, list[int]]],
) -> Column:
    """Return each row's bucket index: the number of its stratum's boundaries that precede it in hash order.

    ``get_boundary_ranks`` maps the stratum sizes to the number of rows before each boundary.
    """
    hashes = df.select(stratum.alias("stratum"), row_hash.alias("draw"))
    shift = 64 - _BITS_PER_PASS
    histogram = _build_prefix_histogram(hashes, shift)
    ranks = get_boundary_ranks(
        {
            name: sum(count for _, count in buckets)
            for name, buckets in histogram.items()
        }
    )
    locations = {
        (name, rank): _locate_rank(histogram[name], rank)
        for name in ranks
        for rank in ranks[name]
        if rank
    }

    while locations and shift:
        has_large_bucket = (
            max(location.draws for location in locations.values()) > 2**_BITS_PER_PASS
        )
        step_bits = min(shift, _BITS_PER_PASS) if has_large_bucket else shift
        is_candidate = any_of(
            col("stratum").eqNullSafe(name)
            & (shiftright("draw", shift) == location.prefix)
            for (name, _), location in locations.items()
        )
        shift -= step_bits
        histogram = _build_prefix_histogram(hashes.filter(is_candidate), shift)
        locations = {
            (name, rank): _locate_rank(
                [b for b in histogram[name] if b[0] >> step_bits == location.prefix],
                location.rank,
            )
            for (name, rank), location in locations.items()
        }

    bucket_index = lit(None).cast("int")
    for name, boundary_ranks in ranks.items():
        boundaries_exceeded = sum_columns(
            (row_hash > locations[name, rank].prefix).cast("int") if rank else lit(1)
            for rank in boundary_ranks
        )
        bucket_index = when(stratum.eqNullSafe(name), boundaries_exceeded).otherwise(
            bucket_index
        )
    return bucket_index


def _seeded_hash(id_column: str, namespace: str, seed: int) -> Column:
    return xxhash64(lit(f"{namespace}:{seed}"), id_column)


def allocate_holdout_quotas(
    class_sizes: dict[object, int], fraction: float
) -> dict[object, int]:
    """Allocate ``fraction`` of all rows, rounded up, across the classes using the largest remainder method."""
    total = sum(class_sizes.values())
    holdout_size = math.ceil(Fraction(str(fraction)) * total)
    quotas = {name: size * holdout_size // total for name, size in class_sizes.items()}
    classes_by_remainder = sorted(
        class_sizes,
        key=lambda name: (-(class_sizes[name] * holdout_size % total), str(name)),
    )
    for name in classes_by_remainder[: holdout_size - sum(quotas.values())]:
        quotas[name] += 1
    return quotas


def with_split(
    df: DataFrame,
    label_column: str = "spoilage_risk",
    id_column: str = "shipment_id",
    test_share: float = DEFAULT_TEST_FRACTION,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Add a ``split`` column (``train`` or ``test``), stratified by label. ``id_column`` must be unique."""
    if not 0 <= test_share <= 1:
        raise ValueError(f"test_share must lie from 0 to 1, not {test_share}")

    def get_boundary_ranks(stratum_sizes: dict) -> dict:
        return {
            name: [quota]
            for name, quota in allocate_holdout_quotas(
                stratum_sizes, test_share
            ).items()
        }

    bucket_index = _assign_stratified_buckets(
        df,
        col(label_column),
        _seeded_hash(id_column, "split", seed),
        get_boundary_ranks,
    )
    return df.withColumn("split", when(bucket_index == 0, "test").otherwise("train"))


def assign_fold_index(
    df: DataFrame,
    label_column: str | None = None,
    id_column: str = "shipment_id",
    folds: int = DEFAULT_NUM_FOLDS,
    seed: int = DEFAULT_SEED,
) -> Column:
    """Return each row's zero-based fold index. Fold sizes differ by at most 1: per label if given, otherwise overall."""
    if folds < 2:
        raise ValueError(f"there must be at least 2 folds, not {folds}")

    def get_boundary_ranks(stratum_sizes: dict) -> dict:
        return {
            name: [size * i // folds for i in range(1, folds)]
            for name, size in stratum_sizes.items()
        }

    stratum = col(label_column) if label_column else lit("all")
    return _assign_stratified_buckets(
        df,
        stratum,
        _seeded_hash(id_column, "class folds" if label_column else "plain folds", seed),
        get_boundary_ranks,
    )


def with_folds(
    df: DataFrame, folds: int = DEFAULT_NUM_FOLDS, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Add ``class_fold``, stratified by risk label, and ``plain_fold``, which is unstratified."""
    return df.withColumns(
        {
            "class_fold": assign_fold_index(
                df, "spoilage_risk", folds=folds, seed=seed
            ),
            "plain_fold": assign_fold_index(df, folds=folds, seed=seed),
        }
    )
