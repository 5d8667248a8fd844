"""Bin training rows and pack them into blocks, using about 30 bytes per row regardless of the number of trees."""

from __future__ import annotations

import math
import pickle
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property
from itertools import islice
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import RDD
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, pmod, xxhash64

from frostline.models.trees import LEAF
from frostline.runtime import ship_package

# Struct column of category codes and numeric features. Its ``levels`` metadata holds each category's cardinality.
COMPACT = "compact_features"

# Candidate thresholds per numeric feature, and the sample size used to compute them (the same as MLlib's).
BINS = 64
THRESHOLD_ROWS = 10_000

ROWS_PER_TASK = 4_000_000
_BATCHES_PER_BLOCK = 4

# Repartitioning moves whole blocks, so cap their size such that a full task gets at least this many.
_BLOCKS_PER_TASK = 100


class Block(NamedTuple):
    """A batch of rows: ``bins`` of shape (columns, rows), ``labels``, and id hashes for sampling (``draws``)."""

    bins: np.ndarray
    labels: np.ndarray
    draws: np.ndarray


class Splits(NamedTuple):
    """Candidate splits, one per bin. Rows whose bin in ``column`` is between ``low`` and ``high`` go right.

    This is equivalent to ``feature > threshold``. The first bin of each column is a placeholder, not a valid split.
    """

    column: np.ndarray
    low: np.ndarray
    high: np.ndarray
    feature: np.ndarray
    threshold: np.ndarray


def _compute_thresholds(sample: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Return midpoints of adjacent values that split the sample into at most ``BINS`` bins of similar weight."""
    values, inverse = np.unique(sample, return_inverse=True)
    midpoints = (values[:-1] + values[1:]) / 2
    if len(values) <= BINS:
        return midpoints
    thresholds = []
    value_weights = np.bincount(inverse, weights)
    weight_per_bin = weights.sum() / BINS
    for midpoint, cumulative_weight in zip(
        midpoints, (value_weights.cumsum() - value_weights / 2)[1:]
    ):
        if cumulative_weight > (len(thresholds) + 1) * weight_per_bin:
            thresholds.append(midpoint)
    return np.array(thresholds)


def _iter_block_tables(
    batches: Iterator[pa.RecordBatch], max_rows: int
) -> Iterator[pa.Table]:
    while batch_group := list(islice(batches, _BATCHES_PER_BLOCK)):
        table = pa.Table.from_batches(batch_group)
        yield from (
            table.slice(start, max_rows) for start in range(0, len(table), max_rows)
        )


def in_threshold_sample(rows: int, seed: int) -> Column:
    """Return a predicate that selects the sample used to compute thresholds, given the total row count ``rows``."""
    return (
        pmod(xxhash64(lit(f"thresholds:{seed}"), "shipment_id"), lit(rows))
        < THRESHOLD_ROWS
    )


@dataclass(frozen=True)
class Binning:
    """Bin definitions for the compact feature columns.

    A categorical column represents all of its one-hot indicators, with bin 0 meaning that none is set.
    """

    levels: Sequence[int]
    thresholds: Sequence[np.ndarray]

    @classmethod
    def fit(
        cls, train_df: DataFrame, rows: int, seed: int, weight: Column | float = 1.0
    ) -> Binning:
        """Compute bin thresholds from a sample of ``train_df``, whose row count is ``rows``."""
        compact_field = train_df.schema[COMPACT]
        levels = compact_field.metadata["levels"]
        numeric_cols = [
            F.col(COMPACT)[name].cast("double")
            for name in compact_field.dataType.names[len(levels) :]
        ]
        is_sampled = in_threshold_sample(rows, seed)
        weights, *sample = (
            train_df.filter(is_sampled)
            .select(lit(weight), *numeric_cols)
            .toArrow()
            .columns
        )
        return cls(
            levels,
            [
                _compute_thresholds(values.to_numpy(), weights.to_numpy())
                for values in sample
            ],
        )

    @classmethod
    def finest(cls, binnings: Sequence[Binning]) -> Binning:
        """Return a binning with the union of all thresholds, whose bins can be merged into those of any input."""
        column_thresholds = zip(*(binning.thresholds for binning in binnings))
        return cls(
            binnings[0].levels,
            [np.unique(np.concatenate(cuts)) for cuts in column_thresholds],
        )

    def merging(self, finer: Binning) -> list[np.ndarray]:
        """Return a lookup array per column that maps the bins of ``finer`` to the bins of this binning."""
        category_maps = [np.arange(cardinality + 1) for cardinality in self.levels]
        numeric_maps = [
            coarse.searchsorted([*fine, np.inf])
            for coarse, fine in zip(self.thresholds, finer.thresholds)
        ]
        return [bins.astype(self.bin_type) for bins in (*category_maps, *numeric_maps)]

    @property
    def features(self) -> int:
        """The length of a row's feature vector."""
        return sum(self.levels) + len(self.thresholds)

    @cached_property
    def starts(self) -> np.ndarray:
        """The offset of each column in the flattened bin array, followed by the total number of bins."""
        return np.cumsum(
            [
                0,
                *(
                    max_bin + 1
                    for max_bin in (*self.levels, *map(len, self.thresholds))
                ),
            ]
        )

    @cached_property
    def bin_type(self) -> np.dtype:
        """The smallest dtype that can hold every bin index."""
        return np.min_scalar_type(max(BINS, *self.levels, *map(len, self.thresholds)))

    @cached_property
    def splits(self) -> Splits:
        """The candidate splits, in bin order."""
        candidates, feature = [], 0
        for column, cardinality in enumerate(self.levels):
            candidates.append((column, 0, 0, LEAF, 0.0))
            candidates += [
                (column, code + 1, code + 1, feature + code, 0.5)
                for code in range(cardinality)
            ]
            feature += cardinality
        for column, cuts in enumerate(self.thresholds, start=len(self.levels)):
            candidates.append((column, 0, 0, LEAF, 0.0))
            candidates += [
                (column, i + 1, len(cuts), feature, cut) for i, cut in enumerate(cuts)
            ]
            feature += 1
        splits = Splits(*map(np.array, zip(*candidates)))
        return splits._replace(
            low=splits.low.astype(self.bin_type), high=splits.high.astype(self.bin_type)
        )

    def bins(self, columns: Sequence[np.ndarray]) -> np.ndarray:
        """Convert compact feature columns to bin indices of shape (columns, rows)."""
        category_codes = columns[: len(self.levels)]
        numeric_values = columns[len(self.levels) :]
        bins = [
            *(code + 1 for code in category_codes),
            *map(np.searchsorted, self.thresholds, numeric_values),
        ]
        return np.array(bins, self.bin_type)

    def blocks(
        self, train_df: DataFrame, rows: int, label: Column, seed: int
    ) -> RDD[Block]:
        """Bin ``train_df`` and pack it into an RDD of blocks. A struct ``label`` becomes a NumPy record array.

        Every task emits full histograms, so the partition count is kept as low as the row count allows. Blocks are
        repartitioned evenly regardless of the input partitioning, and later jobs reuse the shuffle output.
        """
        max_block_rows = math.ceil(ROWS_PER_TASK / _BLOCKS_PER_TASK)

        def pack_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for table in _iter_block_tables(batches, max_block_rows):
                labels, id_hashes, *compact = table.columns
                label_fields, features = (
                    [col.to_numpy() for col in group]
                    for group in (labels.flatten(), compact)
                )
                if not all(
                    np.isfinite(values).all() for values in (*label_fields, *features)
                ):
                    raise ValueError(
                        "the features and labels of training rows must be finite"
                    )
                if pa.types.is_struct(labels.type):
                    label_fields = [
                        np.rec.fromarrays(
                            label_fields, names=[field.name for field in labels.type]
                        )
                    ]
                arrays = (
                    self.bins(features),
                    *label_fields,
                    id_hashes.to_numpy().view(np.uint64),
                )
                yield pa.record_batch({"block": [pickle.dumps(arrays)]})

        ship_package(spark := train_df.sparkSession)
        num_cores = spark.sparkContext.defaultParallelism
        id_hash = xxhash64(lit(f"trees:{seed}"), "shipment_id")
        input_df = train_df.select(
            label.alias("label"), id_hash.alias("draw"), f"{COMPACT}.*"
        )
        num_partitions = num_cores * math.ceil(rows / (num_cores * ROWS_PER_TASK))
        packed_df = input_df.mapInArrow(pack_blocks, "block binary").repartition(
            num_partitions
        )
        return packed_df.rdd.map(lambda row: Block(*pickle.loads(row.block)))


def max_concurrent_fits(spark: SparkSession, rows: int, most: int = 8) -> int:
    """Return how many fits (1 to ``most``) can run concurrently, caching at most ``ROWS_PER_TASK`` rows per core."""
    return max(
        1,
        min(
            most, spark.sparkContext.defaultParallelism * ROWS_PER_TASK // max(rows, 1)
        ),
    )
