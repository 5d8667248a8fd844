"""Apply a tree ensemble to DataFrames, producing prediction and Shapley value columns.

Only the numeric features and three category codes are sent to the Python workers, as Arrow batches; all other
columns stay in the JVM. Expressing the trees as nested CASE expressions is no faster: the generated code for
even a small forest exceeds the JVM's method size limit for JIT compilation.

The UDFs are marked non-deterministic only so that the optimizer evaluates each once per row and does not
inline it into downstream filters.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf

from frostline import models
from frostline.functions.features import is_complete
from frostline.models.shapley import shapley_values, shapley_values_of
from frostline.models.trees import Ensemble, group_trees
from frostline.operators.encoding import Vocabulary

# Maximum number of nodes collected or sent to the workers at once. Each node takes about 50 to 70 bytes.
MAX_NODES = 10_000_000

# Pickle the model code by value with each task, so executors do not need this package installed.
cloudpickle.register_pickle_by_value(models)


class _Evaluator(NamedTuple):
    """Executor-side model state: groups of trees and the mapping from batch columns to the features they use.

    Each entry in ``sources`` is a batch column index and, for a one-hot feature, its category code. The trees'
    feature indices refer to ``sources``, so a large vocabulary uses no extra memory here. Outputs and Shapley
    values are both summed across the groups and then divided by ``divisor``.
    """

    groups: Sequence[Ensemble | Broadcast]
    divisor: int
    sources: Sequence[tuple[int, int | None]]

    def _combined(
        self, group_fn: Callable[..., np.ndarray], *args: np.ndarray
    ) -> np.ndarray:
        groups = (
            group.value if isinstance(group, Broadcast) else group
            for group in self.groups
        )
        return sum(group_fn(group, *args) for group in groups) / self.divisor

    def features(self, batch: Sequence[pa.Array]) -> np.ndarray:
        """Build the (features, rows) matrix for a batch."""
        columns = [values.to_numpy(zero_copy_only=False) for values in batch]
        features = [
            columns[index] if code is None else columns[index] == code
            for index, code in self.sources
        ]
        return np.array(features, np.float64).reshape(
            len(self.sources), len(columns[0])
        )

    def outputs(self, batch: Sequence[pa.Array]) -> np.ndarray:
        """Compute the (outputs, rows) predictions."""
        return self._combined(Ensemble.predict, self.features(batch))

    def impacts(self, batch: Sequence[pa.Array]) -> np.ndarray:
        """Compute the (features, outputs, rows) Shapley values."""
        return self._combined(shapley_values, self.features(batch))

    def impacts_on(
        self, output_indices: pa.Array, batch: Sequence[pa.Array]
    ) -> np.ndarray:
        """Compute the (features, rows) Shapley values for each row's selected output."""
        return self._combined(
            shapley_values_of, self.features(batch), output_indices.to_numpy()
        )


def _to_equal_length_lists(
    values: pa.Array | np.ndarray, num_rows: int, absent: pa.Array | None = None
) -> pa.Array:
    offsets = np.arange(num_rows + 1, dtype=np.int32) * (
        len(values) // max(num_rows, 1)
    )
    return pa.ListArray.from_arrays(offsets, values, mask=absent)


def _matrix_to_list_array(
    matrix: np.ndarray, absent: pa.Array | None = None
) -> pa.Array:
    """Convert each matrix column to an Arrow list, using ``absent`` as the null mask."""
    return _to_equal_length_lists(matrix.T.ravel(), matrix.shape[1], absent)


@dataclass(frozen=True)
class TreeModel:
    """A tree ensemble and the vocabulary that its feature indices refer to."""

    ensemble: Ensemble
    vocabulary: Vocabulary

    @property
    def used_features(self) -> list[str]:
        """The names of the features used in at least one split."""
        names = self.vocabulary.names
        return [names[index] for index in self.ensemble.used_features]

    @cached_property
    def _evaluator(self) -> _Evaluator:
        sources = self.vocabulary.sources
        trees = self.ensemble.renumbered().trees
        tree_slices = group_trees([len(tree.feature) for tree in trees], MAX_NODES)
        groups = [
            Ensemble(trees[tree_slice], is_averaged=False) for tree_slice in tree_slices
        ]
        if len(groups) > 1:
            groups = list(map(SparkSession.active().sparkContext.broadcast, groups))
        return _Evaluator(
            groups,
            self.ensemble.divisor,
            [sources[index] for index in self.ensemble.used_features],
        )

    def outputs(self) -> Column:
        """Return an array column of raw model outputs, null for incomplete rows."""
        evaluator = self._evaluator

        @arrow_udf("array<double>")
        def tree_outputs(*columns: pa.Array) -> pa.Array:
            return _matrix_to_list_array(
                evaluator.outputs(columns[1:]), absent=columns[0]
            )

        return tree_outputs.asNondeterministic()(
            ~is_complete(), *self.vocabulary.compact_columns
        )

    def impacts(self) -> Column:
        """Return a flat array of Shapley values, ordered by used feature and then output. Rows must be complete."""
        evaluator = self._evaluator

        @arrow_udf("array<double>")
        def tree_impacts(*columns: pa.Array) -> pa.Array:
            return _to_equal_length_lists(
                np.moveaxis(evaluator.impacts(columns), -1, 0).ravel(), len(columns[0])
            )

        return tree_impacts.asNondeterministic()(*self.vocabulary.compact_columns)

    def impacts_on(self, output_index: Column) -> Column:
        """Return each vocabulary feature's Shapley value for the row's selected output. Rows must be complete."""
        evaluator = self._evaluator
        used_indices = self.ensemble.used_features
        num_features = len(self.vocabulary.names)

        @arrow_udf("array<double>")
        def tree_impacts_on_output(*columns: pa.Array) -> pa.Array:
            impacts = np.zeros((num_features, len(columns[0])))
            impacts[used_indices] = evaluator.impacts_on(columns[0], columns[1:])
            return _matrix_to_list_array(impacts)

        return tree_impacts_on_output.asNondeterministic()(
            output_index, *self.vocabulary.compact_columns
        )

    def largest_impacts_on(
        self, output_index: Column, top_k: int, rank_decimals: int
    ) -> Column:
        """Return the top used features by absolute impact on the selected output, breaking ties by name.

        Each array element is a struct of ``feature`` and ``impact``.
        """
        evaluator = self._evaluator
        names = self.used_features
        name_order = sorted(range(len(names)), key=names.__getitem__)

        @arrow_udf("array<struct<feature: string, impact: double>>")
        def largest_tree_impacts(*columns: pa.Array) -> pa.Array:
            impacts = evaluator.impacts_on(columns[0], columns[1:])[name_order].T
            top_indices = np.argsort(
                -np.abs(impacts).round(rank_decimals), kind="stable"
            )[:, :top_k]
            features = pa.array(sorted(names), pa.string()).take(top_indices.ravel())
            fields = [
                features,
                np.take_along_axis(impacts, top_indices, axis=1).ravel(),
            ]
            return _to_equal_length_lists(
                pa.StructArray.from_arrays(fields, ["feature", "impact"]), len(impacts)
            )

        return largest_tree_impacts.asNondeterministic()(
            output_index, *self.vocabulary.compact_columns
        )

    def impact_sums(self, complete_df: DataFrame) -> DataFrame:
        """Return the row count, sum and sum of squares of impact magnitudes per Arrow batch and used feature.

        A row's impact magnitude is its mean absolute Shapley value across outputs. Pre-aggregating within the
        task avoids returning or shuffling rows x features x classes values.
        """
        evaluator = self._evaluator
        names = self.used_features

        def sum_impacts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                magnitudes = np.abs(evaluator.impacts(batch.columns)).mean(axis=1)
                yield pa.record_batch(
                    {
                        "feature": pa.array(names, pa.string()),
                        "rows": np.full(len(names), batch.num_rows),
                        "total": magnitudes.sum(axis=1),
                        "squares": np.square(magnitudes).sum(axis=1),
                    }
                )

        input_cols = [
            column.alias(f"input_{i}")
            for i, column in enumerate(self.vocabulary.compact_columns)
        ]
        output_schema = "feature string, rows long, total double, squares double"
        return complete_df.select(*input_cols).mapInArrow(sum_impacts, output_schema)
