"""Tree ensemble inference on binned rows. Matches the MLlib models without building a feature vector per row."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import RDD
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col

from frostline.fitting.binning import COMPACT, Binning, Block
from frostline.fitting.growing import TreeGrower, Node, TreeRouter
from frostline.models.trees import LEAF
from frostline.runtime import ship_package


def _class_probabilities(tree: Sequence[Node]) -> np.ndarray:
    """Return a tree's class probabilities, with shape (classes, nodes).

    As in MLlib's pruning, sibling leaves that predict the same class use their parent's probabilities.
    """
    is_leaf = [node.left == LEAF for node in tree]
    top_class = [node.sums.argmax() for node in tree]
    internal_nodes = [
        (node_id, node.left) for node_id, node in enumerate(tree) if node.left != LEAF
    ]
    for node_id, left in reversed(internal_nodes):
        is_leaf[node_id] = (
            is_leaf[left]
            and is_leaf[left + 1]
            and top_class[left] == top_class[left + 1]
        )
    probs = np.array([node.sums / (node.sums.sum() or 1) for node in tree])
    for node_id, left in internal_nodes:
        if is_leaf[node_id]:
            probs[left : left + 2] = probs[node_id]
    return probs.T.copy()


@dataclass(frozen=True)
class LocalEnsembleModel:
    """A random forest, or a boosted model with one sub-ensemble per output in ``parts``.

    Each tree is stored as a router and its node values, which have shape (outputs, nodes).
    """

    binning: Binning
    parts: Sequence[Sequence[tuple[TreeRouter, np.ndarray]]]
    is_boosted: bool

    @classmethod
    def of(
        cls,
        grower: TreeGrower,
        parts: Sequence[Sequence],
        weights: Sequence[float],
        is_boosted: bool,
    ) -> LocalEnsembleModel:
        """Build a model from the trees in ``parts``, scaling each tree by its entry in ``weights``."""

        def compile_tree(
            tree: Sequence[Node], weight: float
        ) -> tuple[TreeRouter, np.ndarray]:
            values = (
                _class_probabilities(tree)
                if grower.class_weights
                else np.array([[node.mean for node in tree]])
            )
            return TreeRouter.of(tree, grower.binning.splits), weight * values

        return cls(
            grower.binning,
            [list(map(compile_tree, trees, weights)) for trees in parts],
            is_boosted,
        )

    def outputs(self, bins: np.ndarray) -> np.ndarray:
        """Return predictions of shape (outputs, rows): class probabilities, or a single regression value per row."""
        sums = np.vstack(
            [
                sum(values.take(router.leaves(bins), 1) for router, values in part)
                for part in self.parts
            ]
        )
        if len(sums) == 1:
            return sums if self.is_boosted else sums / len(self.parts[0])
        with np.errstate(over="ignore"):
            scores = 1 - 1 / (1 + np.exp(2 * sums)) if self.is_boosted else sums
        total = scores.sum(axis=0)
        return np.divide(
            scores, total, out=np.full_like(scores, 1 / len(scores)), where=total > 0
        )

    def prediction(self, df: DataFrame) -> Column:
        """Return an array column of model outputs for ``df``, which must have the compact features column."""

        @arrow_udf("array<double>")
        def predict_batch(*columns: pa.Array) -> pa.Array:
            outputs = self.outputs(
                self.binning.bins([values.to_numpy() for values in columns])
            )
            offsets = np.arange(0, outputs.size + 1, len(outputs), dtype=np.int32)
            return pa.ListArray.from_arrays(offsets, outputs.T.ravel())

        ship_package(df.sparkSession)
        return predict_batch(
            *(col(COMPACT)[name] for name in df.schema[COMPACT].dataType.names)
        )

    def macro_f1(self, blocks: RDD[Block]) -> float:
        """Compute the macro-averaged F1 score of the predicted classes, treating 0 / 0 as 0."""

        def count_by_class(block: Block) -> np.ndarray:
            predicted = (probs := self.outputs(block.bins)).argmax(axis=0)
            label_arrays = predicted[predicted == block.labels], predicted, block.labels
            return np.array(
                [np.bincount(labels, minlength=len(probs)) for labels in label_arrays]
            )

        true_positives, predicted_counts, support = blocks.map(count_by_class).sum()
        return float(
            np.mean(2 * true_positives / np.maximum(predicted_counts + support, 1))
        )

    def rmse(self, blocks: RDD[Block]) -> float:
        """Compute the root mean squared error."""

        def compute_error_stats(block: Block) -> np.ndarray:
            return np.array(
                [
                    np.square(self.outputs(block.bins)[0] - block.labels).sum(),
                    len(block.labels),
                ]
            )

        sum_squared_error, num_rows = blocks.map(compute_error_stats).sum()
        return math.sqrt(sum_squared_error / num_rows)
