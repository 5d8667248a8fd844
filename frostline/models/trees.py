"""Array-based decision trees, evaluated one Arrow batch at a time."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

LEAF = -1


class Tree(NamedTuple):
    """A decision tree as parallel arrays with one entry per node, root first. Rows go left if value <= threshold.

    ``feature`` is a vocabulary index or ``LEAF``, ``cover`` is the node's total training weight, and
    ``outputs`` is a (nodes, outputs) array that is only meaningful for leaves.
    """

    feature: np.ndarray
    threshold: np.ndarray
    left: np.ndarray
    right: np.ndarray
    cover: np.ndarray
    outputs: np.ndarray

    @property
    def depth(self) -> int:
        """The number of splits on the longest path."""
        depth, level = 0, np.array([0])
        while (level := level[self.feature[level] != LEAF]).size:
            depth = depth + 1
            level = np.concatenate([self.left[level], self.right[level]])
        return depth

    def leaves(self, features: np.ndarray) -> np.ndarray:
        """Return the leaf index for each column of a (features, rows) matrix, advancing all rows level by level."""
        row_indices = np.arange(features.shape[1])
        flat_values = features.ravel()
        feature_offsets = np.maximum(self.feature, 0).astype(np.intp) * len(row_indices)
        # Leaves point to themselves, so rows that reach a shallow leaf stay there for the remaining iterations.
        children = np.where(
            self.feature == LEAF, np.arange(len(self.feature)), [self.left, self.right]
        ).T.ravel()
        nodes = np.zeros_like(row_indices)
        for _ in range(self.depth):
            nodes = children[
                2 * nodes
                + (
                    flat_values[feature_offsets[nodes] + row_indices]
                    > self.threshold[nodes]
                )
            ]
        return nodes

    def mean_outputs(self) -> np.ndarray:
        """Return the expected outputs with no features known: the cover-weighted mean of the leaf outputs."""
        is_leaf = self.feature == LEAF
        return np.average(self.outputs[is_leaf], axis=0, weights=self.cover[is_leaf])


def group_trees(node_counts: Sequence[int], max_nodes: int) -> list[slice]:
    """Group consecutive trees into slices of at most ``max_nodes`` nodes; an oversized tree gets its own slice."""
    starts, group_nodes = [0], 0
    for tree_index, num_nodes in enumerate(node_counts):
        if group_nodes and group_nodes + num_nodes > max_nodes:
            starts.append(tree_index)
            group_nodes = 0
        group_nodes += num_nodes
    return list(map(slice, starts, [*starts[1:], len(node_counts)]))


class Ensemble(NamedTuple):
    """A tree ensemble whose outputs are averaged (random forest) or summed (boosting)."""

    trees: Sequence[Tree]
    is_averaged: bool

    @property
    def width(self) -> int:
        """The number of outputs: one per risk class, or one for hours."""
        return self.trees[0].outputs.shape[1]

    @property
    def divisor(self) -> int:
        """The divisor for the summed tree outputs: the number of trees if averaged, otherwise 1."""
        return len(self.trees) if self.is_averaged else 1

    @property
    def used_features(self) -> list[int]:
        """The sorted indices of the features used in at least one split."""
        return sorted(
            set(np.concatenate([tree.feature for tree in self.trees]).tolist()) - {LEAF}
        )

    def renumbered(self) -> Ensemble:
        """Return a copy with feature indices remapped to a matrix containing only the used features."""
        used_indices = self.used_features
        remapped = [
            np.where(
                tree.feature == LEAF, LEAF, np.searchsorted(used_indices, tree.feature)
            )
            for tree in self.trees
        ]
        return self._replace(
            trees=[
                tree._replace(feature=indices)
                for tree, indices in zip(self.trees, remapped)
            ]
        )

    def predict(self, features: np.ndarray) -> np.ndarray:
        """Compute the (outputs, rows) predictions for a (features, rows) matrix."""
        total = np.zeros((self.width, features.shape[1]))
        for tree in self.trees:
            total += tree.outputs.T.take(tree.leaves(features), axis=1, mode="wrap")
        return total / self.divisor

    def base_values(self) -> list[float]:
        """Return the expected outputs with no features known, which are the baseline for Shapley values."""
        return (sum(tree.mean_outputs() for tree in self.trees) / self.divisor).tolist()

    def only_output(self, output_index: int) -> Ensemble:
        """Return a copy of the ensemble restricted to a single output."""
        return self._replace(
            trees=[
                tree._replace(outputs=tree.outputs[:, [output_index]])
                for tree in self.trees
            ]
        )
