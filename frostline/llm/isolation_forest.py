"""Isolation forest: outliers take fewer random splits to isolate than inliers (Liu, Ting and Zhou, 2008)."""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np


def average_path_length(num_points: int) -> float:
    """Return the expected number of random splits needed to isolate one of ``num_points`` points."""
    return 2 * sum(1 / k for k in range(2, num_points + 1))


@dataclass(frozen=True)
class IsolationForest:
    """Complete binary trees stored one per array row, where node ``i`` has children ``2i + 1`` and ``2i + 2``.

    Unsplit nodes have an infinite threshold, so their points follow the left child down to the last level.
    """

    features: np.ndarray
    thresholds: np.ndarray
    path_lengths: np.ndarray
    subsample: int

    @classmethod
    def fit(
        cls, points: np.ndarray, num_trees: int, subsample: int, seed: int = 0
    ) -> IsolationForest:
        """Fit each tree on its own random ``subsample`` of the points, limiting depth to that of a balanced tree."""
        rng = np.random.default_rng(seed)
        subsample = min(subsample, len(points))
        max_depth = math.ceil(math.log2(max(subsample, 2)))
        shape = (num_trees, 2 ** (max_depth + 1) - 1)
        features = np.zeros(shape, np.int64)
        thresholds = np.full(shape, np.inf)
        path_lengths = np.zeros(shape)

        def build_subtree(
            tree: int, node: int, depth: int, samples: np.ndarray
        ) -> None:
            splittable_features = np.flatnonzero((samples != samples[:1]).any(axis=0))
            if depth == max_depth or not len(splittable_features):
                path_lengths[tree, ((node + 1) << (max_depth - depth)) - 1] = (
                    depth + average_path_length(len(samples))
                )
                return
            feature = features[tree, node] = splittable_features[
                rng.integers(len(splittable_features))
            ]
            values = samples[:, feature]
            threshold = thresholds[tree, node] = rng.uniform(values.min(), values.max())
            build_subtree(tree, 2 * node + 1, depth + 1, samples[values <= threshold])
            build_subtree(tree, 2 * node + 2, depth + 1, samples[values > threshold])

        for tree in range(num_trees):
            build_subtree(tree, 0, 0, points[rng.permutation(len(points))[:subsample]])
        return cls(features, thresholds, path_lengths, subsample)

    def anomaly(self, points: np.ndarray) -> np.ndarray:
        """Return anomaly scores in (0, 1]. Shorter mean paths score higher; an average path scores about 0.5."""
        rows = np.arange(len(points))
        total_path_length = np.zeros(len(points))
        for features, thresholds, path_lengths in zip(
            self.features, self.thresholds, self.path_lengths
        ):
            nodes = np.zeros(len(points), np.int64)
            for _ in range(len(features).bit_length() - 1):
                nodes = (
                    2 * nodes + 1 + (points[rows, features[nodes]] > thresholds[nodes])
                )
            total_path_length += path_lengths[nodes]
        return 2 ** (
            -total_path_length
            / len(self.features)
            / max(average_path_length(self.subsample), 1)
        )
