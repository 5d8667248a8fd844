"""Exact Shapley values for tree ensembles, computed one Arrow batch at a time.

The value of a feature coalition is the expected output when splits on all other features follow both branches,
weighted by cover (Lundberg, Erion and Lee, 2018). This value is a sum over the leaves, and each leaf is a small
cooperative game among the features on its path. The game depends on a row only through its mismatch mask: the
features on which the row fails the path's split conditions. Each game is therefore solved once per mask pattern,
and the result is looked up for each row.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from itertools import islice

import numpy as np

from frostline.models.trees import LEAF, Ensemble, Tree

# Number of leaves accumulated per batch, which bounds memory usage for large trees.
_LEAF_BATCH_SIZE = 32


def shapley_values(ensemble: Ensemble, features: np.ndarray) -> np.ndarray:
    """Compute the (features, outputs, rows) Shapley values for a (features, rows) matrix."""
    values = np.zeros((features.shape[0], ensemble.width, features.shape[1]))
    max_path_features = min(len(features), max(tree.depth for tree in ensemble.trees))
    quadrature = np.polynomial.legendre.leggauss(max_path_features // 2 + 1)
    zero_masks = np.zeros(
        features.shape[1], np.min_scalar_type(2**max_path_features - 1)
    )
    leaf_paths = (
        path
        for tree in ensemble.trees
        for path in _iter_leaf_paths(tree, features, zero_masks)
    )
    gather_buffer = np.empty((_LEAF_BATCH_SIZE, features.shape[1]))

    while leaf_batch := list(islice(leaf_paths, _LEAF_BATCH_SIZE)):
        terms_by_feature = defaultdict(list)
        for outputs, cover_fractions, mismatch_masks in leaf_batch:
            patterns, pattern_indices = _index_mask_patterns(
                mismatch_masks, len(cover_fractions)
            )
            contributions = _leaf_shapley_values(
                np.array(list(cover_fractions.values())), patterns, *quadrature
            )
            for feature, contribution in zip(cover_fractions, contributions):
                terms_by_feature[feature].append(
                    (outputs, contribution, pattern_indices)
                )
        for feature, terms in terms_by_feature.items():
            for buffer_row, (_, contribution, pattern_indices) in zip(
                gather_buffer, terms
            ):
                contribution.take(pattern_indices, out=buffer_row, mode="wrap")
            leaf_outputs = np.array([outputs for outputs, _, _ in terms])
            values[feature] += np.einsum(
                "lo,lr->or", leaf_outputs, gather_buffer[: len(terms)]
            )
    return values / ensemble.divisor


def shapley_values_of(
    ensemble: Ensemble, features: np.ndarray, outputs: np.ndarray
) -> np.ndarray:
    """Compute the (features, rows) Shapley values for one output per row, given by its index in ``outputs``."""
    values = np.zeros(features.shape)
    for output in np.unique(outputs):
        row_mask = outputs == output
        values[:, row_mask] = shapley_values(
            ensemble.only_output(output), features.compress(row_mask, axis=1)
        )[:, 0]
    return values


def _iter_leaf_paths(
    tree: Tree, features: np.ndarray, zero_masks: np.ndarray
) -> Iterator[tuple]:
    """Yield each leaf's outputs, the cover fraction of each feature on its path, and the rows' mismatch masks.

    A mask has one bit per path feature, in path order, set if the row fails a split condition on that feature.
    """
    stack = [(0, {}, zero_masks)]
    while stack:
        node, cover_fractions, mismatch_masks = stack.pop()
        feature = tree.feature[node]
        if feature == LEAF:
            yield tree.outputs[node], cover_fractions, mismatch_masks
            continue
        bit = np.array(
            1 << [*cover_fractions, feature].index(feature), mismatch_masks.dtype
        )
        goes_right = features[feature] > tree.threshold[node]
        for child, is_mismatch in (
            (tree.left[node], goes_right),
            (tree.right[node], ~goes_right),
        ):
            fraction = (
                cover_fractions.get(feature, 1.0) * tree.cover[child] / tree.cover[node]
            )
            stack.append(
                (
                    child,
                    cover_fractions | {feature: fraction},
                    mismatch_masks | is_mismatch * bit,
                )
            )


def _index_mask_patterns(
    mismatch_masks: np.ndarray, num_path_features: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the patterns to solve (all, or only those observed for a long path) and each row's index into them."""
    if 2**num_path_features > len(mismatch_masks) // 4:
        return np.unique(mismatch_masks, return_inverse=True)
    return np.arange(2**num_path_features), mismatch_masks.astype(np.intp)


def _leaf_shapley_values(
    cover_fractions: np.ndarray,
    patterns: np.ndarray,
    points: np.ndarray,
    weights: np.ndarray,
) -> np.ndarray:
    """Compute the (path features, patterns) Shapley values for the probability of reaching one leaf.

    By Owen's multilinear extension (1972), a Shapley value is a feature's marginal contribution when each other
    feature is known with probability t, integrated over t from 0 to 1. The integrand is a polynomial of degree
    less than the number of path features, so Gauss-Legendre quadrature with a few points is exact.
    """
    mismatch_bits = (
        patterns >> np.arange(len(cover_fractions), dtype=patterns.dtype)[:, None] & 1
    )
    marginal_gain = (mismatch_bits == 0) - cover_fractions[:, None]
    pass_probs = (
        cover_fractions[:, None] + (points[:, None, None] + 1) / 2 * marginal_gain
    )
    leave_one_out_probs = pass_probs.prod(axis=1, keepdims=True) / pass_probs
    return marginal_gain * np.einsum("t,tfp->fp", weights / 2, leave_one_out_probs)
