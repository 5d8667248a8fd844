"""Test tree predictions and Shapley values against brute-force reference implementations."""

import itertools
import math

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from frostline.models.shapley import shapley_values, shapley_values_of
from frostline.models.trees import LEAF, Ensemble, Tree

NUM_FEATURES = 4
FEATURE_VALUES = st.sampled_from([0.0, 1.0, 2.0])

# A leaf is (cover, outputs) and a split is (feature, threshold, left, right).
TREE_SHAPES = st.recursive(
    st.tuples(
        st.integers(1, 1_000), st.lists(st.floats(-5, 5), min_size=2, max_size=2)
    ),
    lambda children: st.tuples(
        st.integers(0, NUM_FEATURES - 1), FEATURE_VALUES, children, children
    ),
    max_leaves=20,
)


def build_tree(shape) -> Tree:
    nodes = []

    def add_node(subtree) -> int:
        index = len(nodes)
        nodes.append(None)
        if len(subtree) == 2:
            nodes[index] = (LEAF, 0.0, 0, 0, float(subtree[0]), subtree[1])
        else:
            left = add_node(subtree[2])
            right = add_node(subtree[3])
            nodes[index] = (
                *subtree[:2],
                left,
                right,
                nodes[left][4] + nodes[right][4],
                nodes[left][5],
            )
        return index

    add_node(shape)
    return Tree(*map(np.array, zip(*nodes)))


def expected_output(tree, row, coalition, node=0):
    feature = tree.feature[node]
    left = tree.left[node]
    right = tree.right[node]
    if feature == LEAF:
        return tree.outputs[node]
    if feature in coalition:
        return expected_output(
            tree,
            row,
            coalition,
            left if row[feature] <= tree.threshold[node] else right,
        )
    return (
        sum(
            tree.cover[c] * expected_output(tree, row, coalition, c)
            for c in (left, right)
        )
        / tree.cover[node]
    )


def brute_force_shapley_values(ensemble, row):
    values = np.zeros((NUM_FEATURES, ensemble.width))
    for permutation, tree in itertools.product(
        itertools.permutations(range(NUM_FEATURES)), ensemble.trees
    ):
        coalition_values = [
            expected_output(tree, row, permutation[:size])
            for size in range(NUM_FEATURES + 1)
        ]
        values[list(permutation)] += np.diff(coalition_values, axis=0)
    return values / math.factorial(NUM_FEATURES) / ensemble.divisor


@given(
    shapes=st.lists(TREE_SHAPES, min_size=1, max_size=4),
    rows=st.lists(
        st.lists(FEATURE_VALUES, min_size=NUM_FEATURES, max_size=NUM_FEATURES),
        min_size=1,
        max_size=3,
    ),
    copies=st.sampled_from([1, 100]),
    is_averaged=st.booleans(),
)
def test_values_equal_mean_marginal_contribution_over_all_permutations(
    shapes, rows, copies, is_averaged
):
    ensemble = Ensemble(list(map(build_tree, shapes)), is_averaged)
    features = np.array(rows * copies).T
    values = shapley_values(ensemble, features)
    outputs = ensemble.predict(features)
    for i, row in enumerate(rows):
        output_sum = sum(
            expected_output(tree, row, range(NUM_FEATURES)) for tree in ensemble.trees
        )
        assert outputs[:, i] == pytest.approx(output_sum / ensemble.divisor)
        assert values[:, :, i] == pytest.approx(
            brute_force_shapley_values(ensemble, row), abs=1e-10
        )


def test_stump_attributes_deviation_from_base_value_to_split_feature():
    stump = Ensemble([build_tree((0, 0.5, (75, [0.2]), (25, [0.8])))], is_averaged=True)
    values = shapley_values(stump, np.array([[0.0, 1.0], [7.0, 7.0]]))
    assert stump.base_values() == pytest.approx([0.35])
    assert values[:, 0] == pytest.approx(np.array([[-0.15, 0.45], [0, 0]]))


@pytest.mark.parametrize("depth", [8, 9, 30, 70])
def test_values_plus_base_value_sum_to_prediction_for_deep_trees(depth):
    rng = np.random.default_rng(depth)
    shape = (1, rng.random(2).tolist())
    for feature in range(depth):
        shape = (
            feature,
            0.95,
            shape,
            (int(rng.integers(1, 9)), rng.random(2).tolist()),
        )
    ensemble = Ensemble([build_tree(shape)], is_averaged=False)
    features = rng.random((depth, 200))
    reconstructed = (
        shapley_values(ensemble, features).sum(axis=0)
        + np.array(ensemble.base_values())[:, None]
    )
    assert reconstructed == pytest.approx(ensemble.predict(features), abs=1e-10)


def test_duplicate_rows_get_identical_values_for_selected_output():
    shape = (
        0,
        0.5,
        (1, 0.3, (3, [0.1, 0.9]), (7, [0.6, 0.4])),
        (2, 0.7, (11, [1.0, 0.0]), (2, [0.3, 0.7])),
    )
    ensemble = Ensemble([build_tree(shape)], is_averaged=True)
    features = np.tile(np.random.default_rng(0).random((3, 7)), 143)
    output_indices = np.tile([0, 1, 1, 0, 1, 0, 0], 143)
    values = shapley_values_of(ensemble, features, output_indices)
    assert (
        values
        == np.tile(
            shapley_values_of(ensemble, features[:, :7], output_indices[:7]), 143
        )
    ).all()
    assert values == pytest.approx(
        shapley_values(ensemble, features)[
            :, output_indices, np.arange(len(output_indices))
        ]
    )
