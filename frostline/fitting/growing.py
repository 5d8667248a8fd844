"""Histogram-based training of random forests and gradient-boosted trees on large datasets.

Each tree level is one Spark job: tasks aggregate their blocks by node and bin, the histograms are reduced by tree,
and the best split of each node is collected. Only the smaller of two siblings is aggregated; the other's histogram
is derived by subtraction from the parent's. Row sampling is based on the row id, so it is independent of partitioning.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass, field
from functools import partial
from typing import NamedTuple

import numpy as np
from pyspark import RDD, StorageLevel

from frostline.fitting.binning import Binning, Block, Splits
from frostline.models.trees import LEAF

# Maximum (node, bin) cells that a task holds at once, at up to 24 bytes each. Wider levels take several jobs.
# The same limit applies to cached parent histograms; beyond it, both siblings are aggregated directly.
MAX_CELLS = 2_000_000

# Recompute predictions from the base blocks at this interval of boosting rounds to keep the RDD lineage short.
ROUNDS_PER_LINEAGE = 40

# Lookup tables indexed by 16 random bits, used to determine how many times a row appears in a tree's sample.
_CHANCES = (np.arange(2**16) + 0.5) / 2**16
_BOOTSTRAP = (
    np.cumsum([1 / math.e / math.factorial(k) for k in range(12)])
    .searchsorted(_CHANCES)
    .astype(np.uint8)
)

# The top levels have so few nodes that evaluating every split is cheaper than per-row lookups, and ids fit in a byte.
_SWEPT_LEVELS = 7

# Gains below this fraction of the squared mean are treated as floating-point noise.
_NOISE = 1e-20

# A difference of two sums below this fraction of their magnitude is treated as cancellation error.
_CANCELLED = 1e-12


@dataclass(slots=True)
class Node:
    """A tree node. A tree is a list of nodes with the root first, and the right child is at index ``left + 1``.

    ``sums`` holds the total weight per class (classification) or the weighted sum of the targets (regression).
    """

    rows: float = 0.0
    weight: float = 0.0
    sums: np.ndarray = field(default_factory=lambda: np.zeros(1))
    depth: int = 0
    split: int = 0
    gain: float = 0.0
    left: int = LEAF

    @property
    def mean(self) -> float:
        """The mean target value of a regression tree node."""
        return float(self.sums[0] / self.weight) if self.weight else 0.0


class _PendingNode(NamedTuple):
    """A node awaiting aggregation, with an optional ``sibling`` to derive from the ``parent`` histogram."""

    place: int
    sibling: int | None = None
    parent: np.ndarray | None = None


class TreeRouter(NamedTuple):
    """Array representation of a tree for vectorized traversal.

    A leaf is its own left child and routes no bins right, so rows that reach a shallow leaf stay there.
    """

    column: np.ndarray
    low: np.ndarray
    width: np.ndarray
    left: np.ndarray
    depth: int

    @classmethod
    def of(cls, tree: Sequence[Node], splits: Splits) -> TreeRouter:
        split_ids, left = np.array([(node.split, node.left) for node in tree]).T
        width = (splits.high - splits.low + 1)[split_ids] * (left != LEAF)
        left = np.where(left == LEAF, np.arange(len(tree)), left)
        return cls(
            splits.column[split_ids], splits.low[split_ids], width, left, tree[-1].depth
        )

    def leaves(self, bins: np.ndarray) -> np.ndarray:
        """Return the leaf id of each row. Bins are unsigned, so those below ``low`` wrap around past any width."""
        row_ids = np.arange(bins.shape[1])
        offsets = self.column * bins.shape[1]
        node_ids = np.broadcast_to(
            self._swept(bins, 0, _SWEPT_LEVELS), row_ids.shape
        ).astype(np.intp)
        for _ in range(_SWEPT_LEVELS, self.depth):
            goes_right = bins.take(offsets.take(node_ids) + row_ids) - self.low.take(
                node_ids
            ) < self.width.take(node_ids)
            node_ids = self.left.take(node_ids) + goes_right
        return node_ids

    def _swept(self, bins: np.ndarray, node_id: int, levels: int) -> np.ndarray:
        """Return each row's node ``levels`` levels below ``node_id`` by evaluating every split on whole columns."""
        if not levels or self.left[node_id] == node_id:
            return np.uint8(node_id)
        left, right = (
            self._swept(bins, self.left[node_id] + side, levels - 1) for side in (0, 1)
        )
        goes_right = (
            bins[self.column[node_id]] - self.low[node_id] < self.width[node_id]
        )
        return left ^ (goes_right.view(np.uint8) * (left ^ right))


@dataclass(frozen=True)
class TreeGrower:
    """Grows decision trees, splitting on Gini impurity if ``class_weights`` is set and on variance otherwise."""

    binning: Binning
    max_depth: int
    min_leaf_rows: int
    features_per_node: int
    seed: int
    class_weights: Sequence[float] = ()

    def forest(self, blocks: RDD[Block], trees: int) -> list[list[Node]]:
        """Train a random forest, fitting each tree on its own bootstrap sample."""
        blocks.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            return self._grow(
                blocks.map(lambda block: (block, [block.labels] * trees)),
                range(trees),
                _BOOTSTRAP,
            )
        finally:
            blocks.unpersist()

    def boosted(
        self,
        blocks: RDD[Block],
        target_fn: Callable,
        outputs: int,
        steps: Sequence[float],
        subsample: float,
    ) -> list[Sequence[list[Node]]]:
        """Train boosted trees, one per output for each step size in ``steps``. Outputs share each pass over the data.

        ``target_fn`` maps the labels and the current predictions to the targets of the next round. The predictions
        have shape (outputs, rows) and are None in the first round.
        """
        copies = (_CHANCES < subsample).astype(np.uint8)
        rounds = []
        updates = []
        base = current = previous = blocks.map(lambda block: (block, None)).persist(
            StorageLevel.MEMORY_AND_DISK
        )
        try:
            for round_idx, step in enumerate(steps):
                if updates:
                    source, pending = (
                        (current, updates[-1:])
                        if round_idx % ROUNDS_PER_LINEAGE
                        else (base, updates[:])
                    )
                    current = source.map(
                        partial(_apply_boosting_rounds, pending)
                    ).persist(StorageLevel.MEMORY_AND_DISK)
                examples = current.map(
                    lambda state: (state[0], target_fn(state[0].labels, state[1]))
                )
                rounds.append(
                    trees := self._grow(examples, [round_idx] * outputs, copies)
                )
                values = [
                    step * np.array([node.mean for node in tree]) for tree in trees
                ]
                updates.append(
                    [
                        (TreeRouter.of(tree, self.binning.splits), vals)
                        for tree, vals in zip(trees, values)
                    ]
                )
                if previous is not current:
                    previous.unpersist()
                previous = current
            return list(zip(*rounds))
        finally:
            previous.unpersist()
            current.unpersist()

    def _grow(
        self, examples: RDD, sample_ids: Sequence[int], copies: np.ndarray
    ) -> list[list[Node]]:
        """Grow one tree per entry in ``sample_ids``. Each example pairs a block with the targets of every tree."""
        trees = [[Node()] for _ in sample_ids]
        queues = [[_PendingNode(0)] for _ in sample_ids]
        max_nodes = max(1, MAX_CELLS // self.binning.starts[-1])
        while any(queues):
            capacity, specs, scheduled = max_nodes, {}, {}
            for i, nodes in enumerate(queues):
                if batch := nodes[:capacity]:
                    specs[i] = (
                        TreeRouter.of(trees[i], self.binning.splits),
                        sample_ids[i],
                        [node.place for node in batch],
                    )
                    scheduled[i], queues[i], capacity = (
                        (sample_ids[i], batch),
                        nodes[capacity:],
                        capacity - len(batch),
                    )
            depths = {
                i: {node_id: trees[i][node_id].depth for node_id in ids}
                for i, (_, _, ids) in specs.items()
            }
            histograms = examples.mapPartitions(
                partial(self._histograms, specs, copies)
            )
            merged = histograms.reduceByKey(
                np.add, min(len(specs), examples.getNumPartitions())
            )
            num_cached_parents = sum(
                node.parent is not None for nodes in queues for node in nodes
            )
            for i, node_id, node, children, hist in merged.flatMap(
                partial(self._best_splits, scheduled, depths)
            ).collect():
                tree = trees[i]
                tree[node_id] = node
                if children:
                    node.left = len(tree)
                    tree += children
                    smaller, larger = sorted(
                        (node.left, node.left + 1),
                        key=lambda child_id: tree[child_id].rows,
                    )
                    if self._may_split(tree[larger]) and num_cached_parents < max_nodes:
                        queues[i].append(_PendingNode(smaller, larger, hist))
                        num_cached_parents += 1
                    else:
                        candidates = enumerate(children, start=node.left)
                        queues[i] += [
                            _PendingNode(child_id)
                            for child_id, child in candidates
                            if self._may_split(child)
                        ]
        return trees

    def _may_split(self, node: Node) -> bool:
        is_pure = bool(self.class_weights) and np.count_nonzero(node.sums) == 1
        return (
            node.depth < self.max_depth
            and node.rows >= 2 * self.min_leaf_rows
            and not is_pure
        )

    def _histograms(
        self, specs: dict, copies: np.ndarray, examples: Iterable
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Aggregate a partition into one histogram of shape (nodes, classes, bins) per tree.

        Regression uses complex numbers to accumulate row counts (real) and target sums (imaginary) in one operation.
        """
        num_classes = len(self.class_weights) or 1
        starts = self.binning.starts
        histograms, node_offsets, multipliers = {}, {}, {}
        for i, (router, sample_id, node_ids) in specs.items():
            histograms[i] = np.zeros(
                (len(node_ids), num_classes, starts[-1]),
                float if self.class_weights else complex,
            )
            node_offsets[i] = np.full(len(router.left), -1)
            node_offsets[i][node_ids] = (
                np.arange(len(node_ids)) * num_classes * starts[-1]
            )
            multipliers[i] = (
                np.random.default_rng([self.seed, 0, sample_id]).integers(
                    2**64, dtype=np.uint64
                )
                | 1
            )
        use_all_rows = (copies == 1).all()
        for block, targets in examples:
            for i, (router, _, _) in specs.items():
                offsets, weight = (
                    node_offsets[i].take(router.leaves(block.bins), mode="wrap"),
                    1.0,
                )
                if use_all_rows:
                    row_ids = np.flatnonzero(offsets >= 0)
                else:
                    counts = copies.take(
                        (block.draws * multipliers[i] >> 48).view(np.int64), mode="wrap"
                    )
                    row_ids = np.flatnonzero((offsets >= 0) & (counts > 0))
                    weight = counts.take(row_ids).astype(float)
                bins, target = block.bins, targets[i]
                if len(row_ids) < len(offsets):
                    bins, target, offsets = (
                        arr.take(row_ids, -1, mode="wrap")
                        for arr in (bins, target, offsets)
                    )
                if self.class_weights:
                    offsets += target * starts[-1]
                else:
                    weight = weight * (1 + 1j * target)
                for start, column in zip(starts, bins):
                    np.add.at(histograms[i].ravel()[start:], offsets + column, weight)
        return iter(histograms.items())

    def _statistics(
        self, sums: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the row count, total weight and weighted sums for each column of a (classes, columns) array."""
        if not self.class_weights:
            return sums[0].real, sums[0].real, sums.imag
        weighted = sums * np.array(self.class_weights)[:, None]
        return sums.sum(axis=0), weighted.sum(axis=0), weighted

    def _node(self, sums: np.ndarray, depth: int) -> Node:
        rows, weight, weighted_sums = self._statistics(sums.reshape(-1, 1))
        return Node(float(rows[0]), float(weight[0]), weighted_sums[:, 0], depth)

    def _best_splits(
        self, scheduled: dict, depths: dict, tree_histograms: tuple[int, np.ndarray]
    ) -> Iterator[tuple]:
        """Yield a tree's scheduled nodes in order, each with its children and, if a child can split, its histogram."""
        tree_id, histograms = tree_histograms
        sample_id, nodes = scheduled[tree_id]
        for pending, histogram in zip(nodes, histograms):
            by_node = {pending.place: histogram}
            if pending.parent is not None:
                by_node[pending.sibling] = _subtract_histogram(
                    pending.parent, histogram
                )
            for node_id in sorted(by_node):
                node, children = self._best_split(
                    by_node[node_id], sample_id, node_id, depths[tree_id][pending.place]
                )
                yield tree_id, node_id, node, children, (
                    by_node[node_id] if any(map(self._may_split, children)) else None
                )

    def _best_split(
        self, histogram: np.ndarray, sample: int, node_id: int, depth: int
    ) -> tuple[Node, list[Node]]:
        """Return a node and the children of its best split, or no children if it cannot split or there is no gain."""
        right = histogram.copy()
        starts = self.binning.starts
        features = self.binning.splits.feature
        for start, end in zip(
            starts[len(self.binning.levels) :], starts[len(self.binning.levels) + 1 :]
        ):
            reversed_view = right[:, start:end][:, ::-1]
            reversed_view[:] = reversed_view.cumsum(axis=1)
        total = right[:, : starts[1]].sum(axis=1, keepdims=True)
        node = self._node(total, depth)
        left = total - right
        if not self._may_split(node):
            return node, []
        left_rows, left_weight, left_sums = self._statistics(left)
        right_rows, right_weight, right_sums = self._statistics(right)
        feature_ranks = np.random.default_rng(
            [self.seed, 1, sample, node_id]
        ).permutation(self.binning.features)
        is_sampled = (features != LEAF) & (
            feature_ranks[features] < self.features_per_node
        )
        is_valid = is_sampled & (
            np.minimum(left_rows, right_rows) >= self.min_leaf_rows
        )
        # Gini impurity is the variance of the class indicators, so classification and regression share a gain formula.
        with np.errstate(divide="ignore", invalid="ignore"):
            squared_distance = np.square(
                left_sums / left_weight - right_sums / right_weight
            ).sum(axis=0)
            gains = np.where(
                is_valid,
                squared_distance * left_weight * right_weight / node.weight**2,
                0,
            )
            min_gain = _NOISE * np.square(node.sums / node.weight).sum()
        best_idx, children = int(gains.argmax()), []
        if gains[best_idx] > min_gain:
            node.split, node.gain = best_idx, float(gains[best_idx])
            children = [
                self._node(left[:, best_idx], depth + 1),
                self._node(right[:, best_idx], depth + 1),
            ]
        return node, children


def _subtract_histogram(parent: np.ndarray, child: np.ndarray) -> np.ndarray:
    """Return the sibling's histogram, clearing floating-point residue in bins with no rows or only zero targets."""
    sibling = parent - child
    if np.iscomplexobj(sibling):
        sibling.imag[
            (sibling.real == 0)
            | (np.abs(sibling.imag) < _CANCELLED * np.abs(parent.imag))
        ] = 0
    return sibling


def _apply_boosting_rounds(
    rounds: Sequence, state: tuple[Block, np.ndarray | None]
) -> tuple[Block, np.ndarray]:
    """Add boosting rounds to a block's predictions. Each round holds a (router, node values) pair per output."""
    block, predictions = state
    for trees in rounds:
        delta = np.array(
            [values.take(router.leaves(block.bins)) for router, values in trees]
        )
        predictions = delta if predictions is None else predictions + delta
    return block, predictions
