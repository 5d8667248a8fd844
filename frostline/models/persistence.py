"""Save and load fitted MLlib ensembles, and read their trees as arrays for model explanations."""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from frostline.models.learners import (
    BOOSTED,
    CLASSIFICATION,
    FOREST,
    MODEL_TYPES,
    FittedModel,
)
from frostline.models.tree_model import MAX_NODES
from frostline.models.trees import LEAF, Ensemble, Tree, group_trees
from frostline.runtime import run_concurrently
from frostline.schemas import RISK_CLASSES


def submodel_paths(path: str, task: str, family: str) -> list[str]:
    """Return the path of each MLlib model in an ensemble. The boosted classifier has one per class."""
    is_one_vs_rest = (task, family) == (CLASSIFICATION, BOOSTED)
    return (
        [f"{path}/{name.lower()}" for name in RISK_CLASSES]
        if is_one_vs_rest
        else [f"{path}/{family}"]
    )


def save_model(spark: SparkSession, model: FittedModel, path: str) -> None:
    """Save an ensemble in MLlib's native format."""
    submodels_with_paths = zip(
        model.parts, submodel_paths(path, model.task, model.family)
    )
    run_concurrently(
        spark,
        [
            partial(submodel.write().overwrite().save, folder)
            for submodel, folder in submodels_with_paths
        ],
    )


def load_model(spark: SparkSession, path: str, task: str, family: str) -> FittedModel:
    """Load an ensemble written by ``save_model``."""
    loaders = [
        partial(MODEL_TYPES[task, family].load, folder)
        for folder in submodel_paths(path, task, family)
    ]
    return FittedModel(task, family, run_concurrently(spark, loaders))


def load_classifier_trees(
    spark: SparkSession, classifier: FittedModel, path: str
) -> Ensemble:
    """Load the trees of the classifier saved at ``path``. MLlib only exposes node covers in the saved files.

    A forest outputs class probabilities. Boosted trees output one-vs-rest log-odds for each class, which MLlib
    defines as twice the weighted sum of the tree predictions.
    """
    folders = submodel_paths(path, CLASSIFICATION, classifier.family)
    trees = []
    if classifier.family == FOREST:
        for structure, class_weights, _ in _iter_saved_trees(spark, folders[0]):
            cover = class_weights.sum(axis=1)
            # Skip trees with an empty bootstrap sample; they do not contribute to MLlib's predictions either.
            if cover[0] > 0:
                trees.append(Tree(*structure, cover, class_weights / cover[:, None]))
    else:
        for one_hot, submodel, folder in zip(
            np.eye(len(RISK_CLASSES)), classifier.parts, folders
        ):
            for weight, (structure, moments, predictions) in zip(
                submodel.treeWeights, _iter_saved_trees(spark, folder)
            ):
                trees.append(
                    Tree(
                        *structure,
                        moments[:, 0],
                        np.outer(2 * weight * predictions, one_hot),
                    )
                )
    return Ensemble(trees, is_averaged=classifier.family == FOREST)


def _iter_saved_trees(
    spark: SparkSession, folder: str
) -> Iterator[tuple[tuple, np.ndarray, np.ndarray]]:
    """Yield each saved tree's (feature, threshold, left, right) arrays, node statistics and node predictions.

    Trees are collected in groups. In total they use less memory than MLlib's own copy of the model.
    """
    nodes_df = spark.read.parquet(f"{folder}/data")
    node_counts = [
        num_nodes
        for _, num_nodes in sorted(nodes_df.groupBy("treeID").count().collect())
    ]
    for group in group_trees(node_counts, MAX_NODES):
        yield from _to_tree_arrays(
            nodes_df.filter(col("treeID").between(group.start, group.stop - 1))
        )


def _to_tree_arrays(nodes_df: DataFrame) -> list[tuple[tuple, np.ndarray, np.ndarray]]:
    nodes = (
        nodes_df.selectExpr(
            "treeID AS tree",
            "nodeData.id AS node",
            f"if(nodeData.leftChild < 0, {LEAF}, nodeData.split.featureIndex) AS feature",
            "coalesce(get(nodeData.split.leftCategoriesOrThreshold, 0), 0d) AS threshold",
            "nodeData.leftChild AS left_node",
            "nodeData.rightChild AS right_node",
            "nodeData.impurityStats AS statistics",
            "nodeData.prediction AS prediction",
        )
        .toArrow()
        .sort_by([("tree", "ascending"), ("node", "ascending")])
    )
    root_indices = np.flatnonzero(nodes["node"].to_numpy() == 0)

    def split_by_tree(values: np.ndarray) -> list[np.ndarray]:
        return np.split(values, root_indices[1:])

    structure = [
        split_by_tree(nodes[name].to_numpy())
        for name in ("feature", "threshold", "left_node", "right_node")
    ]
    statistics = (
        nodes["statistics"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(len(nodes), -1)
    )
    return list(
        zip(
            zip(*structure),
            split_by_tree(statistics),
            split_by_tree(nodes["prediction"].to_numpy()),
        )
    )
