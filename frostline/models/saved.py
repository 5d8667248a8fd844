"""Previously trained models, stored as a table with one row per tree.

Each tree is an array of nodes, root first. A split node stores its feature name and the indices of its two children;
a leaf stores ``outputs``, one per risk class or a single value for the hours. Forest outputs are averaged, giving
probabilities for classifiers. Boosted tree outputs are summed, giving margins for classifiers.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, size

from frostline.errors import MissingModelError, TooLargeError
from frostline.functions.risk import argmax_class, softmax
from frostline.models.predictor import Predictor
from frostline.models.tree_model import TreeModel
from frostline.models.trees import LEAF, Ensemble, Tree
from frostline.operators.encoding import Vocabulary
from frostline.schemas import RISK_CLASSES

RISK_FOREST = "risk_forest"
RISK_BOOSTED = "risk_boosted"
LIFE_FOREST = "life_forest"
LIFE_BOOSTED = "life_boosted"
CLASSIFIERS = (RISK_FOREST, RISK_BOOSTED)
REGRESSORS = (LIFE_FOREST, LIFE_BOOSTED)
FORESTS = (RISK_FOREST, LIFE_FOREST)

# The table is collected to the driver all at once. At about 50 bytes per node, this caps it at roughly 1 GB.
MAX_NODES = 20_000_000

# The classifier and regressor used to score loads.
SERVING_MODELS = (RISK_FOREST, LIFE_BOOSTED)


def _build_tree(nodes: pa.StructArray, feature_names: pa.Array) -> Tree:
    def field_to_numpy(name: str) -> np.ndarray:
        return nodes.field(name).fill_null(0).to_numpy()

    feature_indices = (
        pc.index_in(nodes.field("feature"), feature_names).fill_null(LEAF).to_numpy()
    )
    is_leaf = feature_indices == LEAF
    leaf_outputs = (
        nodes.field("outputs")
        .filter(is_leaf)
        .flatten()
        .to_numpy()
        .reshape(is_leaf.sum(), -1)
    )
    outputs = np.zeros((len(nodes), leaf_outputs.shape[1]))
    outputs[is_leaf] = leaf_outputs
    return Tree(
        feature_indices,
        *map(field_to_numpy, ("threshold", "left_node", "right_node", "cover")),
        outputs,
    )


@dataclass(frozen=True)
class SavedModels(Predictor):
    """Saved models keyed by name. They share a vocabulary, so scoring with several sends each row to Python once."""

    models: Mapping[str, TreeModel]

    @classmethod
    def load(
        cls, trees: DataFrame, names: Sequence[str] = SERVING_MODELS
    ) -> SavedModels:
        """Load the named models from a ``model_trees`` table, raising ``MissingModelError`` if any is missing."""
        selected_df = trees.filter(col("model").isin(*names))
        node_counts = dict(
            selected_df.groupBy("model").agg(F.sum(size("nodes"))).collect()
        )
        if missing := [name for name in names if name not in node_counts]:
            raise MissingModelError(
                f"no saved trees for {', '.join(missing)}; train and save the models first"
            )
        if sum(node_counts.values()) > MAX_NODES:
            raise TooLargeError(f"the saved models have more than {MAX_NODES:,} nodes")

        table = selected_df.toArrow().sort_by("tree_id")
        features = (
            pc.struct_field(pc.list_flatten(table["nodes"]), "feature")
            .unique()
            .drop_null()
        )
        vocabulary = Vocabulary.of_names(sorted(features.to_pylist()))
        feature_names = pa.array(vocabulary.names, features.type)

        def build_model(name: str) -> TreeModel:
            model_trees = [
                _build_tree(nodes.values, feature_names)
                for nodes in table.filter(pc.field("model") == name)["nodes"]
            ]
            return TreeModel(
                Ensemble(model_trees, is_averaged=name in FORESTS), vocabulary
            )

        return cls({name: build_model(name) for name in names})

    @property
    def explainer(self) -> TreeModel:
        """The serving classifier."""
        return self.models[RISK_FOREST]

    def with_raw_predictions(
        self, loads: DataFrame, probabilities: str, hours: str
    ) -> DataFrame:
        """Add the serving models' class probabilities and predicted hours under the given column names."""
        classifier_outputs, regressor_outputs = (
            self.models[name].outputs() for name in SERVING_MODELS
        )
        return loads.withColumns(
            {probabilities: classifier_outputs, hours: regressor_outputs[0]}
        )

    def with_outputs(self, loads: DataFrame) -> DataFrame:
        """Add a raw output column named after each model, as expected by the column functions below."""
        return loads.withColumns(
            {name: model.outputs() for name, model in self.models.items()}
        )


def predicted_class(model: str) -> Column:
    """Return the class predicted by a saved classifier."""
    return argmax_class(col(model))


def predicted_probabilities(model: str) -> Column:
    """Return a saved classifier's class probabilities, applying softmax to the margins of boosted trees."""
    return col(model) if model in FORESTS else softmax(col(model))


def probability_of_high(model: str) -> Column:
    """Return a saved classifier's probability for the High risk class."""
    return predicted_probabilities(model)[RISK_CLASSES.index("High")]


def predicted_hours(model: str) -> Column:
    """Return the unrounded hours predicted by a saved regressor."""
    return col(model)[0]
