"""The model bundle: a directory containing all the training artifacts needed for scoring.

bundle.json             manifest with the class order and model families; written last
feature_columns.json    the feature order
route_scores/           the score of each route, as Parquet
route_defaults.json     fallback scores for unseen routes
classifier/, regressor/ the MLlib models
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property, partial

from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_repeat, col, lit, when

from frostline.errors import MissingModelError
from frostline.functions.features import is_complete
from frostline.models.encoder import ENCODER_ARTIFACTS, FeatureEncoder
from frostline.models.learners import CLASSIFICATION, REGRESSION, FittedModel
from frostline.models.persistence import (
    load_classifier_trees,
    load_model,
    submodel_paths,
    save_model,
)
from frostline.models.predictor import Predictor
from frostline.models.tree_model import TreeModel
from frostline.runtime import run_concurrently
from frostline.schemas import RISK_CLASSES
from frostline.sources import files

MANIFEST = "bundle.json"
MODEL_FOLDERS = {CLASSIFICATION: "classifier", REGRESSION: "regressor"}


@dataclass(frozen=True)
class ModelBundle(Predictor):
    """A saved classifier and regressor with the feature encoder used to train them."""

    path: str
    classifier: FittedModel
    regressor: FittedModel
    encoder: FeatureEncoder

    @classmethod
    def save(
        cls,
        path: str,
        classifier: FittedModel,
        regressor: FittedModel,
        encoder: FeatureEncoder,
    ) -> ModelBundle:
        """Write a bundle, overwriting any existing artifacts.

        The manifest is cleared first, so an interrupted save can never be loaded as a mix of two runs.
        """
        spark = encoder.route_risk.scores.sparkSession
        files.write_json(spark, f"{path}/{MANIFEST}", {})
        writes = [
            lambda: save_model(
                spark, classifier, f"{path}/{MODEL_FOLDERS[CLASSIFICATION]}"
            ),
            lambda: save_model(spark, regressor, f"{path}/{MODEL_FOLDERS[REGRESSION]}"),
            lambda: encoder.save(path),
        ]
        run_concurrently(spark, writes)
        families = {model.task: model.family for model in (classifier, regressor)}
        files.write_json(
            spark,
            f"{path}/{MANIFEST}",
            {"classes": list(RISK_CLASSES), "families": families},
        )
        return cls(path, classifier, regressor, encoder)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> ModelBundle:
        """Load a bundle, raising ``MissingModelError`` if it is incomplete or its classes do not match."""
        _require_artifacts(spark, path, [MANIFEST, *ENCODER_ARTIFACTS])
        manifest = files.read_completion_marker(spark, f"{path}/{MANIFEST}")
        if not manifest:
            raise MissingModelError(
                f"the bundle at {path} was not saved to the end; train the models again"
            )
        if tuple(manifest["classes"]) != RISK_CLASSES:
            raise MissingModelError(
                f"the bundle at {path} has no classifier for the classes {RISK_CLASSES}"
            )
        model_specs = [
            (folder, task, manifest["families"][task])
            for task, folder in MODEL_FOLDERS.items()
        ]
        model_dirs = [
            model_dir for spec in model_specs for model_dir in submodel_paths(*spec)
        ]
        _require_artifacts(
            spark,
            path,
            [
                f"{model_dir}/{subdir}"
                for model_dir in model_dirs
                for subdir in ("metadata", "data")
            ],
        )

        reads = [
            partial(load_model, spark, f"{path}/{folder}", *task_and_family)
            for folder, *task_and_family in model_specs
        ]
        return cls(
            path, *run_concurrently(spark, reads), FeatureEncoder.load(spark, path)
        )

    @cached_property
    def explainer(self) -> TreeModel:
        """The classifier's tree explainer. Attributions are probabilities for forests, log-odds for boosted trees."""
        spark = self.encoder.route_risk.scores.sparkSession
        trees = load_classifier_trees(
            spark, self.classifier, f"{self.path}/{MODEL_FOLDERS[CLASSIFICATION]}"
        )
        return TreeModel(trees, self.encoder.vocabulary)

    def with_raw_predictions(
        self, loads: DataFrame, probabilities_col: str, hours_col: str
    ) -> DataFrame:
        """Add the predicted probabilities and hours under the given column names, plus the route score feature."""
        vocabulary = self.encoder.vocabulary
        has_all_features = is_complete()
        # MLlib rejects missing values, so incomplete rows are scored as zero vectors and their predictions set to null.
        zeros = array_repeat(lit(0.0), len(vocabulary.names))
        features = array_to_vector(
            when(has_all_features, vocabulary.vector()).otherwise(zeros)
        )
        df = self.encoder.route_risk.for_scoring(loads).withColumn(
            "_features", features
        )
        df = self.classifier.predict(df, probabilities_col, "_features")
        df = self.regressor.predict(df, hours_col, "_features")
        masked_cols = {
            name: when(has_all_features, col(name))
            for name in (probabilities_col, hours_col)
        }
        return df.withColumns(masked_cols).drop("_features")


def _require_artifacts(spark: SparkSession, path: str, artifacts: list[str]) -> None:
    if missing := [
        artifact
        for artifact in artifacts
        if not files.exists(spark, f"{path}/{artifact}")
    ]:
        raise MissingModelError(
            f"the bundle at {path} lacks {', '.join(missing)}; train the models first"
        )
