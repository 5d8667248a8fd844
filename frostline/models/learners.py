"""Random forest and gradient-boosted tree models (MLlib) for the risk class and the remaining shelf life.

Input rows have a ``features`` MLlib vector column; training rows also have both inspection labels. Small datasets
are fitted with MLlib. It caches hundreds of bytes per row for each fit, so a large ``TrainingSet`` is instead
trained from packed rows using the same algorithm.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass
from functools import partial
from typing import ClassVar, NamedTuple

import numpy as np
from pyspark.ml import Estimator, Model
from pyspark.ml.classification import (
    GBTClassificationModel,
    GBTClassifier,
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import (
    GBTRegressionModel,
    GBTRegressor,
    RandomForestRegressionModel,
    RandomForestRegressor,
)
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, coalesce, col, lit, try_divide

from frostline.fitting.binning import BINS, COMPACT
from frostline.fitting.growing import TreeGrower
from frostline.fitting.mllib_export import as_mllib_model
from frostline.fitting.predicting import LocalEnsembleModel
from frostline.fitting.sharing import Fold, Share, SharedBlocks
from frostline.functions.numeric import sum_columns
from frostline.functions.planning import evaluate_once
from frostline.functions.risk import map_label, encode_label
from frostline.operators.encoding import class_weights
from frostline.operators.sampling import DEFAULT_SEED
from frostline.runtime import collect_bounded, run_concurrently, get_shared_dir
from frostline.schemas import RISK_CLASSES

CLASSIFICATION, REGRESSION = TASKS = ("classification", "regression")
FOREST, BOOSTED = FAMILIES = ("forest", "boosted")

MODEL_TYPES = {
    (CLASSIFICATION, FOREST): RandomForestClassificationModel,
    (CLASSIFICATION, BOOSTED): GBTClassificationModel,
    (REGRESSION, FOREST): RandomForestRegressionModel,
    (REGRESSION, BOOSTED): GBTRegressionModel,
}

# MLlib's maximum supported tree depth, used when the depth is unlimited.
DEEPEST = 30

# Above this depth, caching each row's node ID is cheaper than traversing the tree again at every level.
_DEEP = 10

# Up to this row count, MLlib's cache is small even in a single task, and its passes need no Python workers.
MLLIB_ROWS = 250_000


@dataclass(frozen=True)
class ForestSettings:
    """Random forest hyperparameters. A ``max_depth`` of None means unlimited."""

    family: ClassVar[str] = FOREST
    trees: int = 20
    max_depth: int | None = 8
    min_leaf_rows: int = 2

    def as_params(self) -> dict:
        """Return the settings as MLlib estimator params."""
        depth = DEEPEST if self.max_depth is None else self.max_depth
        return {
            "numTrees": self.trees,
            "maxDepth": depth,
            "minInstancesPerNode": self.min_leaf_rows,
            "cacheNodeIds": depth > _DEEP,
        }


@dataclass(frozen=True)
class BoostingSettings:
    """Gradient boosting hyperparameters. ``subsample`` is the fraction of rows used to train each tree."""

    family: ClassVar[str] = BOOSTED
    trees: int = 10
    max_depth: int = 5
    learning_rate: float = 0.5
    subsample: float = 1.0

    def as_params(self) -> dict:
        """Return the settings as MLlib estimator params."""
        return {
            "maxIter": self.trees,
            "maxDepth": self.max_depth,
            "stepSize": self.learning_rate,
            "subsamplingRate": self.subsample,
        }


Settings = ForestSettings | BoostingSettings


def format_settings(settings: Settings) -> str:
    """Format the settings as comma-separated ``name=value`` pairs."""
    return ", ".join(f"{name}={value}" for name, value in asdict(settings).items())


@dataclass(frozen=True)
class FittedModel:
    """A fitted ensemble: one MLlib model, or one per class for the boosted classifier.

    ``grown`` is set for models just trained from packed rows, and is used to score training set rows in batches.
    """

    task: str
    family: str
    parts: Sequence[Model]
    grown: LocalEnsembleModel | None = None

    def predict(
        self, rows: DataFrame, output_col: str, features_col: str = "features"
    ) -> DataFrame:
        """Add ``output_col`` with an array of probabilities in class order, or the unrounded predicted hours."""
        if self.grown and features_col == "features" and COMPACT in rows.columns:
            prediction = self.grown.prediction(rows)
            return rows.withColumn(
                output_col, prediction[0] if self.task == REGRESSION else prediction
            )
        outputs = [f"_output_{i}" for i in range(len(self.parts))]
        for submodel, output in zip(self.parts, outputs):
            if self.task == REGRESSION:
                col_params = {submodel.predictionCol: output}
            else:
                col_params = {
                    submodel.probabilityCol: output,
                    submodel.predictionCol: "",
                    submodel.rawPredictionCol: "",
                }
            rows = submodel.transform(
                rows, {submodel.featuresCol: features_col, **col_params}
            )
        return rows.withColumn(output_col, evaluate_once(self._combine(outputs))).drop(
            *outputs
        )

    def _combine(self, outputs: Sequence[str]) -> Column:
        if self.task == REGRESSION:
            return col(outputs[0])
        if self.family == FOREST:
            return vector_to_array(col(outputs[0]))
        probs = [vector_to_array(col(output))[1] for output in outputs]
        total = sum_columns(probs)
        return array(
            *(coalesce(try_divide(prob, total), lit(1 / len(probs))) for prob in probs)
        )


def _to_mllib_input(
    train: DataFrame, label: Column, *extra_cols: Column, classes: int | None = None
) -> DataFrame:
    """Select the MLlib input columns. Setting ``classes`` keeps a probability for classes missing from ``train``."""
    metadata = {"ml_attr": {"type": "nominal", "num_vals": classes}} if classes else {}
    label_col = label.cast("double").alias("label", metadata=metadata)
    return train.select("features", label_col, *extra_cols)


def _build_estimator(
    spark: SparkSession, task: str, settings: Settings, seed: int
) -> Estimator:
    """Build the MLlib estimator. Boosting checkpoints to the shared directory to truncate its lineage."""
    get_shared_dir(spark)
    params = {**settings.as_params(), "maxBins": BINS, "seed": seed}
    is_forest = settings.family == FOREST
    if task == CLASSIFICATION:
        return (
            RandomForestClassifier(weightCol="weight", **params)
            if is_forest
            else GBTClassifier(**params)
        )
    if is_forest:
        return RandomForestRegressor(featureSubsetStrategy="all", **params)
    return GBTRegressor(lossType="squared", **params).setStepSize(
        settings.learning_rate / 2
    )


def _exceeds_mllib_cache(train: DataFrame) -> bool:
    """Return whether ``train`` comes from a ``TrainingSet`` and has too many rows for MLlib's cache."""
    return COMPACT in train.columns and train.count() > MLLIB_ROWS


def _classification_pseudo_residuals(
    codes: np.ndarray, margins: np.ndarray | None
) -> np.ndarray:
    """Return one-vs-rest targets: +1/-1 labels for the first tree, then the negative gradient of the log loss."""
    signs = 2.0 * (codes == np.arange(len(RISK_CLASSES))[:, None]) - 1
    return signs if margins is None else 4 * signs / (1 + np.exp(2 * signs * margins))


def _regression_pseudo_residuals(
    hours: np.ndarray, predicted: np.ndarray | None
) -> np.ndarray:
    """Return the hours for the first tree, then the negative gradient of the squared error."""
    return hours[None] if predicted is None else 2 * (hours - predicted)


class FitSpec(NamedTuple):
    """Specification of a model to fit on the training rows, excluding the ``held_out`` fold if set."""

    task: str
    settings: Settings
    held_out: Fold | None = None


class PackedTrainingSet:
    """A training set packed once and reused for ``specs`` and any specs that differ only in hyperparameters."""

    def __init__(
        self, train: DataFrame, specs: Sequence[FitSpec], seed: int = DEFAULT_SEED
    ):
        self._spark, self._seed = train.sparkSession, seed
        label_cols = {
            CLASSIFICATION: "risk_code",
            REGRESSION: "remaining_shelf_life_hr",
        }
        if any(spec.task == CLASSIFICATION for spec in specs):
            train = train.withColumn(
                "risk_code", encode_label(col("spoilage_risk")).cast("byte")
            )

        def build_subset(task: str, family: str, held_out: Fold | None) -> Share:
            subset = Share(label_cols[task], held_out)
            if (task, family) != (CLASSIFICATION, FOREST):
                return subset
            weights = _collect_class_weights(train.filter(subset.includes()))
            return subset._replace(
                class_weights=tuple(weights.get(name, 0.0) for name in RISK_CLASSES)
            )

        subset_keys = dict.fromkeys(
            (spec.task, spec.settings.family, spec.held_out) for spec in specs
        )
        subsets = run_concurrently(
            self._spark, [partial(build_subset, *key) for key in subset_keys]
        )
        self._shares = dict(zip(subset_keys, subsets))
        self._blocks = SharedBlocks.pack(train, list(dict.fromkeys(subsets)), seed)

    def model(self, spec: FitSpec) -> FittedModel:
        """Train the trees for ``spec`` and export them as MLlib models."""
        grower, submodel_trees, weights = self._grow(spec)
        model_key = (spec.task, spec.settings.family)
        estimator = _build_estimator(self._spark, spec.task, spec.settings, self._seed)
        export = partial(
            as_mllib_model, self._spark, MODEL_TYPES[model_key], estimator, grower
        )
        models = run_concurrently(
            self._spark, [partial(export, trees, weights) for trees in submodel_trees]
        )
        return FittedModel(
            *model_key,
            models,
            LocalEnsembleModel.of(
                grower, submodel_trees, weights, spec.settings.family == BOOSTED
            ),
        )

    def held_out_score(self, spec: FitSpec) -> float:
        """Train ``spec`` and return its macro F1 (classification) or RMSE (regression) on all held-out rows."""
        local_model = LocalEnsembleModel.of(
            *self._grow(spec), is_boosted=spec.settings.family == BOOSTED
        )
        held_out = self._blocks.held_out(self._share(spec))
        return (
            local_model.macro_f1(held_out)
            if spec.task == CLASSIFICATION
            else local_model.rmse(held_out)
        )

    def _share(self, spec: FitSpec) -> Share:
        return self._shares[spec.task, spec.settings.family, spec.held_out]

    def _grow(
        self, spec: FitSpec
    ) -> tuple[TreeGrower, Sequence[Sequence], list[float]]:
        """Train ``spec`` and return the grower, the trees of each submodel and the tree weights.

        A multi-tree forest classifier samples sqrt(n) of the n features per split. The first boosted tree has weight 1.
        """
        subset = self._share(spec)
        estimator = _build_estimator(self._spark, spec.task, spec.settings, self._seed)
        binning = self._blocks.binnings[subset]
        blocks = self._blocks.training(subset)
        num_trees = spec.settings.trees
        max_features = (
            math.ceil(math.sqrt(binning.features))
            if subset.class_weights and num_trees > 1
            else binning.features
        )
        max_depth = estimator.getMaxDepth()
        min_leaf_rows = estimator.getMinInstancesPerNode()
        grower = TreeGrower(
            binning,
            max_depth,
            min_leaf_rows,
            max_features,
            self._seed % 2**64,
            subset.class_weights,
        )
        if spec.settings.family == FOREST:
            return grower, [grower.forest(blocks, num_trees)], [1.0] * num_trees
        residual_fn, num_outputs = (
            (_classification_pseudo_residuals, len(RISK_CLASSES))
            if spec.task == CLASSIFICATION
            else (_regression_pseudo_residuals, 1)
        )
        tree_weights = [1.0] + [estimator.getStepSize()] * (num_trees - 1)
        return (
            grower,
            grower.boosted(
                blocks,
                residual_fn,
                num_outputs,
                tree_weights,
                estimator.getSubsamplingRate(),
            ),
            tree_weights,
        )


def _fit_single_packed_model(
    train: DataFrame, task: str, settings: Settings, seed: int
) -> FittedModel:
    spec = FitSpec(task, settings)
    return PackedTrainingSet(train, [spec], seed).model(spec)


def _collect_class_weights(train: DataFrame) -> dict[str, float]:
    weight_rows = collect_bounded(
        class_weights(train), len(RISK_CLASSES), "risk classes"
    )
    return {row.spoilage_risk: row.weight for row in weight_rows}


def fit_forest_classifier(
    train: DataFrame, settings: ForestSettings, seed: int = DEFAULT_SEED
) -> FittedModel:
    """Fit a random forest classifier with balanced class weights to compensate for the rare Medium class."""
    if _exceeds_mllib_cache(train):
        return _fit_single_packed_model(train, CLASSIFICATION, settings, seed)
    risk = col("spoilage_risk")
    weights = _collect_class_weights(train)
    estimator = _build_estimator(train.sparkSession, CLASSIFICATION, settings, seed)
    input_df = _to_mllib_input(
        train,
        encode_label(risk),
        map_label(risk, weights).alias("weight"),
        classes=len(RISK_CLASSES),
    )
    return FittedModel(CLASSIFICATION, FOREST, [estimator.fit(input_df)])


def fit_boosted_classifier(
    train: DataFrame, settings: BoostingSettings, seed: int = DEFAULT_SEED
) -> FittedModel:
    """Fit unweighted gradient-boosted trees one-vs-rest, since MLlib's GBT classifier is binary only."""
    if _exceeds_mllib_cache(train):
        return _fit_single_packed_model(train, CLASSIFICATION, settings, seed)

    def fit_one_vs_rest(risk_class: str) -> Model:
        input_df = _to_mllib_input(train, col("spoilage_risk") == risk_class, classes=2)
        return _build_estimator(train.sparkSession, CLASSIFICATION, settings, seed).fit(
            input_df
        )

    submodels = run_concurrently(
        train.sparkSession, [partial(fit_one_vs_rest, name) for name in RISK_CLASSES]
    )
    return FittedModel(CLASSIFICATION, BOOSTED, submodels)


def fit_forest_regressor(
    train: DataFrame, settings: ForestSettings, seed: int = DEFAULT_SEED
) -> FittedModel:
    """Fit a random forest regressor that minimizes squared error and considers all features at each split."""
    if _exceeds_mllib_cache(train):
        return _fit_single_packed_model(train, REGRESSION, settings, seed)
    estimator = _build_estimator(train.sparkSession, REGRESSION, settings, seed)
    return FittedModel(
        REGRESSION,
        FOREST,
        [estimator.fit(_to_mllib_input(train, col("remaining_shelf_life_hr")))],
    )


def fit_boosted_regressor(
    train: DataFrame, settings: BoostingSettings, seed: int = DEFAULT_SEED
) -> FittedModel:
    """Fit a squared-error GBT regressor. MLlib fits twice the residuals, so the step size is half the learning rate."""
    if _exceeds_mllib_cache(train):
        return _fit_single_packed_model(train, REGRESSION, settings, seed)
    estimator = _build_estimator(train.sparkSession, REGRESSION, settings, seed)
    return FittedModel(
        REGRESSION,
        BOOSTED,
        [estimator.fit(_to_mllib_input(train, col("remaining_shelf_life_hr")))],
    )


_LEARNERS = {
    (CLASSIFICATION, FOREST): fit_forest_classifier,
    (CLASSIFICATION, BOOSTED): fit_boosted_classifier,
    (REGRESSION, FOREST): fit_forest_regressor,
    (REGRESSION, BOOSTED): fit_boosted_regressor,
}


def fit_model(
    train: DataFrame, task: str, settings: Settings, seed: int = DEFAULT_SEED
) -> FittedModel:
    """Fit a model for ``task`` using the model family and hyperparameters in ``settings``."""
    return _LEARNERS[task, settings.family](train, settings, seed)


def fit_models(
    train: DataFrame, settings: Mapping[str, Settings], seed: int = DEFAULT_SEED
) -> list[FittedModel]:
    """Fit one model per task in ``settings`` concurrently. A large training set is packed once and shared."""
    specs = [FitSpec(*item) for item in settings.items()]
    spark = train.sparkSession
    if not _exceeds_mllib_cache(train):
        return run_concurrently(
            spark,
            [
                partial(fit_model, train, spec.task, spec.settings, seed)
                for spec in specs
            ],
        )
    packed_train = PackedTrainingSet(train, specs, seed)
    return run_concurrently(
        spark, [partial(packed_train.model, spec) for spec in specs]
    )
