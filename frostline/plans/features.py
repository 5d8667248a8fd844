"""Feature engineering steps from shipment records to model inputs, as standalone jobs for inspection and reuse."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull

from frostline.functions.features import (
    ROUTE_FEATURE,
    derived_features,
    is_complete,
    is_usable,
    route_key,
)
from frostline.functions.risk import risk_numeric
from frostline.models.encoder import FEATURE_ORDER, ROUTE_SCORES, FeatureEncoder
from frostline.models.training_set import TRAINING_COLUMNS
from frostline.operators import encoding, sampling
from frostline.operators.encoding import RouteRisk, Vocabulary
from frostline.operators.shuffle_sizes import materialize_with_sized_shuffle
from frostline.plans.inputs import current_shipments, load_usable_shipments
from frostline.runtime import resolve_output_dir, create_small_dataframe
from frostline.schemas import CATEGORY_COLUMNS, INT, LONG, ROUTE, TEXT, build_schema
from frostline.sources import files
from frostline.sources.tables import read_table, write_table


def derive_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the row-level derived features for every raw shipment record."""
    return read_table(spark, data_dir, "shipments").select(
        "shipment_id",
        "received_at",
        route_key().alias("route"),
        *(expr.alias(name) for name, expr in derived_features().items()),
        risk_numeric(col("spoilage_risk")).alias("risk_numeric"),
    )


def _materialize_usable_shipments(
    spark: SparkSession, data_dir: str, *columns: str
) -> DataFrame:
    """Materialize the given columns of the usable shipments, since fitting and splitting take multiple passes."""
    return materialize_with_sized_shuffle(
        load_usable_shipments(spark, data_dir).select(*columns)
    )


def stratified_split(
    spark: SparkSession,
    data_dir: str,
    test_share: float = sampling.DEFAULT_TEST_FRACTION,
    seed: int = sampling.DEFAULT_SEED,
) -> DataFrame:
    """Randomly split the usable shipments into train and test sets, stratified by risk class."""
    labels_df = _materialize_usable_shipments(
        spark, data_dir, "shipment_id", "spoilage_risk"
    )
    return sampling.with_split(labels_df, test_share=test_share, seed=seed)


def assign_folds(
    spark: SparkSession,
    data_dir: str,
    folds: int = sampling.DEFAULT_NUM_FOLDS,
    seed: int = sampling.DEFAULT_SEED,
) -> DataFrame:
    """Assign the usable shipments to evenly sized folds: stratified for classifiers, unstratified for regressors."""
    return sampling.with_folds(
        _materialize_usable_shipments(spark, data_dir, "shipment_id", "spoilage_risk"),
        folds,
        seed,
    )


def class_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute balanced class weights so that every risk class contributes equally to training."""
    return encoding.class_weights(load_usable_shipments(spark, data_dir))


def encode_risk_labels(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Encode each label as a class index and decode it again, flagging labels not seen in the usable shipments.

    Writes the class order to ``classes.json``.
    """
    labelled_df = current_shipments(spark, data_dir).filter(isnotnull("spoilage_risk"))
    labels_df = materialize_with_sized_shuffle(
        labelled_df.select(
            "shipment_id", "spoilage_risk", is_usable().alias("is_usable")
        )
    )
    classes = encoding.fit_classes(labels_df.filter("is_usable"))
    files.write_json(
        spark, f"{resolve_output_dir(spark, output_dir)}/classes.json", classes
    )
    return encoding.with_label_codes(labels_df.drop("is_usable"), classes)


def fit_route_risk(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Target-encode each route as the mean risk of its labelled shipments and write the result to ``route_scores``."""
    scores_df = encoding.route_scores(current_shipments(spark, data_dir)).filter(
        isnotnull("route")
    )
    return write_table(
        scores_df, f"{resolve_output_dir(spark, output_dir)}/{ROUTE_SCORES}"
    )


def route_risk_training(
    spark: SparkSession, data_dir: str, seed: int = sampling.DEFAULT_SEED
) -> DataFrame:
    """Split the usable shipments and add route risk scores fitted on the training split only."""
    labels_df = _materialize_usable_shipments(
        spark, data_dir, "shipment_id", "spoilage_risk", *ROUTE
    )
    split_df = sampling.with_split(labels_df, seed=seed)
    scored_df = RouteRisk.fit(split_df.filter(col("split") == "train")).for_training(
        split_df
    )
    return scored_df.select(
        "shipment_id",
        "split",
        "spoilage_risk",
        route_key().alias("route"),
        ROUTE_FEATURE,
    )


def route_risk_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up each uploaded load's historical route risk score, using the mean route score for unseen routes."""
    route_risk = RouteRisk.fit(current_shipments(spark, data_dir))
    return route_risk.look_up(read_table(spark, data_dir, "batch_rows")).select(
        "batch_id",
        "line_no",
        route_key().alias("route"),
        isnotnull(ROUTE_FEATURE).alias("seen"),
        encoding.route_score_or_default(route_risk.mean_of_routes),
    )


def feature_vocabulary(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Determine the model feature order and count the usable shipments for each one-hot indicator.

    Writes the ordered feature names to ``feature_columns.json``.
    """
    level_counts = encoding.count_rows_per_level(load_usable_shipments(spark, data_dir))
    feature_names = Vocabulary.of_levels(level_counts).names
    files.write_json(
        spark, f"{resolve_output_dir(spark, output_dir)}/{FEATURE_ORDER}", feature_names
    )
    indicator_counts = {
        encoding.indicator_name(*level): count for level, count in level_counts.items()
    }
    feature_rows = [
        (position, name, indicator_counts.get(name))
        for position, name in enumerate(feature_names)
    ]
    return create_small_dataframe(
        spark, feature_rows, build_schema(position=INT, feature=TEXT, shipments=LONG)
    )


def feature_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the feature vector and both target columns for every usable shipment."""
    usable_df = _materialize_usable_shipments(spark, data_dir, *TRAINING_COLUMNS)
    encoded_df = FeatureEncoder.fit(usable_df).for_training(usable_df)
    return encoded_df.select(
        "shipment_id", "features", "spoilage_risk", "remaining_shelf_life_hr"
    )


def align_batch_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each complete uploaded load in the training feature order and count its unseen categorical levels."""
    encoder = FeatureEncoder.fit(
        _materialize_usable_shipments(
            spark, data_dir, *ROUTE, *CATEGORY_COLUMNS, "spoilage_risk"
        )
    )
    encoded_df = encoder.for_scoring(
        read_table(spark, data_dir, "batch_rows").filter(is_complete())
    )
    unseen_levels = encoder.vocabulary.unseen_levels().alias("unseen_levels")
    return encoded_df.select("batch_id", "line_no", "features", unseen_levels)
