"""Feature encoding for loads. The encoder is fitted during training and saved alongside every model."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from frostline.operators.encoding import RouteRisk, Vocabulary
from frostline.runtime import run_concurrently
from frostline.sources import files
from frostline.sources.tables import write_table

FEATURE_ORDER = "feature_columns.json"
ROUTE_SCORES = "route_scores"
ROUTE_DEFAULTS = "route_defaults.json"
ENCODER_ARTIFACTS = (FEATURE_ORDER, ROUTE_SCORES, ROUTE_DEFAULTS)


@dataclass(frozen=True)
class FeatureEncoder:
    """Encodes loads as feature vectors using a fitted feature order and route scores."""

    vocabulary: Vocabulary
    route_risk: RouteRisk

    @classmethod
    def fit(cls, train_df: DataFrame) -> FeatureEncoder:
        """Fit the categorical levels and route scores on ``train_df``."""
        fits = [lambda: Vocabulary.fit(train_df), lambda: RouteRisk.fit(train_df)]
        return cls(*run_concurrently(train_df.sparkSession, fits))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> FeatureEncoder:
        """Load a saved encoder from the directory ``path``."""
        vocabulary = Vocabulary.of_names(
            files.read_json(spark, f"{path}/{FEATURE_ORDER}")
        )
        defaults = files.read_json(spark, f"{path}/{ROUTE_DEFAULTS}")
        return cls(
            vocabulary,
            RouteRisk(spark.read.parquet(f"{path}/{ROUTE_SCORES}"), **defaults),
        )

    def save(self, path: str) -> None:
        """Write the encoder's artifacts to the directory ``path``."""
        route_risk = self.route_risk
        spark = self.route_risk.scores.sparkSession
        defaults = {
            "mean_of_rows": route_risk.mean_of_rows,
            "mean_of_routes": route_risk.mean_of_routes,
        }
        files.write_json(spark, f"{path}/{FEATURE_ORDER}", self.vocabulary.names)
        files.write_json(spark, f"{path}/{ROUTE_DEFAULTS}", defaults)
        write_table(route_risk.scores, f"{path}/{ROUTE_SCORES}")

    def for_training(self, df: DataFrame) -> DataFrame:
        """Add the route score and ``features`` columns to training and test rows."""
        return self.route_risk.for_training(df).withColumn(
            "features", self.vocabulary.vector()
        )

    def for_scoring(self, df: DataFrame) -> DataFrame:
        """Add the route score and ``features`` columns for scoring. Expects loads with no missing features."""
        return self.route_risk.for_scoring(df).withColumn(
            "features", self.vocabulary.vector()
        )
