"""Scoring interface for a classifier and regressor pair, independent of how they were trained."""

from __future__ import annotations

from abc import ABC, abstractmethod

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from frostline.functions.numeric import round_half_up
from frostline.functions.risk import argmax_class
from frostline.models.tree_model import TreeModel
from frostline.schemas import PREDICTED_HOURS, PROBABILITY_COLUMNS


def probability_columns(probabilities: Column) -> dict[str, Column]:
    """Split an array of probabilities in class order into ``p_high``, ``p_low`` and ``p_medium`` columns."""
    return {
        name: probabilities[class_index]
        for class_index, name in enumerate(PROBABILITY_COLUMNS)
    }


class Predictor(ABC):
    """A risk classifier and a shelf-life regressor."""

    @property
    @abstractmethod
    def explainer(self) -> TreeModel:
        """The classifier's tree model, used to explain the rows returned by ``score``."""

    @abstractmethod
    def with_raw_predictions(
        self, loads: DataFrame, probabilities: str, hours: str
    ) -> DataFrame:
        """Add the class probability array and predicted hours under the given names; null for incomplete rows."""

    def score(self, loads: DataFrame) -> DataFrame:
        """Add ``spoilage_risk``, the three class probabilities and the predicted hours rounded to one decimal.

        All input rows and columns are preserved, and incomplete rows get null predictions. An existing label
        column is renamed to ``actual_risk``. The two models are independent: the hours are not clamped and may
        be inconsistent with the predicted class.
        """
        renamed_df = loads.withColumnRenamed("spoilage_risk", "actual_risk")
        probabilities = col("_probabilities")
        predictions = {
            "spoilage_risk": argmax_class(probabilities),
            **probability_columns(probabilities),
            PREDICTED_HOURS: round_half_up(col("_hours"), 1),
        }
        raw_predictions_df = self.with_raw_predictions(
            renamed_df, "_probabilities", "_hours"
        )
        return raw_predictions_df.withColumns(predictions).drop(
            "_probabilities", "_hours"
        )
