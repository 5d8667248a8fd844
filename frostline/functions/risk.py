"""Column functions for classifying spoilage risk, decoding model outputs and recommending actions."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_max,
    array_position,
    coalesce,
    col,
    exp,
    get,
    lit,
    nullif,
    try_divide,
    when,
)

from frostline.functions.numeric import sum_columns
from frostline.functions.planning import string_array_literal
from frostline.schemas import RISK_CLASSES

# A load falls into a risk class when the remaining fraction of its base shelf life is below the threshold.
HIGH_RISK_THRESHOLD = 0.15
MEDIUM_RISK_THRESHOLD = 0.4

# Route score value, display color and recommended dispatch action for each risk class.
RISK_VALUES = {"Low": 0.0, "Medium": 0.5, "High": 1.0}
RISK_COLORS = {"Low": "green", "Medium": "orange", "High": "red"}
RISK_ACTIONS = {"Low": "none", "Medium": "monitor", "High": "expedite_or_reroute"}


def map_label(label: Column, mapping: Mapping[str, object]) -> Column:
    """Look up a label in ``mapping`` by exact match; null for unmapped labels."""
    return coalesce(*(when(label == name, value) for name, value in mapping.items()))


def is_high_risk(label_col: str = "spoilage_risk") -> Column:
    """Return whether the label column is exactly ``High``; false for null."""
    return col(label_col).eqNullSafe("High")


def risk_label(remaining_life: Column, base_life: Column) -> Column:
    """Classify a load by its remaining fraction of shelf life; null if the fraction is unknown."""
    remaining_fraction = try_divide(remaining_life, base_life)
    return (
        when(remaining_fraction < HIGH_RISK_THRESHOLD, "High")
        .when(remaining_fraction < MEDIUM_RISK_THRESHOLD, "Medium")
        .when(remaining_fraction.isNotNull(), "Low")
    )


def risk_numeric(label: Column) -> Column:
    """Map a risk label to a score from 0 (Low) to 1 (High)."""
    return map_label(label, RISK_VALUES)


def risk_color(label: Column) -> Column:
    """Map a risk label to its traffic-light color."""
    return map_label(label, RISK_COLORS)


def recommended_action(label: Column) -> Column:
    """Map a risk label to the recommended dispatch action."""
    return map_label(label, RISK_ACTIONS)


def encode_label(label: Column, classes: Sequence[str] = RISK_CLASSES) -> Column:
    """Encode a label as its zero-based index in ``classes``; null for unknown labels."""
    position = array_position(string_array_literal(classes), label)
    return (nullif(position, lit(0)) - 1).cast("int")


def decode_label(class_index: Column, classes: Sequence[str] = RISK_CLASSES) -> Column:
    """Decode a zero-based class index to its label."""
    return get(string_array_literal(classes), class_index)


def argmax_class(scores: Column) -> Column:
    """Return the class with the highest value in an array of per-class scores; ties go to the first class."""
    max_score = array_max(scores)
    return coalesce(
        *(
            when(scores[index] == max_score, name)
            for index, name in enumerate(RISK_CLASSES)
        )
    )


def softmax(margins: Column) -> Column:
    """Convert an array of margins to class probabilities.

    Only differences between margins are used, so equally likely rows get identical probabilities
    and tie when ranked.
    """
    indices = range(len(RISK_CLASSES))
    odds_against = [
        sum_columns(exp(margins[j] - margins[k]) for j in indices if j != k)
        for k in indices
    ]
    return array(*(1 / (1 + odds) for odds in odds_against))
