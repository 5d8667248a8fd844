"""Preprocessing fitted on the training set before tree training: category levels, route scores and class weights."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    avg,
    coalesce,
    col,
    concat,
    count_if,
    inline,
    isnotnull,
    isnull,
    lit,
    rint,
    struct,
    when,
)

from frostline.functions.features import (
    MEASURED_FEATURES,
    ROUTE_FEATURE,
    ROW_FEATURES,
    derived_features,
    route_key,
)
from frostline.functions.numeric import sum_columns
from frostline.functions.risk import decode_label, encode_label, risk_numeric
from frostline.operators.lookups import lookup_adaptive
from frostline.operators.shuffle_sizes import materialize_with_sized_shuffle
from frostline.runtime import collect_bounded
from frostline.schemas import CATEGORY_COLUMNS, RISK_CLASSES

# Each level adds a slot to every feature vector. Exceeding this limit indicates that a categorical column contains IDs.
MAX_LEVELS = 100_000

# Whichever of these columns are present are used to salt the join, distributing a hot route's loads across tasks.
_HIGH_CARDINALITY_COLUMNS = (
    "shipment_id",
    "plan_id",
    "batch_id",
    "line_no",
    "file_id",
    "record_no",
    *MEASURED_FEATURES,
)


def count_rows_per_level(train: DataFrame) -> dict[tuple[str, str], int]:
    """Count rows per categorical column and non-null level in a single scan."""
    level_entries = array(
        *(
            struct(lit(c).alias("column"), col(c).alias("level"))
            for c in CATEGORY_COLUMNS
        )
    )
    level_counts = (
        train.select(inline(level_entries))
        .filter(isnotnull("level"))
        .groupBy("column", "level")
        .count()
    )
    count_rows = collect_bounded(
        level_counts, MAX_LEVELS, "product, vehicle and packaging levels"
    )
    return {(column, level): count for column, level, count in count_rows}


def indicator_name(column: str, level: str) -> str:
    """Return the name of the one-hot feature that is 1 where ``column`` equals ``level``."""
    return f"{column}_{level}"


@dataclass(frozen=True)
class Vocabulary:
    """A model's feature layout: one-hot indicators for each categorical column, followed by the numeric features."""

    levels: Mapping[str, Sequence[str]]
    numbers: Sequence[str] = (*ROW_FEATURES, ROUTE_FEATURE)

    @classmethod
    def of_levels(cls, levels: Iterable[tuple[str, str]]) -> Vocabulary:
        """Build a vocabulary from (column, level) pairs, sorting each column's levels by code point."""
        pairs = sorted(levels)
        return cls(
            {
                name: [level for column, level in pairs if column == name]
                for name in CATEGORY_COLUMNS
            }
        )

    @classmethod
    def fit(cls, train: DataFrame) -> Vocabulary:
        """Build a vocabulary from the levels present in ``train``."""
        return cls.of_levels(count_rows_per_level(train))

    @classmethod
    def of_names(cls, feature_names: Sequence[str]) -> Vocabulary:
        """Reconstruct a vocabulary from saved feature names."""
        levels = {
            column: [
                name.removeprefix(f"{column}_")
                for name in feature_names
                if name.startswith(f"{column}_")
            ]
            for column in CATEGORY_COLUMNS
        }
        indicators = {
            indicator_name(column, level)
            for column in levels
            for level in levels[column]
        }
        return cls(
            levels, tuple(name for name in feature_names if name not in indicators)
        )

    @property
    def names(self) -> list[str]:
        """The feature names in vector order."""
        indicators = [
            indicator_name(c, level)
            for c, levels in self.levels.items()
            for level in levels
        ]
        return [*indicators, *self.numbers]

    @cached_property
    def level_codes(self) -> list[Column]:
        """The zero-based level index for each categorical column, or -1 for a null or unseen level."""
        return [
            coalesce(encode_label(col(c), levels), lit(-1))
            for c, levels in self.levels.items()
        ]

    @cached_property
    def number_columns(self) -> list[Column]:
        """The numeric feature expressions. Requires the scoring columns, plus the route score if it is a feature."""
        derived = derived_features()
        return [
            derived[name] if name in derived else col(name) for name in self.numbers
        ]

    @property
    def compact_columns(self) -> list[Column]:
        """A compact form of the feature vector: the level codes followed by the numeric features."""
        return [*self.level_codes, *self.number_columns]

    @property
    def sources(self) -> list[tuple[int, int | None]]:
        """Each feature's index in ``compact_columns`` and its level code, which is ``None`` for numeric features."""
        indicators = [
            (i, code)
            for i, levels in enumerate(self.levels.values())
            for code in range(len(levels))
        ]
        return [
            *indicators,
            *((len(self.levels) + i, None) for i in range(len(self.numbers))),
        ]

    def vector(self) -> Column:
        """Assemble a complete row's features into an array. Null or unseen levels are encoded as all zeros."""

        def one_hot_encode(code: Column, num_levels: int) -> Column:
            # Slice a constant array with a single 1 in the middle, offset so that the 1 lands at index `code`.
            zeros = array_repeat(lit(0.0), num_levels)
            return F.slice(
                concat(zeros, array(lit(1.0)), zeros), num_levels + 1 - code, num_levels
            )

        numeric_features = array(*self.number_columns).cast("array<double>")
        return concat(
            *map(one_hot_encode, self.level_codes, map(len, self.levels.values())),
            numeric_features,
        )

    def unseen_levels(self) -> Column:
        """Count the categorical columns in a row that are null or out of vocabulary."""
        return sum_columns((code < 0).cast("int") for code in self.level_codes)


def route_scores(labelled: DataFrame) -> DataFrame:
    """Compute the count and mean risk of validly labelled rows per route key, including the null key."""
    risks = labelled.select(
        route_key().alias("route"), risk_numeric(col("spoilage_risk")).alias("risk")
    )
    return (
        risks.filter(isnotnull("risk"))
        .groupBy("route")
        .agg(F.count("*").alias("labelled_shipments"), avg("risk").alias(ROUTE_FEATURE))
    )


@dataclass(frozen=True)
class RouteRisk:
    """Target encoding of routes by historical risk, with two fallback values for unseen routes.

    ``scores`` grows with the route network, so it is joined as a DataFrame and never collected to the driver.
    """

    scores: DataFrame
    mean_of_rows: float | None
    mean_of_routes: float | None

    @classmethod
    def fit(cls, train: DataFrame) -> RouteRisk:
        """Fit the scores on ``train`` only, to prevent target leakage."""
        scores = materialize_with_sized_shuffle(route_scores(train))
        score = col(ROUTE_FEATURE)
        row_count = col("labelled_shipments")
        has_route = isnotnull("route")
        # A route's risk values sum to a multiple of 0.5, so rounding recovers the exact sum from the mean.
        total_risk = F.sum(rint(score * row_count * 2) / 2)
        means = scores.agg(
            total_risk / F.sum(row_count), avg(when(has_route, score))
        ).first()
        return cls(scores.filter(has_route), *means)

    def look_up(self, df: DataFrame) -> DataFrame:
        """Add each row's route score, or null for an unseen route."""
        scores = self.scores.select(col("route").alias("_route"), ROUTE_FEATURE)
        keyed = df.drop(ROUTE_FEATURE).withColumn("_route", route_key())
        salt_columns = [
            name
            for name in ("_route", *_HIGH_CARDINALITY_COLUMNS)
            if name in keyed.columns
        ]
        return lookup_adaptive(keyed, scores, ["_route"], salt_columns).drop("_route")

    def for_training(self, df: DataFrame) -> DataFrame:
        """Add the route score, falling back to the mean over the training rows."""
        return self.look_up(df).withColumn(
            ROUTE_FEATURE, route_score_or_default(self.mean_of_rows)
        )

    def for_scoring(self, df: DataFrame) -> DataFrame:
        """Add the route score, falling back to the unweighted mean over the routes."""
        return self.look_up(df).withColumn(
            ROUTE_FEATURE, route_score_or_default(self.mean_of_routes)
        )


def route_score_or_default(default: float | None) -> Column:
    """Return the joined route score, or ``default`` if it is null."""
    return coalesce(ROUTE_FEATURE, lit(default)).alias(ROUTE_FEATURE)


def class_weights(train: DataFrame) -> DataFrame:
    """Compute the row count and balanced weight of each class present, so all classes have equal total weight."""
    class_counts = train.agg(
        *(count_if(col("spoilage_risk") == name).alias(name) for name in RISK_CLASSES)
    )
    total_rows = sum_columns(map(col, RISK_CLASSES))
    num_classes = sum_columns((col(name) > 0).cast("int") for name in RISK_CLASSES)
    return (
        class_counts.withColumns({"rows": total_rows, "classes": num_classes})
        .unpivot(["rows", "classes"], list(RISK_CLASSES), "spoilage_risk", "class_rows")
        .filter(col("class_rows") > 0)
        .withColumn("weight", col("rows") / (col("classes") * col("class_rows")))
        .drop("rows", "classes")
    )


def fit_classes(train: DataFrame) -> list[str]:
    """Return the risk classes present in ``train``, in alphabetical order."""
    weight_rows = collect_bounded(
        class_weights(train), len(RISK_CLASSES), "risk classes"
    )
    return sorted(row.spoilage_risk for row in weight_rows)


def with_label_codes(labelled: DataFrame, classes: Sequence[str]) -> DataFrame:
    """Add ``label_code``, ``decoded_label`` and ``is_unseen``, which flags labels not in ``classes``."""
    encoded = labelled.withColumn(
        "label_code", encode_label(col("spoilage_risk"), classes)
    )
    decoded_label = decode_label(col("label_code"), classes)
    return encoded.withColumns(
        {"decoded_label": decoded_label, "is_unseen": isnull("label_code")}
    )
