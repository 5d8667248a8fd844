"""Quality filtering with two fixed rules, plus an isolation forest on the text statistics to catch other outliers.

The forest is trained unsupervised on the corpus. Labels are used only to calibrate the anomaly score threshold
above which a document is rejected.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    ceil,
    coalesce,
    col,
    lit,
    struct,
    try_divide,
)

from frostline.llm.arrays import find_true_runs
from frostline.llm.documents import (
    clean_binary_labels,
    sample_by_hash,
    select_id_and_text,
    sanitized_text,
)
from frostline.llm.isolation_forest import IsolationForest
from frostline.llm.text_statistics import STATISTICS, measure, text_statistics
from frostline.runtime import materialize, ship_package
from frostline.sources import files

MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20

# Forest features as (numerator, denominator, prior weight). Each ratio is smoothed toward the corpus-wide ratio,
# which dominates until the denominator exceeds the prior weight. Otherwise every short text would look anomalous.
_RATIO_FEATURES = (
    ("word_chars", "n_words", 20),
    ("n_symbols", "n_words", 20),
    ("n_bare_words", "n_words", 20),
    ("n_repeat_words", "n_words", 20),
    ("n_punctuation", "word_chars", 100),
    ("n_upper", "word_chars", 100),
    ("n_dup_lines", "n_lines", 10),
)
_SCORE_STEPS = 1000
_TREE_COLUMNS = ("features", "thresholds", "path_lengths")


def fails_base_rules() -> Column:
    """Return a condition that is true if a text has too few words, or too many words in repeated windows."""
    return (col("n_words") < MIN_WORDS) | (
        100 * col("n_repeat_words") > MAX_REPEAT_PERCENT * col("n_words")
    )


def _features(
    statistics: pa.Table | pa.RecordBatch, corpus_ratios: tuple[float, ...]
) -> np.ndarray:
    """Return the square roots of the smoothed ratios, so that a few outliers do not dominate the feature range."""
    ratios = [
        (statistics[numerator].to_numpy() + weight * prior)
        / (statistics[denominator].to_numpy() + weight)
        for (numerator, denominator, weight), prior in zip(
            _RATIO_FEATURES, corpus_ratios, strict=True
        )
    ]
    return np.sqrt(np.column_stack(ratios))


@dataclass(frozen=True)
class QualityRules:
    """A fitted isolation forest, the corpus-wide ratios, and the anomaly score above which a document is rejected."""

    forest: IsolationForest
    corpus_shares: tuple[float, ...]
    threshold: float = 1.0

    @classmethod
    def fit(
        cls,
        statistics: DataFrame,
        labels: DataFrame,
        num_trees: int = 100,
        subsample: int = 256,
        seed: int = 0,
    ) -> QualityRules:
        """Fit on a materialized DataFrame of ``doc_id`` and ``STATISTICS``, and calibrate on ``labels.quality``.

        As in any isolation forest, each tree is trained on only ``subsample`` rows. These are drawn from a uniform
        sample of at most ``num_trees * subsample`` rows of the input. The corpus ratios are computed from all rows
        and the threshold from all labelled rows.
        """
        ratios = [
            coalesce(try_divide(F.sum(num), F.sum(denom)), lit(0.0))
            for num, denom, _ in _RATIO_FEATURES
        ]
        corpus_ratios = tuple(statistics.agg(*ratios).first())
        features = _features(
            sample_by_hash(statistics, num_trees * subsample, seed).toArrow(),
            corpus_ratios,
        )
        rules = cls(
            IsolationForest.fit(features, num_trees, subsample, seed), corpus_ratios
        )
        labelled_df = statistics.filter(~fails_base_rules()).join(
            clean_binary_labels(labels, "quality"), "doc_id"
        )
        return replace(rules, threshold=rules._calibrate(labelled_df))

    def _scores(self, statistics: pa.StructArray) -> pa.Array:
        features = _features(
            pa.RecordBatch.from_struct_array(statistics), self.corpus_shares
        )
        return pa.array(self.forest.anomaly(features))

    def anomaly(self) -> Column:
        """Return the anomaly score column, computed from the ``STATISTICS`` columns."""

        def score(statistics: pa.Array) -> pa.Array:
            return self._scores(statistics)

        return arrow_udf(score, "double")(struct(*STATISTICS))

    def _calibrate(self, labelled_df: DataFrame) -> float:
        """Return the midpoint of the widest threshold range with the fewest errors, or 1 if rejecting never helps."""
        binned_df = labelled_df.select(
            ceil(self.anomaly() * _SCORE_STEPS).alias("step"), "label"
        )
        net_good_by_step = np.zeros(_SCORE_STEPS + 1)
        for step, net_good in (
            binned_df.groupBy("step").agg(F.sum(2 * col("label") - 1)).collect()
        ):
            net_good_by_step[step] = net_good
        gain = np.cumsum(net_good_by_step)
        if gain[-1] == gain.max():
            return 1.0
        starts, ends = find_true_runs(gain == gain.max())
        widest = np.argmax(ends - starts)
        return float((starts[widest] + ends[widest] - 1) / 2 / _SCORE_STEPS)

    def _is_kept(self) -> Column:
        return ~fails_base_rules() & (col("anomaly") <= self.threshold)

    def judge(self, statistics: DataFrame) -> DataFrame:
        """Add the ``base_failed``, ``anomaly`` and ``kept`` columns to a DataFrame of statistics."""
        scored_df = statistics.withColumns(
            {"base_failed": fails_base_rules(), "anomaly": self.anomaly()}
        )
        return scored_df.withColumn("kept", self._is_kept())

    def accepted(self, docs: DataFrame) -> DataFrame:
        """Return the rows whose ``text`` passes the rules, with all columns unchanged. Null texts never pass.

        Texts are scored and filtered within their input partition, so there is no shuffle however many are rejected.
        """
        ship_package(docs.sparkSession)

        # Do both steps in one UDF so that each task needs only one Python worker and buffers its texts once.
        @arrow_udf("n_words long, n_repeat_words long, anomaly double")
        def measure_and_score(texts: pa.Array) -> pa.Array:
            statistics = measure(texts)
            counts = {
                name: statistics.field(name) for name in ("n_words", "n_repeat_words")
            }
            return pa.record_batch(
                counts | {"anomaly": self._scores(statistics)}
            ).to_struct_array()

        scored_df = docs.select(
            struct("*").alias("row"), measure_and_score(sanitized_text()).alias("found")
        )
        return (
            scored_df.select("row", "found.*").filter(self._is_kept()).select("row.*")
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the rules to a new directory so that they can be applied to later batches of documents."""
        tree_columns = {
            name: list(getattr(self.forest, name)) for name in _TREE_COLUMNS
        }
        trees = pa.table({"tree": range(len(self.forest.features)), **tree_columns})
        spark.createDataFrame(trees).write.parquet(f"{path}/trees")
        settings = {
            "subsample": self.forest.subsample,
            "shares": self.corpus_shares,
            "threshold": self.threshold,
        }
        files.write_json(spark, f"{path}/rules.json", settings)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> QualityRules:
        """Load rules written by ``save``."""
        ship_package(spark)
        settings = files.read_json(spark, f"{path}/rules.json")
        trees = spark.read.parquet(f"{path}/trees").toArrow().sort_by("tree")
        forest = IsolationForest(
            *(np.array(trees[name].to_pylist()) for name in _TREE_COLUMNS),
            settings["subsample"],
        )
        return cls(forest, tuple(settings["shares"]), settings["threshold"])


def compute_rule_statistics(docs: DataFrame) -> DataFrame:
    """Return ``doc_id`` and ``STATISTICS`` for every row, materialized so that the texts are read only once."""
    ship_package(docs.sparkSession)
    statistics_df = select_id_and_text(docs).select(
        "doc_id", text_statistics(col("text")).alias("statistics")
    )
    return materialize(statistics_df.select("doc_id", "statistics.*"))


def apply_quality_rules(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Return ``doc_id``, ``STATISTICS``, ``base_failed``, ``anomaly`` and ``kept`` for every row.

    ``labels`` has ``doc_id`` and ``quality`` (1 is good). If no row labelled bad passes the base rules, only the base
    rules reject documents. A null text is treated as empty and fails them. Identical texts get identical results,
    rows with a null or duplicate id are evaluated like any other, and other columns are ignored.
    """
    statistics = compute_rule_statistics(docs)
    return QualityRules.fit(statistics, labels).judge(statistics)
