"""Quality classifier using supervised subword embeddings, based on Joulin et al., "Bag of Tricks" (2016).

A document is represented by the mean embedding of its hashed features, which a softmax layer maps to the
probabilities of the two labels. Training runs stochastic gradient descent on the executors: each block of the sample
updates its own copy of the model, and the copies are averaged after every epoch.
"""

from __future__ import annotations

from dataclasses import asdict, dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    col,
    lit,
    octet_length,
    pmod,
    xxhash64,
)

from frostline.llm.arrays import row_sums
from frostline.llm.documents import (
    clean_binary_labels,
    sample_by_hash,
    select_id_and_text,
)
from frostline.llm.subwords import SubwordHasher
from frostline.llm.text import chunks
from frostline.operators.skew import is_broadcastable
from frostline.runtime import materialize, materialized, ship_package
from frostline.sources import files

_SLICE_SIZE = 1 << 16
_SLICES_SCHEMA = "slice long, weight double, values array<float>"


@dataclass(frozen=True)
class TrainingConfig:
    """Training hyperparameters. At most ``max_rows`` labelled documents are used, sampled uniformly by hash.

    Training runs for ``passes`` epochs. In each, a block of ``block_bytes`` takes ``steps`` SGD steps, adjusted so
    that each of its documents is visited at least once and at most ``max_visits`` times.
    """

    subwords: SubwordHasher = SubwordHasher()
    dimensions: int = 8
    max_rows: int = 20_000
    block_bytes: int = 1 << 22
    passes: int = 2
    steps: int = 3000
    max_visits: int = 50
    learning_rate: float = 0.3
    seed: int = 0


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=0))
    return exp_logits / exp_logits.sum(axis=0)


@dataclass(frozen=True)
class QualityClassifier:
    """Binary text classifier. ``vectors`` has one row per feature bucket, then the softmax weights of labels 0 and 1."""

    subwords: SubwordHasher
    vectors: np.ndarray

    def score(self, spark: SparkSession, text: Column) -> Column:
        """Return the probability of label 1 for a non-null text column.

        The output layer is linear, so tasks need only the two logits of each bucket and can average those.
        """
        ship_package(spark)
        subwords = self.subwords
        broadcast_logits = spark.sparkContext.broadcast(
            self.vectors[-2:] @ self.vectors[:-2].T
        )

        def predict_proba(texts: pa.Array) -> pa.Array:
            probabilities = [np.zeros(0)]
            for chunk in chunks(texts):
                logits = np.zeros((2, len(chunk)))
                feature_counts = np.zeros(len(chunk))
                for buckets, offsets in subwords.buckets(chunk):
                    logits += [
                        row_sums(bucket_logits[buckets], offsets, np.float64)
                        for bucket_logits in broadcast_logits.value
                    ]
                    feature_counts += np.diff(offsets)
                probabilities.append(_softmax(logits / feature_counts)[1])
            return pa.array(np.concatenate(probabilities))

        return arrow_udf(predict_proba, "double")(text)

    def save(self, spark: SparkSession, model_dir: str) -> None:
        """Write the model to a new directory."""
        spark.createDataFrame(_split_into_slices(self.vectors, 1)).write.parquet(
            f"{model_dir}/vectors"
        )
        files.write_json(spark, f"{model_dir}/subwords.json", asdict(self.subwords))

    @classmethod
    def load(cls, spark: SparkSession, model_dir: str) -> QualityClassifier:
        """Load a model written by ``save``."""
        settings = files.read_json(spark, f"{model_dir}/subwords.json")
        subwords = SubwordHasher(
            settings["bucket_bits"], tuple(settings["gram_lengths"])
        )
        return cls(
            subwords,
            _collect_slices(spark.read.parquet(f"{model_dir}/vectors"), subwords),
        )


def _split_into_slices(vectors: np.ndarray, weight: float) -> pa.Table:
    """Split the model parameters into slices so that averaging can be parallelized across tasks."""
    values = np.split(vectors.ravel(), range(_SLICE_SIZE, vectors.size, _SLICE_SIZE))
    return pa.table(
        {
            "slice": range(len(values)),
            "weight": [float(weight)] * len(values),
            "values": values,
        }
    )


def _collect_slices(slices: DataFrame, subwords: SubwordHasher) -> np.ndarray:
    values = slices.select("slice", "values").toArrow().sort_by("slice")["values"]
    return pc.list_flatten(values).to_numpy().reshape(2**subwords.bucket_bits + 2, -1)


def _average_slice(copies):
    copies = copies.sort_by("block")
    values = pc.list_flatten(copies["values"]).to_numpy().reshape(len(copies), -1)
    mean = np.average(values, axis=0, weights=copies["weight"].to_numpy()).astype(
        np.float32
    )
    return pa.table({"slice": copies["slice"][:1], "weight": [1.0], "values": [mean]})


def _extract_feature_bags(
    subwords: SubwordHasher, texts: pa.ChunkedArray
) -> list[tuple[np.ndarray, np.ndarray]]:
    """Return the distinct feature buckets of each text and their relative frequencies."""
    bags = []
    for chunk in chunks(texts):
        features_by_type = [
            np.split(buckets.astype(np.int32), offsets[1:-1])
            for buckets, offsets in subwords.buckets(chunk)
        ]
        for features in zip(*features_by_type):
            buckets, counts = np.unique(np.concatenate(features), return_counts=True)
            bags.append((buckets, (counts / counts.sum()).astype(np.float32)))
    return bags


def run_gradient_descent(
    vectors: np.ndarray, block: pa.Table, training: TrainingConfig, epoch: int
) -> np.ndarray:
    """Run one SGD epoch on a block's ``text`` and ``label`` and return the updated vectors.

    The learning rate decays linearly to 0 over all epochs.
    """
    vectors = vectors.copy()
    bags = _extract_feature_bags(training.subwords, block["text"])
    labels = block["label"].to_pylist()
    output_weights = vectors[-2:]
    steps = min(max(training.steps, len(bags)), training.max_visits * len(bags))
    order = np.random.default_rng([training.seed, epoch]).permutation(steps) % len(bags)
    for step, row in enumerate(order.tolist()):
        learning_rate = training.learning_rate * (
            1 - (epoch + step / steps) / training.passes
        )
        buckets, frequencies = bags[row]
        embeddings = vectors.take(buckets, axis=0)
        doc_embedding = frequencies @ embeddings
        error = _softmax(output_weights @ doc_embedding)
        error[labels[row]] -= 1
        # Scale the update so the document embedding moves the same distance regardless of its number of features.
        vectors[buckets] = embeddings - np.outer(
            frequencies * (learning_rate / (frequencies @ frequencies)),
            error @ output_weights,
        )
        output_weights -= learning_rate * np.outer(error, doc_embedding)
    return vectors


def _train_epoch(
    model: QualityClassifier, sample: DataFrame, training: TrainingConfig, epoch: int
) -> QualityClassifier:
    broadcast_vectors = sample.sparkSession.sparkContext.broadcast(model.vectors)

    def train_block(key, block):
        block = block.sort_by([("doc_id", "ascending"), ("text", "ascending")])
        slices = _split_into_slices(
            run_gradient_descent(broadcast_vectors.value, block, training, epoch),
            len(block),
        )
        return slices.append_column("block", pa.repeat(key[0], len(slices)))

    copies = sample.groupBy("block").applyInArrow(
        train_block, f"{_SLICES_SCHEMA}, block long"
    )
    vectors = _collect_slices(
        copies.groupBy("slice").applyInArrow(_average_slice, _SLICES_SCHEMA),
        model.subwords,
    )
    broadcast_vectors.destroy()
    return replace(model, vectors=vectors)


def init_classifier(training: TrainingConfig) -> QualityClassifier:
    """Return an untrained model with zero embeddings and random softmax weights, which scores every text 0.5."""
    vectors = np.zeros(
        (2**training.subwords.bucket_bits + 2, training.dimensions), np.float32
    )
    vectors[-2:] = np.random.default_rng(training.seed).normal(
        0, training.dimensions**-0.5, vectors[-2:].shape
    )
    return QualityClassifier(training.subwords, vectors)


def train_classifier(
    docs: DataFrame,
    labels: DataFrame,
    label_column: str = "quality",
    training: TrainingConfig = TrainingConfig(),
) -> QualityClassifier:
    """Train a binary (0/1) classifier using only the full text of the labelled documents.

    Null labels and ids are ignored, and an id with both labels is labelled 0. A null text is treated as empty. If
    there are no labelled documents, the model scores every text 0.5.
    """
    ship_package(docs.sparkSession)
    with materialized(
        clean_binary_labels(labels, label_column).join(
            select_id_and_text(docs), "doc_id", "left_semi"
        )
    ) as matched_labels:
        sampled_labels = materialize(
            sample_by_hash(matched_labels, training.max_rows, training.seed)
        )
    model = init_classifier(training)
    with materialized(
        select_id_and_text(docs).join(
            (
                broadcast(sampled_labels)
                if is_broadcastable(sampled_labels)
                else sampled_labels
            ),
            "doc_id",
        )
    ) as sample:
        if total_bytes := sample.agg(F.sum(octet_length("text") + 1)).first()[0]:
            num_blocks = -(-total_bytes // training.block_bytes)
            blocks = sample.withColumn(
                "block", pmod(xxhash64("doc_id"), lit(num_blocks))
            )
            for epoch in range(training.passes):
                model = _train_epoch(model, blocks, training, epoch)
    return model


def score_quality(docs: DataFrame, model: QualityClassifier) -> DataFrame:
    """Return each row's ``doc_id`` and the ``score`` of its full text, from 0 to 1, without a shuffle.

    A null text is scored as an empty string. Ids are passed through unchanged, and other columns are ignored.
    """
    return select_id_and_text(docs).select(
        "doc_id", model.score(docs.sparkSession, col("text")).alias("score")
    )
