"""Tests that the subword classifier trains only on texts and training labels, and generalizes to held-out documents."""

import random
import zlib
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest

from frostline.llm.jobs import quality_scores
from frostline.llm.quality_classifier import (
    QualityClassifier,
    TrainingConfig,
    score_quality,
    train_classifier,
)
from frostline.llm.subwords import SubwordHasher
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    to_multiset,
    documents,
    labels,
    generate_text,
    with_edge_case_rows,
    words_of,
)

SMALL_TRAINING_CONFIG = TrainingConfig(
    SubwordHasher(bucket_bits=14), steps=300, block_bytes=6_000
)


def generate_text_for_label(rng, label):
    """Generate effectively unique words, so that only their suffix indicates the label."""
    return " ".join(
        word + ("ing" if label else "qzx")
        for word in generate_text(rng, 20, vocabulary=10**9).split()
    )


@pytest.fixture(scope="module")
def examples(spark):
    rng = random.Random(0)
    rows = [(doc_id, generate_text_for_label(rng, doc_id % 2)) for doc_id in range(80)]
    label_rows = [(doc_id, doc_id % 2) for doc_id in range(82)] + [
        (None, 1),
        (2, None),
        (2, 1),
        (3, 7),
    ]
    return [*rows, rows[0], (81, None), (None, "no id")], labels(spark, label_rows)


@pytest.fixture(scope="module")
def model(spark, examples):
    return train_classifier(
        documents(spark, examples[0]), examples[1], training=SMALL_TRAINING_CONFIG
    )


def extract_features(hasher, texts):
    chunk = pa.array(texts, pa.large_string())
    buckets_by_type = [
        np.split(buckets, offsets[1:-1]) for buckets, offsets in hasher.buckets(chunk)
    ]
    return [np.concatenate(text_buckets) for text_buckets in zip(*buckets_by_type)]


def test_features_are_independent_of_other_texts_in_batch():
    for text, features in zip(
        EDGE_CASE_TEXTS[1:],
        extract_features(SubwordHasher(), EDGE_CASE_TEXTS[1:]),
        strict=True,
    ):
        words = words_of(text)
        ngram_count = sum(
            len(f"<{word}>") - length + 1 for word in words for length in (3, 4)
        )
        assert len(features) == 1 + len(words) + len(words[1:]) + ngram_count
        assert (
            features.tolist() == extract_features(SubwordHasher(), [text])[0].tolist()
        )


def test_features_are_preserved_across_ngram_batches(monkeypatch):
    expected = extract_features(SubwordHasher(), EDGE_CASE_TEXTS[1:])
    monkeypatch.setattr("frostline.llm.subwords._GRAMS_AT_ONCE", 7)
    assert list(
        map(sorted, extract_features(SubwordHasher(), EDGE_CASE_TEXTS[1:]))
    ) == list(map(sorted, expected))


def test_scores_unseen_words_by_subwords_without_truncating_text(spark, model):
    rng = random.Random(1)
    mostly_negative_text = " ".join(
        [generate_text_for_label(rng, 1)] * 1_000
        + [generate_text_for_label(rng, 0)] * 4_000
    )
    rows = [
        (doc_id, generate_text_for_label(rng, doc_id % 2)) for doc_id in range(20)
    ] + [(20, mostly_negative_text)]
    assert all(
        round(score) == doc_id % 2
        for doc_id, score in score_quality(documents(spark, rows), model).collect()
    )


def test_score_is_softmax_of_mean_embedding(spark, model):
    rows = with_edge_case_rows(["plain words"])
    expected = []
    for (doc_id, _), buckets in zip(
        rows, extract_features(model.subwords, [text or "" for _, text in rows])
    ):
        exp_logits = np.exp(
            model.vectors[-2:] @ model.vectors[buckets].mean(axis=0, dtype=np.float64)
        )
        expected.append((str(doc_id), exp_logits[1] / exp_logits.sum()))
    actual = [
        (str(doc_id), score)
        for doc_id, score in score_quality(documents(spark, rows), model).collect()
    ]
    assert sorted(actual) == [
        (doc_id, pytest.approx(score, abs=1e-5)) for doc_id, score in sorted(expected)
    ]


def test_model_is_independent_of_partitioning_and_round_trips(
    spark, examples, model, tmp_path
):
    train_classifier(
        documents(spark, examples[0][::-1], 7),
        examples[1],
        training=SMALL_TRAINING_CONFIG,
    ).save(spark, str(tmp_path))
    loaded = QualityClassifier.load(spark, str(tmp_path))
    assert loaded.subwords == model.subwords and np.array_equal(
        loaded.vectors, model.vectors
    )


def test_training_respects_max_rows(spark, examples):
    single_row_model = train_classifier(
        documents(spark, examples[0]),
        examples[1],
        training=replace(SMALL_TRAINING_CONFIG, max_rows=1),
    )
    max_features = max(
        map(
            len,
            extract_features(
                SMALL_TRAINING_CONFIG.subwords, [text or "" for _, text in examples[0]]
            ),
        )
    )
    assert 0 < single_row_model.vectors[:-2].any(axis=1).sum() <= max_features


def test_empty_training_set_gives_neutral_scores(spark):
    untrained_model = train_classifier(
        documents(spark, []), labels(spark, [(1, 1)]), training=SMALL_TRAINING_CONFIG
    )
    assert score_quality(documents(spark, []), untrained_model).collect() == []
    assert score_quality(
        documents(spark, [(1, "any text")]), untrained_model
    ).collect() == [(1, 0.5)]


def test_holdout_predictions_are_accurate_without_label_leakage(
    spark, larger_sample_dir, tmp_path
):
    docs_df, labels_df = (
        spark.read.parquet(f"{larger_sample_dir}/{name}.parquet")
        for name in ("documents", "labels")
    )
    scores = quality_scores(spark, larger_sample_dir).collect()
    true_labels = dict(labels_df.drop("toxic").collect())
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 5 == 0)
        for row in scores
    )
    assert all(row.predicted == (row.score >= 0.3) for row in scores)
    is_correct = [
        row.predicted == true_labels[row.doc_id]
        for row in scores
        if row.held_out and row.doc_id in true_labels
    ]
    assert sum(is_correct) >= 0.95 * len(is_correct) > 0

    holdout_ids = {row.doc_id for row in scores if row.held_out}
    docs_df.write.parquet(str(tmp_path / "documents.parquet"))
    flipped_labels_df = labels(
        spark,
        (
            (doc_id, label ^ (doc_id in holdout_ids))
            for doc_id, label in true_labels.items()
        ),
    )
    flipped_labels_df.write.parquet(str(tmp_path / "labels.parquet"))
    assert to_multiset(quality_scores(spark, str(tmp_path))) == to_multiset(scores)
