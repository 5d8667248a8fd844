"""Tests that train/test splits and folds are exactly sized, unbiased, and independent of partitioning and row order."""

import math
from collections import Counter
from statistics import fmean

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import col, corr, count, count_if, desc, when

from frostline.functions.risk import RISK_VALUES
from frostline.operators import sampling
from frostline.plans import features
from frostline.plans.inputs_sql import USABLE_SHIPMENTS, build_query
from tests.support import assert_same_rows, run_sql

USABLE_LABELS = build_query(
    USABLE_SHIPMENTS, "SELECT shipment_id, spoilage_risk FROM usable"
)


def make_labelled_shipments(spark, num_rows: int):
    label = (
        when(col("id") % 10 == 0, "Medium")
        .when(col("id") % 3 == 0, "High")
        .otherwise("Low")
    )
    return spark.range(num_rows).select(
        col("id").alias("shipment_id"), label.alias("spoilage_risk")
    )


def assert_stratified_holdout(split_df):
    counts = (
        split_df.groupBy("spoilage_risk")
        .agg(count("*"), count_if(col("split") == "test"))
        .collect()
    )
    total_rows = sum(row[1] for row in counts)
    holdout_size = sum(row[2] for row in counts)
    assert holdout_size == math.ceil(total_rows / 5)
    assert all(
        abs(test_count - holdout_size * class_size / total_rows) < 1
        for _, class_size, test_count in counts
    )


@given(st.dictionaries(st.sampled_from("abcde"), st.integers(1, 10**13), min_size=1))
def test_quotas_are_within_one_of_proportional(class_sizes):
    quotas = sampling.allocate_holdout_quotas(class_sizes, 0.2)
    total_rows = sum(class_sizes.values())
    holdout_size = -(-total_rows // 5)
    assert sum(quotas.values()) == holdout_size
    assert all(
        abs(quotas[label] * total_rows - holdout_size * size) < total_rows
        for label, size in class_sizes.items()
    )


@pytest.mark.parametrize("rows", [0, 1, 2, 5, 6, 1_003, 2_500_000])
def test_holds_out_20_percent_at_any_size(spark, rows):
    assert_stratified_holdout(sampling.with_split(make_labelled_shipments(spark, rows)))


def test_split_depends_on_seed_but_not_partitioning_or_row_order(spark):
    df = make_labelled_shipments(spark, 5_000)
    split_df = sampling.with_split(df)
    assert_same_rows(
        sampling.with_split(
            df.repartition(13).sortWithinPartitions(desc("shipment_id"))
        ),
        split_df,
    )
    assert sampling.with_split(df, seed=1).exceptAll(split_df).count() > 1_000


def test_split_and_folds_are_uncorrelated_with_id_and_each_other(spark):
    folds_df = sampling.with_folds(
        sampling.with_split(make_labelled_shipments(spark, 30_000))
    )
    numeric_df = folds_df.withColumn("is_test", (col("split") == "test").cast("int"))
    pairs = [
        ("is_test", "shipment_id"),
        ("plain_fold", "shipment_id"),
        ("is_test", "class_fold"),
    ]
    correlations = numeric_df.agg(
        *(corr(*pair) for pair in [*pairs, ("class_fold", "plain_fold")])
    ).first()
    assert max(map(abs, correlations)) < 0.02


def test_rejects_invalid_test_share_and_fold_count(spark):
    with pytest.raises(ValueError, match="test_share"):
        sampling.with_split(make_labelled_shipments(spark, 10), test_share=1.5)
    with pytest.raises(ValueError, match="at least 2 folds"):
        sampling.with_folds(make_labelled_shipments(spark, 10), folds=1)


def test_stratified_split_covers_all_usable_shipments(spark, awkward_dir):
    split_df = features.stratified_split(spark, awkward_dir)
    assert_same_rows(split_df.drop("split"), run_sql(USABLE_LABELS, awkward_dir))
    assert_stratified_holdout(split_df)


@pytest.mark.parametrize("folds", [3, 7])
def test_folds_differ_in_size_by_at_most_one(spark, awkward_dir, folds):
    folds_df = features.assign_folds(spark, awkward_dir, folds)
    assert_same_rows(
        folds_df.select("shipment_id", "spoilage_risk"),
        run_sql(USABLE_LABELS, awkward_dir),
    )
    rows = folds_df.collect()
    fold_sizes_by_class = [
        Counter(row.class_fold for row in rows if row.spoilage_risk == label)
        for label in RISK_VALUES
    ]
    for fold_sizes in [*fold_sizes_by_class, Counter(row.plain_fold for row in rows)]:
        assert sorted(fold_sizes) == list(range(folds))
        assert max(fold_sizes.values()) - min(fold_sizes.values()) <= 1


def test_route_risk_scores_use_only_training_labels(spark, awkward_dir):
    rows = features.route_risk_training(spark, awkward_dir).collect()
    train_rows = [row for row in rows if row.split == "train"]
    for row in rows:
        same_route_rows = [
            train_row
            for train_row in train_rows
            if row.route is not None and train_row.route == row.route
        ]
        expected = fmean(
            RISK_VALUES[train_row.spoilage_risk]
            for train_row in same_route_rows or train_rows
        )
        assert row.route_risk_score == pytest.approx(expected)
