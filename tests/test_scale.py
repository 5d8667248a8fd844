"""Scalability tests covering skew handling, column pruning and predicate pushdown."""

import re
from collections import Counter
from itertools import accumulate
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import lit, spark_partition_id, xxhash64

from frostline import runtime
from frostline.catalog import JOBS
from frostline.errors import FrostlineError, TooLargeError
from frostline.operators import lookups, skew, versions
from frostline.operators.deliveries import iter_pending_deliveries
from frostline.sources.tables import read_table

# Simulate a large cluster: no table is small enough to broadcast, and hot keys exceed the skew threshold.
NO_BROADCAST_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.shuffle.partitions": "40",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8k",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
}
AQE_SKEW_JOIN_CONF = NO_BROADCAST_CONF | {
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true"
}
NO_AQE_CONF = NO_BROADCAST_CONF | {
    "spark.sql.adaptive.enabled": "false",
    "spark.sql.maxSinglePartitionBytes": "0",
}


@pytest.fixture
def plan_of(capsys):
    """Return a function that gets a DataFrame's physical plan (the final executed plan, once collected)."""

    def explain(df) -> str:
        df.explain()
        return capsys.readouterr().out.partition("== Initial Plan ==")[0]

    return explain


def with_skewed_rows(df, id_column: str):
    """Add skew by appending many copies of the first row without nulls, each with a new ID."""
    hot_row = df.dropna().orderBy(id_column).first().asDict()
    ids_df = df.sparkSession.range(20_000, numPartitions=10)
    columns = [
        xxhash64("id") if name == id_column else lit(value)
        for name, value in hot_row.items()
    ]
    return df.union(ids_df.select(*columns))


def assert_all_joins_are_skew_joins(plan: str):
    joins = re.findall(r"\w+Join\S*", plan)
    assert joins and set(joins) == {"SortMergeJoin(skew=true)"}, plan


def assert_same_rows_without_skew(joined_df, expected: list):
    actual = joined_df.withColumn("task", spark_partition_id()).collect()
    assert Counter(row[:-1] for row in actual) == Counter(map(tuple, expected))
    assert max(Counter(row.task for row in actual).values()) < len(actual) / 5


def test_route_join_spreads_hot_key_from_single_partition_without_aqe(
    spark, sample_dir, configure
):
    trips_df = with_skewed_rows(
        read_table(spark, sample_dir, "trips"), "trip_id"
    ).coalesce(1)
    routes_df = read_table(spark, sample_dir, "routes")
    expected = lookups.with_route(trips_df, routes_df).collect()
    configure(NO_AQE_CONF)
    assert_same_rows_without_skew(lookups.with_route(trips_df, routes_df), expected)


def test_aqe_skew_join_is_not_relied_on_above_exact_block_size_partition_limit(
    spark, configure
):
    assert not skew.session_splits_hot_keys(spark)
    configure(AQE_SKEW_JOIN_CONF)
    assert skew.session_splits_hot_keys(spark)
    configure({"spark.sql.shuffle.partitions": "2001"})
    assert not skew.session_splits_hot_keys(spark)


@pytest.mark.parametrize(
    ("job", "unread"),
    [
        ("route_wise_risk", "product_category"),
        ("class_weights", "origin"),
        ("confusion_matrix", "origin"),
    ],
)
def test_plans_prune_columns_and_avoid_cross_joins_and_row_udfs(
    spark, sample_dir, configure, plan_of, job, unread
):
    configure({"spark.sql.debug.maxToStringFields": "1000"})
    plan = plan_of(JOBS[job](spark, sample_dir))
    assert "FileScan" in plan and not re.search(
        f"{unread}|CartesianProduct|NestedLoop|BatchEvalPython", plan
    )


def test_delivery_filter_is_pushed_down_to_scan(spark, sample_dir, plan_of):
    _, delivery_df = next(
        iter_pending_deliveries(
            read_table(spark, sample_dir, "shipments"), "received_at", {}, per_step=1
        )
    )
    assert re.search(
        r"PushedFilters: \[.*GreaterThanOrEqual\(received_at", plan_of(delivery_df)
    )


def test_collect_bounded_raises_instead_of_truncating(spark):
    assert len(runtime.collect_bounded(spark.range(5), 5, "things")) == 5
    with pytest.raises(TooLargeError, match="more than 4 things"):
        runtime.collect_bounded(spark.range(5), 4, "things")


def test_materialize_writes_to_configured_checkpoint_dir(spark):
    (file,) = runtime.materialize(spark.range(1, numPartitions=1)).inputFiles()
    assert spark.conf.get("spark.checkpoint.dir") in file


@pytest.mark.parametrize("master", ["yarn", "k8s://cluster", "local-cluster[2,1,1024]"])
def test_shared_dir_requires_checkpoint_dir_on_cluster(master):
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master=master, getCheckpointDir=lambda: None),
    )
    with pytest.raises(FrostlineError, match="spark.checkpoint.dir"):
        runtime.get_shared_dir(cluster_session)
