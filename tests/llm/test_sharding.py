"""Tests that shards are key ranges of near-equal byte size with contiguous slot numbers."""

import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import col

from frostline.llm.sharding import assign_shards, write_shards
from tests.llm.corpora import (
    to_multiset,
    documents,
    get_executed_plan,
    generate_text,
    with_edge_case_rows,
)


def assert_shards_balanced_and_contiguous(rows, num_shards, tolerance):
    sizes, slots = Counter(), defaultdict(list)
    for row in rows:
        assert row.size == len((row.text or "").encode()) + 1
        sizes[row.shard] += row.size
        slots[row.shard].append(row.slot)
    assert sizes.keys() <= set(range(num_shards)) and all(
        sorted(shard_slots) == list(range(len(shard_slots)))
        for shard_slots in slots.values()
    )
    target_size = sizes.total() / num_shards
    max_deviation = max(tolerance * target_size, *(row.size for row in rows))
    assert all(
        abs(sizes[shard] - target_size) <= max_deviation for shard in range(num_shards)
    )


@pytest.mark.parametrize(
    ("shards", "tolerance"), [(1, 0.01), (8, 0.0), (8, 0.05), (100, 0.01)]
)
def test_assigns_each_row_once_to_balanced_shards(spark, shards, tolerance):
    rng = random.Random(shards)
    rows = with_edge_case_rows(
        generate_text(rng, rng.randint(0, 120)) for _ in range(3_000)
    )
    sharded_rows = assign_shards(
        documents(spark, rows), shards, tolerance=tolerance
    ).collect()
    assert to_multiset(
        (row.doc_id, row.text, row.key, row["a.b"]) for row in sharded_rows
    ) == to_multiset((*row, "extra", "extra") for row in rows)
    assert_shards_balanced_and_contiguous(sharded_rows, shards, tolerance)


def test_large_row_does_not_unbalance_other_shards(spark):
    rows = [(doc_id, "x" * (9_999 if doc_id == 0 else 9)) for doc_id in range(7_001)]
    sharded_df = assign_shards(documents(spark, rows), 4, col("doc_id"), tolerance=0.0)
    assert [size for _, size in sharded_df.groupBy("shard").sum("size").collect()] == [
        20_000
    ] * 4


def test_splits_only_skewed_groups_exceeding_tolerance(spark):
    rng = random.Random(1)
    texts = [generate_text(rng, 10) for _ in range(1_000)] * 2 + [
        "the same words in more than a third of all rows"
    ] * 1_400
    sharded_rows = assign_shards(
        documents(spark, enumerate(texts)), 8, tolerance=0.01
    ).collect()
    assert_shards_balanced_and_contiguous(sharded_rows, 8, 0.01)
    shards_per_text = Counter(
        text for text, _ in {(row.text, row.shard) for row in sharded_rows}
    )
    assert [
        text for text, shard_count in shards_per_text.items() if shard_count > 1
    ] == [texts[-1]]


def test_shards_and_slots_follow_skewed_key_order_regardless_of_partitioning(
    spark, configure
):
    ids = [*range(-300, 300), *(2**power for power in range(10, 63))]
    rows = [(doc_id, "x" * (doc_id % 9)) for doc_id in ids]
    assignments = []
    for num_partitions in (2, 11):
        configure({"spark.sql.shuffle.partitions": str(num_partitions)})
        sharded_rows = assign_shards(
            documents(spark, rows, num_partitions), 5, col("doc_id"), tolerance=0.0
        ).collect()
        assert_shards_balanced_and_contiguous(sharded_rows, 5, 0.0)
        assignments.append(
            sorted((row.shard, row.slot, row.doc_id) for row in sharded_rows)
        )
    assert (
        assignments[0] == assignments[1]
        and [doc_id for *_, doc_id in assignments[0]] == ids
    )


@pytest.mark.parametrize(
    "rows", [[], [(1, None)], [(1, "tie")] * 40], ids=["none", "one", "ties"]
)
def test_fewer_keys_than_shards(spark, rows):
    sharded_rows = assign_shards(documents(spark, rows), 8).collect()
    assert (
        sorted(row.slot for row in sharded_rows) == list(range(len(rows)))
        and len({row.shard for row in sharded_rows}) <= 1
    )


def test_rows_are_shuffled_once_and_written_by_shard(spark, sample_dir, tmp_path):
    sharded_df = assign_shards(spark.read.parquet(f"{sample_dir}/documents.parquet"), 4)
    assert get_executed_plan(sharded_df).count("Exchange hashpartitioning") == 1
    write_shards(sharded_df, str(tmp_path / "shards"))
    assert to_multiset(
        spark.read.parquet(str(tmp_path / "shards")).select(*sharded_df.columns)
    ) == to_multiset(sharded_df)
