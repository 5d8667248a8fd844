"""Test that the shuffle partition count scales with input size, even when the session setting is low."""

import random
from contextlib import ExitStack
from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest

from frostline import runtime
from frostline.operators import shuffle_sizes
from frostline.operators.shuffle_sizes import shuffles_sized_for
from frostline.operators.skew import get_shuffle_partitions
from frostline.plans import features
from frostline.plans.inputs import load_usable_shipments
from tests.support import append_to_tables, shipment, utc

SHIPMENTS, ROUTES = 1200, 100
FEW_PARTITIONS_CONF = {
    "spark.sql.shuffle.partitions": "2",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1",
}


@pytest.fixture(scope="module")
def history_dir(tmp_path_factory) -> str:
    """Write synthetic shipments whose remaining shelf life depends on excursion hours, and return the directory."""
    rng, history = random.Random(3), []
    for shipment_id in range(SHIPMENTS):
        remaining_hours = 90 - (excursion_hours := rng.uniform(0, 60))
        overrides = {
            "origin": f"Depot {shipment_id % ROUTES}",
            "received_at": utc(2025, 1 + shipment_id % 10, 3),
        }
        overrides |= {
            "temp_excursion_hours": excursion_hours,
            "remaining_shelf_life_hr": remaining_hours,
        }
        risk = (
            "High"
            if remaining_hours < 45
            else "Medium" if remaining_hours < 55 else "Low"
        )
        history.append(shipment(shipment_id, **overrides, spoilage_risk=risk))
    return append_to_tables(tmp_path_factory.mktemp("history"), shipments=history)


@pytest.fixture(autouse=True)
def small_tasks(monkeypatch, configure):
    configure(FEW_PARTITIONS_CONF)
    monkeypatch.setattr(shuffle_sizes, "STORED_BYTES_PER_TASK", 4000)


@pytest.fixture
def rows_per_task(monkeypatch) -> dict[str, list[int]]:
    """Map each column name to the per-task row counts of the first scratch table that contains it."""
    counts_by_column = {}
    original_write = runtime._write_scratch

    def write_and_record(df):
        scratch, stored_df = original_write(df)
        row_counts = [
            pq.read_metadata(urlparse(file).path).num_rows
            for file in stored_df.inputFiles()
        ]
        for name in stored_df.columns:
            counts_by_column.setdefault(name, row_counts)
        return scratch, stored_df

    monkeypatch.setattr(runtime, "_write_scratch", write_and_record)
    return counts_by_column


def assert_balanced_partitions(row_counts: list[int], expected_total: int):
    assert sum(row_counts) == expected_total and max(row_counts) <= expected_total / 5


def test_overlapping_contexts_use_max_partition_count_and_restore_session_setting(
    spark,
):
    with ExitStack() as first_context:
        first_context.enter_context(shuffles_sized_for(spark.range(5000)))
        with pytest.raises(InterruptedError), shuffles_sized_for(spark.range(2500)):
            assert get_shuffle_partitions(spark) == 10
            first_context.close()
            assert get_shuffle_partitions(spark) == 5
            raise InterruptedError("stopped by the test")
    assert get_shuffle_partitions(spark) == 2


def test_small_joined_or_unknown_size_inputs_leave_partition_count_unchanged(spark):
    unknown_size_df = spark.sparkContext.parallelize([(1,)]).toDF("id long")
    for df in (
        spark.range(0),
        spark.range(400).join(spark.range(400), "id"),
        unknown_size_df,
    ):
        with shuffles_sized_for(df):
            assert get_shuffle_partitions(spark) == 2
