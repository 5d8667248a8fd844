"""Scale the shuffle partition count with the input size to keep the data volume per task constant.

Adaptive query execution coalesces small partitions but does not add any. The count is raised through the session
config because ``repartition`` would shuffle the rows before map-side deduplication or partial aggregation.
"""

from __future__ import annotations

import math
import threading
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from frostline.operators.skew import get_shuffle_partitions
from frostline.runtime import materialize

# Shuffled shipments are about 4x their Parquet size, so this approximates Spark's 64 MB advisory partition size.
STORED_BYTES_PER_TASK = 16 * 2**20

# Cap on the computed partition count, to avoid many tiny shuffle blocks. Only the session's own setting can exceed it.
_WIDEST = 20_000

# The size Spark reports for a source with no size statistics.
_UNKNOWN_BYTES = 2**63 - 1

# Per session with active contexts: the original partition count, followed by the count each context requested.
_active_partition_counts: dict[SparkSession, list[int]] = {}
_partition_counts_lock = threading.Lock()


def _estimate_source_bytes(rows: DataFrame) -> int:
    """Sum the known sizes of the source tables of ``rows``, since Spark's plan-level estimate multiplies at every join."""
    leaf_nodes = rows._jdf.queryExecution().optimizedPlan().collectLeaves()
    sizes = (
        int(leaf_nodes.apply(i).stats().sizeInBytes()) for i in range(leaf_nodes.size())
    )
    return sum(size for size in sizes if size < _UNKNOWN_BYTES)


@contextmanager
def shuffles_sized_for(rows: DataFrame) -> Iterator[None]:
    """Temporarily raise the session's shuffle partition count to fit ``rows``, without ever lowering it.

    Contexts may overlap across threads. The largest count applies, and the original is restored when the last one exits.
    """
    spark = rows.sparkSession
    target_partitions = min(
        math.ceil(_estimate_source_bytes(rows) / STORED_BYTES_PER_TASK), _WIDEST
    )
    with _partition_counts_lock:
        partition_counts = _active_partition_counts.setdefault(
            spark, [get_shuffle_partitions(spark)]
        )
        partition_counts.append(target_partitions)
        spark.conf.set("spark.sql.shuffle.partitions", max(partition_counts))
    try:
        yield
    finally:
        with _partition_counts_lock:
            partition_counts.remove(target_partitions)
            if len(partition_counts) == 1:
                del _active_partition_counts[spark]
            spark.conf.set("spark.sql.shuffle.partitions", max(partition_counts))


def materialize_with_sized_shuffle(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` with the shuffle partition count scaled to its input size."""
    with shuffles_sized_for(rows):
        return materialize(rows)
