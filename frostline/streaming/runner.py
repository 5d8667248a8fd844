"""Run streaming queries that write to stored tables."""

from __future__ import annotations

from collections.abc import Callable, Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from frostline.sources.store import StoredTable, TableStore, TableVersion
from frostline.sources.tables import stream_table


@dataclass(frozen=True)
class TriggerConfig:
    """Micro-batch size and trigger settings for a streaming query.

    Without an ``interval``, the query processes all available files and terminates, which suits scheduled jobs.
    With an interval, such as ``"5 minutes"``, it runs until stopped.
    """

    files_per_batch: int = 1_000
    interval: str | None = None

    def read(self, spark: SparkSession, data_dir: str, name: str) -> DataFrame:
        """Read an input table as a stream."""
        return stream_table(spark, data_dir, name, self.files_per_batch)

    def run(self, writer: DataStreamWriter, output_dir: str) -> None:
        """Run the query until it terminates, resuming from any checkpoint under ``output_dir``."""
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        query = (
            writer.option("checkpointLocation", f"{output_dir}/_progress")
            .trigger(**trigger)
            .start()
        )
        try:
            query.awaitTermination()
        finally:
            query.stop()


def merge_stream(
    stream_df: DataFrame,
    output_dir: str,
    merge_batch: Callable[[TableStore, DataFrame], Iterable[TableVersion]],
    trigger_config: TriggerConfig,
) -> TableStore:
    """Commit the table versions that ``merge_batch`` writes for each micro-batch, and return the updated store.

    Spark replays a micro-batch if the job stops between the store commit and the checkpoint commit.
    Exactly-once semantics still hold, provided that ``merge_batch`` is idempotent.
    """
    store = TableStore(stream_df.sparkSession, output_dir)

    def commit_batch(batch_df: DataFrame, batch_id: int) -> None:
        store.commit(merge_batch(store, batch_df), applied={"micro_batch": batch_id})

    trigger_config.run(
        stream_df.writeStream.outputMode("update").foreachBatch(commit_batch),
        output_dir,
    )
    return store


def upsert_stream(
    stream_df: DataFrame,
    output_dir: str,
    table: StoredTable,
    trigger_config: TriggerConfig,
) -> DataFrame:
    """Upsert a stream into a single table and return the updated table."""
    store = merge_stream(
        stream_df,
        output_dir,
        lambda store, batch_df: [store.merge(table, batch_df, is_costly=True)],
        trigger_config,
    )
    return store.read(table)
