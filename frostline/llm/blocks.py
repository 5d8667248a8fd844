"""Partitioning of documents into size-bounded blocks that a single task can process in memory.

Documents are assigned to blocks by a hash of their id and text. This avoids skew from large sources or duplicate
groups, and a retried task sees the same documents in the same order.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, octet_length, pmod, xxhash64

from frostline.llm.documents import select_id_and_text
from frostline.operators.skew import get_shuffle_partitions
from frostline.runtime import ship_package

MIN_BLOCK_BYTES = 1 << 20
MAX_BLOCK_BYTES = 1 << 24

# Per-row overhead added to the text size, so that blocks of empty texts are also bounded.
_ROW_BYTES = 64


def _sort_block(block: pa.Table) -> pa.Table:
    return block.sort_by([("doc_id", "ascending"), ("text", "ascending")])


def _with_block_id(key: tuple[pa.Scalar, ...], result: pa.Table) -> pa.Table:
    return result.add_column(
        0, "block", pa.array(np.full(len(result), key[0].as_py(), np.int64))
    )


@dataclass(frozen=True)
class DocumentBlocks:
    """A corpus with ``doc_id``, ``text`` and ``block`` columns, and its total size in bytes."""

    rows: DataFrame
    total_bytes: int

    @classmethod
    def of(cls, docs: DataFrame, block_bytes: int | None = None) -> DocumentBlocks:
        """Partition a corpus into blocks of about ``block_bytes``; defaults to a few blocks per shuffle partition."""
        ship_package(docs.sparkSession)
        rows = select_id_and_text(docs)
        total_bytes = (
            rows.agg(F.sum(octet_length("text").cast("long") + _ROW_BYTES)).first()[0]
            or 0
        )
        if block_bytes is None:
            target_bytes = total_bytes // (
                4 * get_shuffle_partitions(docs.sparkSession)
            )
            block_bytes = min(max(target_bytes, MIN_BLOCK_BYTES), MAX_BLOCK_BYTES)
        num_blocks = max(1, math.ceil(total_bytes / block_bytes))
        return cls(
            rows.withColumn("block", pmod(xxhash64("doc_id", "text"), lit(num_blocks))),
            total_bytes,
        )

    def apply(self, func: Callable[[pa.Table], pa.Table], schema: str) -> DataFrame:
        """Apply ``func`` to each block, sorted by id, and prepend a ``block`` column to the result."""

        def process_block(key, block):
            return _with_block_id(key, func(_sort_block(block)))

        return self.rows.groupBy("block").applyInArrow(
            process_block, f"block long, {schema}"
        )

    def apply_with(
        self,
        side_input: DataFrame,
        func: Callable[[pa.Table, pa.Table], pa.Table],
        schema: str,
    ) -> DataFrame:
        """Like ``apply``, but also pass ``func`` the rows of ``side_input`` cogrouped on ``block``.

        All passes within one query reuse the same shuffle of the texts.
        """

        def process_block(key, block, side_rows):
            return _with_block_id(key, func(_sort_block(block), side_rows))

        cogrouped = self.rows.groupBy("block").cogroup(side_input.groupBy("block"))
        return cogrouped.applyInArrow(process_block, f"block long, {schema}")
