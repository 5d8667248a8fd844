"""Pack tokenized documents into fixed-length sequences using bounded-space online best-fit bin packing."""

from __future__ import annotations

import zlib
from array import array
from collections import defaultdict
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_sort,
    col,
    collect_list,
    flatten,
    shiftleft,
    struct,
)

from frostline.errors import TooLargeError
from frostline.llm.arrays import lengths_to_offsets
from frostline.llm.blocks import MAX_BLOCK_BYTES, DocumentBlocks
from frostline.llm.encoding import encoder_for

MAX_TOKENIZER_BYTES = 1 << 26

_PIECES_SCHEMA = "doc_id long, piece int, start long, length long, sequence long, offset long, ids_crc32 long, ids array<int>"


class BestFitPacker:
    """Online best-fit bin packer that keeps at most ``max_open`` bins open at a time.

    Bit ``n`` of the bitset is set when an open bin has exactly ``n`` free slots. The best fit is the lowest set bit
    at or above the item's length, and the fullest bin is the lowest set bit overall.
    """

    def __init__(self, capacity: int, max_open: int):
        self._capacity = capacity
        self._max_open = max_open
        self._free_bits = 0
        self._bins_by_free: dict[int, list[int]] = defaultdict(list)
        self._open = self._made = 0

    def place(self, length: int) -> tuple[int, int]:
        """Place an item and return its bin id and its offset in that bin."""
        if self._free_bits >> length:
            bin_id, free_slots = self._take_tightest(length)
        else:
            bin_id, free_slots = self._made, self._capacity
            self._made += 1
        if free_slots > length:
            if self._open == self._max_open:
                self._take_tightest(0)
            self._bins_by_free[free_slots - length].append(bin_id)
            self._free_bits |= 1 << (free_slots - length)
            self._open += 1
        return bin_id, self._capacity - free_slots

    def _take_tightest(self, length: int) -> tuple[int, int]:
        candidate_bits = self._free_bits >> length
        free_slots = length + (candidate_bits & -candidate_bits).bit_length() - 1
        bin_id = self._bins_by_free[free_slots].pop()
        if not self._bins_by_free[free_slots]:
            self._free_bits ^= 1 << free_slots
        self._open -= 1
        return bin_id, free_slots


def pack_documents(
    docs: DataFrame,
    tokenizer_file: str,
    end_id: int,
    capacity: int = 2048,
    max_open_bins: int = 128,
    block_bytes: int = MAX_BLOCK_BYTES,
) -> DataFrame:
    """Tokenize each row, append ``end_id``, and pack it into a sequence of at most ``capacity`` tokens.

    Only documents longer than ``capacity`` are split: the first piece holds the remainder and the rest are full
    length. Each block of documents is packed independently, so the result does not depend on input partitioning.

    Returns one row per piece: ``doc_id``, zero-based ``piece``, ``start`` within the document, ``length``,
    ``sequence_id``, ``offset`` within the sequence, token ``ids``, and ``ids_crc32`` (their checksum as little-endian
    32-bit integers). A null or empty text yields only ``end_id``. Rows with a null or duplicate id are packed like
    any other, and other columns are ignored.
    """
    if capacity < 1 or max_open_bins < 1:
        raise ValueError("packing needs room for one token and one open sequence")
    if Path(tokenizer_file).stat().st_size > MAX_TOKENIZER_BYTES:
        raise TooLargeError(f"{tokenizer_file} is too large to be sent to every task")
    broadcast_tokenizer = docs.sparkSession.sparkContext.broadcast(
        Path(tokenizer_file).read_text(encoding="utf-8")
    )

    def pack_block(block: pa.Table) -> pa.Table:
        packer = BestFitPacker(capacity, max_open_bins)
        all_ids = bytearray()
        pieces = array("q")
        for row, ids in enumerate(
            encoder_for(broadcast_tokenizer.value).encode(block["text"])
        ):
            ids = np.append(ids, end_id).astype("<i4")
            all_ids += ids.data
            split_points = [
                0,
                *range((len(ids) - 1) % capacity + 1, len(ids) + 1, capacity),
            ]
            for piece, (start, end) in enumerate(pairwise(split_points)):
                pieces.extend(
                    (
                        row,
                        piece,
                        start,
                        end - start,
                        *packer.place(end - start),
                        zlib.crc32(ids[start:end]),
                    )
                )
        rows, piece_indices, starts, lengths, sequences, offsets, checksums = (
            np.reshape(pieces, (-1, 7)).T
        )
        list_offsets = pa.array(lengths_to_offsets(lengths), pa.int32())
        return pa.table(
            {
                "doc_id": block["doc_id"].take(rows),
                "piece": piece_indices.astype(np.int32),
                "start": starts,
                "length": lengths,
                "sequence": sequences,
                "offset": offsets,
                "ids_crc32": checksums,
                "ids": pa.ListArray.from_arrays(
                    list_offsets, np.frombuffer(all_ids, "<i4")
                ),
            }
        )

    sequence_id = (shiftleft("block", 32) + col("sequence")).alias("sequence_id")
    packed = DocumentBlocks.of(docs, block_bytes).apply(pack_block, _PIECES_SCHEMA)
    return packed.select(
        "doc_id", "piece", "start", "length", "ids_crc32", sequence_id, "offset", "ids"
    )


def assemble_sequences(pieces: DataFrame) -> DataFrame:
    """Return one row per ``sequence_id`` with its ``ids``, plus ``doc_ids`` and ``offsets`` for attention masks."""
    sorted_pieces = array_sort(collect_list(struct("offset", "doc_id", "ids"))).alias(
        "pieces"
    )
    return (
        pieces.groupBy("sequence_id")
        .agg(sorted_pieces)
        .select(
            "sequence_id",
            flatten("pieces.ids").alias("ids"),
            col("pieces.doc_id").alias("doc_ids"),
            col("pieces.offset").alias("offsets"),
        )
    )
