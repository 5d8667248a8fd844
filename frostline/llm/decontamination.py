"""Benchmark decontamination using greedy string tiling, which also detects reordered copies of test items.

Each task joins the word n-grams of its documents against the benchmark's n-grams (seeds). The item words covered by
matching seeds give an upper bound on coverage, so only pairs that can reach the threshold are tiled. Corpus text is
never shuffled. A benchmark too large for one index is split into shards, with one corpus scan per shard.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    isnotnull,
    lit,
    octet_length,
    pmod,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from frostline.llm.arrays import (
    lengths_to_offsets,
    distinct,
    search_sorted,
    karp_rabin,
    run_start_mask,
    ranges,
)
from frostline.llm.documents import select_id_and_text, sanitized_text
from frostline.llm.text import Words, chunks, is_alphanumeric
from frostline.llm.tiling import Tile, greedy_string_tiling
from frostline.runtime import materialize, ship_package

_FILTER_BITS = 24
# Seeds shared by many texts and items have a large fan-out, so hits are expanded in batches of about this size.
_HITS_AT_ONCE = 1 << 20
_MATCHES_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "item_id": pa.int64(),
        "coverage": pa.float64(),
        "tiles": pa.list_(pa.struct(dict.fromkeys(Tile._fields, pa.int64()))),
    }
)


def _normalize_words(texts: pa.LargeStringArray) -> Words:
    """Split texts into lowercase alphanumeric words, so that matching ignores case and punctuation."""
    normalized = pc.replace_substring_regex(
        pc.utf8_lower(texts), r"[^\x00-\x7F\p{L}\p{M}\p{N}]", " "
    )
    return Words(normalized, is_alphanumeric)


class SeedIndex:
    """Benchmark item words, with an inverted index from seed hash to item and position, sorted by hash."""

    def __init__(self, items: pa.Table, min_match: int):
        words = _normalize_words(items["text"].combine_chunks().cast(pa.large_string()))
        self._min_match = min_match
        self._item_ids = items["item_id"].to_pylist()
        self._words = words.hashes()
        self._bounds = words.bounds
        self._owners = words.owners
        starts = words.window_starts(min_match)
        seeds = karp_rabin(self._words, min_match)[starts]
        self._seed_starts = starts[np.argsort(seeds)]
        self._seeds, self._first_of_seed, self._uses = np.unique(
            np.sort(seeds), return_index=True, return_counts=True
        )
        self._may_be_seed = np.zeros(1 << _FILTER_BITS, bool)
        self._may_be_seed[self._seeds >> np.uint64(64 - _FILTER_BITS)] = True

    def _candidates(
        self, words: Words, hashes: np.ndarray, threshold: float
    ) -> Iterator[tuple[int, int]]:
        """Yield the (text index, item index) pairs whose matching seeds cover at least ``threshold`` of the item."""
        starts = words.window_starts(self._min_match)
        ngram_hashes = karp_rabin(hashes, self._min_match)[starts]
        prefiltered = np.flatnonzero(
            self._may_be_seed[
                (ngram_hashes >> np.uint64(64 - _FILTER_BITS)).view(np.int64)
            ]
        )
        seeds, found = search_sorted(self._seeds, ngram_hashes[prefiltered])
        if not found.any():
            return
        texts = words.owners[starts[prefiltered[found]]]
        texts, seeds = np.divmod(
            distinct(texts * len(self._seeds) + seeds[found]), len(self._seeds)
        )
        text_starts = np.flatnonzero(run_start_mask(texts))
        batch_starts = text_starts[
            run_start_mask(
                lengths_to_offsets(self._uses[seeds])[text_starts] // _HITS_AT_ONCE
            )
        ]
        for start, end in pairwise([*batch_starts, len(texts)]):
            yield from self._well_covered(texts[start:end], seeds[start:end], threshold)

    def _well_covered(
        self, texts: np.ndarray, seeds: np.ndarray, threshold: float
    ) -> Iterator[tuple[int, int]]:
        positions = self._seed_starts[
            ranges(self._first_of_seed[seeds], self._uses[seeds])
        ]
        texts = np.repeat(texts, self._uses[seeds])
        texts, positions = np.divmod(
            np.sort(texts * len(self._words) + positions), len(self._words)
        )
        items = self._owners[positions]
        is_new_pair = run_start_mask(texts, items)
        newly_covered = np.where(
            is_new_pair,
            self._min_match,
            np.minimum(np.diff(positions, prepend=0), self._min_match),
        )
        texts = texts[is_new_pair]
        items = items[is_new_pair]
        item_lengths = self._bounds[items + 1] - self._bounds[items]
        max_coverage = (
            np.add.reduceat(newly_covered, np.flatnonzero(is_new_pair)) / item_lengths
        )
        yield from zip(
            texts[max_coverage >= threshold].tolist(),
            items[max_coverage >= threshold].tolist(),
        )

    def matches(
        self, texts: pa.Array, threshold: float
    ) -> Iterator[tuple[int, int, float, list[Tile]]]:
        """Yield ``(text index, item id, coverage, tiles)`` for each pair whose coverage reaches the threshold."""
        row_offset = 0
        for words in map(_normalize_words, chunks(texts)):
            hashes = words.hashes()
            for row, item in self._candidates(words, hashes, threshold):
                item_words = self._words[self._bounds[item] : self._bounds[item + 1]]
                tiles = greedy_string_tiling(
                    item_words,
                    hashes[words.bounds[row] : words.bounds[row + 1]],
                    self._min_match,
                )
                coverage = sum(tile.length for tile in tiles) / len(item_words)
                if coverage >= threshold:
                    yield row_offset + row, self._item_ids[item], coverage, tiles
            row_offset += len(words.counts)


def _validate_match_params(min_match: int, threshold: float) -> None:
    if min_match < 1 or threshold <= 0:
        raise ValueError("the shortest match and the threshold must be above 0")


def _iter_seed_indexes(
    benchmark: DataFrame, min_match: int, index_bytes: int
) -> Iterator[SeedIndex]:
    """Lazily build one index per benchmark shard of about ``index_bytes``. There is always at least one shard."""
    ship_package(benchmark.sparkSession)
    items = benchmark.select(
        col("item_id").cast("long").alias("item_id"), sanitized_text().alias("text")
    ).distinct()
    num_shards = (
        1 + (items.agg(F.sum(octet_length("text") + 1)).first()[0] or 0) // index_bytes
    )
    shard_id = pmod(xxhash64("item_id", "text"), lit(num_shards))
    return (
        SeedIndex(items.where(shard_id == shard).toArrow(), min_match)
        for shard in range(num_shards)
    )


def _scan_for_matches(docs: DataFrame, index: SeedIndex, threshold: float) -> DataFrame:
    broadcast_index = docs.sparkSession.sparkContext.broadcast(index)

    def match_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            records = [
                dict(
                    zip(
                        _MATCHES_SCHEMA.names,
                        (batch["doc_id"][row].as_py(), *match_fields),
                    )
                )
                for row, *match_fields in broadcast_index.value.matches(
                    batch["text"], threshold
                )
            ]
            yield pa.RecordBatch.from_pylist(records, _MATCHES_SCHEMA)

    matches = materialize(
        select_id_and_text(docs).mapInArrow(
            match_batches, from_arrow_schema(_MATCHES_SCHEMA)
        )
    )
    broadcast_index.destroy()
    return matches


def find_benchmark_matches(
    docs: DataFrame,
    benchmark: DataFrame,
    min_match: int = 4,
    threshold: float = 0.6,
    index_bytes: int = 1 << 23,
) -> DataFrame:
    """Return the ``doc_id`` and ``item_id`` pairs whose ``tiles`` give an item ``coverage`` of at least ``threshold``.

    ``benchmark`` has ``item_id`` and ``text`` columns and is indexed in shards of about ``index_bytes``. A tile spans
    at least ``min_match`` words, so shorter items and null or empty texts never match. Null and duplicate ids are
    passed through, with one result per pair of rows. Other columns are ignored.
    """
    _validate_match_params(min_match, threshold)
    indexes = _iter_seed_indexes(benchmark, min_match, index_bytes)
    return reduce(
        DataFrame.unionByName,
        (_scan_for_matches(docs, index, threshold) for index in indexes),
    )


def _drop_contaminated(
    docs: DataFrame, index: SeedIndex, threshold: float
) -> DataFrame:
    broadcast_index = docs.sparkSession.sparkContext.broadcast(index)

    def is_clean(texts: pa.Array) -> pa.Array:
        clean_mask = np.ones(len(texts), bool)
        for row, *_ in broadcast_index.value.matches(texts, threshold):
            clean_mask[row] = False
        return pa.array(clean_mask)

    return docs.where(arrow_udf(is_clean, "boolean")(sanitized_text()))


def decontaminate(
    docs: DataFrame,
    benchmark: DataFrame,
    min_match: int = 4,
    threshold: float = 0.6,
    index_bytes: int = 1 << 23,
) -> DataFrame:
    """Drop the rows that ``find_benchmark_matches`` would match, preserving all input columns.

    Each row is filtered on its own ``text``, so ids are ignored and no shuffle is needed. Null and empty texts are
    kept. If the benchmark has multiple shards, the intermediate result is materialized between them.
    """
    _validate_match_params(min_match, threshold)
    for shard, index in enumerate(
        _iter_seed_indexes(benchmark, min_match, index_bytes)
    ):
        docs = _drop_contaminated(
            materialize(docs) if shard else docs, index, threshold
        )
    return docs


def flag_contamination(docs: DataFrame, matches: DataFrame) -> DataFrame:
    """Return each row's ``doc_id``, a ``contaminated`` flag and its maximum item ``coverage`` (0 if unmatched).

    Rows with the same id get the same result, as do all rows with a null id.
    """
    max_coverage = matches.groupBy(col("doc_id").alias("matched_id")).agg(
        F.max("coverage").alias("coverage")
    )
    joined = select_id_and_text(docs).join(
        max_coverage, col("doc_id").eqNullSafe(col("matched_id")), "left"
    )
    return joined.select(
        "doc_id", isnotnull("coverage").alias("contaminated"), "coverage"
    ).fillna(0.0, "coverage")
