"""Exact Jaccard similarity self-join of documents on word shingles, using size bands and tiles.

Sets of very different sizes cannot be similar, so documents are compared only within a size band. Comparing all pairs
in a band would still be quadratic, so candidates are pruned further without losing any similar pair:

1. Each set has blocking keys per band, and similar sets share at least one (``Similarity.part_keys``). All keys are
   counted and each set uses its rarest. If those are unique, it has no match, however much boilerplate it contains.
2. Identical sets are deduplicated, keeping the smallest id as the representative.
3. Documents with the same key are grouped under their smallest id, so near-duplicates are compared only a few times
   instead of once per key.
4. Each group is one tile or, if too large for a task, one tile per pair of its chunks. Within a tile, bitmap
   signatures bound each overlap before the sorted sets are intersected (``BitmapTile``).
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    collect_list,
    count,
    explode,
    flatten,
    greatest,
    inline,
    isnotnull,
    isnull,
    least,
    lit,
    nvl,
    pmod,
    sequence,
    size,
    struct,
    transform,
    when,
    xxhash64,
)

from frostline.llm.arrays import lengths_to_offsets
from frostline.llm.bitmap_tiles import BitmapTile
from frostline.llm.blocks import DocumentBlocks
from frostline.llm.components import connected_components
from frostline.llm.count_min import CountMinSketch
from frostline.llm.shingles import JaccardSimilarity
from frostline.operators.skew import lookup_join, salted_join
from frostline.runtime import materialize, scratch_tables

CHUNK_SHINGLES = 400_000

_BYTES_PER_WORD = 6
# Fixed weight added to each tile member's shingle count, to bound the number of pairs in a tile of short texts.
_MEMBER_WEIGHT = 200
_HOT_KEY_HOLDERS = 250
_SUMMARIES = (
    "doc_id long, n_shingles long, digest binary, is_first boolean, "
    "keys array<struct<band: long, key: long, is_hot: boolean>>, text string"
)


def _non_empty_band_keys(similarity: JaccardSimilarity, block: pa.Table) -> np.ndarray:
    bands = (
        band
        for shingles in similarity.sets(block["text"])
        for band in similarity.part_keys(shingles)
    )
    return np.concatenate([keys[non_empty] for _, keys, non_empty in bands])


def _summarize_shingle_sets(
    similarity: JaccardSimilarity,
    sketch: CountMinSketch,
    block: pa.Table,
    counters: pa.Table,
) -> pa.Table:
    """Return each set's size and digest. Its first row in the block also gets its rarest keys, if they are shared."""
    sizes, digests, first_rows, bands = [], [], {}, []
    for row, (doc_id, shingles) in enumerate(
        zip(block["doc_id"].to_pylist(), similarity.sets(block["text"]))
    ):
        sizes.append(len(shingles))
        can_match = len(shingles) and doc_id is not None
        digests.append(
            hashlib.blake2b(shingles, digest_size=16).digest() if can_match else None
        )
        if can_match and first_rows.setdefault(digests[-1], row) == row:
            bands.extend((row, *band) for band in similarity.part_keys(shingles))

    all_keys = [keys for _, _, keys, _ in bands]
    estimates = sketch.estimator(counters)(
        np.concatenate([np.zeros(0, np.uint64), *all_keys])
    )
    shared_keys = [np.zeros((4, 0), np.int64)]
    for (row, band, keys, non_empty), start in zip(
        bands, lengths_to_offsets(list(map(len, all_keys))).tolist()
    ):
        # Empty parts were not counted, so rank them as the most frequent.
        key_counts = np.where(
            non_empty, estimates[start : start + len(keys)], np.iinfo(np.int64).max
        )
        num_required = similarity.most_differing(sizes[row]) + 1
        if (num_unique := np.count_nonzero(key_counts == 1)) < num_required:
            rarest = np.argsort(key_counts, kind="stable")[num_unique:num_required]
            shared_keys.append(
                np.stack(
                    np.broadcast_arrays(
                        row, band, keys[rarest].view(np.int64), key_counts[rarest]
                    )
                )
            )

    rows, key_bands, keys, key_counts = np.concatenate(shared_keys, axis=1)
    key_offsets = np.searchsorted(rows, np.arange(len(block) + 1))
    entries = pa.StructArray.from_arrays(
        [key_bands, keys, key_counts > _HOT_KEY_HOLDERS], ["band", "key", "is_hot"]
    )
    return pa.table(
        {
            "doc_id": block["doc_id"],
            "n_shingles": sizes,
            "digest": pa.array(digests, pa.binary()),
            "is_first": np.isin(np.arange(len(block)), list(first_rows.values())),
            "keys": pa.ListArray.from_arrays(
                pa.array(key_offsets, pa.int32()), entries
            ),
            "text": pc.if_else(np.diff(key_offsets) > 0, block["text"], None),
        }
    )


def _spanning_links(similarity: JaccardSimilarity, tile: pa.Table) -> pa.Table:
    ids = tile["doc_id"].to_numpy()
    roots = ids[BitmapTile(list(similarity.sets(tile["text"])), similarity).roots()]
    return pa.table({"high": ids, "low": roots}).filter(ids > roots)


def _find_tile_links(similarity: JaccardSimilarity, tile: pa.Table) -> pa.Table:
    ids = tile["doc_id"].to_numpy()
    bitmap_tile = BitmapTile(list(similarity.sets(tile["text"])), similarity)
    low, high, overlap = np.fromiter(bitmap_tile.all_links(), (np.int64, 3)).T
    jaccard = overlap / (bitmap_tile.sizes[low] + bitmap_tile.sizes[high] - overlap)
    return pa.table({"low": ids[low], "high": ids[high], "jaccard": jaccard}).filter(
        ids[high] > ids[low]
    )


def _tile_key(chunk: Column, other_chunk: Column) -> Column:
    return xxhash64(
        "group",
        least(chunk, other_chunk).cast("long"),
        greatest(chunk, other_chunk).cast("long"),
    )


def _tile_keys_for_chunk(chunk: Column, num_chunks: Column) -> Column:
    """Return the tile keys that pair a chunk with every other chunk among the first ``num_chunks`` of its group."""
    other_chunks = F.filter(
        sequence(lit(0), num_chunks),
        lambda other: (other != chunk) & (other < num_chunks),
    )
    return transform(other_chunks, lambda other: _tile_key(chunk, other))


def _assign_chunk(num_chunks: Column | str) -> Column:
    return pmod(xxhash64("doc_id"), num_chunks)


class _TiledCorpus:
    """Materialized intermediate results of the join: exact duplicates, group members and the ``large`` groups."""

    def __init__(
        self,
        docs: DataFrame,
        similarity: JaccardSimilarity,
        chunk_shingles: int,
        block_bytes: int | None,
        store: Callable[[DataFrame], DataFrame],
    ):
        self._similarity = similarity
        self._chunk_shingles = chunk_shingles
        self._store = store
        blocks = DocumentBlocks.of(docs, block_bytes)
        expected_keys = 2 * similarity.most_differing(
            blocks.total_bytes // _BYTES_PER_WORD
        )
        sketch = CountMinSketch.for_keys(
            max(expected_keys, blocks.total_bytes / 64), depth=1, width=2**31 - 1
        )
        counters = sketch.merged(blocks, partial(_non_empty_band_keys, similarity))
        self._summaries = store(
            blocks.apply_with(
                counters,
                partial(_summarize_shingle_sets, similarity, sketch),
                _SUMMARIES,
            )
        )

        # Each set contributes at most one row per block here, however many duplicates it has.
        first_rows = self._summaries.filter("is_first").select(
            "digest", "block", "doc_id"
        )
        self._copies = store(
            first_rows.withColumn(
                "representative", F.min("doc_id").over(Window.partitionBy("digest"))
            )
        )
        self._members = store(self._group_members())
        group_sizes = self._members.groupBy("group").agg(
            self._chunks_for(F.sum("weight")).alias("chunks")
        )
        self.large = store(group_sizes.filter(col("chunks") > 2))

    def _chunks_for(self, weight: Column) -> Column:
        return ceil(weight / self._chunk_shingles)

    def _group_members(self) -> DataFrame:
        representatives = self._copies.filter(col("doc_id") == col("representative"))
        weight = least(
            col("n_shingles") + _MEMBER_WEIGHT, lit(self._chunk_shingles)
        ).alias("weight")
        doc_keys = self._summaries.filter(size("keys") > 0).join(
            representatives, ["digest", "block"], "left_semi"
        )
        doc_keys = doc_keys.select("doc_id", weight, inline("keys"))

        key_window = Window.partitionBy("key")
        hot_keys = doc_keys.filter("is_hot")
        aggs = {"leader": F.min("doc_id"), "holders": count("*")}
        rare_keys = doc_keys.filter(~col("is_hot")).withColumns(
            {name: agg.over(key_window) for name, agg in aggs.items()}
        )
        hot_key_stats = hot_keys.groupBy("key").agg(
            *(agg.alias(name) for name, agg in aggs.items())
        )
        shared_keys = rare_keys.unionByName(
            salted_join(hot_keys, hot_key_stats, ["key"], ["doc_id"])
        ).filter(col("holders") > 1)
        return shared_keys.select(
            xxhash64("band", "leader").alias("group"), "doc_id", "weight"
        ).distinct()

    def documents(self) -> DataFrame:
        """Return each row's ``doc_id``, ``n_shingles`` and ``representative`` (the smallest id with the same set)."""
        joined = self._summaries.join(
            self._copies.drop("doc_id"), ["digest", "block"], "left"
        )
        return joined.select(
            "doc_id",
            "n_shingles",
            nvl("representative", "doc_id").alias("representative"),
        )

    def _placed(self, large_group_tiles: Column) -> DataFrame:
        tiles = when(isnull("chunks"), array("group")).otherwise(large_group_tiles)
        return lookup_join(
            self._members, self.large, ["group"], ["doc_id"], "left"
        ).select("doc_id", tiles.alias("tiles"))

    def all_tiles(self) -> DataFrame:
        """Assign ``tiles`` to each member so that every pair in a group shares a tile."""
        return self._placed(
            _tile_keys_for_chunk(_assign_chunk("chunks"), col("chunks"))
        )

    def ring_tiles(self) -> DataFrame:
        """Like ``all_tiles``, but pair each chunk only with its two neighbours, which connects most near-duplicates."""
        chunk = _assign_chunk("chunks")
        return self._placed(
            array(*(_tile_key(chunk, pmod(chunk + step, "chunks")) for step in (-1, 1)))
        )

    def remaining_tiles(self, components: DataFrame) -> DataFrame:
        """Assign tiles for all pairs in large groups, except those within each group's heaviest component so far."""
        members = lookup_join(
            self._members, self.large, ["group"], ["doc_id"], "left_semi"
        )
        members = members.join(components, col("doc_id") == col("high"), "left")
        members = self._store(
            members.select(
                "group", "doc_id", "weight", nvl("low", "doc_id").alias("component")
            )
        )
        component_weights = members.groupBy("group", "component").agg(
            F.sum("weight").alias("weight")
        )
        chunk_plans = component_weights.groupBy("group").agg(
            F.max(struct("weight", "component"))["component"].alias("main"),
            self._chunks_for(F.max("weight")).alias("main_chunks"),
            self._chunks_for(F.sum("weight") - F.max("weight")).alias("other_chunks"),
        )
        main_chunks = col("main_chunks")
        other_chunks = col("other_chunks")
        tiles = when(
            col("component") == col("main"),
            _tile_keys_for_chunk(
                other_chunks + _assign_chunk(main_chunks), other_chunks
            ),
        )
        tiles = tiles.otherwise(
            _tile_keys_for_chunk(
                _assign_chunk(other_chunks), other_chunks + main_chunks
            )
        )
        planned_members = lookup_join(
            members,
            self._store(chunk_plans.filter(other_chunks > 0)),
            ["group"],
            ["doc_id"],
        )
        return planned_members.select("doc_id", tiles.alias("tiles"))

    def compare(
        self,
        assignments: DataFrame,
        find_links: Callable[[JaccardSimilarity, pa.Table], pa.Table],
        schema: str,
    ) -> DataFrame:
        """Return the links found in each tile. Texts are shuffled because they are smaller than their shingle sets."""
        similarity = self._similarity
        texts = self._summaries.filter(isnotnull("text")).select("doc_id", "text")
        tiles = assignments.groupBy("doc_id").agg(
            flatten(collect_list("tiles")).alias("tiles")
        )
        tile_texts = texts.join(tiles, "doc_id").select(
            explode("tiles").alias("tile"), "doc_id", "text"
        )
        return tile_texts.groupBy("tile").applyInArrow(
            lambda tile: find_links(similarity, tile.sort_by("doc_id")), schema
        )


def find_duplicate_clusters(
    docs: DataFrame,
    similarity: JaccardSimilarity = JaccardSimilarity(),
    chunk_shingles: int = CHUNK_SHINGLES,
    block_bytes: int | None = None,
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_shingles`` and ``component_id`` (the smallest id in its connected component).

    Pairs that are already connected are skipped, so the cost of a large group of near-duplicates is roughly linear in
    its size. ``chunk_shingles`` and ``block_bytes`` affect performance only, never the result.

    A text that is null or has no words has an empty set and matches nothing. A row with a null id also matches
    nothing, and its component is null. Duplicate rows get identical results, and different texts that share an id
    count as one document when that id is the smallest for each of them. Other columns are ignored.
    """
    with scratch_tables() as store:
        corpus = _TiledCorpus(docs, similarity, chunk_shingles, block_bytes, store)
        components = connected_components(
            corpus.compare(corpus.ring_tiles(), _spanning_links, "high long, low long")
        )
        if corpus.large.count():
            remaining_links = corpus.compare(
                corpus.remaining_tiles(components),
                _spanning_links,
                "high long, low long",
            )
            components = connected_components(components.unionByName(remaining_links))
        roots = components.toDF("representative", "root")
        docs_with_roots = lookup_join(
            corpus.documents(), roots, ["representative"], ["doc_id"], "left"
        )
        return materialize(
            docs_with_roots.select(
                "doc_id",
                "n_shingles",
                nvl("root", "representative").alias("component_id"),
            )
        )


def find_similar_pairs(
    docs: DataFrame,
    similarity: JaccardSimilarity = JaccardSimilarity(),
    chunk_shingles: int = CHUNK_SHINGLES,
    block_bytes: int | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Return all similar pairs of distinct sets (``low``, ``high``, ``jaccard``) and each row's ``representative``.

    Pairs refer to representatives, so exact duplicates are not expanded into pairs. Nulls, empty texts and duplicate
    ids are handled as in ``find_duplicate_clusters``.
    """
    with scratch_tables() as store:
        corpus = _TiledCorpus(docs, similarity, chunk_shingles, block_bytes, store)
        links = corpus.compare(
            corpus.all_tiles(), _find_tile_links, "low long, high long, jaccard double"
        )
        return materialize(links.distinct()), materialize(corpus.documents())
