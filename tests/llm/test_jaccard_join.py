"""Test that the tiled Jaccard similarity join has no false negatives or false positives."""

import random
from fractions import Fraction
from itertools import combinations
from string import ascii_lowercase, ascii_uppercase

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from frostline.llm import jaccard_join
from frostline.llm.arrays import mix64
from frostline.llm.bitmap_tiles import BitmapTile
from frostline.llm.components import connected_components
from frostline.llm.jaccard_join import find_duplicate_clusters, find_similar_pairs
from frostline.llm.shingles import JaccardSimilarity
from frostline.operators import skew
from tests.llm.corpora import (
    to_multiset,
    documents,
    mutate_text,
    generate_text,
    with_edge_case_rows,
    words_of,
)


def shingle_set(text, width):
    words = words_of(
        (text or "").translate(str.maketrans(ascii_uppercase, ascii_lowercase))
    )
    return frozenset(
        tuple(words[i : i + width])
        for i in range(max(len(words) - width + 1, bool(words)))
    )


def brute_force_similar_pairs(sets, threshold):
    pairs = combinations(sorted(doc_id for doc_id in sets if sets[doc_id]), 2)
    scores = {
        (a, b): Fraction(len(sets[a] & sets[b]), len(sets[a] | sets[b]))
        for a, b in pairs
    }
    return {
        pair: float(score)
        for pair, score in scores.items()
        if score >= Fraction(str(threshold))
    }


def find_component_roots(edges):
    components = {}
    for a, b in edges:
        if b not in components.setdefault(a, {a}):
            merged = components[a] | components.get(b, {b})
            components |= dict.fromkeys(merged, merged)
    return {doc_id: min(component) for doc_id, component in components.items()}


def shingle_sets_by_id(rows, similarity):
    return {
        doc_id: shingle_set(text, similarity.shingle_words)
        for doc_id, text in rows
        if doc_id is not None
    }


def brute_force_clusters(rows, similarity):
    roots = find_component_roots(
        brute_force_similar_pairs(
            shingle_sets_by_id(rows, similarity), similarity.threshold
        )
    )
    return to_multiset(
        (i, len(shingle_set(text, similarity.shingle_words)), roots.get(i, i))
        for i, text in rows
    )


def families(seed):
    """Generate groups of near-duplicates with similarities above and below any threshold.

    Document sizes fall near the band boundaries. Also includes a chain of successively mutated texts.
    """
    rng, texts = random.Random(seed), []
    for length in (3, 6, 11, 19, 35, 66, 70, 131, 260):
        original = generate_text(rng, length)
        texts += [
            original,
            original.upper(),
            *(mutate_text(rng, original, rng.randint(0, 4)) for _ in range(12)),
        ]
        texts += [
            " ".join(original.split()[:-num_dropped]) for num_dropped in (1, 2, 5)
        ]
    for _ in range(25):
        texts.append(mutate_text(rng, texts[-1], 2))
    return with_edge_case_rows(
        texts
        + [generate_text(rng, rng.randint(1, 30), vocabulary=2) for _ in range(40)]
    )


@pytest.mark.parametrize(
    ("similarity", "chunk_shingles"),
    [
        (JaccardSimilarity(3, 0.9), 400_000),
        (JaccardSimilarity(5, 0.8), 600),
        (JaccardSimilarity(1, 0.3), 5_000),
        (JaccardSimilarity(2, 1.0), 400_000),
    ],
    ids=str,
)
def test_clusters_match_brute_force(spark, similarity, chunk_shingles):
    rows = families(similarity.shingle_words)
    clusters = find_duplicate_clusters(
        documents(spark, rows), similarity, chunk_shingles, block_bytes=20_000
    )
    assert to_multiset(clusters) == brute_force_clusters(rows, similarity)


def test_finds_all_similar_pairs_between_representatives(spark):
    rows = families(9)
    similarity = JaccardSimilarity(3, 0.8)
    sets = shingle_sets_by_id(rows, similarity)
    representatives = {
        doc_id: min(i for i in sets if sets[i] == shingles) if shingles else doc_id
        for doc_id, shingles in sets.items()
    }
    expected = brute_force_similar_pairs(
        {doc_id: sets[doc_id] for doc_id in representatives.values()},
        similarity.threshold,
    )

    pairs, members = find_similar_pairs(
        documents(spark, rows), similarity, chunk_shingles=800, block_bytes=20_000
    )
    assert to_multiset(pairs) == to_multiset(
        (*pair, score) for pair, score in expected.items()
    )
    assert to_multiset(members.drop("n_shingles")) == to_multiset(
        (doc_id, representatives.get(doc_id)) for doc_id, _ in rows
    )


def test_threshold_is_inclusive(spark):
    words = generate_text(random.Random(0), 102).split()
    rows = [(1, " ".join(words)), (2, " ".join(words[:92])), (3, " ".join(words[11:]))]
    clusters = find_duplicate_clusters(
        documents(spark, rows), JaccardSimilarity(3, 0.9)
    )
    assert to_multiset(clusters) == to_multiset([(1, 100, 1), (2, 90, 1), (3, 89, 3)])


def test_splits_large_near_duplicate_group_when_broadcast_is_disabled(
    spark, monkeypatch
):
    original_spanning_links = jaccard_join._spanning_links

    def spanning_links_with_size_limit(similarity, tile):
        if len(tile) > 120:
            raise MemoryError(f"a tile of {len(tile)} documents")
        return original_spanning_links(similarity, tile)

    monkeypatch.setattr(skew, "MAX_BROADCAST_ROWS", -1)
    monkeypatch.setattr(jaccard_join, "_spanning_links", spanning_links_with_size_limit)
    rng = random.Random(4)
    similarity = JaccardSimilarity(3, 0.9)
    original = generate_text(rng, 100)
    rows = list(
        enumerate(
            [
                *(mutate_text(rng, original, rng.randint(1, 3)) for _ in range(400)),
                *[original] * 300,
            ]
        )
    )
    clusters = find_duplicate_clusters(
        documents(spark, rows), similarity, chunk_shingles=10_000, block_bytes=50_000
    )
    assert to_multiset(clusters) == brute_force_clusters(rows, similarity)


def test_compares_long_texts_without_truncation(spark):
    rng = random.Random(5)
    text = generate_text(rng, 150_000)
    rows = [
        (1, text),
        (2, mutate_text(rng, text, 500)),
        (3, f"{text[:800_000]} {generate_text(rng, 34_000)}"),
    ]
    clusters = find_duplicate_clusters(documents(spark, rows))
    assert dict(clusters.select("doc_id", "component_id").collect()) == {
        1: 1,
        2: 1,
        3: 3,
    }


@pytest.mark.parametrize(
    "rows", [[], [(1, None), (2, ""), (3, None)]], ids=["no rows", "no words"]
)
def test_handles_empty_input_and_empty_texts(spark, rows):
    assert to_multiset(find_duplicate_clusters(documents(spark, rows))) == to_multiset(
        (doc_id, 0, doc_id) for doc_id, _ in rows
    )


@given(st.lists(st.sets(st.integers(0, 60), min_size=1), min_size=2, max_size=6))
def test_bit_counts_give_upper_bound_on_overlap(sets):
    tile = BitmapTile(
        [np.sort(mix64(np.array(list(shingles), np.uint64))) for shingles in sets],
        JaccardSimilarity(),
    )
    assert all(
        tile.overlap_bounds(0, np.arange(len(sets)))
        >= [len(sets[0] & shingles) for shingles in sets]
    )


def test_bit_counts_prune_disjoint_sets():
    sets = list(np.sort(mix64(np.arange(50_000, dtype=np.uint64)).reshape(100, -1)))
    bounds = BitmapTile(sets, JaccardSimilarity()).overlap_bounds(0, np.arange(1, 100))
    assert not JaccardSimilarity().links(bounds, 1_000).any()


def test_connected_components_on_long_paths_and_random_edges(spark):
    rng = random.Random(6)
    shuffled = rng.sample(range(200), 200)
    edges = [*zip(shuffled, shuffled[1:]), *((i, i + 1) for i in range(200, 300))]
    edges += [rng.sample(range(400, 700), 2) for _ in range(200)]
    components = connected_components(
        spark.createDataFrame(list(map(sorted, edges)), "low long, high long")
    )
    assert to_multiset(components) == to_multiset(
        (node, root)
        for node, root in find_component_roots(edges).items()
        if node != root
    )
