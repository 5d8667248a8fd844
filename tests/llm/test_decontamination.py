"""Test greedy string tiling against a brute-force reference, and the detection of reordered benchmark items."""

import random
import re

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from frostline.llm.arrays import mix64
from frostline.llm.decontamination import (
    SeedIndex,
    find_benchmark_matches,
    flag_contamination,
    decontaminate,
)
from frostline.llm.tiling import greedy_string_tiling
from frostline.runtime import materialize
from tests.llm.corpora import (
    to_multiset,
    documents,
    get_executed_plan,
    generate_text,
    with_edge_case_rows,
)


def brute_force_tiles(item, doc, min_match):
    item, doc, tiles = list(item), list(doc), []

    def match_length(i, d):
        is_match = [a is not None and a == b for a, b in zip(item[i:], doc[d:])]
        return [*is_match, False].index(False)

    while item and doc:
        neg_length, i, d = min(
            (-match_length(i, d), i, d)
            for i in range(len(item))
            for d in range(len(doc))
        )
        if -neg_length < min_match:
            break
        item[i : i - neg_length] = doc[d : d - neg_length] = [None] * -neg_length
        tiles.append((i, d, -neg_length))
    return tiles


def items(spark, texts):
    return spark.createDataFrame(list(enumerate(texts)), "item_id long, text string")


@given(st.data(), st.lists(st.integers(0, 2), max_size=45), st.integers(1, 5))
def test_tiles_match_brute_force(data, item, min_match):
    spans = data.draw(
        st.lists(
            st.tuples(st.integers(0, 45), st.integers(1, 30), st.integers(0, 3)),
            max_size=4,
        )
    )
    doc = [
        word
        for start, length, filler in spans
        for word in [*item[start : start + length], filler]
    ]
    hashed = (mix64(np.array(words, np.uint64)) for words in (item, doc))
    assert greedy_string_tiling(*hashed, min_match) == brute_force_tiles(
        item, doc, min_match
    )


def test_tiles_repetitive_item_in_long_repetitive_text():
    assert greedy_string_tiling(
        np.ones(2_000, np.uint64), np.ones(50_000, np.uint64), min_match=4
    ) == [(0, 0, 2_000)]


def test_flags_reordered_and_reformatted_items_without_false_positives(spark):
    rng = random.Random(0)
    parts = [generate_text(rng, 8) for _ in range(5)]
    item = " ".join(parts)
    filler = generate_text(rng, 30)
    coverage_by_text = {
        f"{filler} {item} {filler}": 1.0,
        f" {filler}\n".join(reversed(parts)): 1.0,
        "“" + item.upper().replace(" ", ",\N{NO-BREAK SPACE}") + "”": 1.0,
        f"{generate_text(rng, 150_000)} {item}": 1.0,
        f"{parts[4]} {parts[0]} {filler} {parts[2]}": 0.6,
        f"{parts[0]} {parts[1]} " * 10: 0.0,
        " ".join(sorted(item.split())): 0.0,
    }
    rows = with_edge_case_rows(coverage_by_text)
    docs = documents(spark, rows)
    flags_df = flag_contamination(
        docs,
        find_benchmark_matches(
            docs, items(spark, [item, None, "", "one", generate_text(rng, 20)])
        ),
    )
    expected = [
        (doc_id, 1.0 if doc_id is None else coverage_by_text.get(text, 0.0))
        for doc_id, text in rows
    ]
    assert to_multiset(flags_df) == to_multiset(
        (doc_id, coverage > 0, coverage) for doc_id, coverage in expected
    )


@pytest.mark.parametrize("index_bytes", [1 << 23, 150], ids=["one index", "slices"])
def test_seed_join_finds_all_matching_pairs(spark, index_bytes):
    rng = random.Random(1)
    texts = [
        generate_text(rng, rng.randint(2, 16), vocabulary=4) for _ in range(12)
    ] + ["echo " * 9] * 2
    rows = with_edge_case_rows(
        generate_text(rng, rng.randint(0, 30), vocabulary=4) for _ in range(60)
    )
    expected = []
    for doc_id, text in rows:
        for item_id, words in enumerate(map(str.split, texts)):
            tiles = brute_force_tiles(
                words, re.findall(r"\w+", (text or "").lower()), 3
            )
            if (coverage := sum(length for *_, length in tiles) / len(words)) >= 0.5:
                expected.append((doc_id, item_id, coverage, tuple(tiles)))

    matches = find_benchmark_matches(
        documents(spark, rows), items(spark, texts), 3, 0.5, index_bytes
    ).collect()
    assert expected and to_multiset(
        (*row[:3], tuple(map(tuple, row.tiles))) for row in matches
    ) == to_multiset(expected)


@pytest.mark.parametrize("index_bytes", [1 << 23, 300], ids=["one index", "slices"])
def test_filters_rows_by_text_not_id_without_shuffle(spark, index_bytes):
    rng = random.Random(2)
    texts = [generate_text(rng, 20) for _ in range(6)]
    clean_rows = with_edge_case_rows(
        [generate_text(rng, 50), generate_text(rng, 100_000), texts[0][:40]]
    )
    contaminated_rows = [
        (doc_id, f"{generate_text(rng, 30)} {text}")
        for doc_id, text in zip([None, clean_rows[0][0], 1, 2, 3, 4], texts)
    ]
    docs = materialize(documents(spark, clean_rows + contaminated_rows, partitions=1))
    result_df = decontaminate(docs, items(spark, texts), index_bytes=index_bytes)
    assert result_df.dtypes == docs.dtypes and to_multiset(result_df) == to_multiset(
        documents(spark, clean_rows)
    )
    assert "Exchange" not in get_executed_plan(result_df)


def test_seed_shared_by_all_texts_and_items_is_processed_in_batches(monkeypatch):
    texts = [f"which of the following is {name}" for name in ("red", "green", "blue")]
    index = SeedIndex(pa.table({"item_id": [0, 1, 2], "text": texts}), min_match=4)
    monkeypatch.setattr("frostline.llm.decontamination._HITS_AT_ONCE", 2)
    matches = index.matches(pa.array(texts * 4, pa.large_string()), threshold=1.0)
    assert [(text_idx, item_id) for text_idx, item_id, *_ in matches] == [
        (text_idx, text_idx % 3) for text_idx in range(12)
    ]


def test_empty_inputs_produce_no_matches(spark):
    text = "five words are just enough"
    assert (
        find_benchmark_matches(documents(spark, []), items(spark, [text])).collect()
        == []
    )
    assert (
        find_benchmark_matches(
            documents(spark, [(1, text)]), items(spark, [])
        ).collect()
        == []
    )
    assert decontaminate(documents(spark, []), items(spark, [text])).count() == 0
    assert decontaminate(documents(spark, [(1, text)]), items(spark, [])).count() == 1
