"""Tests that the automaton's token counts match those of a WordPiece tokenizer."""

import random

import pytest
from hypothesis import given
from hypothesis import strategies as st
from tokenizers import Regex, Tokenizer, models, pre_tokenizers

from frostline.errors import FrostlineError
from frostline.llm.jobs import PACKING_TOKENIZER, WORD_PIECE_VOCABULARY, tokenizer_path
from frostline.llm.token_counts import WordPieceCounter, count_tokens
from tests.llm.corpora import (
    to_multiset,
    documents,
    generate_text,
    with_edge_case_rows,
    words_of,
)

WORDPIECE_SETS = st.sets(st.text("abé", min_size=1, max_size=5), max_size=14)


def count_tokens_greedily(word, initial_pieces, continuation_pieces):
    count = 0
    while word:
        matches = [
            piece
            for piece in (continuation_pieces if count else initial_pieces)
            if word.startswith(piece)
        ]
        if not matches:
            return 0
        word, count = word[max(map(len, matches)) :], count + 1
    return count


@given(st.data(), WORDPIECE_SETS, WORDPIECE_SETS)
def test_counts_match_greedy_longest_match_first(
    data, initial_pieces, continuation_pieces
):
    counter = WordPieceCounter(initial_pieces, continuation_pieces)
    pieces = sorted({"a", "b", *initial_pieces, *continuation_pieces})
    for word in data.draw(
        st.lists(
            st.lists(st.sampled_from(pieces), max_size=6).map("".join), max_size=20
        )
    ):
        assert counter.count(word) == count_tokens_greedily(
            word, initial_pieces, continuation_pieces
        )


@pytest.mark.parametrize("file_name", ["vocab.txt", "tokenizer.json"])
def test_document_counts_match_wordpiece_tokenizer(spark, tmp_path, file_name):
    rng = random.Random(0)
    suffixes = {
        "".join(rng.choices("aeioulmnrs", k=rng.randint(2, 4))) for _ in range(300)
    } | set("aeioulmnx")
    pieces = [
        "[UNK]",
        "w",
        "x",
        "echo",
        "雪が",
        *(f"##{suffix}" for suffix in [*sorted(suffixes), "降る"]),
    ]
    model = models.WordPiece(
        {piece: token_id for token_id, piece in enumerate(pieces)},
        max_input_chars_per_word=10**9,
    )
    tokenizer = Tokenizer(model)
    tokenizer.pre_tokenizer = pre_tokenizers.Split(
        Regex(r"[\x20\x09-\x0D]+"), "removed"
    )
    tokenizer.save(str(tmp_path / "tokenizer.json"))
    (tmp_path / "vocab.txt").write_text("\n".join(pieces) + "\n", encoding="utf-8")

    rows = [
        (i, text and text[:600])
        for i, text in with_edge_case_rows(generate_text(rng, 50) for _ in range(30))
    ]
    encoded = [
        (i, len(words_of(text)), tokenizer.encode(text or "").ids) for i, text in rows
    ]
    counts_df = count_tokens(
        documents(spark, rows), WordPieceCounter.from_file(tmp_path / file_name)
    )
    assert to_multiset(counts_df) == to_multiset(
        (i, word_count, len(ids), ids.count(0)) for i, word_count, ids in encoded
    )


def test_long_word_with_partial_matches_takes_linear_time(spark):
    counter = WordPieceCounter(["a"], ["a", "a" * 5_000 + "b"])
    rows = [(1, "a" * 1_000_000), (2, "a " * 3_000_000)]
    assert to_multiset(
        count_tokens(documents(spark, rows), counter).select("n_tokens")
    ) == to_multiset([[10**6], [3 * 10**6]])


def test_loads_public_wordpiece_vocabulary_and_rejects_packing_tokenizer():
    counter = WordPieceCounter.from_file(tokenizer_path(WORD_PIECE_VOCABULARY))
    assert [
        counter.count(word) for word in ("the", "temperature", "the,", "\U000e0001")
    ] == [1, 1, 2, 0]
    with pytest.raises(FrostlineError, match="continue a word"):
        WordPieceCounter.from_file(tokenizer_path(PACKING_TOKENIZER))


def test_empty_input_returns_no_rows(spark):
    assert count_tokens(documents(spark, []), WordPieceCounter([], [])).collect() == []
