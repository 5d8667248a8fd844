"""Greedy WordPiece token counting in linear time, without materializing the tokens.

The vocabulary is a trie with two roots, one for word-initial pieces and one for continuation pieces. When no edge
matches the next character, longest-match-first would emit some pieces and resume from another node. Both are
precomputed, as the node's pop count and failure link, so no character is read twice. This follows Song et al.,
"Fast WordPiece Tokenization" (2021), but stores counts instead of lists of pieces.
"""

from __future__ import annotations

import json
from collections import deque
from collections.abc import Iterable, Iterator
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from sentencepiece import SentencePieceProcessor

from frostline.errors import FrostlineError, TooLargeError
from frostline.llm.arrays import row_sums
from frostline.llm.documents import select_id_and_text
from frostline.llm.text import Words, chunks
from frostline.runtime import ship_package

MAX_TRIE_NODES = 2_000_000

_WORD_START, _WORD_REST, _NOWHERE = 0, 1, -1
_WORD_CACHE_SIZE = 1 << 17
_CHUNK_BYTES = 1 << 22


class WordPieceCounter:
    """Token-counting automaton built from a vocabulary's word-initial and continuation pieces."""

    def __init__(
        self, initial_pieces: Iterable[str], continuation_pieces: Iterable[str]
    ):
        self._edges: list[dict[str, int]] = [{}, {}]
        terminal_nodes = {
            self._insert(_WORD_START, piece) for piece in initial_pieces if piece
        }
        terminal_nodes |= {
            self._insert(_WORD_REST, piece) for piece in continuation_pieces if piece
        }
        if len(self._edges) > MAX_TRIE_NODES:
            raise TooLargeError(
                f"the vocabulary has more than {MAX_TRIE_NODES:,} trie nodes"
            )
        self._failure = [_NOWHERE] * len(self._edges)
        self._pops = [0] * len(self._edges)
        self._link(terminal_nodes)

    @classmethod
    def from_file(cls, path: str) -> WordPieceCounter:
        """Load a SentencePiece ``.model``, a WordPiece tokenizer ``.json``, or a text file with ``##`` prefixes."""
        if str(path).endswith(".model"):
            model = SentencePieceProcessor(model_file=str(path))
            special_checks = (model.IsControl, model.IsUnknown, model.IsByte)
            regular_ids = (
                i
                for i in range(len(model))
                if not any(is_special(i) for is_special in special_checks)
            )
            return cls(
                *_partition_by_prefix(
                    map(model.IdToPiece, regular_ids), "\N{LOWER ONE EIGHTH BLOCK}"
                )
            )
        content = Path(path).read_text(encoding="utf-8")
        if str(path).endswith(".json"):
            model = json.loads(content)["model"]
            if not model.get("continuing_subword_prefix"):
                raise FrostlineError(
                    f"{path} does not say which pieces continue a word"
                )
            continuation, initial = _partition_by_prefix(
                model["vocab"], model["continuing_subword_prefix"]
            )
        else:
            continuation, initial = _partition_by_prefix(content.split("\n"), "##")
        return cls(initial, continuation)

    def _insert(self, node: int, piece: str) -> int:
        for character in piece:
            node = self._edges[node].setdefault(character, len(self._edges))
            if node == len(self._edges):
                self._edges.append({})
        return node

    def _link(self, terminal_nodes: set[int]) -> None:
        """Compute failure links and pop counts breadth-first, since each node depends on shallower nodes."""
        queue = deque([_WORD_START, _WORD_REST])
        while queue:
            parent = queue.popleft()
            for character, node in self._edges[parent].items():
                queue.append(node)
                if node in terminal_nodes:
                    self._failure[node], self._pops[node] = _WORD_REST, 1
                    continue
                fallback = self._failure[parent]
                pops = self._pops[parent]
                while fallback != _NOWHERE and character not in self._edges[fallback]:
                    fallback, pops = (
                        self._failure[fallback],
                        pops + self._pops[fallback],
                    )
                if fallback != _NOWHERE:
                    self._failure[node], self._pops[node] = (
                        self._edges[fallback][character],
                        pops,
                    )

    def count(self, word: str) -> int:
        """Return a word's token count under longest-match-first, or 0 if it cannot be tokenized."""
        edges = self._edges
        failure = self._failure
        pops = self._pops
        node, n_tokens = _WORD_START, 0
        for character in word:
            while character not in edges[node]:
                node, n_tokens = failure[node], n_tokens + pops[node]
                if node == _NOWHERE:
                    return 0
            node = edges[node][character]
        while node != _WORD_REST:
            node, n_tokens = failure[node], n_tokens + pops[node]
            if node == _NOWHERE:
                return 0
        return n_tokens


def _partition_by_prefix(
    pieces: Iterable[str], prefix: str
) -> tuple[list[str], list[str]]:
    pieces = list(pieces)
    return [p.removeprefix(prefix) for p in pieces if p.startswith(prefix)], [
        p for p in pieces if not p.startswith(prefix)
    ]


def count_tokens(docs: DataFrame, counter: WordPieceCounter) -> DataFrame:
    """Return ``doc_id``, ``n_words``, ``n_tokens`` and ``n_unknown`` for each row, without a shuffle.

    Words are split on ASCII whitespace and have no length limit. A word that cannot be tokenized counts as one
    unknown token. Null or empty text has no tokens. IDs are passed through unchanged, and other columns are ignored.
    """
    ship_package(docs.sparkSession)
    broadcast_counter = docs.sparkSession.sparkContext.broadcast(counter)

    def count_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cached_count = lru_cache(_WORD_CACHE_SIZE)(broadcast_counter.value.count)
        for batch in batches:
            row_offset = 0
            for chunk in chunks(batch["text"], _CHUNK_BYTES):
                words = Words(chunk)
                encoded = words.as_strings().dictionary_encode()
                distinct_words = encoded.dictionary.to_numpy(zero_copy_only=False)
                token_counts = np.fromiter(map(cached_count, distinct_words), np.int64)[
                    encoded.indices.to_numpy()
                ]
                unknown_counts = row_sums(token_counts == 0, words.bounds)
                yield pa.record_batch(
                    {
                        "doc_id": batch["doc_id"].slice(row_offset, len(chunk)),
                        "n_words": words.counts,
                        "n_tokens": row_sums(token_counts, words.bounds)
                        + unknown_counts,
                        "n_unknown": unknown_counts,
                    }
                )
                row_offset += len(chunk)

    return select_id_and_text(docs).mapInArrow(
        count_batches, "doc_id long, n_words long, n_tokens long, n_unknown long"
    )
