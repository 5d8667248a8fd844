"""Batch tokenization from a ``tokenizers`` definition, encoding each distinct word only once per batch."""

from __future__ import annotations

from array import array
from collections.abc import Iterator
from functools import lru_cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer, pre_tokenizers

from frostline.llm.arrays import lengths_to_offsets
from frostline.llm.text import between, chunks, to_string_array, utf8

# Latin letters with an optional leading space, which the byte-level pre-tokenizer never splits.
_PLAIN_WORD_PATTERN = r"^ ?[A-Za-z\x{C0}-\x{D6}\x{D8}-\x{F6}\x{F8}-\x{24F}]+$"

# Lookup table for the lead bytes of UTF-8 whitespace characters and the ASCII control characters.
_IS_SPACE_LEAD_BYTE = np.isin(np.arange(256), [*range(0x21), 0xC2, 0xE1, 0xE2, 0xE3])


def _byte_alphabet() -> np.ndarray:
    """Return the byte-level vocabulary's byte-to-Unicode table: printable bytes map to themselves, others to 256+."""
    code_points = np.arange(256, dtype="<u2")
    non_printable = (
        (code_points <= 0x20)
        | ((code_points >= 0x7F) & (code_points <= 0xA0))
        | (code_points == 0xAD)
    )
    code_points[non_printable] = 256 + np.arange(non_printable.sum())
    return code_points


def _find_split_offsets(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Find where the byte-level pre-tokenizer always splits: after ASCII words and before space-prefixed words."""
    is_letter = between(data, "a", "z") | between(data, "A", "Z")
    is_split = np.zeros(len(data) + 1, bool)
    is_split[:-2] = (
        (data[:-1] == ord(" ")) | (data[:-1] == ord("\n"))
    ) & ~_IS_SPACE_LEAD_BYTE[data[1:]]
    # Discard the lookahead at each text's last byte, since the next byte belongs to another text.
    is_split[offsets[1:] - 1] = False
    is_split[1:-1] |= is_letter[:-1] & ~is_letter[1:] & (data[1:] < 0x80)
    is_split[offsets] = True
    return np.flatnonzero(is_split)


class TokenEncoder:
    """Produces the same ids as ``Tokenizer.encode(text, add_special_tokens=False)``, without truncation or padding."""

    def __init__(self, definition: str):
        self._tokenizer = tokenizer = Tokenizer.from_str(definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        self._added_tokens = [
            token.content for token in tokenizer.get_added_tokens_decoder().values()
        ]
        pre_tokenizer = tokenizer.pre_tokenizer
        self._words_are_independent = (
            tokenizer.normalizer is None
            and isinstance(pre_tokenizer, pre_tokenizers.ByteLevel)
            and pre_tokenizer.use_regex
            and not pre_tokenizer.add_prefix_space
        )

    def encode(self, texts: pa.Array | pa.ChunkedArray) -> Iterator[np.ndarray]:
        """Yield the token ids of each text."""
        if not self._words_are_independent:
            yield from (np.array(self._ids(text.as_py()), np.int32) for text in texts)
            return
        rows_per_token = (
            pc.indices_nonzero(pc.match_substring(texts, token)).to_pylist()
            for token in self._added_tokens
        )
        added_token_rows = set().union(*rows_per_token)
        for row, ids in enumerate(self._word_by_word(texts)):
            yield (
                np.array(self._ids(texts[row].as_py()), np.int32)
                if row in added_token_rows
                else ids
            )

    def _ids(self, text: str) -> list[int]:
        return self._tokenizer.encode(text, add_special_tokens=False).ids

    def _word_by_word(self, texts: pa.Array | pa.ChunkedArray) -> Iterator[np.ndarray]:
        """Dictionary-encode the words of all texts, then gather their token ids one small chunk at a time."""
        words, word_offsets = [], []
        for data, offsets in map(utf8, chunks(texts)):
            split_offsets = _find_split_offsets(data, offsets)
            words.append(to_string_array(data, split_offsets).cast(pa.string()))
            word_offsets.append(np.searchsorted(split_offsets, offsets))
        words = (
            pa.chunked_array(words, pa.string()).dictionary_encode().combine_chunks()
        )
        dictionary_ids = self._encode_words(words.dictionary)
        chunk_start = 0
        for offsets in word_offsets:
            ids_per_word = dictionary_ids.take(
                words.indices.slice(chunk_start, offsets[-1])
            )
            yield from np.split(
                ids_per_word.values.to_numpy(),
                ids_per_word.offsets.to_numpy()[offsets[1:-1]],
            )
            chunk_start += offsets[-1]

    def _encode_words(self, words: pa.Array) -> pa.LargeListArray:
        tokenize = self._tokenizer.model.tokenize
        ids = array("i")
        lengths = array("i")
        for chunk in chunks(words):
            data, offsets = utf8(chunk)
            byte_chars = _byte_alphabet()[data].tobytes().decode("utf-16-le")
            is_plain = (
                pc.match_substring_regex(chunk, _PLAIN_WORD_PATTERN)
                .to_numpy(zero_copy_only=False)
                .tolist()
            )
            for row, (start, end) in enumerate(pairwise(offsets.tolist())):
                token_ids = (
                    [token.id for token in tokenize(byte_chars[start:end])]
                    if is_plain[row]
                    else self._ids(chunk[row].as_py())
                )
                ids.extend(token_ids)
                lengths.append(len(token_ids))
        return pa.LargeListArray.from_arrays(
            lengths_to_offsets(lengths), np.array(ids, np.int32)
        )


@lru_cache(maxsize=1)
def encoder_for(definition: str) -> TokenEncoder:
    """Return the encoder for a tokenizer definition, cached so that each worker builds it once."""
    return TokenEncoder(definition)
