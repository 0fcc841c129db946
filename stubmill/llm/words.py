"""Word-level tokenization cache that avoids re-encoding repeated words."""

from __future__ import annotations

import string
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from stubmill.llm.batches import unflatten, flatten, concat_by_offsets

CACHE_BYTES = 40 << 20
# Every batch scans the whole cache, so use larger batches than elsewhere to amortize the cost.
TEXT_BYTES = 8 << 20

_BYTES = np.arange(256)
# In UTF-8, whitespace starts with a byte up to 0x20 or with one of these four lead bytes.
_STARTS_WORD = (_BYTES > 0x20) & ~np.isin(_BYTES, [0xC2, 0xE1, 0xE2, 0xE3])
_IS_LETTER = np.isin(_BYTES, list(string.ascii_letters.encode()))
_IS_CLOSING = np.isin(_BYTES, list(b".,;:!?\n"))


def split_words(texts: pa.Array) -> tuple[pa.BinaryArray, np.ndarray]:
    """Return the words of all texts, with leading spaces preserved, and each text's offset into those words.

    Texts are split only at boundaries that no token can span: before a space followed by a non-whitespace
    character, and between an ASCII letter and closing punctuation.
    """
    data, text_offsets = flatten(texts)
    candidates = np.flatnonzero(data[1:-1] <= ord("?")) + 1
    is_word_start = (data[candidates] == ord(" ")) & _STARTS_WORD[data[candidates + 1]]
    is_word_end = _IS_CLOSING[data[candidates]] & _IS_LETTER[data[candidates - 1]]
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[candidates] = is_word_start | is_word_end
    is_boundary[text_offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    return unflatten(data, boundaries), np.searchsorted(boundaries, text_offsets)


def _lowercase_initials(texts: pa.Array) -> pa.BinaryArray:
    """Lowercase ASCII capitals that follow whitespace, unless the next character could be a combining accent."""
    data, text_offsets = flatten(texts)
    data, capitals = (
        data.copy(),
        np.flatnonzero(data[1:-1] - np.uint8(ord("A")) < 26) + 1,
    )
    data[
        capitals[(data[capitals - 1] <= ord(" ")) & _IS_LETTER[data[capitals + 1]]]
    ] += ord("a") - ord("A")
    return unflatten(data, text_offsets)


class WordCache:
    """Encodes texts word by word, calling ``encode_words`` only for cache misses.

    With ``fold_case``, a capitalised word is treated as its lowercase form, for case-insensitive encoders.
    Above ``capacity`` bytes the newest entries are evicted, because frequent words tend to be cached first.
    """

    def __init__(
        self,
        encode_words: Callable[[pa.BinaryArray], pa.BinaryArray],
        capacity: int = CACHE_BYTES,
        fold_case: bool = False,
    ):
        self._fold_case = fold_case
        self._encode_words = encode_words
        self._capacity = capacity
        self._words: list[pa.BinaryArray] = []
        self._ids: list[pa.BinaryArray] = []

    def encode(self, texts: pa.Array) -> pa.BinaryArray:
        words, word_offsets = split_words(
            _lowercase_initials(texts) if self._fold_case else texts
        )
        dict_array = words.dictionary_encode()
        return concat_by_offsets(
            self._look_up(dict_array.dictionary).take(dict_array.indices), word_offsets
        )

    def _look_up(self, words: pa.BinaryArray) -> pa.BinaryArray:
        while sum(chunk.nbytes for chunk in self._words + self._ids) > self._capacity:
            del self._words[-1], self._ids[-1]
        # Build the hash table on the batch, which has fewer words than the cache.
        batch_indices = pc.index_in(pa.chunked_array(self._words, pa.binary()), words)
        id_chunks = (
            pa.chunked_array(self._ids, pa.binary())
            .filter(batch_indices.is_valid())
            .chunks
        )
        hit_indices = batch_indices.drop_null().to_numpy()
        miss_indices = np.delete(np.arange(len(words)), hit_indices)
        if len(miss_indices):
            new_words = words.take(miss_indices)
            id_chunks.append(self._encode_words(new_words))
            self._words.append(new_words)
            self._ids.append(id_chunks[-1])
        inverse_order = np.empty(len(words), np.int64)
        inverse_order[np.concatenate([hit_indices, miss_indices])] = np.arange(
            len(words)
        )
        return (
            pa.chunked_array(id_chunks, pa.binary())
            .combine_chunks()
            .take(inverse_order)
        )
