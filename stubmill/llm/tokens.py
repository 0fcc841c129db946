"""Encode text as token ids using a vocabulary file from the ``tokenizers`` library.

Throughout this package, a sequence of ids is stored as one binary value of little-endian unsigned 32-bit
integers. ``numpy.frombuffer(ids, TOKEN)`` reads it, and Spark can hash or slice it without unpacking it.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Iterable, Iterator
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from stubmill.llm.batches import unflatten, rebatch_by_size
from stubmill.llm.words import TEXT_BYTES, WordCache

TOKEN = np.dtype("<u4")
WORD_VOCABULARY = "word_bpe_49k.json"

_WORDS_PER_CALL = 200
_WORD_SEPARATOR = " ^ "
_PROBE_TEXTS = [
    "It's one, two;  three!\nFour?.. (five) 6.5\tsix:'s  \n Été, ΟΔΟΣ. 漢字 a^b e\u0301. ",
    " x",
    "y\n\n z",
]


def resolve_vocabulary_path(name: str, folder: str | None = None) -> Path:
    """Return the path of ``name`` in ``folder``, which defaults to the TOKENIZER_DIR environment variable."""
    return Path(folder or os.environ["TOKENIZER_DIR"], name)


class DocumentEncoder:
    """Tokenizes each text without special tokens and appends ``end_id``.

    Broadcast the encoder so that executors do not need the vocabulary file and each worker reuses its word
    cache across tasks. Word-by-word encoding is used only for tokenizers that discard whitespace; all others
    receive whole texts. Null text is treated as empty.
    """

    def __init__(self, path: str | Path, end_id: int):
        self._definition = Path(path).read_text("utf-8")
        self._end = np.array([end_id], TOKEN).tobytes()

    def encode(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Encode batches of ``doc_id`` and ``text`` into batches of ``doc_id`` and ``ids``."""
        for batch in rebatch_by_size(batches, "text", TEXT_BYTES):
            ids = pc.binary_join_element_wise(
                self._encode(batch["text"]), self._end, b""
            )
            yield pa.record_batch({"doc_id": batch["doc_id"], "ids": ids})

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        # Spark already runs one task per core.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def _encode(self) -> Callable[[pa.Array], pa.BinaryArray]:
        """The cheapest encoding strategy that matches whole-text encoding on the edge-case probe texts."""
        probes = pa.array(_PROBE_TEXTS)
        if len(self._ids(_WORD_SEPARATOR)) == 1:
            for fold_case in (True, False):
                encode_cached = WordCache(
                    self._encode_words, fold_case=fold_case
                ).encode
                if encode_cached(probes).equals(self._encode_each(probes)):
                    return encode_cached
        return self._encode_each

    @cached_property
    def _ends_word(self) -> np.ndarray:
        suffix = getattr(self._tokenizer.model, "end_of_word_suffix", None)
        vocabulary = self._tokenizer.get_vocab()
        is_word_end = np.zeros(max(vocabulary.values()) + 1, bool)
        is_word_end[
            [
                token_id
                for token, token_id in vocabulary.items()
                if suffix and token.endswith(suffix)
            ]
        ] = True
        return is_word_end

    def _ids(self, text: str) -> np.ndarray:
        return np.array(
            self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids,
            TOKEN,
        )

    def _encode_each(self, texts: pa.Array) -> pa.BinaryArray:
        return pa.array(
            [
                self._ids(text or "").tobytes()
                for text in texts.cast(pa.string()).to_pylist()
            ],
            pa.binary(),
        )

    def _encode_words(self, words: pa.BinaryArray) -> pa.BinaryArray:
        """Encode words in batches. Alphabetic words are batched separately because they need no separator token."""
        words = words.cast(pa.string())
        is_plain = pc.and_(
            pc.utf8_is_alpha(pc.ascii_ltrim_whitespace(words)),
            bool(self._ends_word.any()),
        )
        needs_separator = pc.invert(is_plain)
        groups = (
            (words.filter(is_plain), self._encode_plain),
            (words.filter(needs_separator), self._encode_parted),
        )
        encoded_batches = [
            encode(
                group[start : start + _WORDS_PER_CALL].to_numpy(zero_copy_only=False)
            )
            for group, encode in groups
            for start in range(0, len(group), _WORDS_PER_CALL)
        ]
        return pa.concat_arrays(encoded_batches).take(
            pc.sort_indices(pc.sort_indices(needs_separator))
        )

    def _encode_plain(self, words: np.ndarray) -> pa.BinaryArray:
        """Encode words in one call and split after end-of-word tokens, provided each word has exactly one."""
        ids = self._ids(" ".join(map(str.lstrip, words)))
        word_ends = np.flatnonzero(self._ends_word[ids]) + 1
        return (
            unflatten(ids, np.append(0, word_ends))
            if len(word_ends) == len(words)
            else self._encode_parted(words)
        )

    def _encode_parted(self, words: np.ndarray) -> pa.BinaryArray:
        """Encode words in one call and split on an inserted separator token, provided no word contains it."""
        ids = self._ids(_WORD_SEPARATOR.join(["", *words, ""]))
        separator_positions = np.flatnonzero(ids == ids[0])
        if len(separator_positions) != len(words) + 1:
            return self._encode_each(pa.array(words))
        return unflatten(
            ids[ids != ids[0]],
            separator_positions - np.arange(len(separator_positions)),
        )
