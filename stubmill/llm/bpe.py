"""Byte-level BPE encoding and decoding by merge replay.

Instead of searching each word for its next merge, a task concatenates the distinct words in its partition
and indexes the positions of every adjacent token pair. It then applies the merges in rank order. Each merge
is applied at all its positions at once, and only the neighbouring pairs are reindexed. No shuffle is needed.

Token ids are packed into binary values as in ``tokens``. Null text is treated as empty and produces no ids.
Text is never truncated, each input row produces one output row regardless of its id, and extra columns are
ignored. Invalid UTF-8 bytes are replaced with U+FFFD.
"""

from __future__ import annotations

import base64
import heapq
from collections.abc import Iterator
from functools import cached_property
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, sha2

from stubmill.llm.batches import (
    unflatten,
    flatten,
    concat_by_offsets,
    map_batches,
    rebatch_by_size,
)
from stubmill.llm.corpus import read_table, sanitize_utf8
from stubmill.llm.tokens import TOKEN, resolve_vocabulary_path
from stubmill.llm.words import TEXT_BYTES, WordCache

BYTE_RANKS = "byte_bpe_50k.tiktoken"
# The pre-tokenization pattern that the rank files were trained with. Each match is encoded independently.
SPLIT_PATTERN = regex.compile(
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

_SENTINEL = -1


class Vocabulary:
    """The byte strings of all tokens. A token's index is both its id and the rank of the merge that produces it."""

    def __init__(self, tokens: list[bytes]):
        if len({token for token in tokens if len(token) == 1}) < 256:
            raise ValueError("A byte-level vocabulary needs a token for every byte.")
        self._tokens = tokens

    @classmethod
    def load(cls, path: str | Path) -> Vocabulary:
        """Read a rank file with one Base64-encoded token and its rank per line."""
        entries = (
            line.rsplit(b" ", 1)
            for line in Path(path).read_bytes().splitlines()
            if line
        )
        tokens_by_rank = {int(rank): base64.b64decode(token) for token, rank in entries}
        return cls(
            [tokens_by_rank.get(rank, b"") for rank in range(max(tokens_by_rank) + 1)]
        )

    @cached_property
    def spellings(self) -> pa.BinaryArray:
        return pa.array(self._tokens, pa.binary())

    @cached_property
    def byte_ids(self) -> np.ndarray:
        return pc.index_in(
            pa.array([bytes([value]) for value in range(256)]), self.spellings
        ).to_numpy()

    @cached_property
    def _merges(self) -> tuple[np.ndarray, np.ndarray]:
        """The sorted keys of all mergeable token pairs, terminated by a sentinel key, and their ranks."""
        ids = {token: rank for rank, token in enumerate(self._tokens)}
        vocab_size = len(self._tokens)
        pairs = sorted(
            (ids[token[:split]] * vocab_size + ids[token[split:]], rank)
            for token, rank in ids.items()
            for split in range(1, len(token))
            if token[:split] in ids and token[split:] in ids
        )
        keys, ranks = zip(*pairs, (vocab_size * vocab_size, _SENTINEL))
        return np.array(keys), np.array(ranks, np.int32)

    def merge_ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the merged token id for each pair, or -1 if the pair cannot be merged."""
        keys, ranks = self._merges
        pair_keys = left.astype(np.int64) * len(self._tokens) + right
        indices = keys.searchsorted(pair_keys)
        return np.where(keys[indices] == pair_keys, ranks[indices], _SENTINEL)

    @cached_property
    def _words(self) -> WordCache:
        return WordCache(self._encode_words)

    def _encode_words(self, words: pa.BinaryArray) -> pa.BinaryArray:
        matches, match_offsets = [], [0]
        for word in words.cast(pa.string()).to_numpy(zero_copy_only=False):
            matches += SPLIT_PATTERN.findall(word)
            match_offsets.append(len(matches))
        pieces = pa.array(matches, pa.binary()).dictionary_encode()
        return concat_by_offsets(
            _MergeState(self, pieces.dictionary).run().take(pieces.indices),
            np.array(match_offsets),
        )

    def encode(self, texts: pa.Array) -> pa.BinaryArray:
        return self._words.encode(texts)

    def decode(self, ids: pa.Array) -> pa.BinaryArray:
        tokens, token_offsets = flatten(ids, TOKEN)
        return concat_by_offsets(self.spellings.take(tokens), token_offsets)


class _MergeState:
    """Words stored as array-backed linked lists of tokens, with an index from merge rank to positions."""

    def __init__(self, vocabulary: Vocabulary, words: pa.BinaryArray):
        self._vocabulary = vocabulary
        data, self._starts = flatten(words)
        word_starts = self._starts[:-1]
        self._token = vocabulary.byte_ids[data]
        self._before = np.arange(-1, len(data) - 1, dtype=np.int32)
        self._after = np.arange(1, len(data) + 1, dtype=np.int32)
        self._before[word_starts] = self._after[self._starts[1:] - 1] = _SENTINEL

        # Words that are already in the vocabulary need no merges.
        word_ids = (
            pc.index_in(words, vocabulary.spellings).fill_null(_SENTINEL).to_numpy()
        )
        in_vocab_mask = np.repeat(word_ids != _SENTINEL, np.diff(self._starts))
        self._token[in_vocab_mask] = self._after[in_vocab_mask] = _SENTINEL
        self._token[word_starts[word_ids != _SENTINEL]] = word_ids[
            word_ids != _SENTINEL
        ]

        # The pending merge rank at each position. Index entries that do not match it are stale.
        self._due = np.full(len(data), _SENTINEL, np.int32)
        self._index: dict[int, list[np.ndarray]] = {}
        self._pending: list[int] = []
        self._post(np.flatnonzero(self._after != _SENTINEL).astype(np.int32))

    def run(self) -> pa.BinaryArray:
        """Apply all merges and return each word's token ids."""
        last_rank = _SENTINEL
        while self._pending:
            rank = heapq.heappop(self._pending)
            if rank < last_rank:
                raise ValueError(
                    f"Token {rank} is made of a later token, so the ranks are no order of merges."
                )
            positions = np.concatenate(self._index.pop(rank))
            positions = positions[self._due[positions] == rank]
            if len(positions):
                self._merge(self._without_overlaps(positions, rank), rank)
            last_rank = rank
        remaining = np.flatnonzero(self._token != _SENTINEL)
        return unflatten(
            self._token[remaining].astype(TOKEN), remaining.searchsorted(self._starts)
        )

    def _post(self, positions: np.ndarray) -> None:
        """Index the pairs that start at ``positions``."""
        ranks = self._vocabulary.merge_ranks(
            self._token[positions], self._token[self._after[positions]]
        )
        self._due[positions] = ranks
        order = ranks.argsort()
        ranks, positions = ranks[order], positions[order]
        rank_starts = np.flatnonzero(np.diff(ranks, prepend=_SENTINEL))
        for rank, (start, stop) in zip(
            ranks[rank_starts].tolist(), pairwise([*rank_starts.tolist(), len(ranks)])
        ):
            if rank not in self._index:
                self._index[rank] = []
                heapq.heappush(self._pending, rank)
            self._index[rank].append(positions[start:stop])

    def _without_overlaps(self, positions: np.ndarray, rank: int) -> np.ndarray:
        """Drop overlapping pairs: in a run such as "aaaaa", keep every other pair, starting from the left."""
        if not (self._due[self._after[positions]] == rank).any():
            return positions
        positions, indices = np.sort(positions), np.arange(len(positions))
        overlaps_previous = np.concatenate(
            [[False], self._after[positions[:-1]] == positions[1:]]
        )
        run_start = np.maximum.accumulate(np.where(overlaps_previous, 0, indices))
        return positions[(indices - run_start) % 2 == 0]

    def _merge(self, positions: np.ndarray, rank: int) -> None:
        right_positions = self._after[positions]
        following = self._after[right_positions]
        self._token[positions], self._after[positions] = rank, following
        self._token[right_positions] = self._due[right_positions] = self._due[
            positions
        ] = _SENTINEL
        with_successor = positions[following != _SENTINEL]
        self._before[self._after[with_successor]] = with_successor
        preceding = self._before[positions]
        # Skip left neighbours that were just merged, as they are already in ``with_successor``.
        self._post(
            np.concatenate(
                [
                    with_successor,
                    preceding[
                        (preceding != _SENTINEL) & (self._token[preceding] != rank)
                    ],
                ]
            )
        )


def encode(
    docs: DataFrame, ranks_file: str | Path, *, with_decoded: bool = False
) -> DataFrame:
    """Tokenize ``text`` and return ``doc_id`` and ``ids``. Special tokens are treated as ordinary text.

    ``with_decoded`` also decodes the ids into a ``decoded`` column in the same pass, to verify the round trip.
    """
    broadcast_vocab = docs.sparkSession.sparkContext.broadcast(
        Vocabulary.load(ranks_file)
    )

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_size(batches, "text", TEXT_BYTES):
            encoded = pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "ids": broadcast_vocab.value.encode(batch["text"]),
                }
            )
            yield (
                encoded.append_column(
                    "decoded", broadcast_vocab.value.decode(encoded["ids"])
                )
                if with_decoded
                else encoded
            )

    schema = "doc_id bigint, ids binary" + (", decoded binary" if with_decoded else "")
    return map_batches(
        docs.select(col("doc_id").cast("bigint"), sanitize_utf8("text")),
        encode_batches,
        schema,
    )


def decode(encoded: DataFrame, ranks_file: str | Path) -> DataFrame:
    """Decode ``ids`` and return ``doc_id`` and the ``decoded`` bytes. Null is treated as empty; unknown ids raise."""
    broadcast_vocab = encoded.sparkSession.sparkContext.broadcast(
        Vocabulary.load(ranks_file)
    )

    def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_size(batches, "ids"):
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "decoded": broadcast_vocab.value.decode(batch["ids"]),
                }
            )

    return map_batches(
        encoded.select(col("doc_id").cast("bigint"), "ids"),
        decode_batches,
        "doc_id bigint, decoded binary",
    )


def byte_bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode every document, returning its token count and the SHA-256 digests of both results."""
    docs = read_table(spark, data_dir, "documents")
    return encode(
        docs, resolve_vocabulary_path(BYTE_RANKS, tokenizer_dir), with_decoded=True
    ).select(
        "doc_id",
        expr(f"length(ids) DIV {TOKEN.itemsize} AS n_tokens"),
        sha2("ids", 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )
