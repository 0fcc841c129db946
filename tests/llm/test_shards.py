from collections import Counter
from pathlib import Path
from urllib.parse import urlsplit
from zlib import crc32

import numpy as np
import pytest
import zstandard
from pyspark import TaskContext
from tokenizers import Tokenizer

from stubmill.llm.batches import map_batches
from stubmill.llm.shards import Shard, TokenStore, sharded_documents
from stubmill.llm.tokens import WORD_VOCABULARY
from stubmill.llm.wavelet import WaveletMatrix
from tests.llm.corpus_data import (
    EDGE_CASE_DOCS,
    pack_token_ids,
    documents,
    get_vocabulary_path,
    write_corpus,
)
from tests.support import assert_rows_equal, to_sorted_tuples

TEXTS = [
    (doc_id, f"Document {doc_id} says " + "hello " * (doc_id % 7))
    for doc_id in range(40, -40, -1)
]


@pytest.fixture(scope="module")
def encode():
    tokenizer = Tokenizer.from_file(str(get_vocabulary_path(WORD_VOCABULARY)))
    return lambda text: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]


@pytest.fixture(scope="module")
def store(spark, tmp_path_factory):
    store_dir = tmp_path_factory.mktemp("tokens") / "our shards"
    return TokenStore.write(
        documents(spark, TEXTS),
        store_dir,
        get_vocabulary_path(WORD_VOCABULARY),
        shard_tokens=50,
    )


@pytest.fixture(scope="module")
def stream(encode):
    """Return (doc_id, offset within the document, token_id) for every token, in order."""
    return [
        (doc_id, offset, token_id)
        for doc_id, text in sorted(TEXTS)
        for offset, token_id in enumerate(encode(text))
    ]


@pytest.mark.parametrize("length", [0, 1, 63, 512, 513, 70_000])
@pytest.mark.parametrize("alphabet", [1, 2, 300, 2**32])
def test_wavelet_matrix_queries_match_numpy(length, alphabet):
    values = (
        np.random.default_rng(length).integers(0, alphabet, length).astype(np.uint32)
    )
    matrix = WaveletMatrix.build(values)
    assert (
        matrix.decode().tolist()
        == matrix.access(np.arange(length)).tolist()
        == values.tolist()
    )
    for value in {-1, 0, 1, alphabet, *values[:3].tolist()}:
        assert [
            position for batch in matrix.locate(value) for position in batch
        ] == np.flatnonzero(values == value).tolist()
        assert matrix.count(value, length // 3, length // 2) == np.sum(
            values[length // 3 : length // 2] == value
        )


def test_documents_round_trip_in_id_order_across_shards(spark, store, stream, encode):
    starts = {
        doc_id: position
        for position, (doc_id, offset, _) in enumerate(stream)
        if offset == 0
    }
    expected = [
        (doc_id, starts[doc_id], len(encode(text)), pack_token_ids(encode(text)))
        for doc_id, text in TEXTS
    ]
    assert_rows_equal(TokenStore(spark, store.folder).documents(), expected)
    assert store.manifest().filter("n_tokens > 50").isEmpty()


def test_span_counts_and_occurrences_match_token_stream(store, stream, encode):
    hello_id = encode("hello")[0]
    token_counts = Counter(token_id for *_, token_id in stream)
    assert_rows_equal(
        store.span(45, 160),
        [(position, stream[position][2]) for position in range(45, 160)],
    )
    assert_rows_equal(
        store.counts([2, hello_id, 10**6]),
        [(2, len(TEXTS)), (hello_id, token_counts[hello_id]), (10**6, 0)],
    )
    assert_rows_equal(
        store.occurrences(hello_id),
        [
            (position, *doc_location)
            for position, (*doc_location, token_id) in enumerate(stream)
            if token_id == hello_id
        ],
    )


def test_writes_all_edge_case_documents(spark, tmp_path, encode):
    result_df = sharded_documents(
        spark, write_corpus(tmp_path, documents=documents(spark, EDGE_CASE_DOCS))
    )
    assert_rows_equal(
        result_df.drop("start"),
        [
            (doc_id, len(encode(text)), crc32(pack_token_ids(encode(text))))
            for doc_id, text in EDGE_CASE_DOCS
        ],
    )
    starts, lengths, doc_ids = zip(
        *sorted(to_sorted_tuples(result_df.select("start", "n_tokens", "doc_id")))
    )
    assert starts == (0, *np.cumsum(lengths[:-1]))
    assert doc_ids == (-(2**62), 1, 2, 3, 4, 5, 6, 6, 7, 7, None)


def test_write_allows_empty_input_and_rejects_overwrite(spark, tmp_path):
    write_args = (
        documents(spark, []),
        tmp_path / "empty",
        get_vocabulary_path(WORD_VOCABULARY),
    )
    assert TokenStore.write(*write_args).documents().isEmpty()
    with pytest.raises(FileExistsError):
        TokenStore.write(*write_args)


def test_store_excludes_files_from_failed_task_attempts(
    spark, tmp_path, monkeypatch, store
):
    def flaky_map_batches(df, batch_fn, schema):
        def fail_at_end_of_first_attempt(batches):
            yield from batch_fn(batches)
            if TaskContext.get().attemptNumber() == 0:
                raise OSError("the executor is gone")

        return map_batches(df, fail_at_end_of_first_attempt, schema)

    with monkeypatch.context() as patch:
        patch.setattr("stubmill.llm.shards.map_batches", flaky_map_batches)
        retried_store = TokenStore.write(
            documents(spark, TEXTS),
            tmp_path / "retried",
            get_vocabulary_path(WORD_VOCABULARY),
        )
    assert (
        len(list(tmp_path.glob("retried/*.wm"))) == 2 * retried_store.manifest().count()
    )
    assert_rows_equal(retried_store.documents(), to_sorted_tuples(store.documents()))


def test_reading_corrupted_shard_raises(store, tmp_path):
    # Flip one bit to simulate a corrupted shard.
    shard_bytes = bytearray(
        next(Path(urlsplit(store.folder).path).glob("*.wm")).read_bytes()
    )
    shard_bytes[-10] ^= 1
    (tmp_path / "damaged.wm").write_bytes(shard_bytes)
    with pytest.raises(zstandard.ZstdError):
        Shard.read(f"file:{tmp_path}/damaged.wm")
