import base64
from hashlib import sha256

import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from stubmill.llm.bpe import (
    BYTE_RANKS,
    SPLIT_PATTERN,
    Vocabulary,
    byte_bpe_round_trip,
    decode,
    encode,
)
from tests.llm.corpus_data import (
    EDGE_CASE_DOCS,
    pack_token_ids,
    documents,
    get_vocabulary_path,
    write_corpus,
)
from tests.support import assert_rows_equal, get_executed_plan

BYTES = [bytes([value]) for value in range(256)]
TEXT_STRATEGY = st.lists(
    st.sampled_from([*" \n\t.-=!'a0éの\u00a0\u2003\x1c", "'s", "ha", "the"]),
    max_size=60,
).map("".join)


def make_reference_encoding(name):
    lines = map(bytes.split, get_vocabulary_path(name).read_bytes().splitlines())
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    return tiktoken.Encoding(
        name, pat_str=SPLIT_PATTERN.pattern, mergeable_ranks=ranks, special_tokens={}
    )


@pytest.fixture(scope="module", params=[BYTE_RANKS, "byte_bpe_multi_50k.tiktoken"])
def encoders(request):
    return Vocabulary.load(get_vocabulary_path(request.param)), make_reference_encoding(
        request.param
    )


@settings(deadline=None, database=None, derandomize=True, max_examples=200)
@given(
    texts=st.lists(
        st.text(st.characters(exclude_categories=["Cn", "Cs"])) | TEXT_STRATEGY,
        min_size=1,
    )
)
def test_encoding_matches_tiktoken_and_round_trips(encoders, texts):
    vocabulary, reference = encoders
    token_ids = vocabulary.encode(pa.array(texts))
    assert token_ids.to_pylist() == [
        pack_token_ids(reference.encode_ordinary(text)) for text in texts
    ]
    assert vocabulary.decode(token_ids).to_pylist() == [text.encode() for text in texts]


def test_overlapping_pairs_merge_left_to_right_even_in_long_words():
    token_ids = Vocabulary([*BYTES, b"aa", b"aaaa"]).encode(
        pa.array(["aaa", "aaaaaaa", "a" * 1_000_001])
    )
    assert token_ids.to_pylist() == [
        pack_token_ids([256, 97]),
        pack_token_ids([257, 256, 97]),
        pack_token_ids([257] * 250_000 + [97]),
    ]


def test_rejects_invalid_vocabularies():
    with pytest.raises(ValueError, match="every byte"):
        Vocabulary(BYTES[1:])
    with pytest.raises(ValueError, match="no order of merges"):
        Vocabulary([*BYTES, b"abc", b"ab"]).encode(pa.array(["abcd"]))


def test_encodes_edge_case_documents_without_truncation_or_shuffle(spark, tmp_path):
    reference = make_reference_encoding(BYTE_RANKS)
    actual = byte_bpe_round_trip(
        spark, write_corpus(tmp_path, documents=documents(spark, EDGE_CASE_DOCS))
    )
    expected = []
    for doc_id, text in EDGE_CASE_DOCS:
        token_ids = reference.encode_ordinary(text or "")
        expected.append(
            (
                doc_id,
                len(token_ids),
                sha256(pack_token_ids(token_ids)).hexdigest(),
                sha256((text or "").encode()).hexdigest(),
            )
        )
    assert_rows_equal(actual, expected)
    assert "Exchange" not in get_executed_plan(actual)


@pytest.mark.parametrize("rows", [EDGE_CASE_DOCS, []])
def test_token_ids_decode_to_original_text(spark, rows):
    vocabulary_path = get_vocabulary_path(BYTE_RANKS)
    decoded = decode(encode(documents(spark, rows), vocabulary_path), vocabulary_path)
    assert_rows_equal(
        decoded, [(doc_id, (text or "").encode()) for doc_id, text in rows]
    )
