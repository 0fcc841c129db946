import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from stubmill.llm.batches import rebatch_by_size
from stubmill.llm.tokens import WORD_VOCABULARY, DocumentEncoder
from stubmill.llm.words import WordCache
from tests.llm.corpus_data import EDGE_CASE_DOCS, pack_token_ids, get_vocabulary_path

EDGE_CASE_TEXT_STRATEGY = st.lists(
    st.sampled_from([*" \n\t.,!^'sΣA1é\u0301\u00a0\u2003", "<|endoftext|>", "'ll"])
).map("".join)


@pytest.fixture(scope="module", params=[WORD_VOCABULARY, "byte_bpe_50k.json"])
def encoders(request):
    path = get_vocabulary_path(request.param)
    return DocumentEncoder(path, end_id=2), Tokenizer.from_file(str(path))


def check_encoding(encoders, texts):
    encoder, tokenizer = encoders
    batch = pa.record_batch(
        {"doc_id": range(len(texts)), "text": pa.array(texts, pa.string())}
    )
    actual = [
        ids for encoded in encoder.encode([batch]) for ids in encoded["ids"].to_pylist()
    ]
    assert actual == [
        pack_token_ids([*tokenizer.encode(text or "", add_special_tokens=False).ids, 2])
        for text in texts
    ]


def test_edge_case_texts_match_reference_tokenizer(encoders):
    check_encoding(encoders, [text for _, text in EDGE_CASE_DOCS])


def test_case_folding_preserves_token_ids(encoders):
    check_encoding(
        encoders,
        [
            "a J\N{COMBINING CARON}o Jo JO <|Endoftext|> <|endoftext|> It'S\nIs Éa É",
            "Xy",
        ],
    )


@settings(deadline=None, database=None, derandomize=True, max_examples=200)
@given(texts=st.lists(st.none() | st.text() | EDGE_CASE_TEXT_STRATEGY, min_size=1))
def test_per_word_encoding_matches_full_text_encoding(encoders, texts):
    check_encoding(encoders, texts)


def test_cache_encodes_each_word_once_and_is_correct_after_eviction():
    cache_misses = []

    def encode_uppercase(words):
        cache_misses.extend(words.to_pylist())
        return pa.array([word.upper() for word in words.to_pylist()])

    cache = WordCache(encode_uppercase, capacity=100)
    assert cache.encode(pa.array(["a b b.", None, "a b"])).to_pylist() == [
        b"A B B.",
        b"",
        b"A B",
    ]
    assert sorted(cache_misses) == [b" b", b".", b"a"]
    for i in range(50):
        text = b"a w%d w%d" % (i, i // 2)
        assert cache.encode(pa.array([text])).to_pylist() == [text.upper()]


def test_rebatch_by_size_merges_and_splits_batches_in_order():
    input_texts = (["a"], [], ["bb", None, "c" * 9, "d"])
    batches = [
        pa.record_batch({"text": pa.array(texts, pa.string())}) for texts in input_texts
    ]
    assert [
        batch["text"].to_pylist() for batch in rebatch_by_size(batches, "text", 4)
    ] == [["a", "bb", None], ["c" * 9], ["d"]]
