"""Tests for invalid UTF-8 handling. The synthetic texts intentionally contain malformed bytes."""

import pytest
from pyspark.sql.functions import col

from stubmill.llm import (
    bpe,
    fingerprints,
    html_text,
    language,
    lines,
    packing,
    quality,
    simhash,
)
from stubmill.llm.shards import TokenStore
from stubmill.llm.tokens import WORD_VOCABULARY
from stubmill.session import create_local_df, new_scratch_path
from tests.llm.corpus_data import get_vocabulary_path
from tests.support import assert_rows_equal, to_sorted_tuples

INVALID_UTF8_DOCS = [
    (1, b"caf\xe9 au lait", "aa"),
    (2, b"cut short \xe6\xbc", "bb"),
    (3, b"\xff", "bb"),
    (4, b"whole", "aa"),
]


def languages(docs):
    return docs.select(
        "doc_id", language.fit_language_model(docs).predict(col("text"))["lang"]
    )


def stored(docs):
    return TokenStore.write(
        docs,
        new_scratch_path(docs.sparkSession, "tokens"),
        get_vocabulary_path(WORD_VOCABULARY),
    ).documents()


TEXT_OPERATIONS = {
    "bpe": lambda docs: bpe.encode(docs, get_vocabulary_path(bpe.BYTE_RANKS)),
    "html": lambda docs: html_text.extract_main_text(
        docs.toDF("page_id", "html", "url")
    ),
    "language": languages,
    "packing": lambda docs: packing.tokenize_and_chunk(
        docs, get_vocabulary_path(WORD_VOCABULARY)
    ),
    "shards": stored,
}


def make_text_df(spark, rows):
    binary_df = create_local_df(spark, rows, "doc_id bigint, text binary, lang string")
    return binary_df.withColumn("text", col("text").cast("string")).coalesce(1)


@pytest.mark.parametrize("operator", TEXT_OPERATIONS)
def test_invalid_utf8_is_treated_as_replacement_character(spark, operator):
    sanitized_rows = [
        (doc_id, text.decode(errors="replace").encode(), lang)
        for doc_id, text, lang in INVALID_UTF8_DOCS
    ]
    assert_rows_equal(
        TEXT_OPERATIONS[operator](make_text_df(spark, INVALID_UTF8_DOCS)),
        to_sorted_tuples(
            TEXT_OPERATIONS[operator](make_text_df(spark, sanitized_rows))
        ),
    )


def test_non_decoding_operators_preserve_invalid_bytes(spark):
    docs = make_text_df(spark, INVALID_UTF8_DOCS)
    features_df = fingerprints.fingerprint_documents(docs).withColumn(
        "figures", quality.text_statistics(col("text"))
    )
    result_df = simhash.drop_near_duplicates(lines.drop_recurring_lines(features_df))
    result_df = result_df.filter("figures.words > 0 AND size(fingerprint.sketch) <= 1")
    assert_rows_equal(
        result_df.select("doc_id", col("text").cast("binary"), "lang"),
        INVALID_UTF8_DOCS,
    )
