import re
from random import Random

import pytest
from pyspark.sql.functions import coalesce, col, concat_ws, lit, struct

from stubmill.llm import fingerprints
from stubmill.llm.fingerprints import (
    containment,
    fingerprint,
    fingerprint_documents,
    fingerprint_similarity,
    jaccard_similarity,
    compute_sketch,
)
from stubmill.session import create_local_df
from tests.llm.corpus_data import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_DOCS,
    documents,
    generate_text,
)
from tests.support import assert_rows_equal, get_executed_plan, to_sorted_tuples

PASSAGE, OTHER, BOOK = (
    generate_text(Random(num_words), num_words) for num_words in (800, 801, 40_000)
)


def score_pairs(spark, pairs, score_fn):
    pairs_df = create_local_df(
        spark,
        [(i, *pair) for i, pair in enumerate(pairs)],
        "n int, one string, other string",
    )
    return [
        value
        for _, value in sorted(
            pairs_df.select("n", score_fn(col("one"), col("other"))).collect()
        )
    ]


def shingles(text):
    words = text.lower().split()
    return {tuple(words[start : start + 5]) for start in range(len(words) - 4)}


def test_sketch_contains_all_shingle_hashes_below_threshold(spark):
    [(all_hashes, sampled_hashes)] = score_pairs(
        spark,
        [(BOOK, BOOK)],
        lambda left, right: struct(compute_sketch(left, 1), compute_sketch(right, 8)),
    )
    assert len(all_hashes) == len(shingles(BOOK))
    assert sampled_hashes == [value for value in all_hashes if value < 2**60]
    assert len(sampled_hashes) == pytest.approx(len(all_hashes) / 8, rel=0.05)


def test_containment_detects_short_text_in_long_document(spark):
    long_text = f"{BOOK} {PASSAGE.upper()}"
    pairs = [
        (PASSAGE, long_text),
        (f"{PASSAGE} {OTHER}", long_text),
        (OTHER, long_text),
        (long_text, PASSAGE),
    ]
    exact = [
        len(shingles(left) & shingles(right)) / len(shingles(left))
        for left, right in pairs
    ]
    estimated = score_pairs(
        spark,
        pairs,
        lambda left, right: containment(compute_sketch(left), compute_sketch(right)),
    )
    assert estimated[0] == 1 and estimated == pytest.approx(exact, abs=0.08)


def test_merged_sketch_matches_concatenated_text_except_boundary_shingles(spark):
    def compare_merged_to_concatenated(left, right):
        merged_sketch = fingerprints.union_sketches(
            compute_sketch(left, 1), compute_sketch(right, 1)
        )
        return jaccard_similarity(
            merged_sketch, compute_sketch(concat_ws(" ", left, right), 1)
        )

    assert score_pairs(spark, [(PASSAGE, OTHER)], compare_merged_to_concatenated) == [
        pytest.approx(1593 / 1597)
    ]


def test_similarity_is_defined_for_empty_sketches(spark):
    pairs = [
        (None, ""),
        ("one", "one"),
        ("one", "two"),
        ("", PASSAGE),
        (PASSAGE, f"{PASSAGE} {OTHER}"),
    ]
    similarities = score_pairs(
        spark,
        pairs,
        lambda left, right: fingerprint_similarity(
            fingerprint(left), fingerprint(right)
        ),
    )
    assert similarities == [1, 1, 0, 0, pytest.approx(0.5, abs=0.08)]


def test_fingerprints_edge_case_documents_without_python_udf_or_shuffle(spark):
    docs = documents(spark, EDGE_CASE_DOCS).coalesce(2)
    result_df = fingerprint_documents(docs)
    assert result_df.columns == ["doc_id", "text", *CONFLICTING_COLUMNS]
    assert not re.search("Python|Arrow|Exchange", get_executed_plan(result_df))
    hex_rows = to_sorted_tuples(
        result_df.select(
            coalesce("text", lit("")),
            fingerprints.fingerprint_to_hex(col("fingerprint")),
        )
    )
    assert (
        len(set(hex_rows))
        == len({text for text, _ in hex_rows})
        == len({hex_value for _, hex_value in hex_rows})
    )
    assert all(re.fullmatch("([0-9a-f]{16})+", hex_value) for _, hex_value in hex_rows)
    assert fingerprint_documents(docs.limit(0)).isEmpty()


def test_computes_document_containment_against_merged_corpus_sketch(spark, as_if_large):
    corpus_sketch = fingerprints.merge_sketches_by_group(
        fingerprint_documents(documents(spark, [(1, PASSAGE), (2, BOOK)]))
    )
    queries_df = fingerprint_documents(
        documents(spark, [(7, PASSAGE), (8, OTHER), (9, None)])
    )
    assert_rows_equal(
        fingerprints.compute_document_containment(queries_df, corpus_sketch),
        [(7, 1.0), (8, 0.0), (9, None)],
    )
