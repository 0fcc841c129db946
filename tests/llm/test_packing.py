from collections import Counter
from zlib import crc32

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

from stubmill.llm.packing import (
    assemble_sequences,
    tokenize_and_chunk,
    compute_packing_layout,
    pack,
    build_training_sequences,
)
from stubmill.llm.patterns import (
    pack_best_fit,
    fit_repeats,
    enumerate_full_patterns,
    plan_patterns,
    sequences,
)
from stubmill.llm.tokens import WORD_VOCABULARY
from tests.llm.corpus_data import (
    EDGE_CASE_DOCS,
    pack_token_ids,
    documents,
    get_vocabulary_path,
)
from tests.support import assert_rows_equal, to_sorted_tuples


def assert_gapless(packed_df, capacity):
    sequence_lengths = Counter()
    for sequence_id, offset, length in sorted(
        to_sorted_tuples(packed_df.select("sequence_id", "offset", "length"))
    ):
        assert offset == sequence_lengths[sequence_id]
        sequence_lengths[sequence_id] += length
    assert all(num_tokens <= capacity for num_tokens in sequence_lengths.values())
    return len(sequence_lengths)


@settings(deadline=None, database=None, derandomize=True, max_examples=60)
@given(st.lists(st.integers(0, 5) | st.integers(0, 10**12), min_size=1, max_size=24))
def test_plan_covers_length_histogram_exactly(counts):
    histogram = np.array([0, *counts])
    packed_counts = Counter()
    for pattern, repeats in plan_patterns(histogram):
        assert repeats > 0 and sum(length * count for length, count in pattern) <= len(
            counts
        )
        for length, count in pattern:
            packed_counts[length] += count * repeats
    assert [
        packed_counts[length] for length in range(len(histogram))
    ] == histogram.tolist()


def test_least_squares_finds_exact_packing_missed_by_best_fit():
    histogram = np.bincount([3] * 200 + [2] * 400, minlength=8)
    patterns = enumerate_full_patterns(histogram)
    selected, repeats = fit_repeats(patterns, histogram)
    assert patterns[selected].tolist() == [[3, 2, 2]] and repeats == pytest.approx(
        [200]
    )
    assert (
        sequences(plan_patterns(histogram)),
        sequences(pack_best_fit(histogram.tolist())),
    ) == (200, 234)


@pytest.mark.parametrize("typical", [30, 300, 700, 2000])
@pytest.mark.parametrize("pieces", [1000, 1_000_000])
def test_plan_has_negligible_overhead_compared_to_best_fit(typical, pieces):
    lengths = (
        np.random.default_rng(typical)
        .lognormal(np.log(typical), 0.9, pieces)
        .astype(int)
        % 2048
        + 1
    )
    histogram = np.bincount(lengths, minlength=2049)
    assert (
        sequences(plan_patterns(histogram))
        <= 1.001 * sequences(pack_best_fit(histogram.tolist())) + 1
    )


def test_edge_case_documents_are_chunked_only_if_too_long_and_packed_without_gaps(
    spark,
):
    tokenizer = Tokenizer.from_file(str(get_vocabulary_path(WORD_VOCABULARY)))
    expected = []
    rows = [*EDGE_CASE_DOCS, (20, "a " * 2047), (21, "a " * 2048)]
    for doc_id, text in rows:
        token_ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        for chunk_index, start in enumerate(range(0, len(token_ids), 2048)):
            chunk = token_ids[start : start + 2048]
            expected.append(
                (doc_id, chunk_index, start, len(chunk), crc32(pack_token_ids(chunk)))
            )
    packed_df = compute_packing_layout(documents(spark, rows))
    assert_rows_equal(packed_df.drop("sequence_id", "offset"), expected)
    assert assert_gapless(packed_df, 2048) == -(
        sum(chunk[3] for chunk in expected) // -2048
    )


def test_packs_skewed_chunk_length_distribution(spark, as_if_large):
    chunks_df = spark.range(3000).selectExpr(
        "id AS doc_id", "0 AS piece", "IF(id % 3 > 0, 4, id % 16 + 1) AS length"
    )
    packed_df = pack(
        chunks_df.withColumns(
            {name: lit("kept") for name in ("offset", "position", "row")}
        ),
        16,
    )
    assert packed_df.columns == [
        "doc_id",
        "piece",
        "length",
        "position",
        "row",
        "sequence_id",
        "offset",
    ]
    assert assert_gapless(packed_df, 16) <= 1032 + 1
    assert packed_df.select("doc_id").distinct().count() == 3000


def test_assembled_sequences_contain_each_chunk_at_its_offset(spark):
    packed_df = pack(
        tokenize_and_chunk(
            documents(spark, EDGE_CASE_DOCS[:-1]),
            get_vocabulary_path(WORD_VOCABULARY),
            8,
        ),
        8,
    )
    bytes_by_sequence = dict(
        to_sorted_tuples(assemble_sequences(packed_df).select("sequence_id", "ids"))
    )
    for sequence_id, offset, chunk_bytes in to_sorted_tuples(
        packed_df.select("sequence_id", "offset", "ids")
    ):
        assert bytes_by_sequence[sequence_id][4 * offset :].startswith(chunk_bytes)


def test_training_sequences_match_packing_layout(spark):
    get_vocabulary_path(WORD_VOCABULARY)
    docs = documents(
        spark,
        [(doc_id, f"word {doc_id} " * (doc_id % 4 * 300)) for doc_id in range(12)],
    ).coalesce(1)
    bytes_by_sequence = dict(
        to_sorted_tuples(build_training_sequences(docs).select("sequence_id", "ids"))
    )
    chunks = to_sorted_tuples(
        compute_packing_layout(docs).select(
            "sequence_id", "offset", "length", "ids_crc32"
        )
    )
    assert sum(map(len, bytes_by_sequence.values())) == sum(
        4 * length for _, _, length, _ in chunks
    )
    for sequence_id, offset, length, checksum in chunks:
        assert (
            crc32(bytes_by_sequence[sequence_id][4 * offset : 4 * (offset + length)])
            == checksum
        )


def test_empty_input_produces_no_chunks_and_invalid_lengths_raise(spark):
    get_vocabulary_path(WORD_VOCABULARY)
    assert compute_packing_layout(documents(spark, [])).isEmpty()
    with pytest.raises(ValueError, match="no length from 1 to 4"):
        pack(spark.range(9).selectExpr("id AS doc_id", "0 AS piece", "id AS length"), 4)
