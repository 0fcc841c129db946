from dataclasses import replace
from random import Random
from zlib import crc32

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col

from stubmill.llm.language import (
    generate_codewords,
    document_languages,
    fit_language_model,
    filter_by_language,
)
from tests.llm.corpus_data import (
    EDGE_CASE_DOCS,
    SYLLABLES,
    documents,
    generate_text,
    write_corpus,
)
from tests.support import assert_rows_equal, get_executed_plan, to_sorted_tuples

SCHEMA = "doc_id bigint, text string, lang string"


def make_labelled_docs(num_docs, seed=0):
    rng = Random(seed)
    languages = rng.choices(list(SYLLABLES), [12, 3, 2, 1], k=num_docs)
    return [
        (doc_id, generate_text(rng, rng.randint(4, 80), lang), lang)
        for doc_id, lang in enumerate(languages)
    ]


@pytest.fixture(scope="module")
def model(spark):
    return fit_language_model(
        documents(spark, make_labelled_docs(400), SCHEMA), sample_per_language=50
    )


@pytest.mark.parametrize(
    ("languages", "distance"), [(2, 1), (3, 2), (4, 4), (6, 16), (7, 10), (100, 18)]
)
def test_codewords_meet_min_hamming_distance_and_have_no_constant_bits(
    languages, distance
):
    codewords = generate_codewords(languages)
    assert (np.abs(codewords.sum(axis=0)) < languages).all()
    assert (codewords[:, None] != codewords).sum(axis=2)[
        np.triu_indices(languages, 1)
    ].min() >= distance


def test_corrects_any_single_bit_error(model):
    for flip_mask in 1 - 2 * np.eye(model.code.shape[1]):
        assert model.losses(model.code * flip_mask).argmin(axis=1).tolist() == [
            0,
            1,
            2,
            3,
        ]


def test_loss_downweights_unreliable_bits_per_language(model):
    differing_bits = np.flatnonzero(model.code[0] != model.code[1])
    equidistant_code = model.code[[0]].astype(float)
    equidistant_code[0, differing_bits[:2]] *= -1
    for lang_index, wrong_bits in enumerate([differing_bits[:2], differing_bits[2:]]):
        bit_weights = np.ones(model.code.shape)
        bit_weights[lang_index, wrong_bits] = 0.5
        assert (
            replace(model, trust=bit_weights).losses(equidistant_code).argmin()
            == lang_index
        )


def test_classifies_held_out_documents_without_label_leakage(spark, tmp_path):
    rows = make_labelled_docs(600, seed=1)
    held_out_ids = {
        doc_id for doc_id, *_ in rows if crc32(str(doc_id).encode()) % 4 == 2
    }
    masked_rows = [
        (doc_id, text, "secret" if doc_id in held_out_ids else lang)
        for doc_id, text, lang in rows
    ]
    predictions_df = document_languages(
        spark, write_corpus(tmp_path, documents=documents(spark, masked_rows, SCHEMA))
    )
    assert get_executed_plan(predictions_df).count("decided(") == 1
    expected = [(doc_id, doc_id in held_out_ids, lang) for doc_id, _, lang in rows]
    assert_rows_equal(
        predictions_df.filter("score BETWEEN 0.5 AND 1").select(
            "doc_id", "held_out", "lang_pred"
        ),
        expected,
    )


def test_prediction_uses_full_text_regardless_of_batch_and_flags_even_mix_as_ambiguous(
    model,
):
    rng = Random(2)
    texts = [
        generate_text(rng, 9000, "bb") + generate_text(rng, 60_000, "cc"),
        "KALO MINE",
        generate_text(rng, 30, "dd"),
    ]
    batch_predictions = model.decide(pa.array(texts)).to_pylist()
    assert [
        (prediction["lang"], prediction["ambiguous"])
        for prediction in batch_predictions
    ] == [("cc", False), ("aa", False), ("dd", False)]
    assert [model.decide(pa.array([text]))[0].as_py() for text in texts] == [
        pytest.approx(prediction) for prediction in batch_predictions
    ]

    aa_text = generate_text(rng, 500, "aa")
    bb_text = generate_text(rng, 500, "bb")
    mixed_predictions = model.decide(
        pa.array(
            [
                aa_text[:aa_chars] + bb_text[: 2000 - aa_chars]
                for aa_chars in range(0, 2001, 20)
            ]
        )
    )
    ambiguous_indices = np.flatnonzero(
        mixed_predictions.field("ambiguous").to_numpy(zero_copy_only=False)
    )
    assert (
        len(ambiguous_indices)
        and 35 < ambiguous_indices.min()
        and ambiguous_indices.max() < 65
    )


def test_edge_case_documents_get_valid_predictions(spark, model):
    docs = documents(spark, EDGE_CASE_DOCS)
    predictions_df = docs.select(
        "doc_id", model.predict(col("text")).alias("found")
    ).select("doc_id", "found.*")
    assert_rows_equal(
        predictions_df.filter("lang = 'und'"),
        [(doc_id, "und", 0.0, True) for doc_id in (1, 2, 3, 4)],
    )
    assert predictions_df.filter("score BETWEEN 0 AND 1").count() == len(EDGE_CASE_DOCS)


def test_filter_returns_matching_rows_unchanged(spark, model):
    docs = documents(
        spark,
        [(1, "Kalo mine suta."), (2, "Schung einber zuge."), (3, "42"), (4, None)],
    )
    assert_rows_equal(
        filter_by_language(docs, model), to_sorted_tuples(docs.filter("doc_id < 3"))
    )
    assert_rows_equal(
        filter_by_language(docs, model, ["bb"]),
        to_sorted_tuples(docs.filter("doc_id = 2")),
    )
    assert filter_by_language(docs.limit(0), model).isEmpty()


@pytest.mark.parametrize(
    ("rows", "expected"),
    [
        ([], ("und", 0.0, True)),
        ([(1, "text", None), (2, None, "aa"), (3, "123", "bb")], ("und", 0.0, True)),
        ([(None, "text", "aa")] * 2, ("aa", 1.0, False)),
    ],
)
def test_handles_fewer_than_two_languages(spark, rows, expected):
    model = fit_language_model(documents(spark, rows, SCHEMA))
    assert tuple(model.decide(pa.array(["any text"]))[0].as_py().values()) == expected
    assert_rows_equal(
        filter_by_language(documents(spark, EDGE_CASE_DOCS[:5]), model).select(
            "doc_id"
        ),
        [(5,)],
    )
