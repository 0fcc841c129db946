import re
from random import Random
from zlib import crc32

import numpy as np
import pytest
from pyspark.sql.functions import col, struct

from stubmill.llm.quality import (
    document_quality,
    fit_quality_model,
    filter_by_quality,
    quality_score,
    text_statistics,
)
from stubmill.llm.rules import fit_rules, evaluate_rule
from stubmill.session import create_local_df
from tests.llm.corpus_data import EDGE_CASE_DOCS, documents, generate_text, write_corpus
from tests.support import assert_rows_equal, get_executed_plan, to_sorted_tuples

LABELS_SCHEMA = "doc_id bigint, quality int"
# Transformations that turn synthetic text into low-quality examples.
CORRUPTIONS = [
    str.upper,
    lambda text: text.replace(" ", "### "),
    lambda text: " ".join(text.split()[:3] * 30),
]


def generate_labelled_docs(num_docs):
    rng = Random(0)
    for doc_id in range(num_docs):
        text = generate_text(rng, rng.randint(20, 200))
        yield (
            (doc_id, text, 1)
            if doc_id % 4
            else (doc_id, rng.choice(CORRUPTIONS)(text), 0)
        )


def test_lasso_selects_few_rules_and_spark_scores_match_numpy(spark):
    features = dict(zip("abcdef", np.random.default_rng(0).random((6, 3000))))
    labels = (
        (features["a"] > 0.5) & (features["b"] <= 0.3) | (features["c"] > 0.9)
    ).astype(float)
    model = fit_rules(
        {name: values[:2000] for name, values in features.items()}, labels[:2000]
    )
    assert len(model.weights) < 40 and any(len(rule) > 1 for rule in model.weights)

    log_odds = model.intercept + sum(
        weight * evaluate_rule(rule, features) for rule, weight in model.weights.items()
    )
    assert np.mean((log_odds[2000:] > 0) == labels[2000:]) > 0.98
    features_df = create_local_df(
        spark, zip(*features.values()), ", ".join(f"{name} double" for name in features)
    )
    scores = (
        features_df.select(struct("*").alias("row"))
        .select(model.probability(col("row")))
        .toArrow()[0]
    )
    assert scores.to_numpy() == pytest.approx(1 / (1 + np.exp(-log_odds)))


def test_computes_statistics_for_short_and_null_text(spark):
    texts_df = create_local_df(
        spark, [("Go go go go.\nÉ 12 #!\nÉ 12 #!",), (None,)], "text string"
    )
    text_stats, null_stats = (
        row[0].asDict()
        for row in texts_df.select(text_statistics(col("text"))).collect()
    )
    assert set(null_stats.values()) == {0}
    assert text_stats == pytest.approx(
        {
            "words": 10,
            "word_length": 19 / 10,
            "words_per_line": 10 / 3,
            "small_letter_share": 7 / 28,
            "capital_share": 3 / 28,
            "digit_share": 4 / 28,
            "stop_share": 1 / 28,
            "exclamation_share": 2 / 28,
            "symbol_share": 2 / 28,
            "repeated_word_share": 4 / 10,
            "repeated_pair_share": 2 / 10,
            "repeated_line_share": 1 / 3,
            "ended_line_share": 1 / 3,
        }
    )


def test_classifies_held_out_documents_correctly_despite_flipped_labels(
    spark, tmp_path
):
    rows = list(generate_labelled_docs(400))
    held_out_ids = {
        doc_id for doc_id, *_ in rows if crc32(str(doc_id).encode()) % 5 == 0
    }
    labels = [
        (doc_id, 1 - label if doc_id in held_out_ids else label)
        for doc_id, _, label in rows
    ]
    tables = {
        "documents": documents(spark, [row[:2] for row in rows]),
        "labels": documents(spark, labels, LABELS_SCHEMA),
    }
    predictions_df = document_quality(spark, write_corpus(tmp_path, **tables))
    assert not re.search("Python|Arrow|Exchange", get_executed_plan(predictions_df))
    assert_rows_equal(
        predictions_df.drop("score"),
        [(doc_id, doc_id in held_out_ids, label) for doc_id, _, label in rows],
    )


def test_edge_case_documents_and_labels_produce_valid_scores(spark):
    rows = [(doc_id + 100, *rest) for doc_id, *rest in generate_labelled_docs(200)]
    edge_case_labels = [
        (1, 0),
        (2, 0),
        (4, None),
        (5, 7),
        (6, 1),
        (6, 0),
        (7, 1),
        (None, 1),
        (-5, 1),
    ]
    docs = documents(spark, [*EDGE_CASE_DOCS, *(row[:2] for row in rows)])
    model = fit_quality_model(
        docs,
        create_local_df(
            spark, [*edge_case_labels, *(row[::2] for row in rows)], LABELS_SCHEMA
        ),
        150,
    )
    scores = to_sorted_tuples(docs.select("doc_id", quality_score(model, col("text"))))
    assert (
        all(0 <= score <= 1 for _, score in scores)
        and dict(scores)[1] == dict(scores)[2]
    )
    assert_rows_equal(
        filter_by_quality(docs, model).filter("doc_id >= 100"),
        to_sorted_tuples(docs.filter("doc_id >= 100 AND doc_id % 4 > 0")),
    )


@pytest.mark.parametrize(
    ("rows", "labels"),
    [([], []), (EDGE_CASE_DOCS[:6], []), (EDGE_CASE_DOCS[:6], [(5, 1), (6, 1)])],
)
def test_keeps_all_documents_when_trained_without_negative_examples(
    spark, rows, labels
):
    docs = documents(spark, rows)
    assert filter_by_quality(
        docs, fit_quality_model(docs, create_local_df(spark, labels, LABELS_SCHEMA))
    ).count() == len(rows)
