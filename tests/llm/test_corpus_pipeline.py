from random import Random

import pytest

from corpus_pipeline import STAGES, run
from stubmill.llm.tokens import WORD_VOCABULARY
from stubmill.operators.scratch import materialize
from stubmill.session import create_local_df
from tests.llm.corpus_data import (
    EDGE_CASE_DOCS,
    documents,
    generate_text,
    get_vocabulary_path,
    write_corpus,
)
from tests.support import assert_rows_equal, to_sorted_tuples

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint"
LABELS_SCHEMA = "doc_id bigint, quality int"
NOTICE = "Kalo mine suta ripo."


@pytest.fixture(autouse=True)
def needs_vocabulary():
    get_vocabulary_path(WORD_VOCABULARY)


def make_corpus(spark, corpus_dir, rows, labels):
    docs = documents(
        spark,
        [(doc_id, text, lang, None, len(text or "")) for doc_id, text, lang in rows],
        SCHEMA,
    )
    return docs, write_corpus(
        corpus_dir, documents=docs, labels=create_local_df(spark, labels, LABELS_SCHEMA)
    )


def test_each_stage_removes_only_targeted_content(spark, tmp_path):
    rng = Random(0)
    clean_rows = [
        (doc_id, generate_text(rng, 900, lang), lang)
        for doc_id, lang in enumerate(["aa", "bb"] * 20)
    ]
    rows_with_boilerplate = [
        (doc_id, f"{text}\n{NOTICE}" if doc_id % 3 == 1 else text, lang)
        for doc_id, text, lang in clean_rows
    ]
    # Synthetic low-quality documents, a 50/50 mixed-language document, an exact duplicate and a near-duplicate.
    low_quality_rows = [
        (100 + i, generate_text(rng, 900).replace(" ", "$$$ "), "aa") for i in range(10)
    ]
    mixed_language_row = (
        200,
        f"{clean_rows[0][1][:2500]} {clean_rows[1][1][:2500]}.",
        None,
    )
    duplicate_rows = [
        (300, rows_with_boilerplate[1][1], "bb"),
        (301, rows_with_boilerplate[2][1].replace(".", " kalo."), "aa"),
    ]
    labels = [
        (doc_id, int(doc_id < 100))
        for doc_id, *_ in clean_rows[:30] + low_quality_rows[:7]
    ]
    docs, corpus_dir = make_corpus(
        spark,
        tmp_path,
        [
            *rows_with_boilerplate,
            *low_quality_rows,
            mixed_language_row,
            *duplicate_rows,
        ],
        labels,
    )

    texts_by_id = dict(to_sorted_tuples(docs.select("doc_id", "text")))
    removed_ids = []
    for _, stage in STAGES[:-1]:
        input_ids = set(texts_by_id)
        output_df = materialize(stage(spark, docs, corpus_dir))
        assert output_df.dtypes == docs.dtypes
        docs = output_df
        texts_by_id = dict(to_sorted_tuples(output_df.select("doc_id", "text")))
        removed_ids.append(input_ids - set(texts_by_id))
    assert removed_ids == [set(range(100, 110)), {200}, set(), {300, 301}]
    assert texts_by_id == {
        doc_id: text for doc_id, text, _ in [*clean_rows, rows_with_boilerplate[1]]
    }
    assert_rows_equal(
        run(spark, corpus_dir), to_sorted_tuples(STAGES[-1][1](spark, docs, corpus_dir))
    )


def test_every_stage_handles_edge_case_rows(spark, tmp_path):
    docs, corpus_dir = make_corpus(
        spark,
        tmp_path,
        [(doc_id, text, "aa" if doc_id else None) for doc_id, text in EDGE_CASE_DOCS],
        [],
    )
    row_counts = {
        name: stage(spark, docs, corpus_dir)
        .filter("doc_id IS NULL OR doc_id > 0")
        .count()
        for name, stage in STAGES
    }
    assert row_counts == {
        "quality": 10,
        "language": 6,
        "line_dedup": 7,
        "near_dedup": 7,
        "packing": 10,
    }


def test_failed_run_resumes_after_last_completed_stage(spark, tmp_path, monkeypatch):
    def make_drop_stage(doc_id):
        return lambda spark, docs, corpus_dir: docs.filter(f"doc_id != {doc_id}")

    def failing_stage(spark, docs, corpus_dir):
        return docs.filter("raise_error('made-up fault') IS NULL")

    _, corpus_dir = make_corpus(
        spark, tmp_path, [(doc_id, "text", "aa") for doc_id in range(5)], []
    )
    failed_run_dir = str(tmp_path / "stopped")
    resumed_run_dir = str(tmp_path / "resumed")
    monkeypatch.setattr(
        "corpus_pipeline.STAGES",
        [
            ("one", make_drop_stage(1)),
            ("two", failing_stage),
            ("three", make_drop_stage(3)),
        ],
    )
    with pytest.raises(Exception, match="made-up fault"):
        run(spark, corpus_dir, failed_run_dir)
    monkeypatch.setattr(
        "corpus_pipeline.STAGES",
        [
            ("one", failing_stage),
            ("two", make_drop_stage(2)),
            ("three", make_drop_stage(3)),
        ],
    )
    assert_rows_equal(
        run(spark, corpus_dir, resumed_run_dir, resume_from=failed_run_dir).select(
            "doc_id"
        ),
        [(0,), (4,)],
    )
    assert_rows_equal(
        run(spark, corpus_dir, resume_from=resumed_run_dir).select("doc_id"),
        [(0,), (4,)],
    )


def test_empty_corpus_produces_no_sequences(spark, tmp_path):
    packed_df = run(spark, make_corpus(spark, tmp_path, [], [])[1])
    assert packed_df.isEmpty() and "sequence_id" in packed_df.columns
