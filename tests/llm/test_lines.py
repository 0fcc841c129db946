"""Tests for boilerplate line removal. All names, addresses and notices are synthetic."""

from collections import Counter, defaultdict
from math import ceil
from random import Random

import pytest

from stubmill.llm.lines import (
    TemplateTree,
    documents_without_boilerplate,
    drop_recurring_lines,
    find_recurring_templates,
)
from tests.llm.corpus_data import EDGE_CASE_DOCS, documents, generate_text, write_corpus
from tests.support import assert_rows_equal, measure_shuffle_rows, to_sorted_tuples

NAMES = "Ana Bo Cy Dee Eli Flo".split()
BODIES = [generate_text(Random(seed), 40) for seed in range(6)]
PAGES = [
    f"Page {number} of 12, see https://example.org/{name}\n{body}\n\nPosted by {name} in the section {name}land today"
    for number, (name, body) in enumerate(zip(NAMES, BODIES))
]


def reference_dropped_lines(texts, min_documents):
    distinct_lines = {
        tuple(line.split()) for text in texts for line in text.split("\n")
    } - {()}
    support = Counter(
        (len(tokens), tokens[:2], *field)
        for tokens in distinct_lines
        for field in enumerate(tokens[2:])
    )

    def extract_template(line):
        tokens = tuple(line.split())
        counts = [
            support[len(tokens), tokens[:2], *field] for field in enumerate(tokens[2:])
        ]
        min_support = sorted(counts)[-ceil(3 * len(counts) / 5)] if counts else 0
        return (
            *tokens[:2],
            *(
                token if count >= min_support else None
                for token, count in zip(tokens[2:], counts)
            ),
        )

    texts_by_template = defaultdict(set)
    for text in texts:
        for line in text.split("\n"):
            texts_by_template[extract_template(line)].add(text)
    recurring_templates = {
        template
        for template, matching_texts in texts_by_template.items()
        if template and len(matching_texts) >= min_documents
    }
    return [
        [
            line_index
            for line_index, line in enumerate(text.split("\n"))
            if extract_template(line) in recurring_templates
        ]
        for text in texts
    ]


def test_drops_templated_lines_and_preserves_other_content(spark):
    schema = "doc_id bigint, text string, n_chars int"
    docs = documents(
        spark, [(doc_id, page, len(page)) for doc_id, page in enumerate(PAGES)], schema
    )
    expected_df = documents(
        spark,
        [(doc_id, f"{body}\n", len(body) + 1) for doc_id, body in enumerate(BODIES)],
        schema,
    )
    cleaned_df = drop_recurring_lines(docs)
    assert cleaned_df.dtypes == docs.dtypes
    assert_rows_equal(cleaned_df, to_sorted_tuples(expected_df))
    assert_rows_equal(
        find_recurring_templates(docs),
        [
            ("Page <*> of <*> see <*>", 6, 6),
            ("Posted by <*> in the section <*> today", 6, 6),
        ],
    )


def test_matches_reference_for_large_leaves(spark, as_if_large, tmp_path):
    rng = Random(0)

    def generate_line():
        return " ".join(
            rng.choices("abcdefgh", [30, 9, 3, 1, 1, 1, 1, 1], k=rng.randint(0, 12))
        )

    texts = ["\n".join(generate_line() for _ in range(6)) for _ in range(250)]
    expected = reference_dropped_lines(texts, 5)
    assert 300 < sum(map(len, expected)) < 1200
    result_df = documents_without_boilerplate(
        spark, write_corpus(tmp_path, documents=documents(spark, enumerate(texts)))
    )
    assert_rows_equal(result_df.select("doc_id", "dropped_lines"), enumerate(expected))


def test_matches_reference_for_mix_of_small_and_large_leaves(
    spark, monkeypatch, tmp_path
):
    monkeypatch.setattr("stubmill.llm.lines._CROWDED_ABOVE", 20)
    rng = Random(2)
    lines = [
        " ".join(rng.choices("abcdef", [30, 9, 3, 1, 1, 1], k=rng.randint(0, 12)))
        for _ in range(1500)
    ]
    texts = ["\n".join(lines[start::250]) for start in range(250)]
    result_df = documents_without_boilerplate(
        spark, write_corpus(tmp_path, documents=documents(spark, enumerate(texts)))
    )
    assert_rows_equal(
        result_df.select("doc_id", "dropped_lines"),
        enumerate(reference_dropped_lines(texts, 5)),
    )


def test_avoids_per_word_shuffle_for_lines_sharing_only_a_prefix(spark):
    rng = Random(3)
    line_words = [
        ["".join(rng.choices("abcdefghij", k=8)) for _ in range(200)]
        for _ in range(300)
    ]
    rows = [
        (doc_id, " ".join([NAMES[doc_id % 6], "says", *words]))
        for doc_id, words in enumerate(line_words)
    ]
    cleaned_table, shuffle_row_count = measure_shuffle_rows(
        spark, lambda: drop_recurring_lines(documents(spark, rows)).toArrow()
    )
    assert_rows_equal(cleaned_table.select(["doc_id", "text"]), rows)
    assert shuffle_row_count < 0.1 * sum(map(len, line_words))


def test_compares_long_lines_without_truncation(spark):
    prefix = generate_text(Random(7), 60)
    notice = generate_text(Random(8), 200)
    rows = list(
        enumerate(
            f"{prefix} {generate_text(Random(name), 140)}\n{notice} {name} {notice}"
            for name in NAMES
        )
    )
    cleaned_df = drop_recurring_lines(documents(spark, rows)).select("doc_id", "text")
    assert_rows_equal(
        cleaned_df, [(doc_id, text.split("\n")[0]) for doc_id, text in rows]
    )


@pytest.mark.parametrize(("varying", "recurs"), [(5, True), (40, True), (41, False)])
def test_counts_scattered_variable_words_in_long_line_individually(
    spark, varying, recurs
):
    words = generate_text(Random(9), 102).split()
    variable_positions = {2 + i * 100 // varying for i in range(varying)}

    def fill_template(name):
        return " ".join(
            name if position in variable_positions else word
            for position, word in enumerate(words)
        )

    rows = list(
        enumerate(f"{body}\n{fill_template(name)}" for name, body in zip(NAMES, BODIES))
    )
    docs = documents(spark, rows)
    assert_rows_equal(
        drop_recurring_lines(docs).select("doc_id", "text"),
        enumerate(BODIES) if recurs else rows,
    )
    assert_rows_equal(
        find_recurring_templates(docs), [(fill_template("<*>"), 6, 6)] if recurs else []
    )


def test_long_line_templates_match_all_pairs_clustering(spark, as_if_large):
    rng = Random(1)
    originals = [rng.choices("abc", k=20) for _ in range(4)]
    near_duplicates = [
        [rng.choice("abcde") if rng.random() < 0.3 else word for word in words]
        for words in originals * 12
    ]
    distinct_lines = {
        tuple(words)
        for words in near_duplicates + [rng.choices("abc", k=20) for _ in range(50)]
    }
    clusters = []
    for tokens in distinct_lines:
        matching_clusters = [
            cluster
            for cluster in clusters
            if any(sum(map(str.__eq__, tokens, member)) >= 12 for member in cluster)
        ]
        clusters = [
            *(cluster for cluster in clusters if cluster not in matching_clusters),
            {tokens}.union(*matching_clusters),
        ]

    def format_template(cluster):
        return " ".join(
            [
                "It says",
                *(
                    words[0] if len(set(words)) == 1 else "<*>"
                    for words in zip(*cluster)
                ),
            ]
        )

    assert 10 < len(clusters) < 60
    templates_df = find_recurring_templates(
        documents(
            spark, enumerate(format_template([tokens]) for tokens in distinct_lines)
        ),
        min_documents=1,
    )
    assert_rows_equal(
        templates_df,
        [
            (format_template(cluster), len(cluster), len(cluster))
            for cluster in clusters
        ],
    )


def test_drops_passage_shared_by_two_documents_but_keeps_shorter_line(spark):
    short_line, passage, edited_passage, duplicate_text = (
        generate_text(Random(num_words), num_words) for num_words in (50, 51, 80, 90)
    )
    rows = [
        (
            doc_id,
            f"{BODIES[doc_id]}\n{short_line}\n{passage}\n{edited_passage} {NAMES[doc_id]}",
        )
        for doc_id in range(2)
    ]
    cleaned_rows = [(doc_id, f"{BODIES[doc_id]}\n{short_line}") for doc_id in range(2)]
    duplicate_rows = [(2, duplicate_text), (3, duplicate_text)]
    docs = documents(spark, rows + duplicate_rows)
    assert_rows_equal(
        drop_recurring_lines(docs).select("doc_id", "text"),
        cleaned_rows + duplicate_rows,
    )
    assert_rows_equal(
        drop_recurring_lines(docs, keep_first=True).select("doc_id", "text"),
        [rows[0], cleaned_rows[1], *duplicate_rows],
    )
    assert_rows_equal(
        find_recurring_templates(docs),
        [(passage, 2, 2), (f"{edited_passage} <*>", 2, 2)],
    )


def test_duplicates_count_once_and_keep_first_preserves_first_document(spark):
    rows = [
        *enumerate(PAGES, start=10),
        (20, PAGES[0]),
        *((doc_id, "Only ever copied whole") for doc_id in range(9)),
    ]
    cleaned_by_id = dict(
        to_sorted_tuples(
            drop_recurring_lines(documents(spark, rows), keep_first=True).select(
                "doc_id", "text"
            )
        )
    )
    assert [doc_id for doc_id, text in rows if cleaned_by_id[doc_id] != text] == [
        11,
        12,
        13,
        14,
        15,
    ]


def test_numeric_lines_and_unsegmented_text_do_not_collapse_into_one_template(spark):
    rows = [
        (number, f"{number} {number + 1}\n第{number}章\nSame line")
        for number in range(3)
    ]
    cleaned_df = drop_recurring_lines(
        documents(spark, rows), TemplateTree(depth=1), min_documents=2
    )
    assert_rows_equal(
        cleaned_df.select("text"),
        [(text.removesuffix("\nSame line"),) for _, text in rows],
    )


@pytest.mark.parametrize("rows", [EDGE_CASE_DOCS, []])
def test_edge_case_documents_are_unchanged(spark, rows):
    assert_rows_equal(
        drop_recurring_lines(documents(spark, rows)),
        to_sorted_tuples(documents(spark, rows)),
    )


def test_drops_only_recurring_line_from_edge_case_documents(spark):
    rows = [(doc_id, text) for doc_id, text in EDGE_CASE_DOCS if text is not None]
    rows_with_boilerplate = [
        *((doc_id, f"{text}\nAll rights reserved.") for doc_id, text in rows),
        (9, "All  rights reserved.\r"),
    ]
    assert_rows_equal(
        drop_recurring_lines(documents(spark, rows_with_boilerplate)).select(
            "doc_id", "text"
        ),
        [*rows, (9, "")],
    )
