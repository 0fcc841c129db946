from math import inf, nan

import duckdb
import numpy as np
import pytest
from pyspark.errors import PythonException
from pyspark.sql import functions as F

from stubmill.llm.neighbours import (
    prune_duplicate_candidates,
    nearest_embeddings,
    route,
    top_inner_products,
)
from stubmill.sqltext import statement
from tests.llm.corpus_data import documents, write_corpus
from tests.support import assert_rows_equal, to_sorted_tuples

SCHEMA = "vec_id bigint, vector array<bigint>"
RANDOM = np.random.default_rng(0)
CENTRES = RANDOM.normal(size=(12, 8))
CENTRES *= 1000 / np.linalg.norm(CENTRES, axis=1, keepdims=True)
DATASETS = {
    "clustered": (CENTRES[np.arange(600) % 12] + RANDOM.normal(0, 3, (600, 8))).astype(
        int
    ),
    "unequal lengths": (
        RANDOM.normal(size=(600, 3)) * RANDOM.lognormal(4, 1.5, (600, 1))
    ).astype(int),
    "ties and zeros": RANDOM.integers(-1, 2, (600, 2)),
    "beyond doubles": 10**9 + RANDOM.integers(0, 3, (600, 4)),
}


def brute_force_neighbours(vectors, query_ids, top_k):
    for query_id in query_ids:
        scores = sorted(
            (-int(score), candidate_id)
            for candidate_id, score in enumerate(vectors @ vectors[query_id])
            if candidate_id != query_id
        )
        yield from (
            (query_id, rank, candidate_id, -score)
            for rank, (score, candidate_id) in enumerate(scores[:top_k], start=1)
        )


@pytest.mark.parametrize("shape", DATASETS)
def test_matches_brute_force_with_bounded_task_sizes(spark, monkeypatch, shape):
    routed_dfs = []
    monkeypatch.setattr(
        "stubmill.llm.neighbours.route",
        lambda *args: routed_dfs.extend(route(*args)) or routed_dfs,
    )
    vectors_df = documents(spark, enumerate(DATASETS[shape].tolist()), SCHEMA)
    result_df = top_inner_products(
        vectors_df.filter("vec_id % 5 = 0"),
        vectors_df,
        3,
        queries_per_task=10,
        candidates_per_task=100,
    )
    assert_rows_equal(
        result_df, brute_force_neighbours(DATASETS[shape], range(0, 600, 5), 3)
    )

    query_counts_df, candidate_counts_df = (
        df.groupBy("group", "block", "slice").count() for df in routed_dfs
    )
    assert (
        query_counts_df.agg(F.max("count")).first()[0] <= 20
        and candidate_counts_df.agg(F.max("count")).first()[0] <= 150
    )
    if shape == "clustered":
        assert (
            routed_dfs[1].count()
            < 0.25 * 600 * query_counts_df.select("group", "block").distinct().count()
        )


def test_higher_dimensionality_reduces_vectors_per_task(spark, monkeypatch):
    routed_dfs = []
    vectors = np.random.default_rng(1).integers(-99, 99, (300, 100))
    monkeypatch.setattr(
        "stubmill.llm.neighbours.route",
        lambda *args: routed_dfs.extend(route(*args)) or routed_dfs,
    )
    monkeypatch.setattr("stubmill.llm.neighbours.COMPONENTS_PER_TASK", 2000)
    vectors_df = documents(spark, enumerate(vectors.tolist()), SCHEMA)
    assert_rows_equal(
        top_inner_products(vectors_df.filter("vec_id < 9"), vectors_df),
        brute_force_neighbours(vectors, range(9), 5),
    )
    assert (
        routed_dfs[1]
        .groupBy("group", "block", "slice")
        .count()
        .agg(F.max("count"))
        .first()[0]
        <= 40
    )


def test_prunes_large_duplicate_group_to_lowest_ids(spark):
    vectors = DATASETS["clustered"].copy()
    vectors[::3] = 2 * vectors[0]
    vectors_df = documents(spark, enumerate(vectors.tolist()), SCHEMA)
    assert_rows_equal(
        prune_duplicate_candidates(vectors_df, 3)
        .filter("vec_id % 3 = 0")
        .select("vec_id"),
        [(0,), (3,), (6,), (9,)],
    )
    assert_rows_equal(
        top_inner_products(vectors_df.filter("vec_id < 40"), vectors_df, 3),
        brute_force_neighbours(vectors, range(40), 3),
    )


def test_edge_case_embeddings_match_reference_sql(spark, tmp_path):
    vectors = dict(enumerate(RANDOM.normal(0, 0.3, (300, 3)).tolist()))
    vectors |= {
        50: None,
        100: [nan, 0, 0],
        7: [inf, 9, 9],
        8: [9, -inf, 9],
        9: [9, None, 9],
        -50: [-0.001, 0, 0],
    }
    embeddings_df = documents(
        spark, vectors.items(), "vec_id bigint, embedding array<float>"
    )
    corpus_dir = write_corpus(tmp_path, embeddings=embeddings_df)
    connection = duckdb.connect()
    connection.sql(
        f"CREATE VIEW embeddings AS FROM '{corpus_dir}/embeddings.parquet/*.parquet'"
    )
    result_df = nearest_embeddings(spark, corpus_dir)
    expected = connection.sql(statement("nearest_embeddings")).to_arrow_table()
    assert result_df.dtypes == [
        ("query_id", "bigint"),
        ("rank", "int"),
        ("vec_id", "bigint"),
        ("score", "bigint"),
    ]
    assert len(expected) == 25
    assert_rows_equal(result_df, to_sorted_tuples(expected))


def test_handles_small_inputs_with_ragged_vectors_and_duplicate_rows(spark):
    vectors_df = documents(
        spark,
        [(1, [1, 1]), (1, [1, 1]), (2, [0, 9]), (2, [3]), (3, []), (None, [9, 9])],
        SCHEMA,
    )
    assert_rows_equal(
        top_inner_products(vectors_df.filter("vec_id = 1"), vectors_df),
        [(1, 1, 2, 3), (1, 2, 3, 0)],
    )
    assert top_inner_products(
        vectors_df.filter("vec_id = 3"), vectors_df.filter("vec_id = 3")
    ).isEmpty()
    assert (
        top_inner_products(vectors_df.limit(0), vectors_df).isEmpty()
        and top_inner_products(vectors_df, vectors_df.limit(0)).isEmpty()
    )


@pytest.mark.parametrize("largest", [2**15 - 1, 2**15, 2**31])
def test_components_at_integer_type_boundaries_stay_exact(spark, largest):
    vectors_df = documents(spark, [(1, [largest]), (2, [-1])], SCHEMA)
    assert_rows_equal(
        top_inner_products(vectors_df, vectors_df),
        [(1, 1, 2, -largest), (2, 1, 1, -largest)],
    )


def test_large_components_raise_only_on_score_overflow(spark):
    vectors_df = documents(spark, [(1, [2**40]), (2, [3]), (3, [2**40])], SCHEMA)
    no_overflow_df = vectors_df.filter("vec_id < 3")
    assert_rows_equal(
        top_inner_products(no_overflow_df, no_overflow_df),
        [(1, 1, 2, 3 * 2**40), (2, 1, 1, 3 * 2**40)],
    )
    with pytest.raises(PythonException, match="64 bits"):
        top_inner_products(vectors_df, vectors_df).collect()
