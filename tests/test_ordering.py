from random import Random

from pyspark.sql.functions import col, desc

from stubmill.operators.ordering import (
    as_of_join,
    add_row_numbers,
    rank_in_group,
    top_n_per_group,
)
from stubmill.operators.shortlists import recommend_top_unseen
from stubmill.session import create_local_df
from tests.support import assert_rows_equal, get_executed_plan


def test_row_numbers_are_consecutive_across_partitions(spark, as_if_large):
    numbered_df = add_row_numbers(spark.range(500), [desc("id")])
    assert_rows_equal(numbered_df, [(500 - value, value) for value in range(500)])
    assert "SinglePartition" not in get_executed_plan(numbered_df)
    assert add_row_numbers(spark.range(0), ["id"]).count() == 0


def test_top_n_per_group_applies_limit_before_shuffle(spark):
    top_df = top_n_per_group(
        spark.range(100).withColumn("g", col("id") % 2), ["g"], [desc("id")], 2
    )
    assert "row_number(), 2, Partial" in get_executed_plan(top_df)
    assert_rows_equal(top_df, [(99, 1, 1), (97, 1, 2), (98, 0, 1), (96, 0, 2)])


def test_ties_share_a_rank(spark):
    df = create_local_df(
        spark, [(1, 9), (1, 9), (1, -4), (2, 0), (None, 5)], "g int, score int"
    )
    expected = [(1, 9, 1), (1, 9, 1), (1, -4, 3), (2, 0, 1), (None, 5, None)]
    assert_rows_equal(rank_in_group(df, "g", "score", "rank"), expected)


def test_as_of_join_when_one_key_spans_all_partitions(spark, as_if_large):
    rng = Random(3)
    left_rows = [
        (rng.choice([0, 1, 1, 1, 1, 1, 2]), rng.randrange(40), row_id)
        for row_id in range(300)
    ]
    right_rows = [
        (0, 5, 1000),
        (0, 39, 1001),
        (1, 2, 1002),
        (1, 2, 1003),
        (1, 33, 1004),
        (3, 0, 1005),
    ]
    expected = []
    for key, time, row_id in left_rows:
        prior_rows = [row for row in right_rows if row[0] == key and row[1] < time]
        expected += [(row_id, max(prior_rows)[2])] if prior_rows else []
    dfs = (
        create_local_df(spark, rows, "k int, t int, id int")
        for rows in (left_rows, right_rows)
    )
    assert_rows_equal(as_of_join(*dfs, ["k"], "t", "id"), expected)


def test_recommends_top_unseen_items_even_when_most_are_seen(spark, as_if_large):
    rng = Random(5)
    scored_items = [
        (list_name, item, rng.randrange(5))
        for list_name, size in (("a", 30), ("b", 2))
        for item in range(size)
    ]
    user_lists = [(user, list_name) for user, list_name in enumerate("aaaaabbc")]
    seen_counts = [0, 5, 20, 28, 30, 0, 9, 3]
    seen = [
        (user, item)
        for user, seen_count in enumerate(seen_counts)
        for item in rng.sample(range(30), seen_count)
    ]
    expected = []
    for user, user_list in user_lists:
        unseen = sorted(
            (-score, item)
            for list_name, item, score in scored_items
            if list_name == user_list and (user, item) not in seen
        )
        expected += [
            (user, rank, item, -score)
            for rank, (score, item) in enumerate(unseen[:3], start=1)
        ]
    recommendations_df = recommend_top_unseen(
        create_local_df(spark, scored_items, "list string, item int, score int"),
        create_local_df(spark, user_lists, "reader int, list string"),
        create_local_df(spark, seen, "reader int, item int"),
        lists=["list"],
        user="reader",
        item="item",
        count=3,
    )
    assert_rows_equal(recommendations_df, expected)
