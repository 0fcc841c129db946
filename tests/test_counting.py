from random import Random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count_distinct, expr, lit

from stubmill.models.marts import top_events, venue_performance
from stubmill.operators.counting import count_distinct_ids, rollup_with_distinct
from stubmill.session import create_local_df
from tests.support import assert_rows_equal, measure_shuffle_rows, to_sorted_tuples

IDS = (None, -(2**63), -65, -64, -1, 2**32, 2**63 - 1, *range(130))


@pytest.fixture(scope="module")
def rows(spark):
    choice = Random(6).choice
    values = [
        (
            choice(["x", "y", None]),
            choice([1, 2, None]),
            choice(IDS),
            choice(IDS),
            choice([1, None]),
        )
        for _ in range(2000)
    ]
    return create_local_df(
        spark,
        [*values, ("no ids", 1, None, None, 1)],
        "a string, b int, one long, other long, n int",
    )


def test_distinct_counts_match_builtin_count_distinct(rows):
    expected_df = rows.groupBy("a", "b").agg(count_distinct("one"))
    assert_rows_equal(
        count_distinct_ids(rows, ["a", "b"], "one", "ids"),
        to_sorted_tuples(expected_df),
    )


def test_rollup_matches_builtin_rollup(rows):
    expected_df = rows.rollup("a", "b").agg(
        count_distinct("one"),
        count_distinct("other"),
        F.sum("n"),
        expr("2 - bit_count(grouping_id())"),
    )
    actual_df = rollup_with_distinct(
        rows, ["a", "b"], {"ones": "one", "others": "other"}, ["n"]
    )
    assert_rows_equal(
        actual_df, [(depth, *rest) for *rest, depth in to_sorted_tuples(expected_df)]
    )


@pytest.mark.parametrize("copies", [(1,), (1, 1, 1, 2), (1, 1, 3), (1, 2, 3, 4)])
def test_mostly_unique_counts_are_exact_at_any_duplicate_rate(spark, copies):
    choice = Random(7).choice
    values = [
        (choice(["x", "y", None]), id_value)
        for id_value in IDS
        for _ in range(choice(copies))
    ]
    ids_df = create_local_df(spark, [*values, ("no ids", None)], "a string, one long")
    expected_df = ids_df.groupBy("a").agg(count_distinct("one"))
    assert_rows_equal(
        count_distinct_ids(ids_df, ["a"], "one", "ids", mostly_unique=True),
        to_sorted_tuples(expected_df),
    )


@pytest.mark.parametrize("mart", [top_events, venue_performance])
def test_interleaved_sales_are_counted_without_shuffling_every_row(spark, mart):
    string_cols = (
        "event_name",
        "category_name",
        "category_group",
        "venue_name",
        "venue_city",
        "venue_state",
    )
    numeric_cols = (
        "sale_year",
        "venue_seats",
        "quantity_sold",
        "price_paid",
        "net_revenue",
    )
    sales_df = spark.range(50_000).selectExpr(
        "id AS sale_id", "id % 100 AS event_id", "id % 100 AS venue_id"
    )
    sales_df = sales_df.withColumns(
        dict.fromkeys(string_cols, lit("x")) | dict.fromkeys(numeric_cols, lit(1))
    )
    actual, shuffle_row_count = measure_shuffle_rows(
        spark, lambda: mart(sales_df).toArrow()
    )
    assert actual["total_sales"].to_pylist() == [500] * 100
    assert shuffle_row_count < 5000
