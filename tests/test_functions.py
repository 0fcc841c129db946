from datetime import date, timedelta
from hashlib import md5

from stubmill.functions.amounts import mean, safe_divide, total, sum_or_zero
from stubmill.functions.keys import surrogate_key
from stubmill.functions.segments import buyer_segment, interest_segment, seller_segment
from stubmill.functions.times import (
    moment,
    month_start,
    start_of_hour,
    whole_periods_between,
)
from stubmill.session import create_local_df
from tests.support import assert_rows_equal, at, money


def evaluate(spark, expression, schema, rows):
    return (
        create_local_df(spark, rows, schema)
        .select(expression)
        .toArrow()
        .column(0)
        .to_pylist()
    )


def test_safe_divide_handles_zero_denominator_and_nulls(spark):
    rows = [(7, 2), (7, 0), (None, 0), (7, None), (None, 2)]
    assert evaluate(spark, safe_divide("a", "b"), "a int, b int", rows) == [
        3.5,
        0.0,
        0.0,
        None,
        None,
    ]


def test_sums_are_exact_and_means_are_not_truncated(spark):
    amounts = [
        ("some", money(0.01)),
        ("some", money(0)),
        ("some", money(0)),
        ("some", None),
        ("none", None),
    ]
    grouped = create_local_df(spark, amounts, "k string, v decimal(8,2)").groupBy("k")
    assert_rows_equal(
        grouped.agg(
            total("v").alias("total"),
            sum_or_zero("v").alias("or_zero"),
            mean("v").alias("mean"),
        ),
        [("some", money(0.01), money(0.01), 0.01 / 3), ("none", None, money(0), None)],
    )


def test_surrogate_key_is_the_md5_of_the_values(spark):
    rows = [(2**40, "x"), (1, None), (None, "1"), (None, None)]
    full_key, first_only_key, second_only_key, all_null_key = evaluate(
        spark, surrogate_key("a", "b"), "a bigint, b string", rows
    )
    assert full_key == md5(b"1099511627776-x").hexdigest()
    assert first_only_key != second_only_key
    assert all_null_key is None


def test_buyer_segment_boundaries(spark):
    expected = {-5: "Inactive", 0: "Inactive", 0.01: "Occasional", 199.99: "Occasional"}
    expected |= {200: "Regular", 499.99: "Regular", 500: "VIP"}
    rows = [(money(spend),) for spend in expected]
    assert evaluate(spark, buyer_segment(), "total_spent decimal(18,2)", rows) == list(
        expected.values()
    )


def test_seller_segment_boundaries(spark):
    expected = {
        0: "Buyer Only",
        1: "New Seller",
        2: "Active Seller",
        4: "Active Seller",
        5: "Power Seller",
    }
    rows = [(listing_count,) for listing_count in expected]
    assert evaluate(spark, seller_segment(), "total_listings bigint", rows) == list(
        expected.values()
    )


def test_interest_segment_uses_first_match_and_treats_null_as_false(spark):
    schema = ", ".join(
        f"likes_{name} boolean"
        for name in ("sports", "concerts", "theatre", "broadway", "musicals")
    )
    expected = {
        (True, True, True, True, True): "Sports",
        (None, True, True, None, None): "Concerts",
        (False, None, None, None, True): "Shows",
        (None, None, None, False, None): "General",
    }
    assert evaluate(spark, interest_segment(), schema, expected) == list(
        expected.values()
    )


def test_time_functions_ignore_daylight_saving(spark):
    schema = "a timestamp_ntz, b timestamp_ntz"
    rows = [(at("2025-03-09 02:30:15.5"), at("2025-03-10 02:30:15.5"))]
    assert evaluate(spark, start_of_hour("a"), schema, rows) == [at("2025-03-09 02:00")]
    assert evaluate(
        spark, whole_periods_between("a", "b", timedelta(hours=1)), schema, rows
    ) == [24]
    assert evaluate(
        spark, whole_periods_between("b", "a", timedelta(hours=5)), schema, rows
    ) == [-4]
    assert evaluate(spark, moment(at("2025-03-09 02:30")), schema, rows) == [
        at("2025-03-09 02:30")
    ]


def test_month_start_crosses_year_boundaries():
    assert month_start(date(2025, 12, 31), 1) == date(2026, 1, 1)
    assert month_start(date(2026, 1, 15), -2) == date(2025, 11, 1)
