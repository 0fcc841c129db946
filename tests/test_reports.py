"""Report tests on small inputs with hand-calculated expected results."""

from datetime import date

from stubmill.history.reports import revenue_by_historical_profile
from stubmill.reports.buyers import cohort_retention, segment_migration
from stubmill.reports.events import sell_through
from stubmill.reports.operations import latest_statements
from stubmill.reports.revenue import daily_trend, revenue_rollup
from stubmill.sources.tables import (
    DATES,
    LISTINGS,
    QUERY_LOG,
    SALES,
    USER_EXTRACTS,
    USERS,
)
from tests.odd_data import make_calendar_rows
from tests.sound_data import sale, user, write_valid_sources
from tests.support import assert_rows_equal, money, get_executed_plan, make_staged_df

JANUARY = date(2026, 1, 1)
FEBRUARY = date(2026, 2, 1)


def test_rollup_counts_distinct_buyers_per_level_and_separates_null_groups_from_subtotals(
    spark, tmp_path
):
    sales = [sale(1), sale(2, event_id=None), sale(2, date_id=None, buyer_id=None)]
    assert_rows_equal(
        revenue_rollup(spark, write_valid_sources(tmp_path, ticket_sales=sales))
        .filter("level <> 'category'")
        .select("level", "sale_year", "category_group", "total_sales", "buyers"),
        [
            ("total", None, None, 2, 1),
            ("year", 2026, None, 2, 1),
            ("year", None, None, 1, 0),
            ("group", 2026, "Sports", 1, 1),
            ("group", 2026, None, 1, 1),
            ("group", None, "Sports", 1, 0),
        ],
    )


def test_rollup_returns_grand_total_for_empty_input(spark, tmp_path):
    rollup_df = revenue_rollup(spark, write_valid_sources(tmp_path, ticket_sales=[]))
    assert_rows_equal(rollup_df, [("total", None, None, None, 0, 0, None, None)])


def test_trend_fills_date_gaps_and_resets_year_to_date(spark):
    sales_df = make_staged_df(
        spark,
        SALES,
        [
            sale(1, date_id=20251230),
            sale(2, date_id=20260106),
            sale(3, date_id=20260107),
        ],
    )
    trend = (
        daily_trend(sales_df, make_staged_df(spark, DATES, make_calendar_rows()))
        .orderBy("sale_date")
        .toArrow()
        .to_pydict()
    )
    assert trend["sales"] == [1, 0, 0, 0, 0, 0, 0, 1, 1]
    assert trend["gross_7_days"] == [100] * 8 + [200]
    assert trend["gross_year_to_date"] == [100, 100, 0, 0, 0, 0, 0, 100, 200]
    assert trend["vs_last_week"] == [None] * 7 + [1.0, 0.0]


def test_cohort_retention_uses_calendar_months(spark):
    sales = [
        sale(1, sale_at="2026-01-31"),
        sale(2, sale_at="2026-02-01"),
        sale(3, sale_at="2026-01-01", buyer_id=1),
    ]
    retention_df = cohort_retention(
        make_staged_df(spark, SALES, sales),
        make_staged_df(spark, USERS, [user(1), user(2)]),
    )
    assert_rows_equal(
        retention_df.drop("gross_revenue"),
        [(JANUARY, 0, 2, 2, 1.0), (JANUARY, 1, 1, 2, 0.5)],
    )


def test_refund_downgrades_buyer_segment(spark):
    sales = [
        sale(1, sale_at="2025-06-01", price_paid=500),
        sale(2, sale_at="2026-02-01", price_paid=-0.01),
    ]
    migration_df = segment_migration(
        make_staged_df(spark, SALES, sales),
        make_staged_df(spark, USERS, [user(2)]),
        JANUARY,
        FEBRUARY,
    )
    assert_rows_equal(
        migration_df, [(JANUARY, "VIP", "VIP", 1), (FEBRUARY, "VIP", "Regular", 1)]
    )


def test_duplicate_listings_do_not_fan_out_sales(spark):
    listings = [
        {"listing_id": key, "num_tickets": quantity}
        for key, quantity in enumerate([3, 2, 1, None, 2])
    ] * 2
    sales = [sale(key, listing_id=key) for key in range(4)]
    result_df = sell_through(
        make_staged_df(spark, LISTINGS, listings), make_staged_df(spark, SALES, sales)
    )
    assert_rows_equal(
        result_df.select("listing_id", "status"),
        enumerate(["open", "sold_out", "oversold", "unknown", "unsold"]),
    )


def test_sale_joins_to_point_in_time_profile(spark):
    extracts = [
        user(2, extract_at="2026-02-05", state="NY"),
        user(2, extract_at="2026-02-10", likes_sports=True),
    ] * 2
    sales = [sale(day, sale_at=f"2026-02-{day:02d}") for day in (4, 5, 9, 10)]
    result_df = revenue_by_historical_profile(
        make_staged_df(spark, SALES, sales),
        make_staged_df(spark, USER_EXTRACTS, extracts),
    )
    expected = [(None, "Unknown", 1), ("NY", "General", 2), (None, "Sports", 1)]
    assert_rows_equal(
        result_df.select("buyer_state", "interest_segment", "sales"), expected
    )


def test_latest_statements_exclude_system_user_and_avoid_global_sort(spark):
    query_log = [
        {
            "query_id": key,
            "user_id": user_id,
            "start_time": "2026-01-01",
            "elapsed_time": micros,
            "query_text": "🎫" * 9,
        }
        for key, user_id, micros in (
            (1, 2, 0),
            (2, 2, 1_005_000),
            (3, 2, None),
            (4, 1, 0),
        )
    ]
    latest_df = latest_statements(
        make_staged_df(spark, QUERY_LOG, query_log), count=2, text_length=2
    ).drop("status", "start_time")
    assert "TakeOrderedAndProject" in get_executed_plan(latest_df)
    assert_rows_equal(latest_df, [(1, 3, None, "🎫🎫"), (2, 2, money(1.01), "🎫🎫")])
