from datetime import date

import pytest

from stubmill.incremental.category_mart import refresh_category_mart
from stubmill.sources import Sources
from stubmill.sources.tables import SALE_CHANGES
from stubmill.streaming.fact_upserts import FactUpserts
from tests.sound_data import change, sale, write_valid_sources
from tests.support import assert_rows_equal, at, money, to_sorted_tuples, write_table

SALES = [
    sale(1, sale_at="2026-02-01"),
    sale(2, sale_at="2026-02-28 12:00"),
    sale(2, sale_at="2026-02-28 12:00"),
]
CHANGES = [
    change(1, 1, sale_at="2026-02-01", price_paid=1),
    change(3, 2, sale_at="2026-02-28 12:00", price_paid=2),
    change(2, 2, sale_at="2026-02-28 12:00", price_paid=99, arrived_at="2026-03-02"),
    change(4, 3, sale_at="2026-02-27 12:00", price_paid=3),
    change(
        5,
        4,
        sale_at="2026-02-27 12:00:00.000001",
        price_paid=4,
        arrived_at="2026-03-02 06:00",
    ),
    change(6, 5, sale_at=None, price_paid=5),
]
CURRENT = {1: 1, 2: 2, 3: 3, 4: 4, 5: 5}


@pytest.fixture
def sources(spark, tmp_path):
    return Sources(
        spark, write_valid_sources(tmp_path, ticket_sales=SALES, sale_changes=CHANGES)
    )


def test_refresh_removes_empty_groups_and_is_idempotent(spark, warehouse, tmp_path):
    sales = [sale(1), sale(2, date_id=None)]
    changes = [change(1, 1, event_id=None, price_paid=7)]
    sources = Sources(
        spark, write_valid_sources(tmp_path, ticket_sales=sales, sale_changes=changes)
    )
    first_refresh_df = refresh_category_mart(warehouse, sources, sources.sale_changes)
    assert_rows_equal(
        first_refresh_df.select(
            "sale_year", "category_name", "gross_revenue", "refreshed"
        ),
        [(2026, None, money(7), True), (None, "Football", money(100), False)],
    )
    assert_rows_equal(
        refresh_category_mart(warehouse, sources, sources.sale_changes),
        to_sorted_tuples(first_refresh_df),
    )


def test_incremental_refresh_matches_full_rebuild_as_change_log_grows(
    spark, warehouse, tmp_path
):
    days = [{"date_id": week, "week": week, "year": 2026} for week in (1, 2, 3)]
    changes = [
        change(1, 1, date_id=2),
        change(2, 1, date_id=3),
        change(3, 2, date_id=2),
        change(4, 1, date_id=1),
    ]
    sales = [sale(1, date_id=1), sale(3, date_id=2, price_paid=5)]
    source_dir = write_valid_sources(
        tmp_path, ticket_sales=sales, sale_changes=changes, calendar_days=days
    )
    sources = Sources(spark, source_dir)
    for max_change_no, expected in [
        (1, {2: 105}),
        (2, {2: 5, 3: 100}),
        (4, {1: 100, 2: 105}),
    ]:
        mart_df = refresh_category_mart(
            warehouse,
            sources,
            sources.sale_changes.filter(f"change_no <= {max_change_no}"),
        )
        assert_rows_equal(
            mart_df.select("sale_week", "gross_revenue"),
            [(week, money(revenue)) for week, revenue in expected.items()],
        )
