from collections import Counter
from datetime import timedelta

import pytest
from pyspark.sql import DataFrameWriter

from stubmill.models.marts import SALES_FACT
from stubmill.operators.joins import HotKeys
from stubmill.plans.project import MARKETPLACE
from stubmill.quality.checks import (
    AcceptedValues,
    ChecksFailed,
    Relationship,
    Unique,
    get_failing_rows,
    make_quality_gate,
    is_positive,
    not_null,
    run_checks,
)
from stubmill.quality.freshness import freshness
from stubmill.quality.listings import find_mismatched_sales
from stubmill.quality.quarantine import publish_sound_sales
from stubmill.quality.volume import daily_volume
from stubmill.session import create_local_df
from stubmill.sources import Sources
from stubmill.sources.tables import LISTINGS, SALES
from tests.sound_data import sale, write_valid_sources
from tests.support import assert_rows_equal, at, get_executed_plan, make_staged_df

# Maps each check to its expected (failure count, failing row count) for the ``rows`` fixture.
EXPECTED_VIOLATIONS = {
    not_null("n")[0]: (2, 2),
    is_positive("n")[0]: (4, 4),
    Unique("n"): (1, 3),
    AcceptedValues("label", ("Shows",)): (2, 3),
    Relationship("n", "parent", "id"): (4, 4),
}


@pytest.fixture(scope="module")
def rows(spark):
    values = [
        (1, "Shows"),
        (0, "shows"),
        (0, "shows"),
        (0, ""),
        (-1, None),
        (None, None),
        (None, "Shows"),
    ]
    return create_local_df(spark, values, "n int, label string")


@pytest.fixture(scope="module")
def parents(spark):
    return {"parent": create_local_df(spark, [(1,), (1,), (None,)], "id int")}


def test_checks_report_failure_counts(rows, parents):
    results = run_checks(rows, list(EXPECTED_VIOLATIONS), parents)
    assert [result.failures for result in results] == [
        failures for failures, _ in EXPECTED_VIOLATIONS.values()
    ]


@pytest.mark.parametrize("kept", ["n = 1", "false"])
def test_valid_and_empty_tables_pass(rows, parents, kept):
    assert all(
        result.passed
        for result in run_checks(rows.filter(kept), list(EXPECTED_VIOLATIONS), parents)
    )


@pytest.mark.parametrize("check", EXPECTED_VIOLATIONS, ids=lambda check: check.name)
def test_get_failing_rows_returns_expected_row_count(rows, parents, check):
    assert (
        get_failing_rows(rows, check, parents).count() == EXPECTED_VIOLATIONS[check][1]
    )


def test_quality_gate_blocks_publishing_when_checks_fail(warehouse, rows):
    table = warehouse.table("books.gated")
    with pytest.raises(ChecksFailed, match="unique n: 1"):
        table.replace(rows, audit=make_quality_gate([Unique("n")]))
    assert not table.exists()


def test_each_layer_has_expected_check_count():
    checks_per_layer = Counter(
        model.layer for model in MARKETPLACE for _ in model.checks
    )
    assert checks_per_layer == {"staging": 29, "intermediate": 16, "marts": 41}


def test_freshness_status_at_threshold_boundaries(spark):
    latest_sale_at = at("2025-03-08 12:00")
    epsilon = timedelta(microseconds=1)
    ages = [
        -epsilon,
        timedelta(hours=25),
        timedelta(hours=25) + epsilon,
        timedelta(hours=48),
        timedelta(hours=48) + epsilon,
    ]
    sales_df = make_staged_df(
        spark, SALES, [sale(1, sale_at=latest_sale_at), sale(2, sale_at=None)]
    )
    assert_rows_equal(
        freshness(sales_df, "sale_at", [latest_sale_at + age for age in ages]).select(
            "age_seconds", "status"
        ),
        [
            (0, "pass"),
            (90_000, "pass"),
            (90_000, "warn"),
            (172_800, "warn"),
            (172_800, "error"),
        ],
    )
    assert_rows_equal(
        freshness(sales_df.filter("sale_id = 2"), "sale_at", [latest_sale_at]),
        [(latest_sale_at, None, None, "error")],
    )


def test_daily_volume_flags_missing_days_and_spikes(spark):
    daily_counts = [4] * 7 + [0, 2, 8, 9]
    timestamps = [
        (at("2026-01-01") + timedelta(days=day),)
        for day, count in enumerate(daily_counts)
        for _ in range(count)
    ]
    volume_df = daily_volume(
        create_local_df(spark, timestamps, "t timestamp_ntz"), "t", weeks=1
    ).orderBy("day")
    assert [row["status"] for row in volume_df.collect()] == ["unknown"] * 7 + [
        "low",
        "normal",
        "normal",
        "high",
    ]


def test_sale_can_match_any_row_of_a_duplicated_listing(spark):
    listings = [
        {
            "listing_id": 1,
            "seller_id": seller,
            "event_id": 1,
            "price_per_ticket": price,
            "listed_at": "2026-01-01",
        }
        for seller, price in ((0, 40), (1, 60), (2, 50))
    ]
    sales = [
        sale(1),
        sale(2, price_paid=100.01),
        sale(3, listing_id=9),
        sale(4, sale_at="2025-01-01", seller_id=None),
    ]
    assert_rows_equal(
        find_mismatched_sales(
            make_staged_df(spark, SALES, sales),
            make_staged_df(spark, LISTINGS, listings),
        ),
        [
            (2, 1, False, False, False, False, True),
            (3, 9, True, False, False, False, False),
            (4, 1, False, False, False, True, False),
        ],
    )


def test_each_sale_is_published_or_quarantined_with_first_failure_reason(
    spark, warehouse, tmp_path
):
    sales = [
        sale(1),
        sale(2),
        sale(2, commission=None),
        sale(3, event_id=9, buyer_id=9),
        sale(4, commission=100),
    ]
    quarantined_df = publish_sound_sales(
        warehouse, Sources(spark, write_valid_sources(tmp_path, ticket_sales=sales))
    )
    expected = [
        (2, "duplicate_id"),
        (2, "missing_value"),
        (3, "unknown_event"),
        (4, "bad_amount"),
    ]
    assert_rows_equal(quarantined_df.select("sale_id", "reason"), expected)
    assert_rows_equal(warehouse.read(SALES_FACT).select("sale_id"), [(1,)])


def test_quarantine_validates_sales_once_and_detects_hot_keys_before_joins(
    spark, warehouse, tmp_path, as_if_large, monkeypatch
):
    hot_key_scans = []
    write_plans = []
    find_hot_keys = HotKeys.of
    write_parquet = DataFrameWriter.parquet
    monkeypatch.setattr(
        HotKeys,
        "of",
        lambda df, keys: hot_key_scans.append((*keys, get_executed_plan(df)))
        or find_hot_keys(df, keys),
    )
    monkeypatch.setattr(
        DataFrameWriter,
        "parquet",
        lambda writer, path: write_plans.append(get_executed_plan(writer._df))
        or write_parquet(writer, path),
    )
    publish_sound_sales(warehouse, Sources(spark, write_valid_sources(tmp_path)))
    assert sum("missing_value" in plan for plan in write_plans) == 1
    assert [key for key, plan in hot_key_scans if "salesid" in plan] == [
        "sale_id",
        "event_id",
        "buyer_id",
        "seller_id",
    ]
    assert not any("Join" in plan for _, plan in hot_key_scans)
