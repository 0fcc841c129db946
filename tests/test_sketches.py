"""Compare sketch estimates with exact results, using edge cases plus enough rows to make the sketches lossy."""

from math import ceil, floor
from random import Random

import pytest

from stubmill.sketches import estimates
from stubmill.sqltext import statement
from tests.odd_data import generate_edge_case_rows
from tests.sound_data import sale
from tests.support import (
    connect_duckdb,
    sum_operator_metric,
    setting,
    to_sorted_tuples,
    write_sources,
)


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    rows_by_table = generate_edge_case_rows()
    rng = Random(4)
    for sale_id in range(1000, 31_000):
        row = sale(
            sale_id,
            buyer_id=rng.randrange(10**12) if sale_id % 95 else 5,
            seller_id=rng.randrange(10**12) if sale_id % 210 else 6,
            event_id=rng.randrange(1, 9),
            date_id=rng.choice([20250105, 20251231, 20260101, 20260210]),
            price_paid=f"{rng.lognormvariate(4, 1):.2f}",
        )
        rows_by_table["ticket_sales"] += [row] * rng.choice([1, 1, 2])
    return write_sources(tmp_path_factory.mktemp("sketches"), **rows_by_table)


def run_exact_query(source_dir, query):
    return (
        connect_duckdb(source_dir)
        .sql(f"WITH sales AS ({statement('int_sales_enriched')}) {query}")
        .fetchall()
    )


def assert_counts_are_close(actual, expected, exact_columns):
    actual, expected = (
        {row[:exact_columns]: row[exact_columns:] for row in rows}
        for rows in (actual, expected)
    )
    assert actual.keys() == expected.keys()
    for group, counts in expected.items():
        assert actual[group] == pytest.approx(counts, rel=0.05, abs=2)


def test_venue_reach(spark, folder):
    count_exprs = "count(*), count(DISTINCT event_id), count(DISTINCT sale_id), count(DISTINCT buyer_id)"
    expected = run_exact_query(
        folder,
        f"SELECT venue_id, venue_name, {count_exprs} FROM sales WHERE venue_id NOTNULL GROUP BY ALL",
    )
    assert_counts_are_close(
        to_sorted_tuples(estimates.approx_venue_reach(spark, folder)),
        expected,
        exact_columns=3,
    )


def test_venue_reach_avoids_sort_based_aggregation_fallback_with_many_venues(
    spark, tmp_path, monkeypatch
):
    keys = range(400)
    source_dir = write_sources(
        tmp_path,
        venues=[{"venue_id": key} for key in keys],
        ticket_events=[{"event_id": key, "venue_id": key} for key in keys],
        ticket_sales=[sale(key, event_id=key) for key in keys],
    )
    monkeypatch.setattr(estimates, "materialize", lambda df, reader: df)
    with setting(spark, "spark.sql.adaptive.enabled", "false"):
        assert (
            sum_operator_metric(
                estimates.approx_venue_reach(spark, source_dir),
                "ObjectHashAggregate",
                "numTasksFallBacked",
            )
            == 0
        )
        monkeypatch.setattr(estimates, "SKETCHED_GROUPS", 128)
        assert (
            sum_operator_metric(
                estimates.approx_venue_reach(spark, source_dir),
                "ObjectHashAggregate",
                "numTasksFallBacked",
            )
            > 0
        )


def test_buyers_by_period(spark, folder):
    expected = run_exact_query(
        folder,
        "SELECT ['week', 'year', NULL, 'total'][grouping(sale_year, sale_week) + 1], sale_year, sale_week, count(*), "
        "count(DISTINCT buyer_id) FROM sales WHERE buyer_id NOTNULL GROUP BY ROLLUP (sale_year, sale_week)",
    )
    assert_counts_are_close(
        to_sorted_tuples(estimates.approx_buyers_by_period(spark, folder)),
        expected,
        exact_columns=4,
    )


def test_quantile_rank_error_is_within_half_a_percent(spark, folder):
    from_clause = "FROM sales WHERE price_paid > 0 AND quantity_sold > 0"
    prices = dict(
        run_exact_query(
            folder,
            f"SELECT category_id, list(price_paid::DOUBLE / quantity_sold) {from_clause} GROUP BY 1",
        )
    )
    actual = to_sorted_tuples(estimates.approx_ticket_price_quantiles(spark, folder))
    assert {row[0]: row[2] for row in actual} == {
        category: len(values) for category, values in prices.items()
    }
    for category, _, count, *quantiles in actual:
        sorted_prices = sorted(prices[category])
        for probability, estimate in zip(estimates.QUANTILES.values(), quantiles):
            low = max(floor((probability - 0.005) * count) - 1, 0)
            high = min(ceil((probability + 0.005) * count), count - 1)
            assert sorted_prices[low] <= estimate <= sorted_prices[high]


def test_dominant_keys(spark, folder):
    actual = to_sorted_tuples(estimates.approx_dominant_keys(spark, folder))
    for dimension, column in estimates.DIMENSIONS.items():
        exact_counts = dict(
            run_exact_query(
                folder,
                f"SELECT {column.replace('_', '')}, count(*) FROM ticket_sales GROUP BY 1",
            )
        )
        exact_counts.pop(None)
        total = sum(exact_counts.values())
        heavy_hitters = {
            key: (estimate, reported_total)
            for name, key, estimate, reported_total in actual
            if name == dimension
        }
        assert {
            key for key, count in exact_counts.items() if count >= 0.01 * total
        } <= heavy_hitters.keys()
        for key, (estimate, reported_total) in heavy_hitters.items():
            assert (
                exact_counts[key] >= 0.005 * total
                and abs(estimate - exact_counts[key]) <= 0.0025 * total
                and reported_total == total
            )
