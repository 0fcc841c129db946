from hashlib import md5

import pytest

from stubmill.models import marts
from stubmill.models.intermediate import enrich_from_sources, user_stats_from_sources
from stubmill.sources import Sources
from tests.sound_data import sale, user, write_valid_sources
from tests.support import (
    assert_rows_equal,
    at,
    money,
    get_executed_plan,
    setting,
    measure_shuffle_rows,
    to_sorted_tuples,
)


@pytest.fixture(scope="module")
def sources(spark, tmp_path_factory):
    sales = [
        sale(1),
        sale(1),
        sale(
            2, price_paid=0, commission=None, quantity_sold=None, sale_at="2026-02-11"
        ),
        sale(3, event_id=2, buyer_id=None),
        sale(4, event_id=404, date_id=None, buyer_id=404, quantity_sold=0),
    ]
    events = [
        {"event_id": 1, "venue_id": 1, "category_id": 1},
        {"event_id": 2, "venue_id": 404, "category_id": 404},
    ]
    source_dir = tmp_path_factory.mktemp("models")
    users = [user(1), user(2), user(3)]
    return Sources(
        spark,
        write_valid_sources(
            source_dir, ticket_sales=sales, ticket_events=events, ticket_users=users
        ),
    )


def test_enrichment_keeps_all_sales_and_sets_unmatched_ids_to_null(sources):
    assert_rows_equal(
        enrich_from_sources(sources).select(
            "sale_id",
            "event_id",
            "category_id",
            "venue_id",
            "sale_year",
            "commission_rate",
        ),
        [
            (1, 1, 1, 1, 2026, 0.15),
            (1, 1, 1, 1, 2026, 0.15),
            (2, 1, 1, 1, 2026, 0.0),
            (3, 2, None, None, 2026, 0.15),
            (4, None, None, None, None, 0.15),
        ],
    )


def test_user_stats_include_duplicates_and_are_zero_for_inactive_users(sources):
    columns = (
        "user_id",
        "total_purchases",
        "avg_order_value",
        "last_purchase_at",
        "total_earned",
        "total_listings",
    )
    assert_rows_equal(
        user_stats_from_sources(sources).select(*columns),
        [
            (1, 0, 0.0, None, money(340), 1),
            (2, 3, 200 / 3, at("2026-02-11"), money(0), 0),
            (3, 0, 0.0, None, money(0), 0),
        ],
    )


def test_sales_fact_has_contract_schema_and_surrogate_key(sources):
    fact_df = marts.sales_fact(enrich_from_sources(sources))
    assert fact_df.dtypes == list(marts.SALES_FACT_CONTRACT.columns.items())
    assert fact_df.filter("sale_id = 3").first()["fct_sale_sk"] == md5(b"3").hexdigest()


def test_top_events_counts_distinct_sales_but_sums_duplicate_amounts(sources):
    metrics_df = marts.top_events(enrich_from_sources(sources))
    assert_rows_equal(
        metrics_df.select(
            "event_id",
            "sale_year",
            "total_sales",
            "gross_revenue",
            "revenue_per_ticket",
        ),
        [
            (1, 2026, 2, money(200), 42.5),
            (2, 2026, 1, money(100), 42.5),
            (None, None, 1, money(100), 0.0),
        ],
    )


def test_fill_rate_counts_seats_once_per_sale_row(sources):
    metrics_df = marts.venue_performance(enrich_from_sources(sources))
    assert_rows_equal(
        metrics_df.select(
            "venue_id", "total_events", "total_sales", "avg_seat_fill_rate"
        ),
        [(1, 1, 2, 4 / 300)],
    )


def test_growing_tables_are_not_broadcast_above_threshold(sources, as_if_large):
    plan = get_executed_plan(enrich_from_sources(sources))
    assert plan.count("BroadcastHashJoin") == 3
    assert "SortMergeJoin [event_id" in plan


def test_unused_columns_are_pruned(sources):
    plan = get_executed_plan(
        user_stats_from_sources(sources).select("user_id", "total_spent")
    )
    assert "ReadSchema: struct<buyerid:bigint,pricepaid:decimal(8,2)>" in plan
    assert "Python" not in plan


@pytest.mark.parametrize(
    ("day", "in_order"), [("id DIV 2000", True), ("id % 20", False)]
)
def test_sales_are_repartitioned_by_day_unless_already_clustered(
    spark, sources, tmp_path, day, in_order
):
    sale_at_expr = f"timestampadd(DAY, {day}, TIMESTAMP_NTZ '2026-01-01') AS sale_at"
    sale_times_df = spark.range(40_000, numPartitions=4).selectExpr(
        "id AS sale_id", sale_at_expr
    )
    sale_times_df.crossJoin(
        sources.sales.filter("sale_id = 3").drop("sale_id", "sale_at")
    ).write.parquet(f"{tmp_path}/sales")
    sales_df = spark.read.parquet(f"{tmp_path}/sales")

    def collect_partition_assignments():
        return to_sorted_tuples(
            enrich_from_sources(sources, sales_df).selectExpr(
                "sale_at", "spark_partition_id()"
            )
        )

    with setting(spark, "spark.sql.autoBroadcastJoinThreshold", "20k"):
        assignments, shuffle_rows = measure_shuffle_rows(
            spark, collect_partition_assignments
        )
    assert (len(assignments), len(set(assignments))) == (40_000, 20)
    assert shuffle_rows < 100 if in_order else shuffle_rows >= 40_000
