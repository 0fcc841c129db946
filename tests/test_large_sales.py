"""Test that a daily run avoids copying or shuffling a sales table much larger than the tables it joins to."""

import pytest
from pyspark.sql.functions import broadcast, count, lit

from stubmill.models.intermediate import (
    SALES_ENRICHED,
    enrich_from_sources,
    enrich_sales,
)
from stubmill.operators.counting import aggregate_with_distinct
from stubmill.operators.sizing import is_clustered_by, should_broadcast
from stubmill.session import create_local_df
from stubmill.sources import Sources, tables
from stubmill.warehouse import catalog
from tests.sound_data import change, sale, write_valid_sources
from tests.support import (
    assert_rows_equal,
    at,
    setting,
    measure_shuffle_rows,
    to_sorted_tuples,
)

BROADCAST_THRESHOLD_SETTING = "spark.sql.autoBroadcastJoinThreshold"
SALES, EVENTS = 100_000, 500


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Write sources with time-ordered sales, plus updates for the last 2,000 and deletes for the first 100."""
    events = [
        {
            "event_id": event_id,
            "venue_id": event_id % 50,
            "event_name": f"Act {event_id}",
        }
        for event_id in range(EVENTS)
    ]
    source_dir = write_valid_sources(
        tmp_path_factory.mktemp("large"),
        ticket_sales=[sale(1)],
        ticket_events=events,
        venues=[
            {"venue_id": venue_id, "venue_name": f"Hall {venue_id}", "seats": venue_id}
            for venue_id in range(50)
        ],
        sale_changes=[
            change(sale_id, sale_id, price_paid=1)
            for sale_id in range(SALES - 2000, SALES)
        ],
        sale_deletes=[
            {"sale_id": sale_id, "deleted_at": "2026-03-09"} for sale_id in range(100)
        ],
    )
    varying_cols_df = spark.range(SALES, numPartitions=4).selectExpr(
        "id AS salesid",
        f"pmod(xxhash64(id), {EVENTS}) AS eventid",
        "timestampadd(DAY, id DIV 5000, TIMESTAMP_NTZ '2026-01-01') AS saletime",
    )
    constant_cols_df = spark.read.parquet(f"{source_dir}/ticket_sales.parquet").drop(
        *varying_cols_df.columns
    )
    varying_cols_df.crossJoin(broadcast(constant_cols_df)).write.parquet(
        f"{source_dir}/many_sales"
    )
    return source_dir


@pytest.fixture
def sources(spark, folder):
    """Yield sources whose events and changes exceed the broadcast threshold."""
    with setting(spark, BROADCAST_THRESHOLD_SETTING, "3k"):
        yield Sources(spark, folder, {"ticket_sales": f"{folder}/many_sales"})


def test_large_sales_are_not_shuffled_when_events_exceed_broadcast_threshold(
    spark, sources
):
    actual, shuffle_rows = measure_shuffle_rows(
        spark,
        lambda: to_sorted_tuples(
            enrich_from_sources(sources).select("event_id", "event_name")
        ),
    )
    assert (len(actual), set(actual)) == (
        SALES,
        {(event_id, f"Act {event_id}") for event_id in range(EVENTS)},
    )
    assert shuffle_rows < SALES / 10


def test_daily_run_stores_the_same_enriched_sales_in_less_space(sources, warehouse):
    table = warehouse.table(SALES_ENRICHED)
    baseline_df = enrich_from_sources(sources)
    baseline_size = table.replace(baseline_df).size
    enriched_df = enrich_sales(
        sources.sales, sources.events, sources.categories, sources.venues, sources.dates
    )
    assert table.replace(enriched_df).size < 0.85 * baseline_size
    assert table.tally().rows == SALES and table.read().exceptAll(baseline_df).isEmpty()


def test_broadcast_above_threshold_respects_size_limits(
    spark, sources, tmp_path, monkeypatch
):
    assert should_broadcast(sources.events, sources.sales)
    assert not should_broadcast(sources.events, sources.events)
    sources.events.withColumn("event_name", lit("x" * 500)).write.parquet(
        f"{tmp_path}/wordy"
    )
    assert not should_broadcast(spark.read.parquet(f"{tmp_path}/wordy"), sources.sales)
    monkeypatch.setattr("stubmill.operators.sizing._heap", lambda spark: 100_000)
    assert not should_broadcast(sources.events, sources.sales)


@pytest.mark.parametrize(
    ("day", "grouped"), [("id DIV 33 % 30", True), ("id % 30", False)]
)
def test_days_spanning_three_of_many_partitions_count_as_clustered(
    spark, as_if_large, day, grouped
):
    assert is_clustered_by(spark.range(2970, numPartitions=30), day) == grouped


@pytest.mark.parametrize("threshold", ["-1", "10m"])
def test_distinct_count_deduplicates_within_each_group(spark, threshold):
    groups = [(1, "a", None), (1, None, "a"), (None, None, None), (2, "b", "c")]
    ids = [(5, 5, 5, 6), (5, 7, None, None), (None, -1, -1), (None,)]
    rows = [
        (*group, row_id)
        for group, group_ids in zip(groups, ids)
        for row_id in group_ids
    ]
    df = create_local_df(spark, rows, "k int, one string, other string, id long")
    with setting(spark, BROADCAST_THRESHOLD_SETTING, threshold):
        counts_df = aggregate_with_distinct(
            df, ["k"], ["one", "other"], "id", "ids", count("*").alias("rows")
        )
        assert_rows_equal(
            counts_df,
            [
                (*group, *counts)
                for group, counts in zip(groups, [(2, 4), (2, 4), (1, 3), (0, 1)])
            ],
        )
