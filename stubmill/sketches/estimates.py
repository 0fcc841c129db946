"""Approximate distinct counts, quantiles and heavy hitters, each computed in one pass with mergeable sketches."""

from __future__ import annotations

from math import ceil

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    percentile_approx,
)

from stubmill.models.intermediate import with_calendar, with_event_category
from stubmill.operators.joins import lookup, lookup_small
from stubmill.operators.scratch import materialize
from stubmill.operators.sizing import coalesce_to_parallelism
from stubmill.session import clone_session
from stubmill.sources import Sources
from stubmill.warehouse import TableSpec, Warehouse

# 2^14 HLL registers use 16 KiB and give a standard error of 0.8%, so a 5% error is about six standard errors.
REGISTER_BITS = 14
# The relative rank error of a reported quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2000
QUANTILES = {"p10": 0.1, "p50": 0.5, "p90": 0.9, "p99": 0.99}
# Counters per column, sized to keep the count error below 0.05% of the rows.
TRACKED_KEYS = 8192
DIMENSIONS = {"event": "event_id", "seller": "seller_id", "buyer": "buyer_id"}
# Number of venues whose sketches a task holds in memory (at most 100 MB). By default, Spark falls back to
# sort-based aggregation after 128 groups, which would sort all of the task's sales.
SKETCHED_GROUPS = 2048
_SORT_THRESHOLD = "spark.sql.objectHashAggregate.sortBased.fallbackThreshold"

WEEKLY_BUYERS = TableSpec("marts", "weekly_buyer_sketches")


def _hll_sketch(column: str) -> Column:
    return hll_sketch_agg(column, REGISTER_BITS)


def venue_reach(sales: DataFrame, events: DataFrame, venues: DataFrame) -> DataFrame:
    """Return each venue's exact sale row count and approximate distinct counts of events, sales and buyers."""
    venue_sales = lookup(
        coalesce_to_parallelism(sales),
        events.select("event_id", "venue_id"),
        "event_id",
        "inner",
    )
    distinct_cols = {
        "approx_events": "event_id",
        "approx_sales": "sale_id",
        "approx_buyers": "buyer_id",
    }
    reach = venue_sales.groupBy("venue_id").agg(
        count("*").alias("sale_rows"),
        *(
            hll_sketch_estimate(_hll_sketch(column)).alias(name)
            for name, column in distinct_cols.items()
        ),
    )
    return lookup_small(reach, venues, "venue_id", "inner").select(
        "venue_id", "venue_name", "sale_rows", *distinct_cols
    )


def weekly_buyer_sketches(sales: DataFrame, dates: DataFrame) -> DataFrame:
    """Build an HLL sketch of buyers per sale week. The sketches can be merged to cover longer periods."""
    return (
        with_calendar(
            coalesce_to_parallelism(sales).filter(col("buyer_id").isNotNull()), dates
        )
        .groupBy("sale_year", "sale_week")
        .agg(count("*").alias("sale_rows"), _hll_sketch("buyer_id").alias("buyers"))
    )


def buyers_by_period(weekly_sketches: DataFrame) -> DataFrame:
    """Estimate distinct buyers per week, per year and overall by merging the weekly sketches."""
    merged = weekly_sketches.rollup("sale_year", "sale_week").agg(
        expr(
            "CASE grouping_id() WHEN 0 THEN 'week' WHEN 1 THEN 'year' ELSE 'total' END AS level"
        ),
        F.sum("sale_rows").alias("sale_rows"),
        hll_sketch_estimate(hll_union_agg("buyers")).alias("approx_buyers"),
    )
    return merged.select(
        "level", "sale_year", "sale_week", "sale_rows", "approx_buyers"
    )


def price_quantiles(sales: DataFrame) -> DataFrame:
    """Estimate per-ticket price quantiles by category, for sales with a positive price and quantity."""
    unit_price = col("price_paid").cast("double") / col("quantity_sold")
    category_quantiles = (
        coalesce_to_parallelism(sales.filter("quantity_sold > 0 AND price_paid > 0"))
        .groupBy("category_id", "category_name")
        .agg(
            count("*").alias("sale_rows"),
            percentile_approx(
                unit_price, list(QUANTILES.values()), QUANTILE_ACCURACY
            ).alias("quantiles"),
        )
    )
    quantile_exprs = (
        f"quantiles[{index}] AS {name}" for index, name in enumerate(QUANTILES)
    )
    return category_quantiles.selectExpr(
        "category_id", "category_name", "sale_rows", *quantile_exprs
    )


def dominant_keys(sales: DataFrame, min_share: float = 0.0075) -> DataFrame:
    """Return the events, sellers and buyers whose estimated share of sales is at least ``min_share``.

    The default differs from both 0.5% and 1% by more than the sketch's error bound, so every ID with
    at least 1% is reported and none below 0.5% is.
    """
    top_k = ceil(1 / min_share) + 1
    summary_exprs = ", ".join(
        f"named_struct('dimension', '{name}', 'total_rows', count({column}), "
        f"'top', approx_top_k({column}, {top_k}, {max(TRACKED_KEYS, top_k)}))"
        for name, column in DIMENSIONS.items()
    )
    return (
        coalesce_to_parallelism(sales)
        .selectExpr(f"array({summary_exprs}) AS summaries")
        .selectExpr("inline(summaries)")
        .selectExpr(
            "dimension", "inline(top) AS (key_value, approx_rows)", "total_rows"
        )
        .filter(
            col("key_value").isNotNull()
            & (col("approx_rows") >= col("total_rows") * min_share)
        )
    )


def approx_venue_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each venue's distinct events, sales and buyers."""
    sources = Sources(
        clone_session(spark, {_SORT_THRESHOLD: str(SKETCHED_GROUPS)}), data_dir
    )
    return materialize(
        venue_reach(sources.sales, sources.events, sources.venues), reader=spark
    )


def approx_buyers_by_period(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Publish weekly buyer sketches and use them to estimate distinct buyers per week, per year and overall."""
    sources = Sources(spark, data_dir)
    weekly = Warehouse(spark, warehouse_dir).publish(
        WEEKLY_BUYERS, weekly_buyer_sketches(sources.sales, sources.dates)
    )
    return buyers_by_period(weekly)


def approx_ticket_price_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and other quantiles of the price paid per ticket in each category."""
    sources = Sources(spark, data_dir)
    return price_quantiles(
        with_event_category(sources.sales, sources.events, sources.categories)
    )


def approx_dominant_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy hitters among events, sellers and buyers without computing an exact sale count per ID."""
    return dominant_keys(Sources(spark, data_dir).sales)
