"""Predict whether a new listing will sell."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, lit, log

from stubmill.functions.times import moment
from stubmill.learning.classifier import train_and_predict
from stubmill.operators.joins import lookup
from stubmill.operators.scratch import materialize
from stubmill.sources import Sources
from stubmill.warehouse import TableSpec, Warehouse

PREDICTIONS = TableSpec("predictions", "listing_sales")
HORIZON = timedelta(days=14)

FEATURES = {
    "price_above_going_rate": "log_price - going_rate",
    "price_unknown": "log_price IS NULL OR going_rate IS NULL",
    "going_rate": "going_rate",
    "tickets": "log1p(greatest(num_tickets, 0))",
    "no_tickets": "num_tickets <= 0",
    "days_to_event": "log1p(greatest(datediff(date(start_at), date(listed_at)), 0))",
    "event_unknown": "start_at IS NULL",
    "competition": "ln(event_listings)",
}


def deduplicate_listings(listings: DataFrame) -> DataFrame:
    """Aggregate to one row per ``listing_id``, dropping listings with no ``listed_at``."""
    deduplicated = listings.groupBy("listing_id").agg(
        F.min("listed_at").alias("listed_at"),
        F.max("event_id").alias("event_id"),
        F.max("num_tickets").alias("num_tickets"),
        log(F.max("price_per_ticket")).alias("log_price"),
    )
    return deduplicated.filter(col("listed_at").isNotNull())


def compute_event_listing_stats(listings: DataFrame, events: DataFrame) -> DataFrame:
    """Return the start time, listing count and mean log price (``going_rate``) of each listed event."""
    event_stats = listings.groupBy("event_id").agg(
        avg("log_price").alias("going_rate"), count("*").alias("event_listings")
    )
    return event_stats.join(events.select("event_id", "start_at"), "event_id", "left")


def with_outcome(
    listings: DataFrame, sales: DataFrame, start: datetime | None, end: datetime
) -> DataFrame:
    """Return listings created in ``[start, end)``, labelled with whether each ``sold`` within the horizon."""

    def in_time_range(time_col: str, upper_bound: datetime) -> Column:
        before_end = col(time_col) < moment(upper_bound)
        return (
            before_end
            if start is None
            else before_end & (col(time_col) >= moment(start))
        )

    cohort = listings.filter(in_time_range("listed_at", end))
    period_sales = sales.filter(in_time_range("sale_at", end + HORIZON)).select(
        "listing_id", "sale_at"
    )
    in_horizon = col("sale_at").between(col("listed_at"), col("listed_at") + HORIZON)
    matched = lookup(
        period_sales,
        cohort.select("listing_id", "listed_at"),
        "listing_id",
        "semi",
        condition=in_horizon,
    )
    labels = matched.select("listing_id", lit(True).alias("sold")).distinct()
    return cohort.join(labels, "listing_id", "left").fillna({"sold": False})


def listing_sale_model(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    cutoff: datetime = datetime(2026, 1, 1),
    until: datetime = datetime(2026, 2, 1),
) -> DataFrame:
    """Predict whether listings created from ``cutoff`` to ``until`` sell within two weeks.

    To avoid label leakage, training uses only listings whose two-week horizon ended before the cutoff.
    """
    sources = Sources(spark, data_dir)
    listings = materialize(deduplicate_listings(sources.listings))
    event_stats = materialize(compute_event_listing_stats(listings, sources.events))
    train_df = lookup(
        with_outcome(listings, sources.sales, None, cutoff - HORIZON),
        event_stats,
        "event_id",
    )
    test_df = lookup(
        with_outcome(listings, sources.sales, cutoff, until), event_stats, "event_id"
    )
    columns = ["listing_id", "listed_at", "sold"]
    return train_and_predict(
        Warehouse(spark, warehouse_dir),
        PREDICTIONS,
        train_df,
        test_df,
        FEATURES,
        "sold",
        columns,
    )
