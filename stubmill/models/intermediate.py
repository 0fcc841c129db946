"""Intermediate models that all marts build on: enriched sales and lifetime user statistics."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr

from stubmill.functions.amounts import mean, net_revenue, or_zero, safe_divide, total
from stubmill.operators.joins import lookup, lookup_small
from stubmill.operators.sizing import (
    is_clustered_by,
    rebalance_by,
    sort_within_partitions,
    should_broadcast,
)
from stubmill.sources import Sources
from stubmill.sources.tables import SALES
from stubmill.warehouse import TableSpec, Warehouse

SALE_DAY = "CAST(sale_at AS DATE)"
# Sorting sales with the same venue, event and listing together lets their repeated values compress well.
COMPACT_ORDER = ("venue_id", "category_id", "event_id", "listing_id", "sale_id")

SALES_ENRICHED = TableSpec(
    "intermediate", "int_sales_enriched", control_column="net_revenue"
)
USER_STATS = TableSpec("intermediate", "int_user_stats", control_column="total_spent")

ENRICHED_COLUMNS = (
    "sale_id",
    "listing_id",
    "seller_id",
    "buyer_id",
    "quantity_sold",
    "price_paid",
    "commission",
    "net_revenue",
    "commission_rate",
    "sale_at",
    "event_id",
    "event_name",
    "event_start_at",
    "category_id",
    "category_name",
    "category_group",
    "venue_id",
    "venue_name",
    "venue_city",
    "venue_state",
    "venue_seats",
    "sale_date",
    "sale_day",
    "sale_week",
    "sale_month",
    "sale_quarter",
    "sale_year",
    "is_holiday",
)

PROFILE_COLUMNS = (
    "user_id",
    "username",
    "first_name",
    "last_name",
    "city",
    "state",
    "likes_sports",
    "likes_concerts",
    "likes_theatre",
    "likes_broadway",
    "likes_musicals",
)


def _nullify_unmatched_id(joined: DataFrame, key: str) -> DataFrame:
    """Set the join key to null in unmatched rows, consistent with the other dimension columns."""
    return joined.selectExpr(f"* EXCEPT ({key}, _matched)", f"_matched AS {key}")


def with_revenue(sales: DataFrame) -> DataFrame:
    """Add ``net_revenue`` and ``commission_rate``, which is 0 for a free ticket."""
    return sales.withColumns(
        {
            "net_revenue": net_revenue(),
            "commission_rate": safe_divide("commission", "price_paid"),
        }
    )


def _select_event_details(events: DataFrame) -> DataFrame:
    return events.selectExpr(
        "event_id",
        "event_id AS _matched",
        "event_name",
        "start_at AS event_start_at",
        "category_id",
        "venue_id",
    )


def with_event(df: DataFrame, events: DataFrame, how: str = "left") -> DataFrame:
    """Join event details on ``event_id``. The events table keeps growing, and a popular event can skew the join."""
    details = _select_event_details(events)
    joined = lookup(
        df, details, "event_id", how, broadcast=should_broadcast(details, df)
    )
    return _nullify_unmatched_id(joined, "event_id")


def with_category(df: DataFrame, categories: DataFrame) -> DataFrame:
    """Join the category name and group on ``category_id``."""
    details = categories.selectExpr(
        "category_id", "category_id AS _matched", "category_name", "category_group"
    )
    return _nullify_unmatched_id(
        lookup_small(df, details, "category_id"), "category_id"
    )


def with_event_category(
    df: DataFrame, events: DataFrame, categories: DataFrame
) -> DataFrame:
    """Add only the category of each row's event, for reports that need no other event columns."""
    return with_category(
        lookup(df, events.select("event_id", "category_id"), "event_id"), categories
    )


def with_venue(df: DataFrame, venues: DataFrame) -> DataFrame:
    """Join the venue name, location and seat count on ``venue_id``."""
    details = venues.selectExpr(
        "venue_id",
        "venue_id AS _matched",
        "venue_name",
        "city AS venue_city",
        "state AS venue_state",
        "seats AS venue_seats",
    )
    return _nullify_unmatched_id(lookup_small(df, details, "venue_id"), "venue_id")


def with_calendar(df: DataFrame, dates: DataFrame) -> DataFrame:
    """Join the date dimension on ``date_id``. This booking date may differ from the date of ``sale_at``."""
    date_exprs = (
        f"`{part}` AS sale_{part}"
        for part in ("date", "day", "week", "month", "quarter", "year")
    )
    return lookup_small(
        df, dates.selectExpr("date_id", *date_exprs, "is_holiday"), "date_id"
    )


def enrich_sales(
    sales: DataFrame,
    events: DataFrame,
    categories: DataFrame,
    venues: DataFrame,
    dates: DataFrame,
    order: Sequence[str] = COMPACT_ORDER,
) -> DataFrame:
    """Enrich each sale with its event, category, venue and booking date.

    Extra input columns pass through, unless their names collide with a derived column.

    The only join that may need a shuffle runs first. Rows are then repartitioned by day while they are still
    narrow, so this table and the fact table are clustered by day without shuffling wide rows. Repartitioning is
    skipped when the sales are already clustered by day and the event join is a broadcast join. Each partition
    is sorted by ``order`` before the remaining joins widen its rows.
    """
    extra_columns = [
        f"`{name}`"
        for name in sales.columns
        if name.lower() not in (*ENRICHED_COLUMNS, "date_id")
    ]
    sales = sales.selectExpr(*SALES.staged_names, *extra_columns)
    df = with_event(sales, events)
    if not (
        should_broadcast(_select_event_details(events), sales)
        and is_clustered_by(sales, SALE_DAY)
    ):
        df = rebalance_by(df, SALE_DAY)
    df = with_calendar(
        with_venue(
            with_category(sort_within_partitions(df, *order), categories), venues
        ),
        dates,
    )
    return with_revenue(df).selectExpr(*ENRICHED_COLUMNS, *extra_columns)


def enrich_from_sources(sources: Sources, sales: DataFrame | None = None) -> DataFrame:
    """Enrich the source sales, or ``sales`` with the same schema. Skips sorting to keep lookups by id fast."""
    df = sources.sales if sales is None else sales
    return enrich_sales(
        df, sources.events, sources.categories, sources.venues, sources.dates, order=()
    )


def user_stats(sales: DataFrame, users: DataFrame, listings: DataFrame) -> DataFrame:
    """Return each user's profile with their purchase, sales and listing metrics.

    Each activity is aggregated to one row per user before joining, which avoids join fan-out and lets
    a high-volume broker's sales be partially aggregated before the shuffle.
    """
    buyer_stats = sales.groupBy(col("buyer_id").alias("user_id")).agg(
        count("*").alias("purchases"),
        total("price_paid").alias("spent"),
        mean("price_paid").alias("order_value"),
        F.min("sale_at").alias("first_purchase_at"),
        F.max("sale_at").alias("last_purchase_at"),
    )
    seller_stats = sales.groupBy(col("seller_id").alias("user_id")).agg(
        count("*").alias("sales"), total("net_revenue").alias("earned")
    )
    listing_stats = listings.groupBy(col("seller_id").alias("user_id")).agg(
        count("*").alias("listings"),
        total("total_price").alias("listed_value"),
        mean("price_per_ticket").alias("ticket_price"),
    )
    return (
        users.join(buyer_stats, "user_id", "left")
        .join(seller_stats, "user_id", "left")
        .join(listing_stats, "user_id", "left")
        .select(
            *PROFILE_COLUMNS,
            expr("coalesce(purchases, 0) AS total_purchases"),
            or_zero("spent").alias("total_spent"),
            expr("coalesce(order_value, 0) AS avg_order_value"),
            "first_purchase_at",
            "last_purchase_at",
            expr("coalesce(sales, 0) AS total_sales"),
            or_zero("earned").alias("total_earned"),
            expr("coalesce(listings, 0) AS total_listings"),
            or_zero("listed_value").alias("total_listed_value"),
            expr("coalesce(ticket_price, 0) AS avg_ticket_price"),
        )
    )


def user_stats_from_sources(sources: Sources) -> DataFrame:
    """Compute user statistics directly from the sources, since they need none of the enrichment joins."""
    return user_stats(with_revenue(sources.sales), sources.users, sources.listings)


def int_sales_enriched(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Publish every sale with its event, category, venue, booking date, net revenue and commission rate."""
    return Warehouse(spark, warehouse_dir).publish(
        SALES_ENRICHED, enrich_from_sources(Sources(spark, data_dir))
    )


def int_user_stats(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Publish every user's lifetime purchase, sales and listing metrics."""
    return Warehouse(spark, warehouse_dir).publish(
        USER_STATS, user_stats_from_sources(Sources(spark, data_dir))
    )
