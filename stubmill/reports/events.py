"""Sales performance reports for events and listings."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, expr

from stubmill.functions.amounts import net_revenue, or_zero, safe_divide, total
from stubmill.functions.times import whole_periods_between
from stubmill.models.intermediate import with_calendar, with_category, with_venue
from stubmill.operators.joins import lookup
from stubmill.operators.ordering import rank_in_group, top_n_per_group
from stubmill.operators.scratch import materialize
from stubmill.sources import Sources


def top_events_by_revenue(
    sales: DataFrame, events: DataFrame, dates: DataFrame, count: int = 10
) -> DataFrame:
    """Return the top ``count`` events by net revenue per sale year, breaking ties by lowest event id."""
    event_totals = (
        with_calendar(sales, dates)
        .filter(col("sale_year").isNotNull())
        .groupBy("event_id", "sale_year")
        .agg(
            total(net_revenue()).alias("net_revenue"),
            F.sum("quantity_sold").alias("total_tickets_sold"),
        )
        .filter(col("net_revenue").isNotNull())
        .join(events.select("event_id", "event_name"), "event_id")
    )
    return top_n_per_group(
        event_totals,
        ["sale_year"],
        [desc("net_revenue"), "event_id"],
        count,
        "revenue_rank",
    ).select(
        "sale_year",
        "revenue_rank",
        "event_id",
        "event_name",
        "net_revenue",
        "total_tickets_sold",
        safe_divide("net_revenue", "total_tickets_sold").alias("revenue_per_ticket"),
    )


def seat_fill(sales: DataFrame, events: DataFrame, venues: DataFrame) -> DataFrame:
    """Compute each event's seat fill rate and its rank by tickets sold within its venue."""
    ticket_totals = sales.groupBy("event_id").agg(
        F.sum("quantity_sold").alias("tickets")
    )
    occupancy = with_venue(
        events.join(ticket_totals, "event_id", "left"), venues
    ).selectExpr(
        "event_id",
        "event_name",
        "venue_id",
        "venue_seats",
        "coalesce(tickets, 0) AS tickets_sold",
    )
    return rank_in_group(
        materialize(occupancy), "venue_id", "tickets_sold", "venue_rank"
    ).select(
        *occupancy.columns,
        safe_divide("tickets_sold", "venue_seats").alias("seat_fill_rate"),
        "venue_rank",
    )


def booking_curve(
    sales: DataFrame, events: DataFrame, categories: DataFrame
) -> DataFrame:
    """Aggregate paid tickets by category and lead time in whole weeks, with the cumulative share booked by then."""
    paid_sales = sales.filter("quantity_sold > 0 AND price_paid > 0")
    event_schedule = events.select("event_id", "category_id", "start_at")
    advance_sales = lookup(paid_sales, event_schedule, "event_id", "inner").filter(
        "sale_at <= start_at"
    )
    weeks_before = whole_periods_between(
        "sale_at", "start_at", timedelta(weeks=1)
    ).cast("int")
    curve = (
        with_category(advance_sales, categories)
        .groupBy("category_id", "category_name", weeks_before.alias("weeks_before"))
        .agg(
            F.sum("quantity_sold").alias("tickets"),
            safe_divide(F.sum("price_paid"), F.sum("quantity_sold")).alias(
                "avg_ticket_price"
            ),
        )
    )
    category_window = Window.partitionBy("category_id")
    cumulative_tickets = F.sum("tickets").over(
        category_window.orderBy(desc("weeks_before"))
    )
    return curve.withColumn(
        "booked_share", cumulative_tickets / F.sum("tickets").over(category_window)
    )


def sell_through(listings: DataFrame, sales: DataFrame) -> DataFrame:
    """Compute sell-through per listing. Both sides are aggregated to one row per listing id before the join."""
    unique_listings = listings.groupBy("listing_id").agg(
        F.max("num_tickets").alias("num_tickets"), F.min("listed_at").alias("listed_at")
    )
    sales_totals = sales.groupBy("listing_id").agg(
        F.count("*").alias("sales"),
        F.sum("quantity_sold").alias("tickets_sold"),
        total("price_paid").alias("gross_revenue"),
        F.min("sale_at").alias("first_sale_at"),
    )
    status = (
        "CASE WHEN tickets_sold <= 0 THEN 'unsold' WHEN num_tickets IS NULL THEN 'unknown' "
        "WHEN tickets_sold < num_tickets THEN 'open' WHEN tickets_sold = num_tickets THEN 'sold_out' "
        "ELSE 'oversold' END"
    )
    return (
        unique_listings.join(sales_totals, "listing_id", "left")
        .fillna(0, ["sales", "tickets_sold"])
        .withColumns(
            {
                "gross_revenue": or_zero("gross_revenue"),
                "sell_through": safe_divide("tickets_sold", "num_tickets"),
                "status": expr(status),
            }
        )
    )


def top_events_ranked(spark: SparkSession, data_dir: str, count: int = 10) -> DataFrame:
    """Rank the top ``count`` events by net revenue for each sale year."""
    sources = Sources(spark, data_dir)
    return top_events_by_revenue(sources.sales, sources.events, sources.dates, count)


def event_seat_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each event's occupancy (tickets sold over venue capacity), ranked within the venue."""
    sources = Sources(spark, data_dir)
    return seat_fill(sources.sales, sources.events, sources.venues)


def event_booking_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report tickets sold and average ticket price by category and weeks before the event."""
    sources = Sources(spark, data_dir)
    return booking_curve(sources.sales, sources.events, sources.categories)


def listing_sell_through(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each listing's tickets sold, first sale time, and whether it is sold out or oversold."""
    sources = Sources(spark, data_dir)
    return sell_through(sources.listings, sources.sales)
