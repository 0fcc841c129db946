"""Join the listing and sale streams to find tickets that sell within 24 hours."""

from __future__ import annotations

from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from stubmill.functions.times import whole_periods_between
from stubmill.operators.joins import lookup, filter_by_keys
from stubmill.session import run_concurrently
from stubmill.sources import Sources, tables
from stubmill.streaming.batches import MicroBatch, first_seen
from stubmill.streaming.source_job import SourceJob
from stubmill.warehouse import TableSpec, Warehouse

_LISTING_COLUMNS = ("listing_id", "listed_at", "price_per_ticket")
_SALE_COLUMNS = ("listing_id", "sale_id", "sale_at", "quantity_sold")


def match_sales_within_day(sales: DataFrame, listings: DataFrame) -> DataFrame:
    """Join each sale to its listing's rows from the preceding 24 hours.

    Each listing row is exploded into its own date and the next, and the date is part of the join key.
    This limits the candidate pairs for a skewed listing ID to rows that are close in time.
    """
    listings_by_day = listings.withColumn(
        "day", expr("explode(array(date(listed_at), date(listed_at) + 1))")
    )
    within_24_hours = expr(
        "sale_at BETWEEN listed_at AND listed_at + INTERVAL 24 HOURS"
    )
    sales_by_day = sales.withColumn("day", expr("date(sale_at)"))
    joined = lookup(
        sales_by_day,
        listings_by_day,
        ["listing_id", "day"],
        "inner",
        condition=within_24_hours,
    )
    seconds_to_sale = whole_periods_between(
        "listed_at", "sale_at", timedelta(seconds=1)
    )
    return joined.select(
        *_LISTING_COLUMNS, *_SALE_COLUMNS[1:], seconds_to_sale.alias("seconds_to_sale")
    )


class QuickSales(SourceJob):
    """Join each side's new rows to the other side's full history, so either may arrive arbitrarily late."""

    name = "listing_sales"
    result = TableSpec("marts", "quick_sales")
    schema = (
        f"listing_id bigint, listed_at timestamp_ntz, price_per_ticket {tables.MONEY}, "
        "sale_id bigint, sale_at timestamp_ntz, quantity_sold smallint, seconds_to_sale bigint"
    )

    def stream(self) -> DataFrame:
        listings = self.sources.stream(
            tables.LISTINGS, self.max_files_per_batch
        ).select(*_LISTING_COLUMNS)
        sales = self.sources.stream(tables.SALES, self.max_files_per_batch).select(
            *_SALE_COLUMNS
        )
        return listings.unionByName(sales, allowMissingColumns=True).filter(
            col("listing_id").isNotNull()
        )

    def apply(self, batch: MicroBatch) -> None:
        if batch.applied_to(self.table):
            return
        listings_ledger = self.ledger("listing_sales_listings")
        sales_ledger = self.ledger("listing_sales_sales")
        listings = batch.rows.filter("listed_at IS NOT NULL").select(*_LISTING_COLUMNS)
        sales = batch.rows.filter("sale_at IS NOT NULL").select(*_SALE_COLUMNS)
        new_listings, new_sales = run_concurrently(
            self.warehouse.spark,
            [
                partial(first_seen, listings_ledger, batch, listings, _LISTING_COLUMNS),
                partial(first_seen, sales_ledger, batch, sales, _SALE_COLUMNS),
            ],
        )
        previous_sales = filter_by_keys(
            sales_ledger.read_before_last_append(), new_listings, "listing_id"
        )
        matches = match_sales_within_day(
            new_sales, filter_by_keys(listings_ledger.read(), new_sales, "listing_id")
        )
        self.table.append(
            matches.union(match_sales_within_day(previous_sales, new_listings)),
            batch.mark,
        )


def stream_listing_sales(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Join the listing and sale streams and return the sales made within 24 hours of their listing."""
    return QuickSales(
        Warehouse(spark, warehouse_dir), Sources(spark, data_dir)
    ).caught_up()
