"""Hourly revenue for the live dashboard, aggregated incrementally from the sales stream."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, expr

from stubmill.functions.amounts import MONEY_TOTAL, net_revenue, sum_or_zero
from stubmill.functions.keys import row_digest
from stubmill.functions.times import start_of_hour
from stubmill.models.intermediate import with_event_category
from stubmill.operators.joins import filter_by_ranges
from stubmill.operators.scratch import materialize
from stubmill.sources import Sources, tables
from stubmill.streaming.batches import MicroBatch, apply_increments
from stubmill.streaming.source_job import SourceJob
from stubmill.warehouse import Table, TableSpec, Warehouse

_GROUP_KEYS = ["hour_start", "category_group"]
_DEDUP_KEYS = ["sale_day", "sale_id", "digest"]


class HourlyCategoryRevenue(SourceJob):
    """Aggregates sales and revenue by sale hour and category group, ignoring exact duplicates.

    A ledger tracks processed sales by ID and 128-bit row hash. It is clustered by sale date, so each batch reads
    only the dates it contains.
    """

    name = "category_revenue"
    source = tables.SALES
    result = TableSpec("marts", "hourly_category_revenue", control_column="net_revenue")
    schema = (
        "hour_start timestamp_ntz, category_group string, sales bigint, tickets bigint, "
        f"gross_revenue {MONEY_TOTAL}, net_revenue {MONEY_TOTAL}"
    )

    def stream(self) -> DataFrame:
        return super().stream().filter(col("sale_at").isNotNull())

    def apply(self, batch: MicroBatch) -> None:
        """Upsert the hourly totals. The ledger is written last so a replayed batch identifies the same new sales."""
        ledger = self.ledger("category_revenue_digests", cluster_by="sale_day")
        if batch.applied_to(ledger):
            return
        new_sales = self._new_sales(batch.rows, ledger)
        if not batch.applied_to(self.table):
            self.table.upsert(
                apply_increments(
                    self.table.read(), materialize(self._totals(new_sales)), _GROUP_KEYS
                ),
                _GROUP_KEYS,
                batch.mark,
            )
        ledger.append(new_sales.select(*_DEDUP_KEYS), batch.mark)

    @staticmethod
    def _new_sales(sales: DataFrame, ledger: Table) -> DataFrame:
        incoming = sales.select(
            col("sale_at").cast("date").alias("sale_day"),
            "sale_id",
            row_digest(*sales.columns).alias("digest"),
            start_of_hour("sale_at").alias("hour_start"),
            "event_id",
            "quantity_sold",
            "price_paid",
            net_revenue().alias("net_revenue"),
        )
        deduped = materialize(incoming.distinct())
        if not ledger.exists():
            return deduped
        return materialize(
            deduped.join(
                filter_by_ranges(ledger.read(), deduped, "sale_day"),
                _DEDUP_KEYS,
                "anti",
            )
        )

    def _totals(self, sales: DataFrame) -> DataFrame:
        return (
            with_event_category(sales, self.sources.events, self.sources.categories)
            .groupBy(*_GROUP_KEYS)
            .agg(
                count("*").alias("sales"),
                expr("coalesce(sum(quantity_sold), 0) AS tickets"),
                sum_or_zero("price_paid").alias("gross_revenue"),
                sum_or_zero("net_revenue").alias("net_revenue"),
            )
        )


def stream_category_revenue(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Update hourly sales and revenue per category group; late sales count toward their event-time hour."""
    return HourlyCategoryRevenue(
        Warehouse(spark, warehouse_dir), Sources(spark, data_dir)
    ).caught_up()
