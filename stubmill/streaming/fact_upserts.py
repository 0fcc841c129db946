"""Streaming upserts of new and corrected sales into the sales fact table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stubmill.incremental.fact import SalesFact
from stubmill.models.marts import SALES_FACT
from stubmill.sources import Sources, tables
from stubmill.streaming.batches import MicroBatch
from stubmill.streaming.source_job import SourceJob
from stubmill.warehouse import Warehouse


class FactUpserts(SourceJob):
    """Upserts changes into the fact table, storing the applied ``change_no`` so that stale changes are ignored."""

    name = "fct_sales_upsert"
    source = tables.SALE_CHANGES
    result = SALES_FACT

    def _fact(self) -> SalesFact:
        return SalesFact(self.warehouse, self.sources, ["change_no"])

    def prepare(self) -> None:
        self._fact().load_if_absent()

    def apply(self, batch: MicroBatch) -> None:
        self._fact().apply_latest(batch.rows)


def stream_fct_sales_upsert(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Upsert the stream of new and corrected sales into the sales fact table and return its rows."""
    fact = FactUpserts(
        Warehouse(spark, warehouse_dir), Sources(spark, data_dir)
    ).caught_up()
    return fact.select(
        "sale_id",
        "buyer_id",
        "price_paid",
        "sale_at",
        "net_revenue",
        "category_name",
        "change_no",
    )
