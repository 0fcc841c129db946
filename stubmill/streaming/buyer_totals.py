"""Lifetime buyer totals, maintained incrementally from the stream of new and corrected sales."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit

from stubmill.functions.amounts import MONEY_TOTAL, or_zero, sum_or_zero
from stubmill.functions.segments import buyer_segment
from stubmill.operators.changes import get_latest_per_key, filter_unapplied_changes
from stubmill.operators.joins import filter_by_keys
from stubmill.operators.scratch import materialize
from stubmill.sources import Sources, tables
from stubmill.streaming.batches import MicroBatch
from stubmill.streaming.source_job import SourceJob
from stubmill.warehouse import TableSpec, Warehouse

COMPACTION_RATIO = 0.1


class BuyerTotals(SourceJob):
    """Maintains each user's lifetime purchases, spend and buyer segment.

    A ledger records each sale against its buyer. A change reverses the sale's current entry, even if the
    buyer differs, and records the new version. Each batch only appends per-buyer deltas, so its cost does not
    grow with the number of users. Deltas are compacted into the totals table when they reach 10% of its row
    count and at the end of a run; ``current`` merges pending deltas on read.
    """

    name = "buyer_segments"
    source = tables.SALE_CHANGES
    result = TableSpec("marts", "buyer_totals", control_column="total_spent")

    @staticmethod
    def _entries(sales: DataFrame) -> DataFrame:
        return sales.select(
            "sale_id",
            "change_no",
            "buyer_id",
            lit(1).cast("bigint").alias("purchases"),
            or_zero("price_paid").alias("spent"),
        )

    @staticmethod
    def _per_buyer(entries: DataFrame) -> DataFrame:
        return entries.groupBy(col("buyer_id").alias("user_id")).agg(
            F.sum("purchases").alias("purchases"), sum_or_zero("spent").alias("spent")
        )

    def prepare(self) -> None:
        if self.table.exists():
            return
        ledger = self.ledger("buyer_bookings")
        ledger.replace(
            self._entries(
                self.sources.sales.withColumn("change_no", lit(None).cast("bigint"))
            )
        )
        initial = self.sources.users.join(
            self._per_buyer(ledger.read()), "user_id", "left"
        ).select(
            "user_id",
            expr("coalesce(purchases, 0) AS total_purchases"),
            or_zero("spent").alias("total_spent"),
        )
        self.table.replace(
            initial.withColumns(
                {"buyer_segment": buyer_segment(), "opening_segment": buyer_segment()}
            )
        )

    def apply(self, batch: MicroBatch) -> None:
        ledger = self.ledger("buyer_bookings")
        deltas = self.ledger("buyer_moves")
        if not batch.applied_to(ledger):
            ledger.append(self._rebookings(batch.rows, ledger.read()), batch.mark)
        if not batch.applied_to(deltas):
            ledger_version = lit(ledger.current().number).cast("bigint")
            deltas.append(
                self._per_buyer(ledger.read_last_append()).withColumn(
                    "booking", ledger_version
                ),
                batch.mark,
            )
        if deltas.tally().rows >= COMPACTION_RATIO * self.table.tally().rows:
            self.fold()

    def current(self) -> DataFrame:
        """Return the stored totals merged with any deltas that have not been compacted yet."""
        deltas = self.ledger("buyer_moves")
        if not deltas.exists():
            return self.table.read()
        pending = deltas.read().filter(
            col("booking") > self.table.get("folded_through", 0)
        )
        buyer_deltas = self._per_buyer(pending.withColumnRenamed("user_id", "buyer_id"))
        stored_totals = self.table.read()
        total_exprs = {
            "total_purchases": expr("total_purchases + coalesce(purchases, 0)"),
            "total_spent": expr(
                f"CAST(total_spent + coalesce(spent, 0) AS {MONEY_TOTAL})"
            ),
        }
        updated = stored_totals.join(buyer_deltas, "user_id", "left").withColumns(
            total_exprs
        )
        return updated.withColumn("buyer_segment", buyer_segment()).select(
            *stored_totals.columns
        )

    def fold(self) -> None:
        deltas = self.ledger("buyer_moves")
        if deltas.exists() and deltas.tally().rows:
            self.table.replace(
                self.current(),
                {"folded_through": deltas.read().agg(F.max("booking")).first()[0]},
            )
            deltas.replace(deltas.read().limit(0), deltas.current().properties)

    def drain(self) -> None:
        super().drain()
        self.fold()

    def _rebookings(self, changes: DataFrame, ledger: DataFrame) -> DataFrame:
        latest_entries = materialize(
            self._entries(get_latest_per_key(changes, "sale_id", "change_no"))
        )
        balances = materialize(
            filter_by_keys(ledger, latest_entries, "sale_id")
            .groupBy("sale_id", "buyer_id")
            .agg(
                F.max("change_no").alias("change_no"),
                F.sum("purchases").alias("purchases"),
                sum_or_zero("spent").alias("spent"),
            )
        )
        new_entries = filter_unapplied_changes(
            latest_entries, balances, "sale_id", "change_no"
        )
        reversals = filter_by_keys(
            balances.filter("purchases > 0"), new_entries, "sale_id"
        ).withColumns({"purchases": -col("purchases"), "spent": -col("spent")})
        return new_entries.unionByName(reversals)


def stream_buyer_segments(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Update each user's lifetime spend and buyer segment from the stream of sales and corrections."""
    return BuyerTotals(
        Warehouse(spark, warehouse_dir), Sources(spark, data_dir)
    ).caught_up()
