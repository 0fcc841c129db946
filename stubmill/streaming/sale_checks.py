"""Streaming version of the daily sales data quality checks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, count, count_if, explode, expr

from stubmill.functions.times import start_of_hour
from stubmill.operators.joins import filter_by_keys
from stubmill.operators.scratch import materialize
from stubmill.quality.checks import with_rejection_reason
from stubmill.quality.quarantine import VALID_AMOUNTS
from stubmill.quality.suites import COMPLETE_SALE, KNOWN_USERS
from stubmill.sources import Sources, tables
from stubmill.streaming.batches import MicroBatch, apply_increments, first_seen
from stubmill.streaming.source_job import SourceJob
from stubmill.warehouse import TableSpec, Warehouse


class HourlySaleChecks(SourceJob):
    """Count the sale changes that fail data quality checks, by hour of arrival."""

    name = "sale_checks"
    source = tables.SALE_CHANGES
    result = TableSpec("quality", "hourly_sale_checks")
    schema = (
        "hour_start timestamp_ntz, changes bigint, missing_values bigint, bad_amounts bigint, "
        "unknown_users bigint, failed bigint, status string"
    )

    def apply(self, batch: MicroBatch) -> None:
        if batch.applied_to(self.table):
            return
        new_changes = first_seen(
            self.ledger("checked_changes"), batch, batch.rows, ["change_no"]
        )
        user_ids = new_changes.select(
            explode(array("buyer_id", "seller_id")).alias("user_id")
        )
        users = filter_by_keys(
            self.sources.users.select("user_id"), user_ids, "user_id"
        )
        failure_conditions = {
            "missing_values": " OR ".join(rule.broken_when for rule in COMPLETE_SALE),
            "bad_amounts": " OR ".join(rule.broken_when for rule in VALID_AMOUNTS),
            "unknown_users": "reason IS NOT NULL",
        }
        failure_conditions["failed"] = " OR ".join(failure_conditions.values())
        failure_counts = (
            count_if(expr(condition)).alias(name)
            for name, condition in failure_conditions.items()
        )
        increments = (
            with_rejection_reason(
                new_changes, {"unknown_user": KNOWN_USERS}, {"dim_users": users}
            )
            .groupBy(start_of_hour("arrived_at").alias("hour_start"))
            .agg(count("*").alias("changes"), *failure_counts)
        )
        totals = apply_increments(
            self.table.read(), materialize(increments), ["hour_start"]
        )
        totals_with_status = totals.withColumn(
            "status", expr("IF(failed = 0, 'pass', 'fail')")
        )
        self.table.upsert(totals_with_status, "hour_start", batch.mark)


def stream_sale_checks(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Validate incoming sale changes and maintain failure counts by hour of arrival."""
    return HourlySaleChecks(
        Warehouse(spark, warehouse_dir), Sources(spark, data_dir)
    ).caught_up()
