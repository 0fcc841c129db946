"""Maintain the SCD Type 2 user history from a stream of extracts that may arrive out of order."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import row_number

from stubmill.history.users import TRACKED_COLUMNS, build_user_versions
from stubmill.operators.joins import filter_by_keys
from stubmill.sources import Sources, tables
from stubmill.streaming.batches import MicroBatch, first_seen
from stubmill.streaming.source_job import SourceJob
from stubmill.warehouse import TableSpec, Warehouse


class UserHistory(SourceJob):
    """Rebuild the versions of every user in a micro-batch from all of that user's rows.

    The ledger also retains unchanged rows, because a late-arriving extract can turn one of them
    into the start of a version.
    """

    name = "users_snapshot"
    source = tables.USER_EXTRACTS
    result = TableSpec("snapshots", "users_live_history")
    schema = (
        "user_id bigint, version_no int, valid_from timestamp_ntz, valid_to timestamp_ntz, "
        + ", ".join(f"{name} {dtype}" for name, dtype in TRACKED_COLUMNS.items())
    )

    def stream(self) -> DataFrame:
        return super().stream().select("user_id", "extract_at", *TRACKED_COLUMNS)

    def apply(self, batch: MicroBatch) -> None:
        if batch.applied_to(self.table):
            return
        ledger = self.ledger("user_observations")
        new_extracts = first_seen(ledger, batch, batch.rows, ["user_id", "extract_at"])
        versions = build_user_versions(
            filter_by_keys(ledger.read(), new_extracts, "user_id")
        )
        version_no = row_number().over(
            Window.partitionBy("user_id").orderBy("valid_from")
        )
        self.table.upsert(
            versions.withColumn("version_no", version_no), "user_id", batch.mark
        )


def stream_users_snapshot(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Maintain the SCD Type 2 user history from a stream of extracts, correcting it for late arrivals."""
    return UserHistory(
        Warehouse(spark, warehouse_dir), Sources(spark, data_dir)
    ).caught_up()
