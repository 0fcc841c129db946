"""Micro-batch processing with exactly-once writes to each table."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from stubmill.operators.joins import join_aggregates, filter_by_keys
from stubmill.operators.scratch import temporary_results
from stubmill.warehouse import Table, TableSpec, Warehouse
from stubmill.warehouse.namespaces import STATE_NAMESPACE


@dataclass(frozen=True)
class MicroBatch:
    """A micro-batch. On restart, Spark replays an uncommitted batch with the same rows and batch ID.

    For idempotency, a job commits ``mark`` with each table write and skips tables that already have that marker.
    """

    rows: DataFrame
    stream: str
    query_id: str
    number: int

    @property
    def mark(self) -> dict[str, str]:
        return {f"stream {self.stream}": f"{self.query_id} {self.number}"}

    def applied_to(self, table: Table) -> bool:
        return all(table.get(name) == value for name, value in self.mark.items())


class StreamJob:
    """Base class for ``foreachBatch`` streaming jobs. The checkpoint is stored in the target warehouse."""

    name: str

    def __init__(self, warehouse: Warehouse):
        self.warehouse = warehouse
        self.checkpoint = warehouse.state_path(f"checkpoints/{self.name}")

    def prepare(self) -> None:
        """Create the tables that must exist before the first batch."""

    def stream(self) -> DataFrame:
        raise NotImplementedError

    def apply(self, batch: MicroBatch) -> None:
        raise NotImplementedError

    def ledger(self, name: str, cluster_by: str | None = None) -> Table:
        return self.warehouse.table(
            TableSpec(STATE_NAMESPACE, name, cluster_by=cluster_by)
        )

    def start(self, every: str | None = None) -> StreamingQuery:
        """Start the query with trigger interval ``every`` (e.g. "1 minute"), or with ``availableNow`` if omitted."""
        self.prepare()
        sc = self.warehouse.spark.sparkContext

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            with temporary_results():
                self.apply(
                    MicroBatch(
                        batch_df,
                        self.name,
                        sc.getLocalProperty("sql.streaming.queryId"),
                        batch_id,
                    )
                )

        writer = (
            self.stream()
            .writeStream.foreachBatch(process_batch)
            .option("checkpointLocation", self.checkpoint)
        )
        return (
            writer.trigger(processingTime=every)
            if every
            else writer.trigger(availableNow=True)
        ).start()

    def drain(self) -> None:
        """Process all available data, blocking until the query terminates."""
        self.start().awaitTermination()


def first_seen(
    ledger: Table, batch: MicroBatch, rows: DataFrame, identity: Sequence[str]
) -> DataFrame:
    """Deduplicate ``rows``, then append and return those not already in the ledger.

    ``identity`` is the deduplication key. Its first column must be a non-null ID, which is used as the
    ledger's sort and lookup key.
    """
    if not batch.applied_to(ledger):
        new_rows = rows.distinct()
        if ledger.exists():
            existing_keys = filter_by_keys(ledger.read(), rows, identity[0]).select(
                *identity
            )
            new_rows = join_aggregates(new_rows, existing_keys, identity, "anti")
        ledger.append(new_rows.sortWithinPartitions(identity[0]), batch.mark)
    return ledger.read_last_append()


def apply_increments(
    totals: DataFrame, increments: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return updated totals for the groups in ``increments``, summing all non-key columns."""
    previous_totals = filter_by_keys(
        totals.select(*increments.columns), increments, keys, null_safe=True
    )
    sum_exprs = (
        F.sum(name).cast(dtype).alias(name)
        for name, dtype in increments.dtypes
        if name not in keys
    )
    return increments.union(previous_totals).groupBy(*keys).agg(*sum_exprs)
