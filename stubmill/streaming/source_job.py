"""Base class for streaming jobs that read a raw source table and maintain one result table."""

from __future__ import annotations

from pyspark.sql import DataFrame

from stubmill.sources import Sources, SourceTable
from stubmill.streaming.batches import StreamJob
from stubmill.warehouse import TableSpec, Warehouse


class SourceJob(StreamJob):
    """A streaming job over a source table. ``max_files_per_batch`` limits micro-batch size during a backlog."""

    source: SourceTable
    result: TableSpec
    schema: str

    def __init__(
        self,
        warehouse: Warehouse,
        sources: Sources,
        max_files_per_batch: int | None = None,
    ):
        super().__init__(warehouse)
        self._sources = sources
        self.max_files_per_batch = max_files_per_batch
        self.table = warehouse.table(self.result)

    @property
    def sources(self) -> Sources:
        """The source tables, refreshed on each access because file listings go stale while a stream runs."""
        return self._sources.refreshed()

    def prepare(self) -> None:
        self.table.create_if_absent(self.schema)

    def stream(self) -> DataFrame:
        return self.sources.stream(self.source, self.max_files_per_batch)

    def caught_up(self) -> DataFrame:
        """Process all available input and return the result table."""
        self.drain()
        return self.table.read()
