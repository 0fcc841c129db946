"""Batch and streaming readers that expose the raw tables with staged column names."""

from __future__ import annotations

from collections.abc import Mapping
from contextlib import suppress
from dataclasses import dataclass, field, replace
from datetime import datetime
from functools import cached_property

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from stubmill.functions.times import moment
from stubmill.operators.changes import Patch, apply_changes, newer_than
from stubmill.sources import tables
from stubmill.sources.tables import SourceTable


class SourceSchemaError(Exception):
    """Raised when a raw table does not match its declared schema."""


def _staged_property(table: SourceTable) -> cached_property:
    return cached_property(lambda sources: sources.read(table))


def _rename_to_staged(raw_df: DataFrame, table: SourceTable) -> DataFrame:
    escaped_names = (
        (raw.replace("`", "``"), staged.replace("`", "``"))
        for raw, staged, _ in table.columns
    )
    return raw_df.selectExpr(
        *(f"`{raw}` AS `{staged}`" for raw, staged in escaped_names)
    )


@dataclass(frozen=True)
class Sources:
    """Reader for the raw tables, each stored as a ``<table>.parquet`` file or directory in ``folder``.

    ``locations`` overrides individual table paths, and ``patches`` holds stored changes to apply on read.
    Each table attribute returns a DataFrame with staged column names. Files are listed and the schema is validated
    on first access, so a job sees a consistent snapshot of each table.
    """

    spark: SparkSession
    folder: str
    locations: Mapping[str, str] = field(default_factory=dict)
    patches: Mapping[str, Patch] = field(default_factory=dict)

    sales = _staged_property(tables.SALES)
    listings = _staged_property(tables.LISTINGS)
    users = _staged_property(tables.USERS)
    events = _staged_property(tables.EVENTS)
    venues = _staged_property(tables.VENUES)
    categories = _staged_property(tables.CATEGORIES)
    dates = _staged_property(tables.DATES)
    sale_changes = _staged_property(tables.SALE_CHANGES)
    sale_deletes = _staged_property(tables.SALE_DELETES)
    user_extracts = _staged_property(tables.USER_EXTRACTS)
    feed_files = _staged_property(tables.FEED_FILES)
    query_log = _staged_property(tables.QUERY_LOG)

    def path(self, table: SourceTable) -> str:
        return (
            self.locations.get(table.name)
            or f"{str(self.folder).rstrip('/')}/{table.name}.parquet"
        )

    def relocated(self, locations: Mapping[str, str]) -> Sources:
        patches = {
            name: patch for name, patch in self.patches.items() if name not in locations
        }
        return replace(self, locations={**self.locations, **locations}, patches=patches)

    def patched(self, table: SourceTable, patch: Patch) -> Sources:
        return replace(self, patches={**self.patches, table.name: patch})

    def refreshed(self) -> Sources:
        """Return a copy without cached snapshots, so each table is read again on first access."""
        return replace(self)

    def read(self, table: SourceTable) -> DataFrame:
        """Validate a table's schema and return its declared columns with staged names."""
        return _rename_to_staged(self._open(table)[0], table)

    @cached_property
    def whole_sales(self) -> DataFrame:
        """The staged sales plus any undeclared source columns, which keep their raw names."""
        return _rename_to_staged(*self._open(tables.SALES))

    def stream(
        self, table: SourceTable, max_files_per_batch: int | None = None
    ) -> DataFrame:
        """Read a table's existing and new files as a stream, regardless of file age."""
        if table.name in self.patches:
            raise ValueError(
                f"{table.name} is read with changes applied, which a stream of its files would miss."
            )
        with suppress(
            AnalysisException
        ):  # An empty directory has no schema to validate yet.
            self.verify(table)
        reader = self.spark.readStream.schema(table.raw_schema).option(
            "maxFileAge", "36500d"
        )
        if max_files_per_batch:
            reader = reader.option("maxFilesPerTrigger", max_files_per_batch)
        # The file source requires a directory or glob; the braces make the path a glob so a single file works too.
        parent, _, name = self.path(table).rpartition("/")
        return reader.parquet(f"{parent}/{{{name}}}").toDF(*table.staged_names)

    def verify(self, table: SourceTable) -> SourceTable:
        """Raise if a declared column has the wrong type or is missing (Parquet would silently read it as null).

        Returns the table definition with any undeclared columns appended after the declared ones.
        """
        return self._open(table)[1]

    def _open(self, table: SourceTable) -> tuple[DataFrame, SourceTable]:
        """Validate and read a table from a single file listing, so both steps see the same data."""
        raw_df = self.spark.read.parquet(self.path(table))
        actual_types = {name.lower(): dtype for name, dtype in raw_df.dtypes}
        mismatches = [
            f"{raw} is {actual_types.get(raw, 'missing')}, expected {dtype}"
            for raw, _, dtype in table.columns
            if actual_types.get(raw) != dtype
        ]
        if mismatches:
            raise SourceSchemaError(f"{table.name}: {'; '.join(mismatches)}")
        if table.name in self.patches:
            raw_df = self.patches[table.name].applied_to(raw_df)
        declared_names = {*table.raw_names, *table.staged_names}
        extra_cols = (
            (name, name, dtype)
            for name, dtype in raw_df.dtypes
            if name.lower() not in declared_names
        )
        return raw_df, replace(table, columns=(*table.columns, *extra_cols))

    def arrived_changes(self, as_of: datetime | None = None) -> DataFrame:
        """Return the sales change log, optionally limited to changes that arrived at or before ``as_of``."""
        changes = self.sale_changes
        if as_of is not None:
            changes = changes.filter(col("arrived_at") <= moment(as_of))
        return changes.drop("arrived_at")

    def current_sales(
        self, as_of: datetime | None = None, sold_after: datetime | None = None
    ) -> DataFrame:
        """Return the sales extract merged with the changes that arrived at or before ``as_of``.

        ``sold_after`` limits both the result and the extract scan to later sales. The columns
        ``change_no`` and ``channel`` come from the change log and are null for unchanged sales.
        """
        extract = newer_than(self.whole_sales, "sale_at", sold_after)
        current = apply_changes(
            extract, self.arrived_changes(as_of), "sale_id", "change_no"
        )
        return newer_than(current, "sale_at", sold_after)
