"""Versioned tables: immutable Parquet folders plus numbered manifests that list the live ones.

Spark cannot overwrite a path it is reading, and a failed overwrite leaves a partial table. Each write
therefore goes to a new folder and is committed atomically by creating a small manifest. A run that fails
before the commit leaves the table unchanged, and readers of the previous version are unaffected.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace
from datetime import datetime
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stubmill.files import HadoopFileSystem
from stubmill.operators.changes import newer_than
from stubmill.operators.joins import as_list
from stubmill.session import create_local_df
from stubmill.warehouse import catalog
from stubmill.warehouse.contract import ContractViolation
from stubmill.warehouse.data import Audit, RemovalResult, TableData
from stubmill.warehouse.spec import TableSpec
from stubmill.warehouse.version import LAST_APPEND, Folder, Tally, Version, View

Properties = Mapping[str, Any]

# A stream adds a folder per micro-batch. Folders below this size are compacted once their count exceeds the limit.
SMALL_FOLDER_BYTES = 256 * 1024 * 1024
MAX_SMALL_FOLDERS = 32


@dataclass(frozen=True)
class Upsert:
    """Metrics for an upsert. An updated row counts as both removed and added."""

    rows_added: int
    rows_removed: int
    files_rewritten: int = 0


class Table:
    """A table or view in a warehouse. Supports a single writer and any number of concurrent readers."""

    def __init__(
        self,
        spark: SparkSession,
        fs: HadoopFileSystem,
        root: str,
        spec: TableSpec,
        in_catalog: bool = False,
    ):
        self.spark = spark
        self.spec = spec
        self._files = fs
        self._in_catalog = in_catalog
        self._versions = f"{root}/{spec.namespace}/{spec.name}/versions"
        self._data = TableData(
            spark, fs, f"{root}/{spec.namespace}/{spec.name}/data", spec
        )
        self._seen: Version | None = None

    def __str__(self) -> str:
        return f"{self.spec.namespace}.{self.spec.name}"

    def _record(self, version_number: int) -> str:
        return f"{self._versions}/{version_number:010d}.json"

    def _head(self) -> Version:
        """Return the latest version. Manifests are listed once; later calls probe forward from the cached version."""
        cached = self._seen
        if cached and self._files.exists(self._record(cached.number)):
            version_number = cached.number
            while self._files.exists(self._record(version_number + 1)):
                version_number += 1
        elif file_name := self._files.last_name(f"{self._versions}/*.json"):
            version_number = int(file_name.removesuffix(".json"))
        else:
            return Version(0, dropped=True)
        if not cached or cached.number != version_number:
            cached = self._seen = Version.from_json(
                self._files.read_json(self._record(version_number))
            )
        return cached

    def current(self) -> Version | None:
        head = self._head()
        return None if head.dropped else head

    def _published(self) -> Version:
        version = self.current()
        if version is None:
            raise LookupError(f"{self} has not been published.")
        return version

    def exists(self) -> bool:
        return self.current() is not None

    def get(self, name: str, default: Any = None) -> Any:
        """Return a property that a writer committed with the data."""
        return self._head().properties.get(name, default)

    def added_columns(self) -> dict[str, str]:
        """Return the names and types of stored columns that the table's contract does not declare."""
        declared = self.spec.contract.columns if self.spec.contract else {}
        return {
            name: dtype
            for name, dtype in self._head().columns.items()
            if name not in declared
        }

    def read(self) -> DataFrame:
        """Read a snapshot of the current version. Later writes do not affect the returned DataFrame."""
        version = self._published()
        if version.view:
            view = version.view
            df = self.spark.read.schema(view.schema).parquet(view.location)
            return (view.patch.applied_to(df) if view.patch else df).selectExpr(
                *view.expressions
            )
        return self._data.scan(version.schema, version.folders)

    def read_last_append(self) -> DataFrame:
        """Read the rows added by the latest append."""
        version = self._published()
        return self._data.scan(
            version.schema,
            [f for f in version.folders if f.name == version.last_append],
        )

    def read_before_last_append(self) -> DataFrame:
        version = self._published()
        return self._data.scan(
            version.schema,
            [f for f in version.folders if f.name != version.last_append],
        )

    def location(self) -> str:
        """Return the path of the single Parquet folder of a table whose last write was a full overwrite."""
        folders = self._published().folders
        if len(folders) != 1 or folders[0].retired:
            raise ValueError(
                f"{self} has been changed in parts and is spread over several folders."
            )
        return f"{self._data.path}/{folders[0].name}"

    def tally(self) -> Tally:
        """Return the row count, size and control total. A view stores no data, so its rows are counted by a scan."""
        version = self._published()
        return Tally(self.read().count()) if version.view else version.tally

    def latest_time(self) -> datetime | None:
        """Return the maximum value of the time column.

        The recorded maximum is still valid for folders with no retired files. Other folders are scanned
        only if their recorded maximum is later, and Parquet statistics then skip the older data.
        """
        version = self._published()
        known_max = max(
            (f.newest for f in version.folders if f.newest and not f.retired),
            default=None,
        )
        folders_to_scan = [
            f
            for f in version.folders
            if f.retired and f.newest and f.newest > (known_max or "")
        ]
        latest = datetime.fromisoformat(known_max) if known_max else None
        if not folders_to_scan:
            return latest
        newer_df = newer_than(
            self._data.scan(version.schema, folders_to_scan),
            self.spec.time_column,
            latest,
        )
        return newer_df.agg(F.max(self.spec.time_column)).first()[0] or latest

    def define_view(self, view: View, properties: Properties | None = None) -> None:
        self._commit(
            Version(
                self._head().number + 1, view=view, properties=dict(properties or {})
            )
        )

    def create_if_absent(self, schema: str) -> None:
        head = self._head()
        if head.dropped:
            self._commit(
                Version(
                    head.number + 1,
                    dict(create_local_df(self.spark, [], schema).dtypes),
                )
            )

    def replace(
        self,
        df: DataFrame,
        properties: Properties | None = None,
        audit: Audit | None = None,
    ) -> Tally:
        """Overwrite the table with ``df``. ``audit`` receives the written data and may raise to abort the commit."""
        head, df = self._head(), self._conform(df)
        if self.spec.contract and self.spec.contract.extensible:
            df = self._widen(
                replace(
                    head, columns={**self.spec.contract.columns, **self.added_columns()}
                ),
                df,
            )
        folder = self._data.write(
            df, audit, clustered=self.spec.arrives_clustered, keep_empty=True
        )
        self._commit(
            Version(
                head.number + 1,
                dict(df.dtypes),
                [folder],
                properties=dict(properties or {}),
            )
        )
        return folder.tally

    def append(self, df: DataFrame, properties: Properties | None = None) -> Tally:
        """Append ``df``, creating the table if it does not exist."""
        head = self._head()
        df = self._widen(head, self._conform(df))
        folder = self._data.write(df, clustered=self.spec.arrives_clustered)
        merged_properties = {
            **head.properties,
            **(properties or {}),
            LAST_APPEND: folder.name,
        }
        folders = _get_non_empty_folders([*head.folders, folder])
        self._commit_and_tidy(
            Version(
                head.number + 1, dict(df.dtypes), folders, properties=merged_properties
            )
        )
        return folder.tally

    def upsert(
        self,
        df: DataFrame,
        key: str | Sequence[str],
        properties: Properties | Callable[[Upsert, Tally], Properties] | None = None,
        *,
        also_remove: DataFrame | None = None,
    ) -> Upsert:
        """Delete every existing row whose key is in ``df`` or ``also_remove``, then insert ``df``.

        Only files containing a matching key are rewritten. Key comparison is null-safe. New columns
        are appended to the schema and read as null in existing rows. ``properties`` may be a
        callable that takes the upsert metrics and the updated table statistics.
        """
        head, key_columns = self._head(), as_list(key)
        df = self._widen(head, self._conform(df))
        version = Version(head.number + 1, dict(df.dtypes))
        new_folder = self._data.write(df, clustered=self.spec.arrives_clustered)

        removal = RemovalResult(head.folders)
        if head.tally.rows and (new_folder.tally.rows or also_remove is not None):
            keys_to_delete = self._data.scan(version.schema, [new_folder]).select(
                *key_columns
            )
            if also_remove is not None:
                keys_to_delete = keys_to_delete.union(also_remove.select(*key_columns))
            removal = self._data.without_keys(
                version.schema, head.folders, keys_to_delete
            )

        version = replace(
            version, folders=_get_non_empty_folders([*removal.folders, new_folder])
        )
        metrics = Upsert(new_folder.tally.rows, removal.rows, removal.files)
        new_properties = (
            properties(metrics, version.tally) if callable(properties) else properties
        )
        self._commit_and_tidy(
            replace(version, properties={**head.properties, **(new_properties or {})})
        )
        return metrics

    def compact(self) -> None:
        """Compact the small folders left by appends and upserts. Large folders are not rewritten."""
        version = self._published()
        small_folders = _get_small_folders(version)
        if len(small_folders) > 1:
            folders = [
                folder for folder in version.folders if folder not in small_folders
            ]
            folders.append(
                self._data.write(self._data.scan(version.schema, small_folders))
            )
            self._commit(replace(version, number=version.number + 1, folders=folders))

    def drop(self) -> None:
        """Mark the table as dropped. Its files remain until superseded paths are cleaned up."""
        head = self._head()
        if not head.dropped:
            self._commit(Version(head.number + 1, dropped=True))

    def register(self) -> None:
        catalog.register(
            self.spark,
            self.spec.namespace,
            self.spec.name,
            self._head(),
            self._data.path,
        )

    def superseded_paths(self) -> list[str]:
        """List paths that the current version does not reference, for the storage retention job to delete.

        Nothing is deleted here: an earlier version may still have readers, and a running job may be
        writing a folder that it has not committed yet.
        """
        old_manifests = [
            f"{self._versions}/{name}"
            for name in self._files.names(f"{self._versions}/*.json")[:-1]
        ]
        live_folders = {folder.name: folder for folder in self._head().folders}
        unused_folders = [
            name
            for name in self._files.names(f"{self._data.path}/*")
            if name not in live_folders
        ]
        retired_files = [
            f"{folder.name}/{name}"
            for folder in live_folders.values()
            for name in folder.retired
        ]
        return old_manifests + [
            f"{self._data.path}/{name}" for name in unused_folders + retired_files
        ]

    def _conform(self, df: DataFrame) -> DataFrame:
        contract = self.spec.contract
        return contract.conform(df) if contract else df

    @staticmethod
    def _widen(head: Version, df: DataFrame) -> DataFrame:
        """Align ``df`` to the table schema, filling missing columns with null and placing new columns last."""
        incoming_types = dict(df.dtypes)
        for name, dtype in head.columns.items():
            if incoming_types.get(name, dtype) != dtype:
                raise ContractViolation("wrong_type", name)
        columns = {**head.columns, **incoming_types}
        if list(columns) == list(incoming_types):
            return df
        return df.selectExpr(
            *(
                (
                    f"`{name}`"
                    if name in incoming_types
                    else f"CAST(NULL AS {dtype}) AS `{name}`"
                )
                for name, dtype in columns.items()
            )
        )

    def _commit(self, version: Version) -> None:
        self._files.create_json(self._record(version.number), version.to_json())
        if self._in_catalog:
            self.register()

    def _commit_and_tidy(self, version: Version) -> None:
        self._commit(version)
        if len(_get_small_folders(version)) > MAX_SMALL_FOLDERS:
            self.compact()


def _get_small_folders(version: Version) -> list[Folder]:
    """Return the compaction candidates. The last append is excluded because a restarted stream rereads it."""
    return [
        f
        for f in version.folders
        if f.tally.size < SMALL_FOLDER_BYTES and f.name != version.last_append
    ]


def _get_non_empty_folders(folders: list[Folder]) -> list[Folder]:
    return [folder for folder in folders if folder.tally.rows]
