"""Spark jobs that read and write a table's Parquet folders. Nothing here commits a write."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Sequence
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import expr

from stubmill.files import HadoopFileSystem, UniqueDirectory
from stubmill.operators.joins import build_key_set, lookup, filter_by_ranges
from stubmill.operators.scratch import temporary_results
from stubmill.operators.sizing import fits_broadcast, rebalance_by
from stubmill.session import run_concurrently, create_local_df
from stubmill.warehouse.contract import ContractViolation
from stubmill.warehouse.spec import TableSpec
from stubmill.warehouse.version import Folder, Tally

Audit = Callable[[DataFrame], None]

_FOLDER_AND_FILE = "substring_index(_metadata.file_path, '/', -2) AS _file"
# Parquet v2 uses delta encoding, which suits increasing IDs and timestamps.
_PARQUET_OPTIONS = {"compression": "zstd", "parquet.writer.version": "v2"}


class RemovalResult(NamedTuple):
    """The folders holding the remaining rows, with counts of deleted rows and affected files."""

    folders: list[Folder]
    rows: int = 0
    files: int = 0


class TableData:
    """The data folders under ``path``. Each has a unique name and is immutable once written."""

    def __init__(
        self, spark: SparkSession, fs: HadoopFileSystem, path: str, spec: TableSpec
    ):
        self.path = path
        self._spark = spark
        self._files = fs
        self._spec = spec

    def scan(self, schema: str, folders: Sequence[Folder]) -> DataFrame:
        paths = [
            f"{self.path}/{folder.name}" for folder in folders if folder.tally.rows
        ]
        if not paths:
            return create_local_df(self._spark, [], schema)
        df = self._spark.read.schema(schema).parquet(*paths)
        retired_files = ", ".join(
            f"'{name}'" for folder in folders for name in folder.retired
        )
        return (
            df.filter(f"_metadata.file_name NOT IN ({retired_files})")
            if retired_files
            else df
        )

    def write(
        self,
        df: DataFrame,
        audit: Audit | None = None,
        *,
        clustered: bool = False,
        keep_empty: bool = False,
    ) -> Folder:
        """Write a new folder, counting rows and not-null violations in the same pass."""
        spec = self._spec
        if spec.cluster_by and not clustered:
            df = rebalance_by(df, spec.cluster_by)
        not_null_columns = spec.contract.not_null if spec.contract else ()
        any_null = (
            " OR ".join(f"{name} IS NULL" for name in not_null_columns) or "false"
        )
        observation = Observation()
        observed = df.observe(
            observation,
            *self._tally_figures(),
            expr(f"CAST(max({spec.time_column or 'NULL'}) AS STRING) AS newest"),
            expr(f"count_if({any_null}) AS bad_rows"),
            *(
                expr(f"count_if({name} IS NULL) AS null_{name}")
                for name in not_null_columns
            ),
        )
        target = UniqueDirectory(self._files, self.path)
        try:
            observed.write.options(**_PARQUET_OPTIONS).parquet(target.path)
            metrics = observation.get
            for name in not_null_columns:
                if metrics[f"null_{name}"]:
                    raise ContractViolation("null_value", name, metrics["bad_rows"])
            if audit:
                audit(self._spark.read.schema(df.schema).parquet(target.path))
        except Exception:
            target.remove()
            raise
        stats = Tally(
            metrics["rows"],
            self._files.size(target.path),
            metrics["amounts"],
            metrics["cents"],
        )
        if not stats.rows and not keep_empty:
            target.remove()
        return Folder(target.name, len(df.columns), stats, metrics["newest"])

    @temporary_results()
    def without_keys(
        self, schema: str, folders: list[Folder], keys: DataFrame
    ) -> RemovalResult:
        """Delete rows matching ``keys`` by copy-on-write: the affected files' other rows go to a new folder."""
        key_columns = keys.columns
        keys = build_key_set(keys, key_columns)
        candidates = filter_by_ranges(
            self.scan(schema, folders).selectExpr(*key_columns, _FOLDER_AND_FILE),
            keys,
            key_columns[0],
        )
        matches_by_file = dict(
            lookup(candidates, keys, key_columns, "semi", null_safe=True)
            .groupBy("_file")
            .count()
            .collect()
        )
        if not matches_by_file:
            return RemovalResult(folders)

        affected_df = self._spark.read.schema(schema).parquet(
            *(f"{self.path}/{file}" for file in matches_by_file)
        )
        remaining_df = lookup(affected_df, keys, key_columns, "anti", null_safe=True)
        rewrite = partial(self.write, remaining_df, clustered=fits_broadcast(keys))
        new_folder, updated_folders = run_concurrently(
            self._spark, [rewrite, partial(self._retire, folders, affected_df)]
        )
        return RemovalResult(
            [*self._renewed(schema, updated_folders), new_folder],
            sum(matches_by_file.values()),
            len(matches_by_file),
        )

    def _renewed(self, schema: str, folders: list[Folder]) -> list[Folder]:
        """Compact folders with more retired rows than live rows, which clears their lists of retired files."""
        to_compact = [
            folder for folder in folders if 0 < folder.tally.rows < folder.retired_rows
        ]
        if not to_compact:
            return folders
        return [
            *(folder for folder in folders if folder not in to_compact),
            self.write(self.scan(schema, to_compact)),
        ]

    def _retire(self, folders: list[Folder], affected_df: DataFrame) -> list[Folder]:
        """Return the folders with the input files of ``affected_df`` marked as retired."""
        file_stats = affected_df.groupBy(
            expr(_FOLDER_AND_FILE), "_metadata.file_size"
        ).agg(*self._tally_figures())
        retired_by_folder: dict[str, dict[str, Tally]] = defaultdict(dict)
        for file, size, row_count, amount_count, cents in file_stats.collect():
            folder_name, file_name = file.split("/")
            retired_by_folder[folder_name][file_name] = Tally(
                row_count, size, amount_count, cents
            )
        return [folder.without(retired_by_folder[folder.name]) for folder in folders]

    def _tally_figures(self) -> list[Column]:
        amount = self._spec.control_column or "CAST(NULL AS INT)"
        return [
            expr("count(*) AS rows"),
            expr(f"count({amount}) AS amounts"),
            expr(f"CAST(coalesce(sum({amount}), 0) * 100 AS BIGINT) AS cents"),
        ]
