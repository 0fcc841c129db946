"""Register published tables in the Spark catalog so they can be queried with SQL."""

from __future__ import annotations

from itertools import groupby

from pyspark.sql import SparkSession

from stubmill.operators.joins import bitmap_contains_sql, bitmap_word_sql
from stubmill.warehouse.version import Folder, Version, View


def _build_folder_select(
    version: Version, data_path: str, width: int, folders: list[Folder]
) -> str:
    columns = [
        f"`{name}`" if position < width else f"CAST(NULL AS {dtype}) AS `{name}`"
        for position, (name, dtype) in enumerate(version.columns.items())
    ]
    folder_names = [folder.name for folder in folders]
    location = (
        folder_names[0]
        if len(folder_names) == 1
        else "{" + ",".join(folder_names) + "}"
    )
    retired_files = ", ".join(
        f"'{name}'" for folder in folders for name in folder.retired
    )
    where_clause = (
        f" WHERE _metadata.file_name NOT IN ({retired_files})" if retired_files else ""
    )
    return f"SELECT {', '.join(columns)} FROM parquet.`{data_path}/{location}`{where_clause}"


def _build_view_source_sql(view: View) -> str:
    patch = view.patch
    base = f"parquet.`{view.location}`"
    if not patch:
        return base
    column_lists = [
        [name.lower().replace("`", "``") for name in cols]
        for cols in (patch.base_columns, patch.added_columns)
    ]
    all_columns = dict.fromkeys(column_lists[0] + column_lists[1])
    base_select, added_select = (
        ", ".join(
            f"`{name}`" if name in cols else f"NULL AS `{name}`" for name in all_columns
        )
        for cols in column_lists
    )
    return (
        f"(SELECT {base_select} FROM {base} ANTI JOIN parquet.`{patch.removed}`"
        f" ON _word = {bitmap_word_sql(patch.key)} AND {bitmap_contains_sql(patch.key)}"
        f" UNION ALL SELECT {added_select} FROM parquet.`{patch.added}`)"
    )


def build_select_statement(version: Version, data_path: str) -> str:
    """Build a SELECT statement that reads exactly this table version."""
    if version.view:
        return f"SELECT {', '.join(version.view.expressions)} FROM {_build_view_source_sql(version.view)}"
    if not version.folders:
        return f"SELECT {', '.join(f'CAST(NULL AS {dtype}) AS `{name}`' for name, dtype in version.columns.items())} WHERE false"
    by_width = groupby(
        sorted(version.folders, key=lambda folder: folder.width),
        lambda folder: folder.width,
    )
    return " UNION ALL ".join(
        _build_folder_select(version, data_path, width, list(group))
        for width, group in by_width
    )


def register(
    spark: SparkSession, namespace: str, name: str, version: Version, data_path: str
) -> None:
    """Atomically point the catalog view ``namespace.name`` at a table version."""
    if version.dropped:
        spark.sql(f"DROP VIEW IF EXISTS `{namespace}`.`{name}`")
        return
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{namespace}`")
    spark.sql(
        f"CREATE OR REPLACE VIEW `{namespace}`.`{name}` AS {build_select_statement(version, data_path)}"
    )
