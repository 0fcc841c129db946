"""Operational reports on query history, pipeline runs and table sizes."""

from __future__ import annotations

from collections import Counter

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    collect_list,
    desc,
    posexplode,
    sort_array,
    struct,
)

from stubmill.session import create_local_df
from stubmill.sources import Sources
from stubmill.warehouse import Warehouse

SYSTEM_USER_ID = 1


def latest_statements(
    query_log: DataFrame, count: int = 50, text_length: int = 200
) -> DataFrame:
    """Return the latest ``count`` queries by non-system users, using a per-task top-N to avoid a global sort."""
    latest = (
        query_log.filter(col("user_id") > SYSTEM_USER_ID)
        .orderBy(desc("start_time"), desc("query_id"))
        .limit(count)
        .selectExpr(
            "start_time",
            "query_id",
            "status",
            "CAST(CAST(elapsed_time AS DECIMAL(20, 0)) / 1000000 AS DECIMAL(18, 2)) AS elapsed_sec",
            f"left(query_text, {text_length}) AS query_text",
        )
    )
    ranked = latest.select(posexplode(sort_array(collect_list(struct("*")), asc=False)))
    fields = ("query_id", "status", "start_time", "elapsed_sec", "query_text")
    return ranked.selectExpr(
        "pos + 1 AS position", *(f"col.{field}" for field in fields)
    )


def latest_outcomes(run_log: DataFrame, count: int = 50) -> DataFrame:
    """Return model outcomes from the latest runs, slowest model first within each attempt."""
    latest = run_log.orderBy(
        desc("run_id"), desc("attempt"), desc("seconds"), "model"
    ).limit(count)
    seconds = col("seconds").cast("decimal(18,2)")
    return latest.select(
        "run_id",
        "attempt",
        "command",
        "model",
        "outcome",
        "status",
        "row_count",
        seconds,
        "error",
    )


def table_inventory(warehouse: Warehouse) -> DataFrame:
    """List each materialized table's row count and size in bytes from its metadata, by descending row count."""
    versions = [(table.spec, table.current()) for table in warehouse.tables()]
    table_stats = [
        (spec, version.tally) for spec, version in versions if not version.view
    ]
    table_stats.sort(
        key=lambda entry: (-entry[1].rows, entry[0].name, entry[0].namespace)
    )
    namespace_rows: Counter[str] = Counter()
    for spec, stats in table_stats:
        namespace_rows[spec.namespace] += stats.rows
    return create_local_df(
        warehouse.spark,
        [
            (
                spec.namespace,
                spec.name,
                stats.rows,
                namespace_rows[spec.namespace],
                position,
                stats.size,
            )
            for position, (spec, stats) in enumerate(table_stats, start=1)
        ],
        "namespace string, table_name string, row_count bigint, namespace_rows bigint, position int, size_bytes bigint",
    )


def recent_queries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 50 most recent queries by non-system users, with elapsed time and truncated query text."""
    return latest_statements(Sources(spark, data_dir).query_log)
