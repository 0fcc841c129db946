"""Freshness checks for sources that should receive new rows daily."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from datetime import datetime, timedelta
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, lit, when

from stubmill.functions.times import moment, whole_periods_between
from stubmill.sources import Sources, tables

GROWING_SOURCES = {tables.SALES: "sale_at", tables.LISTINGS: "listed_at"}
WARN_AFTER = timedelta(hours=25)
ERROR_AFTER = timedelta(hours=48)
CHECK_TIMES = tuple(datetime(2026, 3, day, 6) for day in (1, 2, 3))


def freshness(
    rows: DataFrame,
    time_column: str,
    check_times: Sequence[datetime],
    warn_after: timedelta = WARN_AFTER,
    error_after: timedelta = ERROR_AFTER,
) -> DataFrame:
    """Return the latest row's age and status at each check time. A table with no timestamps gets ``error``."""
    latest = rows.agg(F.max(time_column).alias("latest_at"))
    age = col("checked_at") - col("latest_at")
    return latest.select(
        explode(array(*map(moment, check_times))).alias("checked_at"), "latest_at"
    ).withColumns(
        {
            "age_seconds": whole_periods_between(
                "latest_at", "checked_at", timedelta(seconds=1)
            ),
            "status": when(age <= warn_after, "pass")
            .when(age <= error_after, "warn")
            .otherwise("error"),
        }
    )


def for_each_growing_source(
    sources: Sources, check: Callable[[DataFrame, str], DataFrame]
) -> DataFrame:
    """Apply ``check`` to each source and its time column, and union the results, labeled by ``source_name``."""
    findings = (
        check(sources.read(table), time_column).select(
            lit(table.name).alias("source_name"), "*"
        )
        for table, time_column in GROWING_SOURCES.items()
    )
    return reduce(DataFrame.unionByName, findings)


def source_freshness(
    spark: SparkSession, data_dir: str, check_times: Sequence[datetime] = CHECK_TIMES
) -> DataFrame:
    """Report the freshness status (pass, warn or error) of sales and listings at each check time."""
    return for_each_growing_source(
        Sources(spark, data_dir), partial(freshness, check_times=check_times)
    )
