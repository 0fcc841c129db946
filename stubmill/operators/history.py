"""Slowly changing dimension (SCD) type 2 history, built from successive snapshots of the same rows."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import col, lag, lead, struct

from stubmill.functions.times import moment


def build_scd2_history(
    snapshots: DataFrame, key: str, time_col: str, tracked_cols: Sequence[str]
) -> DataFrame:
    """Keep each key's first snapshot and every snapshot in which a tracked column changed.

    ``time_col`` becomes ``valid_from``; ``valid_to`` is the start of the next version, or null for the current
    one. Comparisons are null-safe. Rows are deduplicated before the window, which then holds one row per key and
    timestamp, so its size is bounded by the number of extracts rather than by the table size.
    """
    window = Window.partitionBy(key).orderBy("valid_from")
    tracked_values = struct(*tracked_cols)
    return (
        snapshots.withColumnRenamed(time_col, "valid_from")
        .distinct()
        .withColumn(
            "_repeats", tracked_values.eqNullSafe(lag(tracked_values).over(window))
        )
        .filter(~col("_repeats"))
        .drop("_repeats")
        .withColumn("valid_to", lead("valid_from").over(window))
    )


def valid_at(timestamp: Column) -> Column:
    """Return a predicate for the version valid at ``timestamp``: ``valid_from`` inclusive, ``valid_to`` exclusive."""
    return (col("valid_from") <= timestamp) & (
        col("valid_to").isNull() | (timestamp < col("valid_to"))
    )


def as_of(history: DataFrame, timestamp: datetime) -> DataFrame:
    return history.filter(valid_at(moment(timestamp)))
