"""Operators that order many rows without moving a whole table or group into a single partition."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    desc,
    expr,
    lit,
    max_by,
    monotonically_increasing_id,
    spark_partition_id,
    struct,
    when,
)

from stubmill.operators.joins import lookup
from stubmill.operators.scratch import materialize
from stubmill.session import create_local_df

_PARTITION_ID = "_slice"
# monotonically_increasing_id stores the row number within a partition in its lower 33 bits.
_ROWS_PER_PARTITION = 1 << 33


def _range_partition(df: DataFrame, order_by: Sequence[Column | str]) -> DataFrame:
    """Range-partition and sort the rows, then materialize them so that every later pass sees the same boundaries."""
    sorted_df = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    offset = monotonically_increasing_id() % _ROWS_PER_PARTITION
    return materialize(
        sorted_df.withColumns({_PARTITION_ID: spark_partition_id(), "_offset": offset})
    )


def add_row_numbers(
    df: DataFrame, order_by: Sequence[Column | str], output_col: str = "position"
) -> DataFrame:
    """Number all rows from 1, sorted by ``order_by``, which must have no ties.

    Each partition numbers its own rows and adds the row count of the preceding partitions.
    """
    partitioned = _range_partition(df, order_by)
    sizes = dict(partitioned.groupBy(_PARTITION_ID).count().collect())
    starts = accumulate(
        (sizes.get(partition_id, 0) for partition_id in range(max(sizes, default=0))),
        initial=1,
    )
    start = expr(
        f"array({', '.join(f'{value}L' for value in starts)})[{_PARTITION_ID}]"
    )
    return partitioned.select((start + col("_offset")).alias(output_col), *df.columns)


def top_n_per_group(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Sequence[Column | str],
    n: int,
    output_col: str = "position",
) -> DataFrame:
    """Return the first ``n`` rows of each group, numbered from 1.

    Spark applies the limit on both sides of the shuffle, so a large group shuffles few rows per task.
    """
    row_number = F.row_number().over(Window.partitionBy(*group_cols).orderBy(*order_by))
    return df.withColumn(output_col, row_number).filter(col(output_col) <= n)


def rank_in_group(
    df: DataFrame, group_col: str, score_col: str, output_col: str
) -> DataFrame:
    """Add each row's rank: 1 plus the number of rows in its group with a higher score, or null for a null group.

    The window runs over a group's distinct scores, which for counts are far fewer than its rows.
    """
    score_counts = (
        df.filter(col(group_col).isNotNull())
        .groupBy(group_col, score_col)
        .agg(count("*").alias("_ties"))
    )
    window = Window.partitionBy(group_col).orderBy(desc(score_col))
    rank = F.sum("_ties").over(window) - col("_ties") + 1
    return lookup(
        df,
        score_counts.select(group_col, score_col, rank.cast("int").alias(output_col)),
        [group_col, score_col],
    )


def as_of_join(
    probes: DataFrame, records: DataFrame, on: Sequence[str], time_col: str, id_col: str
) -> DataFrame:
    """Match each probe to the latest record with the same key and a strictly earlier timestamp.

    Both inputs have the columns ``on``, ``time_col`` and a unique ``id_col``, all non-null; timestamp
    ties go to the greater id. Returns ``id_col`` and ``match`` for the probes that have a match.

    Probes and records are range-partitioned and sorted together, so a hot key spans many tasks.
    A probe with no earlier record in its own partition falls back to the last record of the preceding partitions.
    """
    columns = [*on, time_col, id_col]
    combined = probes.select(*columns, lit(False).alias("_is_record")).unionByName(
        records.select(*columns, lit(True).alias("_is_record"))
    )
    partitioned = _range_partition(combined, [*on, time_col, "_is_record", id_col])

    last_record = max_by(struct(*on, id_col), when(col("_is_record"), col("_offset")))
    carryover, carryover_rows = None, []
    for partition_id, last in sorted(
        partitioned.groupBy(_PARTITION_ID).agg(last_record).collect(),
        key=lambda row: row[0],
    ):
        if carryover is not None:
            carryover_rows.append((partition_id, *carryover))
        carryover = last or carryover
    schema = partitioned.select(
        _PARTITION_ID, *on, col(id_col).alias("_inherited")
    ).schema
    carryover_df = create_local_df(probes.sparkSession, carryover_rows, schema)

    window = (
        Window.partitionBy(_PARTITION_ID, *on)
        .orderBy("_offset")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    local_match = F.last(when(col("_is_record"), col(id_col)), ignorenulls=True).over(
        window
    )
    return (
        partitioned.withColumn("_nearby", local_match)
        .filter(~col("_is_record"))
        .join(broadcast(carryover_df), [_PARTITION_ID, *on], "left")
        .select(id_col, coalesce("_nearby", "_inherited").alias("match"))
        .filter(col("match").isNotNull())
    )
