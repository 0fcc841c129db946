"""DataFrame size estimation, broadcast heuristics and partitioning helpers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, least, lit, octet_length
from pyspark.sql.types import AtomicType, BinaryType, StringType

# Spark compares its broadcast threshold with compressed file sizes; the data can be this many times larger in memory.
_DECOMPRESSION_RATIO = 32
_HASH_ENTRY_BYTES = 48
_MIN_SIZE_RATIO = 16
_MAX_MEMORY_SHARE = 1 / 8


def estimate_size_bytes(df: DataFrame) -> int:
    """Return the size estimate that Spark's optimizer uses to choose a join strategy."""
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def fits_broadcast(df: DataFrame) -> bool:
    """Return True if the estimated size of ``df`` is within the session's auto-broadcast threshold."""
    return (
        estimate_size_bytes(df) <= df.sparkSession._jconf.autoBroadcastJoinThreshold()
    )


def should_broadcast(small_df: DataFrame, large_df: DataFrame) -> bool:
    """Return True if ``small_df`` should be broadcast to avoid shuffling ``large_df``.

    Above the session's threshold, ``small_df`` must be far smaller than ``large_df``. It is then scanned to check
    that it fits in a small fraction of driver and executor memory. A threshold of -1 disables broadcasting.
    """
    if fits_broadcast(small_df):
        return True
    if large_df.isStreaming or not all(
        isinstance(field.dataType, AtomicType) for field in small_df.schema
    ):
        return False
    spark = small_df.sparkSession
    size_bytes = estimate_size_bytes(small_df)
    max_bytes = min(
        _DECOMPRESSION_RATIO * spark._jconf.autoBroadcastJoinThreshold(),
        _MAX_MEMORY_SHARE * _heap(spark),
    )
    return (
        size_bytes <= max_bytes
        and size_bytes * _MIN_SIZE_RATIO <= estimate_size_bytes(large_df)
        and _estimate_hash_table_bytes(small_df) <= max_bytes
    )


def _heap(spark: SparkSession) -> int:
    """Return the smallest configured heap size across the driver and executors, in bytes."""
    sc = spark.sparkContext
    roles = ["driver"] if sc._jsc.isLocal() else ["driver", "executor"]
    return (
        min(
            sc._jsc.getConf().getSizeAsMb(f"spark.{role}.memory", "1g")
            for role in roles
        )
        * 2**20
    )


def _estimate_hash_table_bytes(df: DataFrame) -> int:
    """Estimate the in-memory size of a hash table built from ``df``."""
    variable_width_columns = [
        field.name
        for field in df.schema
        if isinstance(field.dataType, (StringType, BinaryType))
    ]
    byte_lengths = (
        coalesce(octet_length(f"`{name}`"), lit(0)) for name in variable_width_columns
    )
    return (
        df.agg(
            F.sum(sum(byte_lengths, lit(_HASH_ENTRY_BYTES + 8 * len(df.columns))))
        ).first()[0]
        or 0
    )


def rebalance_by(df: DataFrame, expression: str) -> DataFrame:
    """Rebalance partitions by a SQL expression. Adaptive query execution splits skewed partitions."""
    return (
        df.withColumn("_group", expr(expression))
        .hint("rebalance", "_group")
        .drop("_group")
    )


def sort_within_partitions(df: DataFrame, *columns: str) -> DataFrame:
    """Sort each partition so that the order survives broadcast joins. Small tables are returned unchanged.

    The optimizer eliminates a sort before a join unless a partition-dependent expression separates them.
    """
    if df.isStreaming or not columns or fits_broadcast(df):
        return df
    return df.sortWithinPartitions(*columns).filter("spark_partition_id() >= 0")


def is_clustered_by(df: DataFrame, expression: str) -> bool:
    """Return True if ``df`` is already mostly clustered by a SQL expression, so a shuffle would gain little.

    This holds if, for the average row, the rows sharing its group and partition make up most of either one.
    With many partitions the threshold drops to 20%, because a large group spans several files, which Spark
    assigns to partitions by size. Small tables return False, as they are not worth the extra job.
    """
    if df.isStreaming or fits_broadcast(df):
        return False
    counts_df = (
        df.selectExpr("spark_partition_id() AS part", f"{expression} AS value")
        .groupBy("part", "value")
        .count()
    )
    smaller_total = least(
        *(F.sum("count").over(Window.partitionBy(name)) for name in ("value", "part"))
    )
    shares_df = counts_df.withColumn("share", col("count") / smaller_total)
    threshold_expr = "greatest(0.2, least(0.6, try_divide(6, max(part) + 1)))"
    return bool(
        shares_df.selectExpr(
            f"sum(count * share) > {threshold_expr} * sum(count)"
        ).first()[0]
    )


def get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def coalesce_to_parallelism(df: DataFrame) -> DataFrame:
    """Coalesce ``df`` to roughly the number of tasks that the cluster runs concurrently.

    Each aggregation task emits its own sketches, and a single task merges all sketches for a group.
    Capping the partition count keeps the number of sketches from growing with the input.
    """
    spark = df.sparkSession
    return df.coalesce(
        max(spark.sparkContext.defaultParallelism, get_shuffle_partitions(spark))
    )
