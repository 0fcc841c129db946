"""Row count anomaly detection. A source can be fresh and still be missing most of a day's rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, dayofweek, explode, sequence, when

from stubmill.quality.freshness import for_each_growing_source
from stubmill.sources import Sources

BASELINE_WEEKS = 4
# A day is anomalous if its row count is above or below the baseline by more than this factor.
MAX_DEVIATION_FACTOR = 2


def daily_volume(
    rows: DataFrame,
    time_column: str,
    weeks: int = BASELINE_WEEKS,
    factor: float = MAX_DEVIATION_FACTOR,
) -> DataFrame:
    """Compare the row count of each day in the table's date range with the trailing mean for that weekday.

    ``status`` is low, high or normal, or unknown until there are enough weeks of history.
    """
    day = col(time_column).cast("date").alias("day")
    daily_counts = (
        rows.filter(col(time_column).isNotNull())
        .groupBy(day)
        .agg(count("*").alias("row_count"))
    )
    date_spine = daily_counts.select(
        explode(sequence(F.min("day"), F.max("day"))).alias("day")
    )
    weekday_window = (
        Window.partitionBy(dayofweek("day")).orderBy("day").rowsBetween(-weeks, -1)
    )
    expected = when(
        count("*").over(weekday_window) == weeks,
        F.sum("row_count").over(weekday_window) / weeks,
    )
    status = (
        when(col("expected_rows").isNull(), "unknown")
        .when(col("row_count") * factor < col("expected_rows"), "low")
        .when(col("row_count") > col("expected_rows") * factor, "high")
        .otherwise("normal")
    )
    filled_counts = date_spine.join(daily_counts, "day", "left").fillna(
        {"row_count": 0}
    )
    return filled_counts.withColumn("expected_rows", expected).withColumn(
        "status", status
    )


def source_daily_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag the days on which sales or listings volume is less than half or more than twice the weekday baseline."""
    return for_each_growing_source(Sources(spark, data_dir), daily_volume)
