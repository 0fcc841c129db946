"""Reports based on point-in-time user attributes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import coalesce, col, count, count_distinct, lag, lit

from stubmill.functions.amounts import sum_or_zero
from stubmill.functions.segments import interest_segment
from stubmill.functions.times import start_of_month
from stubmill.operators.history import valid_at, build_scd2_history
from stubmill.operators.joins import lookup
from stubmill.sources import Sources


def revenue_by_historical_profile(sales: DataFrame, extracts: DataFrame) -> DataFrame:
    """Aggregate monthly sales by the buyer's state and interest segment at the time of sale.

    A buyer's versions do not overlap, so the join matches at most one per sale. Sales that predate the
    buyer's first extract, or have an unknown buyer, are assigned to the 'Unknown' segment.
    """
    profiles = extracts.select(
        col("user_id").alias("buyer_id"),
        "extract_at",
        col("state").alias("buyer_state"),
        interest_segment().alias("segment"),
    )
    history = build_scd2_history(
        profiles, "buyer_id", "extract_at", ["buyer_state", "segment"]
    )
    dated_sales = sales.filter(col("sale_at").isNotNull()).select(
        "buyer_id", "sale_at", "price_paid"
    )
    return (
        lookup(dated_sales, history, "buyer_id", condition=valid_at(col("sale_at")))
        .groupBy(
            start_of_month("sale_at").alias("sale_month"),
            "buyer_state",
            coalesce("segment", lit("Unknown")).alias("interest_segment"),
        )
        .agg(
            count("*").alias("sales"),
            count_distinct("buyer_id").alias("buyers"),
            sum_or_zero("price_paid").alias("gross_revenue"),
        )
    )


def count_segment_transitions(extracts: DataFrame) -> DataFrame:
    """Count users per extract and interest segment transition; ``from_segment`` is null for new users."""
    user_segments = extracts.select(
        "user_id", "extract_at", interest_segment().alias("to_segment")
    )
    previous_segment = lag("to_segment").over(
        Window.partitionBy("user_id").orderBy("valid_from")
    )
    return (
        build_scd2_history(user_segments, "user_id", "extract_at", ["to_segment"])
        .select(
            col("valid_from").alias("extract_at"),
            previous_segment.alias("from_segment"),
            "to_segment",
        )
        .groupBy("extract_at", "from_segment", "to_segment")
        .agg(count("*").alias("users"))
    )


def sales_by_buyer_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report monthly revenue by the buyer's state and interest segment at the time of sale."""
    sources = Sources(spark, data_dir)
    return revenue_by_historical_profile(sources.sales, sources.user_extracts)


def interest_segment_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the users who move between interest segments at each extract."""
    return count_segment_transitions(Sources(spark, data_dir).user_extracts)
