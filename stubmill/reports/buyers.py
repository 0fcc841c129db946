"""Buyer reports: spend by segment, cohort retention and monthly segment migration."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, expr

from stubmill.functions.amounts import safe_divide, total, sum_or_zero
from stubmill.functions.segments import buyer_segment, interest_segment
from stubmill.functions.times import moment, month_number, month_start
from stubmill.models.intermediate import with_event_category
from stubmill.sources import Sources


def segment_matrix(sales: DataFrame, users: DataFrame) -> DataFrame:
    """Aggregate spend by buyer segment, interest segment and category group.

    Sales are pre-aggregated, so each buyer's window partition holds only one row per category group.
    """
    buyer_spend = (
        sales.groupBy(col("buyer_id").alias("user_id"), "category_group")
        .agg(count("*").alias("sales"), total("price_paid").alias("revenue"))
        .withColumn("total_spent", F.sum("revenue").over(Window.partitionBy("user_id")))
    )
    segment_columns = ("buyer_segment", "interest_segment")
    matrix = (
        buyer_spend.join(
            users.select("user_id", interest_segment().alias("interest_segment")),
            "user_id",
        )
        .withColumn("buyer_segment", buyer_segment())
        .groupBy(*segment_columns, "category_group")
        .agg(
            count("*").alias("buyers"),
            F.sum("sales").alias("sales"),
            sum_or_zero("revenue").alias("gross_revenue"),
        )
    )
    segment_revenue = F.sum("gross_revenue").over(Window.partitionBy(*segment_columns))
    return matrix.withColumn(
        "revenue_share", safe_divide("gross_revenue", segment_revenue)
    )


def cohort_retention(sales: DataFrame, users: DataFrame) -> DataFrame:
    """Compute monthly retention for buyer cohorts defined by month of first purchase."""
    cohort_activity = (
        sales.filter(col("sale_at").isNotNull())
        .groupBy(
            col("buyer_id").alias("user_id"), month_number("sale_at").alias("month")
        )
        .agg(total("price_paid").alias("revenue"))
        .withColumn("cohort", F.min("month").over(Window.partitionBy("user_id")))
        .join(users, "user_id", "semi")
        .groupBy("cohort", expr("month - cohort AS months_since"))
        .agg(
            count("*").alias("active_buyers"),
            sum_or_zero("revenue").alias("gross_revenue"),
        )
        .withColumn(
            "cohort_size", F.max("active_buyers").over(Window.partitionBy("cohort"))
        )
    )
    return cohort_activity.selectExpr(
        "make_date(cohort DIV 12, cohort % 12 + 1, 1) AS cohort_month",
        "months_since",
        "active_buyers",
        "cohort_size",
        "active_buyers / cohort_size AS retention",
        "gross_revenue",
    )


def segment_migration(
    sales: DataFrame, users: DataFrame, first_month: date, last_month: date
) -> DataFrame:
    """Count users by their buyer segment at the start and end of each month.

    A user's path is the array of their segments at each month start. Users are counted per path before
    the paths are exploded, which avoids generating a row per user and month.
    """
    month_starts = [month_start(first_month)]
    while month_starts[-1] <= last_month:
        month_starts.append(month_start(month_starts[-1], 1))
    cumulative_spend = (
        sales.filter(col("sale_at") < moment(month_starts[-1]))
        .groupBy(col("buyer_id").alias("user_id"))
        .agg(
            *(
                expr(
                    f"sum(IF(sale_at < TIMESTAMP_NTZ '{start}', price_paid, NULL)) AS spent_{index}"
                )
                for index, start in enumerate(month_starts)
            )
        )
    )
    segment_path = array(
        *(buyer_segment(f"spent_{index}") for index in range(len(month_starts)))
    )
    return (
        users.join(cumulative_spend, "user_id", "left")
        .groupBy(segment_path.alias("path"))
        .agg(count("*").alias("users"))
        .selectExpr(
            "*", "posexplode(slice(path, 2, size(path) - 1)) AS (place, to_segment)"
        )
        .groupBy(
            expr(f"add_months(DATE '{month_starts[0]}', place) AS sale_month"),
            expr("path[place] AS from_segment"),
            "to_segment",
        )
        .agg(F.sum("users").alias("users"))
    )


def segment_revenue_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report spend per category group for each buyer and interest segment."""
    sources = Sources(spark, data_dir)
    return segment_matrix(
        with_event_category(sources.sales, sources.events, sources.categories),
        sources.users,
    )


def buyer_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report monthly buyer retention and revenue by first-purchase cohort."""
    sources = Sources(spark, data_dir)
    return cohort_retention(sources.sales, sources.users)


def buyer_segment_migration(
    spark: SparkSession,
    data_dir: str,
    first_month: date = date(2025, 1, 1),
    last_month: date = date(2026, 2, 1),
) -> DataFrame:
    """Count monthly transitions between buyer segments as users' lifetime spend changes."""
    sources = Sources(spark, data_dir)
    return segment_migration(sources.sales, sources.users, first_month, last_month)
