"""Revenue over time and by category."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    explode,
    expr,
    lit,
    sequence,
    when,
    year,
)

from stubmill.functions.amounts import (
    MONEY_TOTAL,
    net_revenue,
    safe_divide,
    total,
    sum_or_zero,
)
from stubmill.models.intermediate import with_calendar, with_event_category
from stubmill.operators.counting import rollup_with_distinct
from stubmill.operators.scratch import materialize
from stubmill.sources import Sources

ROLLUP_LEVELS = ("sale_year", "category_group", "category_name")
LEVEL_NAMES = ("total", "year", "group", "category")


def rollup(sales: DataFrame) -> DataFrame:
    """Roll up sales, buyers and revenue by year and category; ``level`` distinguishes subtotals from null groups."""
    with_revenue = sales.withColumns(
        {"gross_revenue": col("price_paid"), "net_revenue": net_revenue()}
    )
    distinct_cols = {"total_sales": "sale_id", "buyers": "buyer_id"}
    sum_cols = ("gross_revenue", "net_revenue")
    return rollup_with_distinct(
        with_revenue, ROLLUP_LEVELS, distinct_cols, sum_cols
    ).select(
        lit(list(LEVEL_NAMES))[col("depth")].alias("level"),
        *ROLLUP_LEVELS,
        *distinct_cols,
        *(col(name).cast(MONEY_TOTAL) for name in sum_cols),
    )


def daily_trend(sales: DataFrame, dates: DataFrame) -> DataFrame:
    """Return daily metrics with rolling 7-day and year-to-date revenue, filling gaps between sale dates.

    Each day's row is exploded to that date and the next seven, so the rolling sum and the
    week-over-week comparison need only a grouped aggregation.
    """
    totals_by_date_id = sales.groupBy("date_id").agg(
        count("*").alias("sales"),
        total("price_paid").alias("gross"),
        total(net_revenue()).alias("net"),
    )
    with_dates = with_calendar(totals_by_date_id, dates).filter(
        col("sale_date").isNotNull()
    )
    daily = materialize(with_dates.select("sale_date", "sales", "gross", "net"))
    date_spine = daily.select(
        explode(sequence(F.min("sale_date"), F.max("sale_date"))).alias("sale_date")
    )
    exploded = daily.unionByName(date_spine, allowMissingColumns=True).withColumn(
        "age", expr("explode(sequence(0, 7))")
    )

    def sum_if(condition: str, column: str) -> Column:
        return sum_or_zero(when(expr(condition), col(column)))

    trend = exploded.groupBy(expr("sale_date + age AS sale_date")).agg(
        expr("sum(IF(age = 0, coalesce(sales, 0), NULL)) AS sales"),
        sum_if("age = 0", "gross").alias("gross_revenue"),
        sum_if("age = 0", "net").alias("net_revenue"),
        sum_if("age < 7", "gross").alias("gross_7_days"),
        when(F.max("age") == 7, sum_if("age = 7", "gross")).alias("week_before"),
    )
    ytd_window = Window.partitionBy(year("sale_date")).orderBy("sale_date")
    return trend.filter(col("sales").isNotNull()).select(
        "sale_date",
        "sales",
        "gross_revenue",
        "net_revenue",
        "gross_7_days",
        F.sum("gross_revenue")
        .over(ytd_window)
        .cast(MONEY_TOTAL)
        .alias("gross_year_to_date"),
        safe_divide("gross_revenue", "week_before").alias("vs_last_week"),
    )


def holiday_lift(sales: DataFrame, dates: DataFrame) -> DataFrame:
    """Compare average daily revenue on holidays and non-holidays for each category group.

    The denominator counts days with a sale in any group, so a day without sales in one group lowers its average.
    """
    daily_totals = sales.groupBy("date_id", "category_group").agg(
        total("price_paid").alias("revenue")
    )
    with_holiday_flag = with_calendar(daily_totals, dates).filter(
        col("is_holiday").isNotNull()
    )
    daily = materialize(
        with_holiday_flag.select("date_id", "is_holiday", "category_group", "revenue")
    )
    day_counts = dict(
        daily.groupBy("is_holiday").agg(count_distinct("date_id")).collect()
    )
    day_types = {"holiday": True, "other": False}
    revenue = daily.groupBy("category_group").agg(
        *(
            lit(day_counts.get(flag, 0)).cast("bigint").alias(f"{label}_days")
            for label, flag in day_types.items()
        ),
        *(
            sum_or_zero(when(col("is_holiday") == flag, col("revenue"))).alias(
                f"{label}_revenue"
            )
            for label, flag in day_types.items()
        ),
    )
    averages = {
        f"avg_{label}_revenue": safe_divide(f"{label}_revenue", f"{label}_days")
        for label in day_types
    }
    return revenue.withColumns(averages).withColumn(
        "lift", safe_divide("avg_holiday_revenue", "avg_other_revenue")
    )


def revenue_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue by year, category group and category, with subtotals and a grand total."""
    sources = Sources(spark, data_dir)
    return rollup(
        with_calendar(
            with_event_category(sources.sales, sources.events, sources.categories),
            sources.dates,
        )
    )


def revenue_trend_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily revenue with its rolling 7-day total, year-to-date total and week-over-week ratio."""
    sources = Sources(spark, data_dir)
    return daily_trend(sources.sales, sources.dates)


def holiday_revenue_lift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each category group's average daily revenue on holidays and non-holidays."""
    sources = Sources(spark, data_dir)
    return holiday_lift(
        with_event_category(sources.sales, sources.events, sources.categories),
        sources.dates,
    )
