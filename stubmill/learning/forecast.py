"""Short-term daily revenue forecasts per category group."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    avg,
    col,
    date_add,
    explode,
    expr,
    lit,
    median,
    try_divide,
    when,
)

from stubmill.functions.amounts import sum_or_zero
from stubmill.functions.times import moment
from stubmill.learning.registry import ModelRegistry
from stubmill.models.intermediate import with_event_category
from stubmill.operators.scratch import materialize
from stubmill.quality.suites import CATEGORY_GROUPS
from stubmill.sources import Sources
from stubmill.warehouse import TableSpec, Warehouse

FORECAST = TableSpec("predictions", "category_revenue")

HORIZON_DAYS = 28
LEVEL_DAYS = 28


def daily_revenue(sources: Sources, start: date) -> DataFrame:
    """Aggregate revenue by category group and day, for all history before ``start`` and the forecast horizon.

    Days without sales are zero-filled. Older weeks with no sales are omitted, as they carry no day-of-week signal.
    """
    sales = sources.sales.filter(
        col("sale_at") < moment(start + timedelta(days=HORIZON_DAYS))
    )
    daily_totals = materialize(
        with_event_category(sales, sources.events, sources.categories)
        .filter(col("category_group").isin(*CATEGORY_GROUPS))
        .groupBy("category_group", col("sale_at").cast("date").alias("sale_date"))
        .agg(sum_or_zero("price_paid").alias("revenue"))
    )
    required_weeks = sources.spark.range(
        -LEVEL_DAYS // 7, HORIZON_DAYS // 7, numPartitions=1
    )
    weeks = (
        daily_totals.selectExpr(
            f"floor(datediff(sale_date, DATE '{start}') / 7) AS week"
        )
        .union(required_weeks)
        .distinct()
    )
    date_spine = weeks.selectExpr(
        "explode(sequence(7 * week, 7 * week + 6)) AS day"
    ).select(
        explode(lit(list(CATEGORY_GROUPS))).alias("category_group"),
        date_add(lit(start), col("day").cast("int")).alias("sale_date"),
    )
    holidays = (
        sources.dates.filter("is_holiday")
        .select(col("date").alias("sale_date"), "is_holiday")
        .distinct()
    )
    return (
        daily_totals.unionByName(date_spine, allowMissingColumns=True)
        .groupBy("category_group", "sale_date")
        .agg(sum_or_zero("revenue").alias("revenue"))
        .join(holidays, "sale_date", "left")
    )


def forecast(daily_totals: DataFrame, start: date) -> DataFrame:
    """Forecast daily revenue from ``start`` as each group's recent level times a seasonal factor.

    There is one factor per day of the week and one for holidays, based on the ratio of daily revenue to
    that week's mean. Factors and levels are medians, so they are robust to outliers such as a mistyped price.
    """
    days = daily_totals.selectExpr(
        "*",
        f"datediff(DATE '{start}', sale_date) AS days_ago",
        "IF(is_holiday, 0, dayofweek(sale_date)) AS kind",
    )
    revenue = col("revenue").cast("double")
    weekly_mean = avg(revenue).over(
        Window.partitionBy("category_group", expr("(days_ago - 1) DIV 7"))
    )
    ratios = days.filter("days_ago > 0").select(
        "kind", try_divide(revenue, weekly_mean).alias("ratio")
    )
    seasonal_factors = ratios.groupBy("kind").agg(median("ratio").alias("typical"))

    window = Window.partitionBy("category_group")
    recent_revenue = when(col("days_ago").between(1, LEVEL_DAYS), revenue)
    return (
        days.filter(col("days_ago") <= LEVEL_DAYS)
        .join(seasonal_factors, "kind", "left")
        .withColumn("factor", expr("IF(typical > 0, typical, 1D)"))
        .withColumns(
            {
                "baseline": avg(recent_revenue).over(window),
                "level": median(recent_revenue / col("factor")).over(window),
            }
        )
        .filter("days_ago <= 0")
        .selectExpr(
            "category_group",
            "sale_date",
            "revenue AS actual_revenue",
            "baseline AS baseline_revenue",
            "greatest(level * factor, 0D) AS forecast_revenue",
        )
    )


def category_revenue_forecast(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    start: date = date(2026, 2, 1),
) -> DataFrame:
    """Forecast four weeks of daily revenue per category group from all sales before ``start``.

    The output includes actuals. Absolute error is recorded for the forecast and a trailing four-week mean baseline.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    daily_totals = materialize(daily_revenue(Sources(spark, data_dir), start))
    predictions = warehouse.publish(FORECAST, forecast(daily_totals, start))
    errors = predictions.selectExpr(
        *(
            f"sum(abs({name}_revenue - actual_revenue)) AS {name}_error"
            for name in ("forecast", "baseline")
        )
    )
    ModelRegistry(warehouse, FORECAST.name).record(
        {"start": start}, **errors.first().asDict()
    )
    return predictions
