"""Predict which existing buyers will make a repeat purchase."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from stubmill.functions.times import month_start
from stubmill.learning.classifier import train_and_predict
from stubmill.sources import Sources
from stubmill.warehouse import TableSpec, Warehouse

PREDICTIONS = TableSpec("predictions", "repeat_purchases")
HORIZON_MONTHS = 2
LOOKBACK_DAYS = (30, 60, 120, 240)

FEATURES = {
    "purchases": "ln(past_purchases)",
    "days_with_purchases": "ln(active_days)",
    "days_since_last": "log1p(days_since_last)",
    "days_since_first": "log1p(days_since_first)",
    "silence": "days_since_last / (days_since_first + 1)",
    "missed_purchases": "log1p(days_since_last * active_days / (days_since_first - days_since_last + 30))",
    **{f"active_in_{days}_days": f"log1p(active_{days})" for days in LOOKBACK_DAYS},
}


def build_buyer_features(sales: DataFrame, users: DataFrame, cutoff: date) -> DataFrame:
    """Build recency and frequency features and the ``bought_again`` label for known buyers before ``cutoff``."""
    horizon_end = month_start(cutoff, HORIZON_MONTHS)
    daily_purchases = (
        sales.filter(f"sale_at < TIMESTAMP_NTZ '{horizon_end}'")
        .groupBy(
            col("buyer_id").alias("user_id"),
            expr(f"datediff(DATE '{cutoff}', date(sale_at)) AS days_ago"),
        )
        .count()
    )
    buyer_features = daily_purchases.groupBy("user_id").agg(
        expr("sum(IF(days_ago > 0, count, 0)) AS past_purchases"),
        expr("count_if(days_ago > 0) AS active_days"),
        expr("min(IF(days_ago > 0, days_ago, NULL)) AS days_since_last"),
        expr("max(days_ago) AS days_since_first"),
        expr("min(days_ago) <= 0 AS bought_again"),
        *(
            expr(f"count_if(days_ago BETWEEN 1 AND {days}) AS active_{days}")
            for days in LOOKBACK_DAYS
        ),
    )
    return buyer_features.filter("past_purchases > 0").join(users, "user_id", "semi")


def repeat_purchase_model(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    cutoff: date = date(2026, 1, 1),
) -> DataFrame:
    """Predict which buyers purchase again in the two months from ``cutoff``, the first day of a month.

    The model is trained with a cutoff two months earlier, so all training labels are known by ``cutoff``.
    """
    sources = Sources(spark, data_dir)
    warehouse = Warehouse(spark, warehouse_dir)
    training_df = build_buyer_features(
        sources.sales, sources.users, month_start(cutoff, -HORIZON_MONTHS)
    )
    scoring_df = build_buyer_features(sources.sales, sources.users, cutoff)
    columns = ["user_id", "past_purchases", "bought_again"]
    return train_and_predict(
        warehouse,
        PREDICTIONS,
        training_df,
        scoring_df,
        FEATURES,
        "bought_again",
        columns,
    )
