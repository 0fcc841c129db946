"""Recommendations that need no training: popularity within a segment and co-purchase similarity."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from stubmill.functions.times import moment
from stubmill.models.intermediate import user_stats_from_sources
from stubmill.models.marts import user_segments
from stubmill.operators.joins import lookup
from stubmill.operators.overlap import find_most_similar_sets
from stubmill.operators.scratch import materialize
from stubmill.operators.shortlists import recommend_top_unseen
from stubmill.session import run_concurrently
from stubmill.sources import Sources
from stubmill.warehouse import TableSpec, Warehouse

SEGMENT_RECOMMENDATIONS = TableSpec("recommendations", "by_segment")
SEGMENTS = ("buyer_segment", "seller_segment", "interest_segment")


def get_distinct_purchases(
    sales: DataFrame, users: DataFrame, events: DataFrame
) -> DataFrame:
    """Return distinct (``user_id``, ``event_id``) pairs, restricted to the given users and events."""
    purchases = sales.select("event_id", col("buyer_id").alias("user_id"))
    event_purchases = lookup(
        purchases, events.select("event_id"), "event_id", "semi"
    ).distinct()
    return lookup(event_purchases, users.select("user_id"), "user_id", "semi")


def recommend_by_segment(
    segments: DataFrame, purchases: DataFrame, count: int = 5
) -> DataFrame:
    """Return each user's top ``count`` unpurchased events, ranked by buyers who share all three of their segments."""
    segmented_purchases = lookup(purchases, segments, "user_id", "inner")
    segment_scores = segmented_purchases.groupBy(*SEGMENTS, "event_id").agg(
        F.count("*").alias("score")
    )
    recommendations = recommend_top_unseen(
        segment_scores, segments, purchases, SEGMENTS, "user_id", "event_id", count
    )
    return recommendations.withColumnRenamed("score", "peer_buyers")


def segment_event_recommendations(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    upcoming_from: datetime = datetime(2026, 3, 1),
) -> DataFrame:
    """Recommend to each user the upcoming events most popular among users in the same segments."""
    sources = Sources(spark, data_dir)
    upcoming_events = sources.events.filter(col("start_at") >= moment(upcoming_from))
    segments, purchases = run_concurrently(
        spark,
        [
            lambda: materialize(
                user_segments(user_stats_from_sources(sources)).select(
                    "user_id", *SEGMENTS
                )
            ),
            lambda: materialize(
                get_distinct_purchases(sources.sales, sources.users, upcoming_events)
            ),
        ],
    )
    return Warehouse(spark, warehouse_dir).publish(
        SEGMENT_RECOMMENDATIONS, recommend_by_segment(segments, purchases)
    )


def event_co_purchases(spark: SparkSession, data_dir: str, count: int = 5) -> DataFrame:
    """Return the ``count`` most similar events for each event, based on buyer overlap."""
    sources = Sources(spark, data_dir)
    purchases = get_distinct_purchases(sources.sales, sources.users, sources.events)
    similar_events = find_most_similar_sets(
        purchases.selectExpr("event_id AS id", "user_id AS member"), count
    )
    return similar_events.toDF(
        "event_id", "position", "other_event_id", "shared_buyers", "similarity"
    )
