"""Personalized recommendations based on each user's taste (inferred preferred category).

An event's score for a user is the product of three factors learned from purchase history: the event's
current demand, the affinity of the user's taste for its category, and the home-state lift.
Users with the same taste and state share a ranking, which avoids scoring every user-event pair.
"""

from __future__ import annotations

from collections import Counter
from dataclasses import dataclass
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count_if,
    datediff,
    expr,
    least,
    lit,
    when,
)

from stubmill.functions.times import moment
from stubmill.learning.registry import ModelRegistry
from stubmill.models.intermediate import with_category, with_venue
from stubmill.operators.joins import lookup, lookup_small
from stubmill.operators.scratch import materialize
from stubmill.operators.shortlists import recommend_top_unseen
from stubmill.session import run_concurrently, create_local_df
from stubmill.sources import Sources
from stubmill.sources.tables import TASTES
from stubmill.warehouse import TableSpec, Warehouse

JOB = "personal_event_recommendations"
RECOMMENDATIONS = TableSpec("recommendations", "personal")
USER_TASTES = TableSpec("models", "user_tastes")
TASTE_AFFINITY = TableSpec("models", "taste_affinity")
EVENT_DEMAND = TableSpec("models", "event_demand")

# Buyers within this window before the cutoff drive an event's current demand; earlier buyers are down-weighted.
RECENCY_WINDOW = timedelta(days=28)
EARLIER_BUYER_WEIGHT = 0.05
# Demand is prorated for events with fewer than this many selling days left after the cutoff.
SELLING_DAYS = 21
# Weight of a user's stated preferences, as an equivalent number of purchases.
PROFILE_WEIGHT = 1.5
NO_CATEGORY = -1


@dataclass(frozen=True)
class TasteModel:
    """``tastes``: user_id, state, taste. ``affinity``: taste, category_id, lift. ``demand``: one row per candidate."""

    tastes: DataFrame
    affinity: DataFrame
    demand: DataFrame
    home_lift: float


def build_purchase_history(sources: Sources, cutoff: datetime) -> DataFrame:
    """Return one row per known user and known event purchased before the cutoff, with user and event attributes."""
    purchases = (
        sources.sales.filter(col("sale_at") < moment(cutoff))
        .groupBy(col("buyer_id").alias("user_id"), "event_id")
        .agg(bool_or(col("sale_at") >= moment(cutoff - RECENCY_WINDOW)).alias("recent"))
    )
    likes_bitmask = " + ".join(
        f"IF(likes_{taste}, {1 << bit}, 0)" for bit, taste in enumerate(TASTES)
    )
    enriched = lookup(
        purchases,
        sources.users.selectExpr("user_id", "state", f"{likes_bitmask} AS profile"),
        "user_id",
        "inner",
    )
    enriched = lookup(
        enriched,
        sources.events.select("event_id", "category_id", "venue_id", "start_at"),
        "event_id",
        "inner",
    )
    return with_venue(
        with_category(enriched, sources.categories), sources.venues
    ).selectExpr(
        "user_id",
        "state",
        "profile",
        "event_id",
        "venue_state",
        "start_at",
        "recent",
        f"coalesce(category_id, {NO_CATEGORY}) AS category_id",
    )


def _compute_event_demand(history: DataFrame, cutoff: datetime) -> DataFrame:
    days_left = datediff(col("start_at").cast("date"), lit(cutoff.date())) + 1
    weighted_buyers = count_if("recent") + F.count("*") * EARLIER_BUYER_WEIGHT
    return (
        history.filter(col("start_at") >= moment(cutoff))
        .groupBy("event_id", "category_id", "venue_state", "start_at")
        .agg(
            F.count("*").alias("buyers"),
            (weighted_buyers * least(days_left / SELLING_DAYS, lit(1.0))).alias(
                "demand"
            ),
        )
        .drop("start_at")
    )


def _infer_user_tastes(history: DataFrame) -> DataFrame:
    """Infer each user's taste as the highest-weighted category across their purchases and stated preferences.

    Preferences add weight to the top category among users with the same profile, scaled by its purchase share.
    """
    profile_counts = history.groupBy("profile", "category_id").count()
    profile_priors = profile_counts.groupBy("profile").agg(
        expr("max(struct(count, category_id)).category_id AS liked"),
        (F.max("count") / F.sum("count") * PROFILE_WEIGHT).alias("conviction"),
    )
    user_counts = history.groupBy("user_id", "state", "profile", "category_id").count()
    category_weights = lookup(
        user_counts, profile_priors, "profile", "inner"
    ).selectExpr(
        "user_id",
        "state",
        "explode(array(struct(count + IF(category_id = liked, conviction, 0) AS weight, category_id), "
        "struct(conviction AS weight, liked AS category_id))) AS evidence",
    )
    return category_weights.groupBy("user_id", "state").agg(
        expr("max(evidence).category_id AS taste")
    )


def _compute_affinity(history: DataFrame, tastes: DataFrame) -> DataFrame:
    """Compute the purchase lift of every taste-category pair relative to all users.

    There is one taste per category, so the counts are small enough to collect and smooth on the driver.
    """
    with_taste = lookup(history, tastes.select("user_id", "taste"), "user_id", "inner")
    counts_df = with_taste.groupBy("taste", "category_id").count()
    counts = {
        (taste, category): count for taste, category, count in counts_df.collect()
    }
    taste_totals = Counter()
    category_totals = Counter()
    for (taste, category), count in counts.items():
        taste_totals[taste] += count
        category_totals[category] += count
    lifts = [
        (
            taste,
            category,
            (counts.get((taste, category), 0) + 1)
            / (taste_total * category_total / taste_totals.total() + 1),
        )
        for taste, taste_total in taste_totals.items()
        for category, category_total in category_totals.items()
    ]
    return create_local_df(
        history.sparkSession, lifts, "taste bigint, category_id bigint, lift double"
    )


def _compute_home_state_lift(history: DataFrame) -> float:
    """Compute the ratio of observed home-state purchases to those expected by chance, with a minimum of 1."""
    with_states = history.dropna(subset=["state", "venue_state"])
    state_counts = (
        with_states.selectExpr(
            "state = venue_state AS at_home",
            "posexplode(array(state, venue_state)) AS (hosts, place)",
        )
        .groupBy("place")
        .agg(
            expr("count_if(hosts = 0) AS bought"),
            expr("count_if(hosts = 1) AS hosted"),
            count_if("at_home").alias("at_home"),
        )
    )
    observed, expected = state_counts.selectExpr(
        "sum(at_home) / 2",
        "try_divide(sum(CAST(bought AS DECIMAL(19)) * hosted), sum(bought))",
    ).first()
    return max(1.0, ((observed or 0) + 1) / (float(expected or 0) + 1))


def train_model(
    warehouse: Warehouse, history: DataFrame, cutoff: datetime
) -> TasteModel:
    """Train the model on the purchase history and publish its tables."""

    def publish_tastes_and_affinity() -> tuple[DataFrame, DataFrame]:
        tastes = warehouse.publish(USER_TASTES, _infer_user_tastes(history))
        return tastes, warehouse.publish(
            TASTE_AFFINITY, _compute_affinity(history, tastes)
        )

    (tastes, affinity), demand, home_lift = run_concurrently(
        warehouse.spark,
        [
            publish_tastes_and_affinity,
            lambda: warehouse.publish(
                EVENT_DEMAND, _compute_event_demand(history, cutoff)
            ),
            lambda: _compute_home_state_lift(history),
        ],
    )
    return TasteModel(tastes, affinity, demand, home_lift)


def recommend(model: TasteModel, purchases: DataFrame, count: int) -> DataFrame:
    """Recommend unpurchased events from two rankings for each user's taste: all events and home-state events."""

    def explode_areas(df: DataFrame, state_column: str) -> DataFrame:
        return df.withColumn(
            "area",
            expr(
                f"explode(array_compact(array('anywhere', concat('in ', {state_column}))))"
            ),
        )

    candidates = lookup_small(model.demand, model.affinity, "category_id", "inner")
    scored = explode_areas(candidates, "venue_state").withColumn(
        "score",
        col("demand")
        * col("lift")
        * when(col("area") == "anywhere", 1.0).otherwise(model.home_lift),
    )
    user_areas = explode_areas(model.tastes, "state").drop("state")
    return recommend_top_unseen(
        scored, user_areas, purchases, ["taste", "area"], "user_id", "event_id", count
    )


def recommend_most_popular(
    model: TasteModel, users: DataFrame, purchases: DataFrame, count: int
) -> DataFrame:
    """Return the popularity baseline: each user's unpurchased candidate events with the most buyers."""
    scored = model.demand.selectExpr("0 AS list", "event_id", "buyers AS score")
    return recommend_top_unseen(
        scored,
        users.selectExpr("user_id", "0 AS list"),
        purchases,
        ["list"],
        "user_id",
        "event_id",
        count,
    )


def _count_users_with_hits(recommendations: DataFrame, holdout: DataFrame) -> int:
    return (
        recommendations.join(holdout, ["user_id", "event_id"], "semi")
        .select("user_id")
        .distinct()
        .count()
    )


def personal_event_recommendations(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    cutoff: datetime = datetime(2026, 2, 1),
    count: int = 10,
) -> DataFrame:
    """Train on the purchases before ``cutoff`` and recommend ``count`` upcoming events to each buyer.

    Later sales are a holdout set, used only to report the hit rate against a popularity baseline.
    """
    sources = Sources(spark, data_dir)
    warehouse = Warehouse(spark, warehouse_dir)
    history = materialize(build_purchase_history(sources, cutoff))
    model = train_model(warehouse, history, cutoff)
    purchases = history.filter(col("start_at") >= moment(cutoff)).select(
        "user_id", "event_id"
    )
    holdout_sales = sources.sales.filter(col("sale_at") >= moment(cutoff))
    holdout = holdout_sales.selectExpr("buyer_id AS user_id", "event_id").distinct()

    def publish_and_evaluate() -> int:
        return _count_users_with_hits(
            warehouse.publish(RECOMMENDATIONS, recommend(model, purchases, count)),
            holdout,
        )

    def evaluate_baseline() -> tuple[int, int]:
        eval_users = materialize(
            model.tastes.select("user_id").join(
                holdout.select("user_id").distinct(), "user_id", "semi"
            )
        )
        return eval_users.count(), _count_users_with_hits(
            recommend_most_popular(model, eval_users, purchases, count), holdout
        )

    hits, (n_eval_users, baseline_hits) = run_concurrently(
        spark, [publish_and_evaluate, evaluate_baseline]
    )
    ModelRegistry(warehouse, JOB).record(
        {"cutoff": cutoff, "home_lift": model.home_lift},
        judged_users=n_eval_users,
        hit_rate=hits / n_eval_users if n_eval_users else None,
        popularity_hit_rate=baseline_hits / n_eval_users if n_eval_users else None,
    )
    return warehouse.read(RECOMMENDATIONS)
