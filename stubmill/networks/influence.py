"""Seller influence scores based on PageRank over the buyer-to-seller graph."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, expr, lit

from stubmill.operators.graphs import compute_page_rank_weights
from stubmill.operators.joins import lookup
from stubmill.operators.scratch import materialize, materialize_with_metrics
from stubmill.sources import Sources


def compute_influence(sales: DataFrame, damping: float = 0.85) -> DataFrame:
    """Compute PageRank to within 0.1%, treating each purchase as a directed edge from buyer to seller."""
    trades = materialize(
        sales.filter("buyer_id <> seller_id")
        .groupBy(col("buyer_id").alias("source"), col("seller_id").alias("target"))
        .agg(count("*").alias("trades"))
    )
    users, metrics = materialize_with_metrics(
        trades.selectExpr(
            "trades", "posexplode(array(source, target)) AS (sells, user_id)"
        )
        .groupBy("user_id")
        .agg(
            expr("sum(trades * (1 - sells)) AS purchases"),
            expr("sum(trades * sells) AS sales"),
        ),
        expr("count_if(sales = 0) AS only_buying"),
    )
    buyers = users.selectExpr("user_id AS source", "purchases")
    edges = lookup(trades, buyers, "source", "inner").selectExpr(
        "source", "target", "trades / purchases AS share"
    )
    weights = compute_page_rank_weights(edges, damping).withColumnRenamed(
        "node", "user_id"
    )
    total_weight = metrics["only_buying"] + (
        weights.agg(F.sum("weight")).first()[0] or 0.0
    )
    score = coalesce("weight", lit(1.0)) / total_weight
    return users.join(weights, "user_id", "left").select(
        "user_id", "purchases", "sales", score.alias("score")
    )


def seller_influence_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score users by marketplace influence; selling to influential resellers counts more than sales volume."""
    return compute_influence(Sources(spark, data_dir).sales)
