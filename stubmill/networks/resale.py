"""Resale chains: trace tickets through successive owners."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct

from stubmill.operators.graphs import find_roots
from stubmill.operators.joins import lookup
from stubmill.operators.ordering import as_of_join
from stubmill.operators.scratch import materialize, materialize_for_size_stats
from stubmill.quality.checks import Unique
from stubmill.sources import Sources

_REQUIRED_COLUMNS = ("event_id", "seller_id", "buyer_id", "sale_at")


def get_unambiguous_sales(sales: DataFrame) -> DataFrame:
    """Deduplicate sales by id, dropping ids with conflicting rows or a null event, seller, buyer or timestamp.

    Duplicate ids are found first, so that only their rows are shuffled with all columns.
    """
    duplicate_ids = materialize_for_size_stats(
        Unique("sale_id").offending_values(sales, {}).select("sale_id")
    )
    deduplicated = (
        lookup(sales, duplicate_ids, "sale_id", "semi")
        .groupBy("sale_id")
        .agg(
            F.min(struct(*sales.columns)).alias("least"),
            F.max(struct(*sales.columns)).alias("greatest"),
        )
        .filter(col("least") == col("greatest"))
        .select("least.*")
    )
    return (
        lookup(sales, duplicate_ids, "sale_id", "anti")
        .unionByName(deduplicated)
        .dropna(subset=_REQUIRED_COLUMNS)
    )


def build_resale_chains(sales: DataFrame) -> DataFrame:
    """Return each resale with its parent sale, its chain's original sale and the per-ticket markup over the original.

    A sale's parent is the seller's most recent prior purchase for the same event.
    """
    unit_price = "IF(price_paid > 0 AND quantity_sold > 0, double(price_paid) / quantity_sold, NULL) AS unit_price"
    valid_sales = materialize(
        get_unambiguous_sales(sales).selectExpr(
            "sale_id", *_REQUIRED_COLUMNS, unit_price
        )
    )
    seller_sales, purchases = (
        valid_sales.withColumnRenamed(column, "user_id")
        for column in ("seller_id", "buyer_id")
    )
    parents = as_of_join(
        seller_sales, purchases, ["event_id", "user_id"], "sale_at", "sale_id"
    )
    lineage = find_roots(parents.toDF("node", "parent")).toDF(
        "sale_id", "parent_sale_id", "origin_sale_id", "depth"
    )
    origins = valid_sales.selectExpr(
        "sale_id AS origin_sale_id", "unit_price AS origin_price"
    )
    return (
        lookup(lineage, origins, "origin_sale_id", "inner")
        .join(valid_sales, "sale_id")
        .withColumn("markup", col("unit_price") / col("origin_price"))
        .select(
            "sale_id", "event_id", "parent_sale_id", "origin_sale_id", "depth", "markup"
        )
    )


def resale_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace resold tickets back to their original sale and compute the markup at each resale."""
    return build_resale_chains(Sources(spark, data_dir).sales)
