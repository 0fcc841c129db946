"""Reconciliation of sales against their listings."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit

from stubmill.operators.joins import lookup
from stubmill.operators.scratch import materialize, materialize_for_size_stats
from stubmill.sources import Sources


class _MatchRule(NamedTuple):
    """SQL expressions for a value that must match between a sale and its listing.

    ``offered`` is the listing's value and ``claimed`` is the sale's. A sale is compared only if ``stated`` is true.
    """

    name: str
    offered: str
    claimed: str
    stated: str

    @property
    def flag(self) -> str:
        return f"{self.name}_differs"


# Prices are compared in cents per ticket. A price that does not divide evenly yields null and matches no listing.
_CENTS_PAID = "CAST(price_paid * 100 AS BIGINT)"
_PRICE_RULE = _MatchRule(
    "price",
    offered="CAST(price_per_ticket * 100 AS BIGINT)",
    claimed=f"IF(try_mod({_CENTS_PAID}, quantity_sold) = 0, {_CENTS_PAID} DIV quantity_sold, NULL)",
    stated="price_paid IS NOT NULL AND quantity_sold IS NOT NULL",
)
_MATCH_RULES = (
    _MatchRule(
        "seller",
        offered="seller_id",
        claimed="seller_id",
        stated="seller_id IS NOT NULL",
    ),
    _MatchRule(
        "event", offered="event_id", claimed="event_id", stated="event_id IS NOT NULL"
    ),
    _PRICE_RULE,
)
_FLAGS = (
    "unknown_listing",
    "seller_differs",
    "event_differs",
    "sold_before_listed",
    "price_differs",
)


def _is_mismatch(precondition: str, match_condition: str) -> Column:
    return expr(
        f"listed IS NOT NULL AND {precondition} AND ({match_condition}) IS NOT TRUE"
    )


def _find_mismatch_candidates(sales: DataFrame, listing_values: DataFrame) -> DataFrame:
    """Return sales that fail against their listing's min/max summary, with their comparison values and flags."""
    summary = listing_values.groupBy("listing_id").agg(
        lit(True).alias("listed"),
        F.min("listed_at").alias("listed_at"),
        *(F.min(rule.name).alias(f"least_{rule.name}") for rule in _MATCH_RULES),
        *(F.max(rule.name).alias(f"greatest_{rule.name}") for rule in _MATCH_RULES),
    )
    match_conditions = {
        rule: f"{rule.name} IN (least_{rule.name}, greatest_{rule.name})"
        for rule in _MATCH_RULES
    }
    match_conditions[
        _PRICE_RULE
    ] += " OR (quantity_sold = 0 AND price_paid = 0 AND least_price IS NOT NULL)"
    flags = {
        "unknown_listing": col("listed").isNull(),
        "sold_before_listed": _is_mismatch(
            "sale_at IS NOT NULL", "listed_at <= sale_at"
        ),
        **{
            rule.flag: _is_mismatch(rule.stated, match_conditions[rule])
            for rule in _MATCH_RULES
        },
    }
    sale_values = {rule.name: expr(rule.claimed) for rule in _MATCH_RULES}
    return (
        lookup(
            sales.filter(col("listing_id").isNotNull()).withColumns(sale_values),
            summary,
            "listing_id",
        )
        .withColumns(flags)
        .filter(" OR ".join(_FLAGS))
        .select("sale_id", "listing_id", *sale_values, *_FLAGS)
    )


def find_mismatched_sales(sales: DataFrame, listings: DataFrame) -> DataFrame:
    """Return sales whose listing is unknown, postdates them, or has no row with the same seller, event or price.

    A listing id can have any number of duplicates, so a direct join could fan out. Sales are joined to one
    summary row per id instead, which resolves nearly all of them. The remaining candidates are then looked
    up by listing id and value, in case they match a value between the min and max.
    """
    listing_values = listings.select(
        "listing_id",
        "listed_at",
        *(expr(rule.offered).alias(rule.name) for rule in _MATCH_RULES),
    )
    candidates = materialize(_find_mismatch_candidates(sales, listing_values))
    candidate_listings = lookup(
        listing_values, candidates.select("listing_id").distinct(), "listing_id", "semi"
    )
    distinct_listings = materialize_for_size_stats(
        candidate_listings.drop("listed_at").distinct()
    )
    for rule in _MATCH_RULES:
        valid_values = distinct_listings.select(
            "listing_id", rule.name, lit(True).alias("fits")
        ).distinct()
        joined = lookup(candidates, valid_values, ["listing_id", rule.name])
        candidates = joined.withColumn(
            rule.flag, col(rule.flag) & col("fits").isNull()
        ).drop("fits")
    return candidates.filter(" OR ".join(_FLAGS)).select(
        "sale_id", "listing_id", *_FLAGS
    )


def check_sales_against_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the sales whose listing is unknown or inconsistent on seller, event, time or price."""
    sources = Sources(spark, data_dir)
    return find_mismatched_sales(sources.sales, sources.listings)
