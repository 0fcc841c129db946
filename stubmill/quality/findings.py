"""Diagnostic reports listing the records that fail data quality checks."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit

from stubmill.functions.amounts import net_revenue
from stubmill.models.intermediate import with_category
from stubmill.models.staging import STAGED_SOURCES
from stubmill.operators.joins import lookup
from stubmill.operators.scratch import materialize_for_size_stats
from stubmill.quality.checks import Unique, get_failing_rows, is_positive
from stubmill.quality.suites import (
    CHECKS,
    COMMISSION_BELOW_PRICE,
    KNOWN_CATEGORY_GROUP,
    KNOWN_USERS,
    NO_NEGATIVE_REVENUE,
)
from stubmill.sources import Sources

REVENUE_RULES = {
    "price_not_positive": is_positive("price_paid")[0],
    "revenue_not_positive": is_positive("net_revenue")[0],
    "revenue_negative": NO_NEGATIVE_REVENUE,
    "commission_not_below_price": COMMISSION_BELOW_PRICE,
}


def find_missing_values(
    df: DataFrame, key: str, required_columns: list[str]
) -> DataFrame:
    """Return one row per null value in the required columns, using a single scan."""
    null_exprs = ", ".join(
        f"IF(`{column}` IS NULL, '{column}', NULL)" for column in required_columns
    )
    return df.filter(
        " OR ".join(f"`{column}` IS NULL" for column in required_columns)
    ).selectExpr(
        f"explode(array_compact(array({null_exprs}))) AS column_name",
        f"`{key}` AS row_key",
    )


def find_duplicate_keys(df: DataFrame, key: str) -> DataFrame:
    """Return duplicate keys and whether their rows conflict.

    Duplicates are identified from the key column first, so only their rows are shuffled with all columns.
    """
    duplicate_keys = materialize_for_size_stats(
        Unique(key).offending_values(df, {}).select(key)
    )
    distinct_rows = (
        lookup(df, duplicate_keys, key, "semi")
        .groupBy(*df.columns)
        .agg(count("*").alias("_copies"))
    )
    return distinct_rows.groupBy(col(key).alias("key_value")).agg(
        F.sum("_copies").alias("n_records"),
        count("*").alias("distinct_rows"),
        (count("*") > 1).alias("conflicting"),
    )


def find_invalid_category_groups(
    sales: DataFrame, events: DataFrame, categories: DataFrame
) -> DataFrame:
    """Return category groups outside the accepted values, with counts of affected categories and sales."""
    affected_events = with_category(events, categories).filter(
        KNOWN_CATEGORY_GROUP.is_broken()
    )
    sale_counts = (
        sales.groupBy("event_id")
        .agg(count("*").alias("rows"))
        .join(affected_events, "event_id")
    )
    return _union_by_model(
        {
            "stg_categories": KNOWN_CATEGORY_GROUP.offending_values(categories, {}),
            "fct_sales": sale_counts.groupBy("category_group").agg(
                F.sum("rows").alias("rows")
            ),
        }
    ).toDF("model", "bad_value", "n_records")


def find_sales_with_unknown_users(sales: DataFrame, users: DataFrame) -> DataFrame:
    """Return one row per sale and foreign key (buyer or seller) that references a missing user."""
    orphan_dfs = [
        get_failing_rows(sales, check, {check.parent: users}).select(
            lit(check.column).alias("column_name"),
            col(check.column).alias("missing_user_id"),
            "sale_id",
            "price_paid",
            "sale_at",
        )
        for check in KNOWN_USERS
    ]
    return reduce(DataFrame.union, orphan_dfs)


def find_revenue_violations(sales: DataFrame) -> DataFrame:
    """Return sales that violate a revenue rule, with a flag per rule. A null result is not a violation."""
    amounts = sales.select(
        "sale_id", "price_paid", "commission", net_revenue().alias("net_revenue")
    )
    flags = {
        name: expr(f"coalesce({rule.broken_when}, false)")
        for name, rule in REVENUE_RULES.items()
    }
    return amounts.withColumns(flags).filter(" OR ".join(flags))


def _union_by_model(findings: dict[str, DataFrame]) -> DataFrame:
    labeled_dfs = [
        df.select(lit(model).alias("model"), "*") for model, df in findings.items()
    ]
    return reduce(DataFrame.unionByName, labeled_dfs)


def check_null_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the source rows that fail the staging views' not-null checks."""
    sources = Sources(spark, data_dir)
    findings = {}
    for model, table in STAGED_SOURCES.items():
        required_columns = [
            check.column for check in CHECKS[model] if check.name == "not_null"
        ]
        findings[model] = find_missing_values(
            sources.read(table), table.key, required_columns
        )
    return _union_by_model(findings)


def check_duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """List duplicate sale and listing ids, distinguishing exact duplicates from conflicting versions."""
    sources = Sources(spark, data_dir)
    return _union_by_model(
        {
            "stg_sales": find_duplicate_keys(sources.sales, "sale_id"),
            "stg_listings": find_duplicate_keys(sources.listings, "listing_id"),
        }
    )


def check_accepted_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """List invalid category groups, with counts of affected categories and sales."""
    sources = Sources(spark, data_dir)
    return find_invalid_category_groups(
        sources.sales, sources.events, sources.categories
    )


def check_relationships(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the sales whose buyer or seller is missing from the users table."""
    sources = Sources(spark, data_dir)
    return find_sales_with_unknown_users(sources.sales, sources.users)


def check_revenue_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the sales with an invalid price, commission or net revenue."""
    return find_revenue_violations(Sources(spark, data_dir).sales)
