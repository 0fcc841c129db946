"""Incremental refresh of the weekly category mart from the change log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from stubmill.models.intermediate import (
    with_calendar,
    with_event_category,
    with_revenue,
)
from stubmill.models.marts import (
    CATEGORY_WEEK_KEYS,
    SALES_BY_CATEGORY,
    sales_by_category,
)
from stubmill.operators.changes import apply_changes, get_latest_per_key
from stubmill.operators.joins import lookup, filter_by_keys, filter_by_ranges
from stubmill.operators.scratch import materialize
from stubmill.sources import Sources
from stubmill.warehouse import TableSpec, Warehouse
from stubmill.warehouse.namespaces import STATE_NAMESPACE

GROUPS_WITH_CHANGES = TableSpec(STATE_NAMESPACE, "category_groups_with_changes")


def _with_group_columns(sales: DataFrame, sources: Sources) -> DataFrame:
    return with_calendar(
        with_event_category(with_revenue(sales), sources.events, sources.categories),
        sources.dates,
    )


def _get_distinct_groups(sales: DataFrame, sources: Sources) -> DataFrame:
    return _with_group_columns(sales, sources).select(*CATEGORY_WEEK_KEYS).distinct()


def refresh_category_mart(
    warehouse: Warehouse, sources: Sources, changes: DataFrame
) -> DataFrame:
    """Recompute the old and new groups of changed sales; return the mart with a ``refreshed`` flag.

    ``changes`` is the full change log since the sales extract. Affected groups are recomputed rather than
    adjusted by deltas, so the refresh is idempotent. Only the booking dates that they span are read.
    """
    mart = warehouse.table(SALES_BY_CATEGORY)
    if not mart.exists():
        mart.replace(sales_by_category(_with_group_columns(sources.sales, sources)))

    changes = changes.select("change_no", *sources.sales.columns)
    # Record the groups containing changed sales before writing the mart, and prune old entries only afterwards,
    # so that a sale that changes group again is removed from its previous one even after an interrupted refresh.
    state_table = warehouse.table(GROUPS_WITH_CHANGES)
    state_table.append(
        _get_distinct_groups(
            get_latest_per_key(changes, "sale_id", "change_no"), sources
        )
    )
    original_groups = _get_distinct_groups(
        filter_by_keys(sources.sales, changes, "sale_id"), sources
    )
    affected_groups = materialize(original_groups.union(state_table.read()).distinct())

    weeks = affected_groups.select(
        col("sale_year").alias("year"), col("sale_week").alias("week")
    ).distinct()
    days = lookup(sources.dates, weeks, ["year", "week"], "semi", null_safe=True)
    sales = apply_changes(sources.sales, changes, "sale_id", "change_no")
    if weeks.filter("year IS NULL AND week IS NULL").isEmpty():
        sales = filter_by_ranges(sales, days, "date_id")
    affected_sales = lookup(
        _with_group_columns(sales, sources),
        affected_groups,
        CATEGORY_WEEK_KEYS,
        "semi",
        null_safe=True,
    )
    mart.upsert(
        sales_by_category(affected_sales),
        CATEGORY_WEEK_KEYS,
        also_remove=affected_groups,
    )
    state_table.replace(state_table.read_last_append())

    result = lookup(
        mart.read(),
        affected_groups.withColumn("refreshed", lit(True)),
        CATEGORY_WEEK_KEYS,
        null_safe=True,
    )
    return result.fillna({"refreshed": False})


def mart_sales_by_category_refresh(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Refresh the weekly category mart from the change log and flag the affected groups."""
    sources = Sources(spark, data_dir)
    return refresh_category_mart(
        Warehouse(spark, warehouse_dir), sources, sources.sale_changes
    )
