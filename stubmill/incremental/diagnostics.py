"""Drift and late-arrival diagnostics for tuning the lookback window of incremental loads."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, lit, when

from stubmill.functions.amounts import total, sum_or_zero
from stubmill.functions.times import whole_periods_between
from stubmill.incremental.loading import LOOKBACK_WINDOW
from stubmill.models.marts import SALES_FACT
from stubmill.operators.changes import get_latest_per_key, newer_than
from stubmill.operators.joins import lookup, filter_by_keys
from stubmill.sources import Sources
from stubmill.warehouse import Warehouse


def detect_drift(fact: DataFrame, source: DataFrame) -> DataFrame:
    """Return sales whose row count, price or commission differs between the fact table and its source.

    Both sides are unioned and aggregated together, which requires a single shuffle of four columns.
    """
    columns = ("sale_id", "price_paid", "commission")
    combined = fact.select(*columns, lit(True).alias("in_fact")).union(
        source.select(*columns, lit(False))
    )
    side_filters = {"fact": col("in_fact"), "source": ~col("in_fact")}
    totals = combined.groupBy("sale_id").agg(
        *(
            count_if(condition).alias(f"{side}_rows")
            for side, condition in side_filters.items()
        ),
        *(
            total(when(condition, col(amount_col))).alias(f"{side}_{amount_col}")
            for amount_col in ("price_paid", "commission")
            for side, condition in side_filters.items()
        ),
    )
    totals_match = " AND ".join(
        f"fact_{name} <=> source_{name}"
        for name in ("rows", "price_paid", "commission")
    )
    drift_type = "CASE WHEN fact_rows = 0 THEN 'missing' WHEN source_rows = 0 THEN 'deleted' ELSE 'stale' END AS drift"
    return totals.filter(f"NOT ({totals_match})").selectExpr(
        "sale_id", drift_type, *totals.columns[1:]
    )


def simulate_incremental_drift(
    sales: DataFrame, changes: DataFrame, overlap: timedelta = LOOKBACK_WINDOW
) -> DataFrame:
    """Compute the drift that would remain after one incremental run, without writing a fact table.

    The comparison is limited to the sales that can drift: those that changed, and those for which the
    run selects only some rows, so that the upsert drops the rest.
    """
    watermark = sales.agg(F.max("sale_at")).first()[0]
    lower_bound = watermark - overlap if watermark else None
    latest_changes = get_latest_per_key(
        changes.select("change_no", *sales.columns), "sale_id", "change_no"
    ).drop("change_no")
    changed_ids = changes.select("sale_id").distinct()
    original = filter_by_keys(
        sales,
        changed_ids.union(newer_than(sales, "sale_at", lower_bound).select("sale_id")),
        "sale_id",
    )
    source = lookup(original, changed_ids, "sale_id", "anti").unionByName(
        latest_changes
    )
    batch = newer_than(source, "sale_at", lower_bound)
    fact = lookup(
        original, batch.select("sale_id").distinct(), "sale_id", "anti"
    ).unionByName(batch)
    return detect_drift(fact, source)


def summarize_arrival_delays(changes: DataFrame, sales: DataFrame) -> DataFrame:
    """Aggregate new sales and corrections by arrival delay in whole days.

    ``covered_share`` is the cumulative share of changes of each ``kind`` that arrived within ``days_late`` days.
    """
    distinct_changes = changes.select(
        "change_no", "sale_id", "arrived_at", "sale_at", "price_paid"
    ).distinct()
    first_changes = changes.groupBy("sale_id").agg(
        F.min("change_no").alias("change_no")
    )
    existing_ids = (
        filter_by_keys(sales, changes, "sale_id").select("sale_id").distinct()
    )
    inserts = first_changes.join(existing_ids, "sale_id", "anti").select(
        "change_no", lit("new").alias("kind")
    )

    delay_days = whole_periods_between("sale_at", "arrived_at", timedelta(days=1))
    days_late = (
        when(delay_days < 0, 0).otherwise(delay_days).cast("int").alias("days_late")
    )
    profile = (
        distinct_changes.join(inserts, "change_no", "left")
        .groupBy(coalesce("kind", lit("correction")).alias("kind"), days_late)
        .agg(
            count("*").alias("changes"),
            sum_or_zero("price_paid").alias("gross_revenue"),
        )
    )
    dated_count = F.sum(when(col("days_late").isNotNull(), col("changes")))
    window = Window.partitionBy("kind")
    return profile.withColumn(
        "covered_share",
        dated_count.over(window.orderBy("days_late")) / dated_count.over(window),
    )


def fct_sales_drift_report(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """List sales that differ between the fact table and its source, to decide when a full refresh is needed.

    Uses the stored fact table if ``warehouse_dir`` is given; otherwise simulates one incremental run.
    """
    sources = Sources(spark, data_dir)
    if warehouse_dir:
        return detect_drift(
            Warehouse(spark, warehouse_dir).read(SALES_FACT), sources.current_sales()
        )
    return simulate_incremental_drift(sources.sales, sources.sale_changes)


def late_arrival_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report arrival delays of new sales and corrections, to size the incremental lookback window."""
    sources = Sources(spark, data_dir)
    return summarize_arrival_delays(sources.sale_changes, sources.sales)
