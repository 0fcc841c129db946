"""Data marts for analysts and dashboards: the sales fact table, the user dimension and four summary tables."""

from __future__ import annotations

from collections.abc import Collection, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from stubmill.functions.amounts import MONEY_TOTAL, mean, safe_divide, total
from stubmill.functions.keys import surrogate_key
from stubmill.functions.segments import buyer_segment, interest_segment, seller_segment
from stubmill.models.intermediate import (
    ENRICHED_COLUMNS,
    SALE_DAY,
    enrich_from_sources,
    user_stats_from_sources,
    with_calendar,
    with_category,
    with_event,
    with_revenue,
    with_venue,
)
from stubmill.operators.counting import aggregate_with_distinct, count_distinct_ids
from stubmill.operators.joins import join_aggregates
from stubmill.sources import Sources
from stubmill.sources.tables import MONEY, SALES, TIME
from stubmill.warehouse import Contract, Table, TableSpec, Warehouse

SALES_FACT_CONTRACT = Contract(
    {
        "fct_sale_sk": "string",
        "sale_id": "bigint",
        "event_id": "bigint",
        "buyer_id": "bigint",
        "seller_id": "bigint",
        "price_paid": MONEY,
        "net_revenue": "decimal(9,2)",
        "category_group": "string",
        "listing_id": "bigint",
        "quantity_sold": "smallint",
        "commission": MONEY,
        "commission_rate": "double",
        "sale_at": TIME,
        "sale_date": "date",
        "sale_year": "smallint",
        "sale_week": "smallint",
        "is_holiday": "boolean",
        "event_name": "string",
        "event_start_at": TIME,
        "category_id": "bigint",
        "category_name": "string",
        "venue_id": "bigint",
        "venue_name": "string",
        "venue_city": "string",
        "venue_seats": "int",
    },
    not_null=("fct_sale_sk",),
    extensible=True,
)

USER_DIMENSION_CONTRACT = Contract(
    {
        "user_id": "bigint",
        "total_purchases": "bigint",
        "total_spent": MONEY_TOTAL,
        "first_name": "string",
        "last_name": "string",
        "city": "string",
        "likes_sports": "boolean",
        "likes_theatre": "boolean",
        "likes_concerts": "boolean",
        "likes_broadway": "boolean",
        "likes_musicals": "boolean",
        "total_sales": "bigint",
        "total_earned": MONEY_TOTAL,
        "total_listings": "bigint",
        "total_listed_value": MONEY_TOTAL,
        "avg_ticket_price": "double",
        "avg_order_value": "double",
        "first_purchase_at": TIME,
        "last_purchase_at": TIME,
    },
    not_null=("user_id", "total_purchases", "total_spent"),
)

# Clustered by day so that an incremental run rewrites only the files for the most recent days.
SALES_FACT = TableSpec(
    "marts",
    "fct_sales",
    SALES_FACT_CONTRACT,
    control_column="net_revenue",
    cluster_by=SALE_DAY,
    arrives_clustered=True,
    time_column="sale_at",
)
USER_DIMENSION = TableSpec(
    "marts", "dim_users", USER_DIMENSION_CONTRACT, control_column="total_spent"
)
SALES_BY_CATEGORY = TableSpec(
    "marts", "mart_sales_by_category", control_column="net_revenue"
)
TOP_EVENTS = TableSpec("marts", "mart_top_events", control_column="net_revenue")
VENUE_PERFORMANCE = TableSpec(
    "marts", "mart_venue_performance", control_column="total_net_revenue"
)
USER_SEGMENTS = TableSpec("marts", "mart_user_segments", control_column="total_spent")

CATEGORY_WEEK_KEYS = ("sale_year", "sale_week", "category_group", "category_name")


def sales_fact(enriched: DataFrame) -> DataFrame:
    """Build fact rows from enriched sales, keeping extra columns. Duplicate sale ids share a surrogate key."""
    keyed = enriched.withColumn("fct_sale_sk", surrogate_key("sale_id"))
    extra_columns = [
        f"`{name}`"
        for name in keyed.columns
        if name not in (*ENRICHED_COLUMNS, "fct_sale_sk")
    ]
    return keyed.selectExpr(*SALES_FACT_CONTRACT.columns, *extra_columns)


def build_fact_rows(
    fact: Table, sources: Sources, sales: DataFrame, new_columns: Collection[str] = ()
) -> DataFrame:
    """Build rows to write to ``fact``, keeping ``new_columns`` and any columns already added by schema evolution."""
    allowed = {*SALES.staged_names, *fact.added_columns(), *new_columns}
    return sales_fact(
        enrich_from_sources(
            sources,
            sales.drop(*(name for name in sales.columns if name not in allowed)),
        )
    )


def user_dimension(stats: DataFrame) -> DataFrame:
    """Select the user statistics columns declared in the dimension's contract."""
    return stats.select(*USER_DIMENSION_CONTRACT.columns)


def _with_total_sales(
    metrics: DataFrame, sales: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Add the distinct sale count. It shuffles far more rows than the sums, so it runs separately on ids only."""
    return join_aggregates(
        metrics,
        count_distinct_ids(sales, keys, "sale_id", "total_sales", mostly_unique=True),
        keys,
    )


def sales_by_category(fact: DataFrame) -> DataFrame:
    """Aggregate weekly metrics per category. Sales with a null week or category form their own groups."""
    measures = {
        "total_tickets_sold": F.sum("quantity_sold"),
        "gross_revenue": total("price_paid"),
        "total_commission": total("commission"),
        "net_revenue": total("net_revenue"),
        "avg_sale_value": mean("price_paid"),
    }
    metrics = fact.groupBy(*CATEGORY_WEEK_KEYS).agg(
        *(measure.alias(name) for name, measure in measures.items())
    )
    return _with_total_sales(metrics, fact, CATEGORY_WEEK_KEYS).select(
        *CATEGORY_WEEK_KEYS, "total_sales", *measures
    )


def top_events(enriched: DataFrame) -> DataFrame:
    """Aggregate metrics per event and sale year. The result is not ranked."""
    keys = ("event_id", "sale_year")
    attributes = (
        "event_name",
        "category_name",
        "category_group",
        "venue_name",
        "venue_city",
    )
    metrics = aggregate_with_distinct(
        enriched,
        keys,
        attributes,
        "sale_id",
        "total_sales",
        F.sum("quantity_sold").alias("total_tickets_sold"),
        total("price_paid").alias("gross_revenue"),
        total("net_revenue").alias("net_revenue"),
        mean("price_paid").alias("avg_sale_price"),
    )
    return metrics.select(
        "event_id",
        *attributes,
        "sale_year",
        "total_sales",
        "total_tickets_sold",
        "gross_revenue",
        "net_revenue",
        "avg_sale_price",
        safe_divide("net_revenue", "total_tickets_sold").alias("revenue_per_ticket"),
    )


def venue_performance(enriched: DataFrame) -> DataFrame:
    """Aggregate metrics per venue.

    The fill rate counts the venue's seats once per sale, so it is the fraction of capacity sold in an average
    sale. See ``stubmill.reports.events.seat_fill`` for per-event occupancy.
    """
    venue_columns = (
        "venue_id",
        "venue_name",
        "venue_city",
        "venue_state",
        "venue_seats",
    )
    sales = enriched.filter(col("venue_id").isNotNull())
    metrics = sales.groupBy(*venue_columns).agg(
        F.sum("quantity_sold").alias("total_tickets_sold"),
        total("net_revenue").alias("total_net_revenue"),
        mean("net_revenue").alias("avg_sale_revenue"),
        safe_divide(F.sum("quantity_sold"), F.sum("venue_seats")).alias(
            "avg_seat_fill_rate"
        ),
    )
    metrics = join_aggregates(
        metrics,
        count_distinct_ids(sales, ["venue_id"], "event_id", "total_events"),
        ["venue_id"],
    )
    return _with_total_sales(metrics, sales, ["venue_id"]).select(
        *venue_columns,
        "total_events",
        "total_sales",
        "total_tickets_sold",
        "total_net_revenue",
        "avg_sale_revenue",
        "avg_seat_fill_rate",
    )


def user_segments(stats: DataFrame) -> DataFrame:
    """Return each user's key metrics with their buyer, seller and interest segments. Segments are never null."""
    return stats.select(
        "user_id",
        "username",
        "city",
        "state",
        "total_purchases",
        "total_spent",
        "avg_order_value",
        "total_sales",
        "total_earned",
        "total_listings",
        buyer_segment().alias("buyer_segment"),
        seller_segment().alias("seller_segment"),
        interest_segment().alias("interest_segment"),
    )


def fct_sales(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Run a full refresh of the sales fact table, enforcing its declared schema."""
    table = Warehouse(spark, warehouse_dir).table(SALES_FACT)
    sources = Sources(spark, data_dir)
    table.replace(build_fact_rows(table, sources, sources.whole_sales))
    return table.read()


def dim_users(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Publish the user dimension, enforcing its declared schema and not-null constraints."""
    stats = user_stats_from_sources(Sources(spark, data_dir))
    return Warehouse(spark, warehouse_dir).publish(
        USER_DIMENSION, user_dimension(stats)
    )


def mart_sales_by_category(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Publish weekly sales per category from the fact table, loading that table first if it does not exist."""
    warehouse = Warehouse(spark, warehouse_dir)
    if not warehouse.table(SALES_FACT).exists():
        fct_sales(spark, data_dir, warehouse.root)
    return warehouse.publish(
        SALES_BY_CATEGORY, sales_by_category(warehouse.read(SALES_FACT))
    )


def mart_top_events(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Publish sales, revenue and revenue per ticket for every event and sale year."""
    sources = Sources(spark, data_dir)
    sales_with_venue = with_venue(
        with_event(with_revenue(sources.sales), sources.events), sources.venues
    )
    enriched = with_calendar(
        with_category(sales_with_venue, sources.categories), sources.dates
    )
    return Warehouse(spark, warehouse_dir).publish(TOP_EVENTS, top_events(enriched))


def mart_venue_performance(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Publish events, sales, net revenue and seat fill rate per venue."""
    sources = Sources(spark, data_dir)
    sales_with_venue = with_venue(
        with_event(with_revenue(sources.sales), sources.events, "inner"), sources.venues
    )
    return Warehouse(spark, warehouse_dir).publish(
        VENUE_PERFORMANCE, venue_performance(sales_with_venue)
    )


def mart_user_segments(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Publish every user's buyer, seller and interest segment."""
    stats = user_stats_from_sources(Sources(spark, data_dir))
    return Warehouse(spark, warehouse_dir).publish(USER_SEGMENTS, user_segments(stats))
