"""Audit and reconciliation reports for the sales feed.

Given a warehouse, the reports read its ingested data. Otherwise they simulate a load from the archive,
the table that stores the name, arrival time and content of every delivered file.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    bit_xor,
    bool_or,
    col,
    count,
    count_if,
    desc,
    expr,
    posexplode,
    sha2,
    split,
    struct,
    xxhash64,
)

from stubmill.feed.landing import FILE_HISTORY, SALES_FEED
from stubmill.feed.layout import (
    FEED_COLUMN_TYPES,
    FEED_FOLDER,
    LINEAGE_COLUMNS,
    get_accepted_rows,
    parse,
    validate_files,
)
from stubmill.functions.keys import surrogate_key
from stubmill.functions.times import moment, month_start
from stubmill.operators.changes import get_latest_per_key
from stubmill.operators.joins import lookup, filter_by_keys
from stubmill.operators.ordering import add_row_numbers
from stubmill.operators.scratch import materialize, materialize_for_size_stats
from stubmill.sources import Sources
from stubmill.warehouse import Warehouse

STATUSES = ("loaded", "rejected", "ignored")

_RESENT_COLUMNS = ("file_name", "dropped_at", "original_name", "original_dropped_at")


def _is_feed_file() -> Column:
    return col("file_name").startswith(FEED_FOLDER)


def parse_archive(files_df: DataFrame) -> DataFrame:
    """Parse the archived feed files into one row per data line."""
    lines_df = files_df.filter(_is_feed_file()).select(
        "file_name",
        "dropped_at",
        posexplode(split("body", r"\r?\n")).alias("place", "line"),
    )
    return parse(lines_df.withColumn("line_no", col("place").cast("bigint") + 1))


def audit_files(files_df: DataFrame) -> DataFrame:
    """Return each file's load status. Files outside the feed directory are marked ignored and have no line counts."""
    metadata_df = files_df.select("file_name", "dropped_at")
    ignored_df = metadata_df.filter(~_is_feed_file()).selectExpr(
        "*", "'ignored' AS status", "0L AS rows_loaded"
    )
    return validate_files(
        metadata_df.filter(_is_feed_file()), parse_archive(files_df)
    ).unionByName(ignored_df, allowMissingColumns=True)


def summarize_daily_loads(file_status_df: DataFrame) -> DataFrame:
    """Aggregate file statuses, from ``audit_files`` or a loader's history, by arrival date."""
    return file_status_df.groupBy(
        col("dropped_at").cast("date").alias("drop_date")
    ).agg(
        *(
            count_if(col("status") == status).alias(f"files_{status}")
            for status in STATUSES
        ),
        F.sum("rows_loaded").alias("rows_loaded"),
        expr(
            "sum(IF(status = 'rejected', data_lines - bad_lines, 0)) AS sound_rows_held_back"
        ),
        expr("max(IF(rows_loaded > 0, dropped_at, NULL)) AS last_load_at"),
    )


def _find_duplicates_by_digest(digests_df: DataFrame) -> DataFrame:
    """Return files that share a ``digest`` with an earlier file, along with the original's name and arrival time."""
    digests_df = materialize(digests_df)
    originals_df = (
        digests_df.groupBy("digest")
        .agg(
            F.min(struct("dropped_at", "file_name")).alias("first"),
            count("*").alias("drops"),
        )
        .filter("drops > 1")
        .selectExpr(
            "digest",
            "first.file_name AS original_name",
            "first.dropped_at AS original_dropped_at",
        )
    )
    return lookup(
        digests_df, materialize_for_size_stats(originals_df), "digest", "inner"
    ).filter("file_name <> original_name")


def find_resent_files(files_df: DataFrame) -> DataFrame:
    """Find loaded files with the same content as an earlier file, meaning their rows were loaded twice.

    File contents are compared by SHA-256 and never shuffled; only the duplicates are parsed.
    """
    digests_df = files_df.filter(_is_feed_file()).select(
        "file_name", "dropped_at", sha2("body", 256).alias("digest")
    )
    duplicates_df = materialize_for_size_stats(_find_duplicates_by_digest(digests_df))
    loaded_df = audit_files(
        lookup(files_df, duplicates_df, "file_name", "semi")
    ).filter("rows_loaded > 0")
    return loaded_df.join(duplicates_df.drop("dropped_at"), "file_name").selectExpr(
        *_RESENT_COLUMNS, "rows_loaded AS rows_doubled"
    )


def find_duplicate_loads(landed_df: DataFrame) -> DataFrame:
    """Find resent files in a landing table by hashing their rows, since it does not store raw file contents."""
    digests_df = landed_df.groupBy("file_name", "dropped_at").agg(
        bit_xor(xxhash64(surrogate_key("line_no", *FEED_COLUMN_TYPES))).alias("digest"),
        count("*").alias("rows_doubled"),
    )
    return _find_duplicates_by_digest(digests_df).select(
        *_RESENT_COLUMNS, "rows_doubled"
    )


def reconcile(landed_df: DataFrame, sales_df: DataFrame, month: date) -> DataFrame:
    """Compare each sale's latest feed record with the source, including the month's sales missing from the feed."""
    amounts_df = landed_df.filter(col("sale_id").isNotNull()).selectExpr(
        "sale_id",
        *LINEAGE_COLUMNS,
        "qty_sold",
        "price_paid AS feed_price_paid",
        "commission AS feed_commission",
    )
    feed_df = materialize(
        get_latest_per_key(
            amounts_df, "sale_id", LINEAGE_COLUMNS, count("*").alias("feed_rows")
        ).drop(*LINEAGE_COLUMNS)
    )

    start = month_start(month)
    end = month_start(month, 1)
    month_sales_df = sales_df.filter(
        (col("sale_at") >= moment(start)) & (col("sale_at") < moment(end))
    )
    relevant_sales_df = filter_by_keys(
        sales_df,
        feed_df.select("sale_id").union(month_sales_df.select("sale_id")),
        "sale_id",
    )
    amounts_match = expr(
        "quantity_sold <=> qty_sold AND price_paid <=> feed_price_paid AND commission <=> feed_commission"
    )
    source_df = (
        lookup(relevant_sales_df, feed_df, "sale_id")
        .groupBy("sale_id")
        .agg(
            count("*").alias("source_rows"),
            F.max("price_paid").alias("source_price_paid"),
            bool_or(amounts_match).alias("agrees"),
        )
    )
    return feed_df.join(source_df, "sale_id", "full").selectExpr(
        "sale_id",
        "CASE WHEN feed_rows IS NULL THEN 'source_only' WHEN source_rows IS NULL THEN 'feed_only' "
        "WHEN agrees THEN 'match' ELSE 'differs' END AS status",
        "coalesce(feed_rows, 0) AS feed_rows",
        "coalesce(source_rows, 0) AS source_rows",
        "feed_price_paid",
        "source_price_paid",
    )


def rank_by_load_recency(landed_df: DataFrame) -> DataFrame:
    """Assign row numbers to landed rows, most recent load first."""
    selected_df = landed_df.select(
        "file_name", "line_no", "sale_id", "price_paid", "sale_at", "loaded_at"
    )
    return add_row_numbers(
        selected_df, [desc("loaded_at"), asc("file_name"), asc("line_no")]
    )


def _load_landed_rows(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None
) -> DataFrame:
    """Read the warehouse's landing table, or derive it from the archive using arrival time as load time."""
    if warehouse_dir:
        return Warehouse(spark, warehouse_dir).read(SALES_FEED)
    accepted_df = get_accepted_rows(parse_archive(Sources(spark, data_dir).feed_files))
    return accepted_df.withColumn("loaded_at", col("dropped_at"))


def sales_feed_file_audit(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Report each delivered file's load status, row count and first malformed line."""
    if warehouse_dir:
        return Warehouse(spark, warehouse_dir).read(FILE_HISTORY)
    return audit_files(Sources(spark, data_dir).feed_files)


def sales_feed_daily_loads(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Report daily counts of loaded and rejected files and rows, with each day's last load time."""
    return summarize_daily_loads(sales_feed_file_audit(spark, data_dir, warehouse_dir))


def sales_feed_resent_files(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """List files resent under a new name, which the loader cannot detect as duplicates."""
    if warehouse_dir:
        return find_duplicate_loads(Warehouse(spark, warehouse_dir).read(SALES_FEED))
    return find_resent_files(Sources(spark, data_dir).feed_files)


def sales_feed_newest_rows(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """List all landed rows, newest first, to verify loads and check feed freshness."""
    return rank_by_load_recency(_load_landed_rows(spark, data_dir, warehouse_dir))


def sales_feed_reconcile(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    month: date = date(2026, 2, 1),
) -> DataFrame:
    """Report which sales match between the feed and the sales source, differ, or exist on one side only."""
    return reconcile(
        _load_landed_rows(spark, data_dir, warehouse_dir),
        Sources(spark, data_dir).sales,
        month,
    )
