"""Insert sales that exist only in the feed into the sales fact table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from stubmill.feed.layout import LINEAGE_COLUMNS
from stubmill.incremental.fact import SalesFact
from stubmill.operators.changes import get_latest_per_key
from stubmill.operators.joins import filter_by_keys


def add_feed_sales(fact: SalesFact, landed_df: DataFrame) -> DataFrame:
    """Append the latest feed record for each sale missing from the fact table, and return the inserted rows.

    Existing sales are not updated, so no data files are rewritten and the operation is idempotent.
    """
    feed_sales_df = landed_df.filter(col("sale_id").isNotNull()).withColumnRenamed(
        "qty_sold", "quantity_sold"
    )
    existing_ids_df = (
        filter_by_keys(fact.table.read(), feed_sales_df, "sale_id")
        .select("sale_id")
        .distinct()
    )
    fact.table.append(
        fact.rows_for(
            get_latest_per_key(feed_sales_df, "sale_id", LINEAGE_COLUMNS).join(
                existing_ids_df, "sale_id", "anti"
            )
        )
    )
    return fact.table.read_last_append()
