"""Table specs for the ingested feed, and their reconciliation against the landing directory."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import islice

import pyarrow as pa
from pyarrow.fs import FileSelector, FileType
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr

from stubmill.feed.layout import FEED_FOLDER
from stubmill.files import HadoopFileSystem, get_arrow_file_system
from stubmill.functions.amounts import total
from stubmill.operators.scratch import materialize_with_metrics
from stubmill.session import create_local_df
from stubmill.warehouse import TableSpec, Warehouse
from stubmill.warehouse.namespaces import STATE_NAMESPACE

SALES_FEED = TableSpec("raw", "sales_feed", control_column="price_paid")
FILE_HISTORY = TableSpec(STATE_NAMESPACE, "sales_feed_files")

_ENTRY_SCHEMA = "file_name string, dropped_at timestamp_ntz, is_file boolean"
_ENTRIES_PER_BATCH = 10_000


def list_landing_files(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Return the ``file_name`` and ``dropped_at`` of every file currently under the feed directory.

    Spark's readers skip empty and hidden files, so the file system is listed directly. The listing runs breadth-first
    on the executors and is materialized to shared storage, so files that arrive later do not change the result.
    """
    fs, root = get_arrow_file_system(
        HadoopFileSystem(spark, str(landing_dir)).absolute(str(landing_dir))
    )

    def list_directories(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        entries = (
            entry
            for batch in batches
            for directory in batch["folder"].to_pylist()
            for entry in fs.get_file_info(
                FileSelector(f"{root}/{directory}", allow_not_found=True)
            )
            if entry.type in (FileType.File, FileType.Directory)
        )
        while chunk := list(islice(entries, _ENTRIES_PER_BATCH)):
            names = [entry.path.removeprefix(f"{root}/") for entry in chunk]
            mtimes = pa.array([entry.mtime for entry in chunk], pa.timestamp("us"))
            yield pa.record_batch(
                [names, mtimes, [entry.is_file for entry in chunk]], columns
            )

    entries_df = create_local_df(spark, [], _ENTRY_SCHEMA)
    num_pending_dirs = 1
    columns = entries_df.columns
    dirs_df = create_local_df(spark, [(FEED_FOLDER.rstrip("/"),)], "folder string")
    while num_pending_dirs:
        repartitioned_df = dirs_df.repartition(
            min(num_pending_dirs, spark.sparkContext.defaultParallelism)
        )
        level_df, metrics = materialize_with_metrics(
            repartitioned_df.mapInArrow(list_directories, _ENTRY_SCHEMA),
            expr("count_if(NOT is_file) AS n"),
        )
        entries_df = entries_df.union(level_df)
        num_pending_dirs = metrics["n"]
        dirs_df = level_df.filter("NOT is_file").selectExpr("file_name AS folder")
    return entries_df.filter("is_file").drop("is_file")


def verify_landing(warehouse: Warehouse, landing_dir: str) -> DataFrame:
    """Return each file's ``status`` and load totals. Files that have not been processed yet are pending.

    This check is read-only and uses just the landing table, the file history and the directory listing.
    Processed files that have since been deleted are still included.
    """
    load_totals_df = (
        warehouse.read(SALES_FEED)
        .groupBy("file_name")
        .agg(
            count("*").alias("rows_landed"),
            total("price_paid").alias("total_price_paid"),
            F.max("sale_at").alias("latest_sale_at"),
            F.max("loaded_at").alias("loaded_at"),
        )
    )
    return (
        list_landing_files(warehouse.spark, landing_dir)
        .select("file_name")
        .join(
            warehouse.read(FILE_HISTORY).select("file_name", "status"),
            "file_name",
            "full",
        )
        .join(load_totals_df, "file_name", "left")
        .fillna({"status": "pending", "rows_landed": 0})
    )
