"""Streaming ingestion of feed files into ``raw.sales_feed``. Each file is processed atomically and exactly once."""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    lit,
    monotonically_increasing_id,
    octet_length,
    regexp_replace,
    replace,
    substr,
    url_decode,
    when,
)

from stubmill.feed.landing import FILE_HISTORY, SALES_FEED, list_landing_files
from stubmill.feed.layout import (
    FEED_COLUMN_TYPES,
    FEED_FOLDER,
    LINEAGE_COLUMNS,
    get_accepted_rows,
    parse_lines,
    validate_files,
)
from stubmill.files import HadoopFileSystem
from stubmill.functions.times import to_utc_ntz
from stubmill.operators.joins import lookup, filter_by_keys
from stubmill.operators.scratch import (
    materialize,
    materialize_for_size_stats,
    temporary_results,
)
from stubmill.session import clone_session
from stubmill.streaming.batches import MicroBatch, StreamJob
from stubmill.warehouse import Warehouse

logger = logging.getLogger(__name__)

LANDED_COLUMNS = (*FEED_COLUMN_TYPES, "loaded_at")

# Matches the paths that Spark's file sources skip.
_HIDDEN_PATH_PATTERN = r"/\.|/_[^/=]*(/|\z)|\._COPYING_\z"
_LANDING_SCHEMA = (
    ", ".join(f"{name} {dtype}" for name, dtype in FEED_COLUMN_TYPES.items())
    + ", loaded_at timestamp_ntz, dropped_at timestamp_ntz, file_name string, line_no bigint"
)
_HISTORY_SCHEMA = (
    "file_name string, dropped_at timestamp_ntz, status string, data_lines bigint, bad_lines bigint, "
    "first_bad_line bigint, rows_loaded bigint"
)


def _session_for_small_files(spark: SparkSession) -> SparkSession:
    """Tune a cloned session for kilobyte-sized files; the defaults list one file and read only a few per task."""
    conf_overrides = {
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": str(
            spark.sparkContext.defaultParallelism
        ),
        "spark.sql.files.openCostInBytes": "256k",
    }
    return clone_session(spark, conf_overrides)


def _parse_with_metadata(lines_df: DataFrame) -> DataFrame:
    """Parse lines on read, adding the metadata needed later to derive line numbers and check line endings."""
    annotated_df = lines_df.withColumns(
        {
            "read_order": monotonically_increasing_id(),
            "bytes": octet_length("value"),
            "ends_in_cr": col("value").endswith("\r"),
            "line": regexp_replace("value", r"\r\z", ""),
        }
    )
    return parse_lines(annotated_df.drop("value"))


def _extract_data_lines(lines_df: DataFrame) -> DataFrame:
    """Assign line numbers and drop headers and empty lines. Numbering continues across a large file's blocks.

    The reader strips every LF, so a missing trailing newline can only be detected from the file size. In that case,
    the line lengths plus one LF each sum to the file size + 1, or - 2 if a byte order mark was also stripped.
    """
    block_keys = ["file_name", "block_start"]
    file_window = Window.partitionBy("file_name")
    blocks_df = lines_df.groupBy(*block_keys, "file_size").agg(
        F.min("read_order").alias("first_read"),
        count("*").alias("lines"),
        expr("sum(bytes + 1L) AS bytes"),
    )
    lines_before = F.sum("lines").over(file_window.orderBy("block_start")) - col(
        "lines"
    )
    missing_final_newline = (F.sum("bytes").over(file_window) - col("file_size")).isin(
        1, -2
    )
    offsets_df = blocks_df.select(
        *block_keys,
        (lines_before + 1 - col("first_read")).alias("shift"),
        when(missing_final_newline, F.sum("lines").over(file_window)).alias(
            "unended_line"
        ),
    )
    return (
        lookup(lines_df, materialize_for_size_stats(offsets_df), block_keys)
        .withColumn("line_no", col("read_order") + col("shift"))
        .withColumn("stray_cr", expr("ends_in_cr AND line_no <=> unended_line"))
        .filter("line_no > 1 AND (bytes > int(ends_in_cr) OR stray_cr)")
        .selectExpr(
            *FEED_COLUMN_TYPES, *LINEAGE_COLUMNS, "malformed OR stray_cr AS malformed"
        )
    )


class FeedLoader(StreamJob):
    """Streaming loader for ``<landing_dir>/sales-feed/``. A file's modification time is used as its arrival time.

    Files are read line by line, so very large files are split across tasks. Landed rows keep their
    ``LINEAGE_COLUMNS``, and ``history`` records the status of every processed file. Spark skips hidden files, which
    are treated as incomplete uploads; they are recorded as skipped on startup and loaded once renamed.
    """

    name = "sales_feed"

    def __init__(
        self,
        warehouse: Warehouse,
        landing_dir: str,
        max_files_per_batch: int | None = None,
    ):
        super().__init__(warehouse)
        self.landing_dir = str(landing_dir).rstrip("/")
        self.max_files_per_batch = max_files_per_batch
        self.table = warehouse.table(SALES_FEED)
        self.history = warehouse.table(FILE_HISTORY)
        self._files = HadoopFileSystem(warehouse.spark, self.landing_dir)

    def prepare(self) -> None:
        self._files.make_folder(f"{self.landing_dir}/{FEED_FOLDER}")
        self.table.create_if_absent(_LANDING_SCHEMA)
        self.history.create_if_absent(_HISTORY_SCHEMA)
        with temporary_results():
            self._note_hidden_files()

    def _note_hidden_files(self) -> None:
        hidden_df = list_landing_files(self.warehouse.spark, self.landing_dir).filter(
            col("file_name").rlike(_HIDDEN_PATH_PATTERN)
        )
        if hidden_df.isEmpty():
            return
        unrecorded_df = hidden_df.join(self.history.read(), "file_name", "anti")
        append_result = self.history.append(
            unrecorded_df.selectExpr("*", "'skipped' AS status", "0L AS rows_loaded")
        )
        if append_result.rows:
            logger.warning(
                "Skipped %d files with hidden names; %s lists them.",
                append_result.rows,
                self.history,
            )

    def stream(self) -> DataFrame:
        spark = _session_for_small_files(self.warehouse.spark)
        # By default Spark ignores files a week older than the newest, but late-arriving files must still be loaded.
        reader = spark.readStream.options(
            lineSep="\n", recursiveFileLookup=True, maxFileAge="36500d"
        )
        if self.max_files_per_batch:
            reader = reader.option("maxFilesPerTrigger", self.max_files_per_batch)
        return reader.text(f"{self.landing_dir}/{FEED_FOLDER}").select(
            self._name_of("_metadata.file_path").alias("file_name"),
            to_utc_ntz("_metadata.file_modification_time").alias("dropped_at"),
            col("_metadata.file_block_start").alias("block_start"),
            "_metadata.file_size",
            "value",
        )

    def apply(self, batch: MicroBatch) -> None:
        if batch.applied_to(self.history):
            return
        lines_df = materialize(_parse_with_metadata(batch.rows))
        files_df = self._files_of(batch)
        if self.history.tally().rows:
            processed_df = materialize_for_size_stats(
                filter_by_keys(self.history.read(), files_df, "file_name").select(
                    "file_name"
                )
            )
            files_df, lines_df = (
                lookup(df, processed_df, "file_name", "anti")
                for df in (files_df, lines_df)
            )
        parsed_df = _extract_data_lines(lines_df)
        file_status_df = materialize(validate_files(files_df, parsed_df))
        if not batch.applied_to(self.table):
            self.land(get_accepted_rows(parsed_df, file_status_df), batch)
        self.record(file_status_df, batch)

    def land(self, df: DataFrame, batch: MicroBatch) -> None:
        timestamped_df = df.select(
            *FEED_COLUMN_TYPES,
            to_utc_ntz("current_timestamp()").alias("loaded_at"),
            *LINEAGE_COLUMNS,
        )
        self.table.append(timestamped_df, batch.mark)

    def record(self, file_status_df: DataFrame, batch: MicroBatch) -> None:
        observation = Observation()
        self.history.append(
            file_status_df.observe(
                observation, expr("count_if(status = 'rejected') AS rejected")
            ),
            batch.mark,
        )
        if observation.get["rejected"]:
            logger.warning(
                "Rejected %d files; %s has their names.",
                observation.get["rejected"],
                self.history,
            )

    def rejected_files(self) -> DataFrame:
        """Return every file that was not loaded, with its first malformed line (null for skipped files)."""
        rejected_df = self.history.read().filter(col("status") != "loaded")
        return rejected_df.select(
            "file_name", "dropped_at", "bad_lines", "first_bad_line"
        )

    def file_counts(self) -> dict[str, int]:
        """Return the number of files recorded so far, by status."""
        status_counts = (
            self.history.read().groupBy("status").count().collect()
            if self.history.exists()
            else []
        )
        return {"loaded": 0, "rejected": 0, **dict(status_counts)}

    def _files_of(self, batch: MicroBatch) -> DataFrame:
        """Read the batch's file list from the checkpoint's source log, since empty files produce no rows."""
        log_path = f"{self.checkpoint}/sources/0/{batch.number}"
        if not self.warehouse.files.exists(log_path):
            log_path += ".compact"
        entries_df = self.warehouse.spark.read.schema(
            "path string, timestamp bigint, batchId bigint"
        ).json(log_path)
        return entries_df.filter(col("batchId") == batch.number).select(
            self._name_of("path").alias("file_name"),
            to_utc_ntz("timestamp_millis(timestamp)").alias("dropped_at"),
        )

    def _name_of(self, uri_column: str) -> Column:
        """Convert a file URI to a path relative to the landing directory."""
        encoded_path = regexp_replace(uri_column, "^[^:/]+:(//[^/]*)?", "")
        path = url_decode(replace(encoded_path, lit("+"), lit("%2B")))
        return substr(
            path, lit(len(self._files.uri_path(self.landing_dir).rstrip("/")) + 2)
        )
