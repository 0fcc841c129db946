"""Corpus table access and column expressions shared by the operators."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_remove,
    coalesce,
    col,
    crc32,
    lit,
    make_valid_utf8,
    split,
    struct,
    transform,
    xxhash64,
)

ROW_KEY = ["id_hash", "text_hash"]


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read ``documents``, ``labels``, ``pages`` or ``embeddings`` from ``<table_name>.parquet`` in ``data_dir``."""
    return spark.read.parquet(f"{str(data_dir).rstrip('/')}/{table_name}.parquet")


def fold(num_folds: int) -> Column:
    """Assign a document to a fold by the CRC-32 of its id as a string, so other tools can reproduce the split."""
    return crc32(col("doc_id").cast("string").cast("binary")) % num_folds


def row_key_columns() -> list[Column]:
    """Return two hash columns that form a compact join key to the source row, even for null or duplicate ids."""
    return [xxhash64("doc_id").alias("id_hash"), xxhash64("text").alias("text_hash")]


def with_row_key(docs: DataFrame) -> DataFrame:
    """Select the row key and nest the row in a ``doc`` struct to avoid name collisions with intermediate columns."""
    return docs.select(*row_key_columns(), struct("*").alias("doc"))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once per row however often ``body`` references it, even inside a filter or a lambda."""
    return transform(array(value), lambda bound: body(bound))[0]


def sanitize_utf8(column: str) -> Column:
    """Replace invalid UTF-8 bytes in a string column with U+FFFD. Spark tolerates them, but Python does not."""
    return make_valid_utf8(column).alias(column)


def split_on_whitespace(text: Column) -> Column:
    """Split text into non-empty words on ASCII whitespace. Null text yields an empty array."""
    return array_remove(split(coalesce(text, lit("")), r"\s+"), "")
