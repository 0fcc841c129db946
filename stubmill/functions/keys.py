"""Surrogate key and row hash expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    lit,
    md5,
    struct,
    when,
    xxhash64,
)

_NULL_PLACEHOLDER = "<null>"


def surrogate_key(*columns: str) -> Column:
    """Return the lowercase hex MD5 of the columns, cast to strings and joined with hyphens.

    The key is null if all the columns are null.
    """
    parts = [col(column).cast("string") for column in columns]
    concatenated = concat_ws(
        "-", *(coalesce(part, lit(_NULL_PLACEHOLDER)) for part in parts)
    )
    return when(coalesce(*parts).isNotNull(), md5(concatenated))


def row_digest(*columns: str) -> Column:
    """Return a 128-bit hash of the column values and their null flags, as a struct of two longs."""
    values = [col(column) for column in columns]
    values += [value.isNull() for value in values]
    return struct(
        xxhash64(lit(0), *values).alias("high"),
        xxhash64(lit(1), *reversed(values)).alias("low"),
    )
