"""Equi-joins that stay balanced when the join keys of the large side are skewed."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import pairwise
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    count,
    explode,
    expr,
    floor,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    timestamp_diff,
    try_divide,
    when,
    xxhash64,
)
from pyspark.sql.types import DateType, IntegralType, TimestampNTZType

from stubmill.operators.scratch import materialize
from stubmill.operators.sizing import (
    estimate_size_bytes,
    fits_broadcast,
    coalesce_to_parallelism,
    get_shuffle_partitions,
    should_broadcast,
)

MAX_RANGES = 32
MAX_SMALL_TABLE_BYTES = 16 * 1024 * 1024
SALT = "_salt"
ID_BITMAP_SCHEMA = "_word bigint, _bits bigint"

# Spark's frequent-items sketch returns at most this many items, which is enough for 50,000 partitions.
_SKETCH_LIMIT = 100_000
_RANGE_BUCKETS = 4096


def as_list(columns: str | Sequence[str]) -> list[str]:
    return [columns] if isinstance(columns, str) else list(columns)


@dataclass(frozen=True)
class HotKeys:
    """A table's keys that are too frequent for one task, with the salting that spreads them over many."""

    keys: list[str]
    hashes: list[int]
    salts: int

    @classmethod
    def of(cls, df: DataFrame, keys: list[str]) -> HotKeys:
        """Detect hot keys in one pass over the key columns, using a sketch of bounded size.

        A key is hot when it alone would fill half of an average shuffle partition.
        """
        num_salts = get_shuffle_partitions(df.sparkSession)
        top_k = min(2 * num_salts, _SKETCH_LIMIT)
        row_count, frequent_items = (
            coalesce_to_parallelism(df.select(xxhash64(*keys).alias("key")))
            .selectExpr("count(*)", f"approx_top_k(key, {top_k}, {8 * top_k})")
            .first()
        )
        return cls(
            keys,
            [
                entry["item"]
                for entry in frequent_items
                if entry["count"] * top_k >= row_count
            ],
            num_salts,
        )

    def _is_hot(self) -> Column:
        if not self.hashes:
            return lit(False)
        return expr(
            f"xxhash64({', '.join(self.keys)}) IN ({', '.join(map(str, self.hashes))})"
        )

    def scatter(self, df: DataFrame) -> DataFrame:
        """Assign a salt to each row with a hot key.

        The salt depends on the row's partition and content but not on row order, so a task that is
        retried after an executor loss sends every row to the same shuffle partition as before.
        """
        exact_types = (IntegralType, TimestampNTZType)
        salt_cols = [
            f.name
            for f in df.schema
            if f.name not in self.keys and isinstance(f.dataType, exact_types)
        ]
        salt = pmod(
            xxhash64(spark_partition_id(), *salt_cols[:1]), lit(self.salts)
        ).cast("int")
        return df.withColumn(SALT, when(self._is_hot(), salt).otherwise(0))

    def replicate(self, lookup_df: DataFrame) -> DataFrame:
        """Replicate each row with a hot key once per salt."""
        max_salt = when(self._is_hot(), self.salts - 1).otherwise(0)
        return lookup_df.withColumn(SALT, explode(sequence(lit(0), max_salt)))


def _join(
    left: DataFrame,
    right: DataFrame,
    keys: list[str],
    how: str,
    condition: Column | None,
    null_safe: bool,
) -> DataFrame:
    if condition is None and not null_safe:
        return left.join(right, keys, how)
    aliases = {key: f"_other_{key}" for key in keys}
    equality_op = "<=>" if null_safe else "="
    keys_match = expr(
        " AND ".join(f"{key} {equality_op} {alias}" for key, alias in aliases.items())
    )
    joined = left.join(
        right.withColumnsRenamed(aliases),
        keys_match if condition is None else keys_match & condition,
        how,
    )
    return joined.drop(*aliases.values())


def lookup(
    df: DataFrame,
    lookup_df: DataFrame,
    on: str | Sequence[str],
    how: str = "left",
    *,
    condition: Column | None = None,
    null_safe: bool = False,
    skewed_like: DataFrame | None = None,
    broadcast: bool = False,
) -> DataFrame:
    """Join ``df``, whose keys may be heavily skewed, to a lookup table with few rows per key.

    If ``lookup_df`` is under the session's broadcast threshold, Spark broadcasts it. Otherwise the hot keys
    of ``df`` are salted. Adaptive query execution alone is not enough: it does not split a skewed partition
    when a side comes straight from an aggregation or the next step reuses the join's partitioning.

    ``how`` is inner, left, semi or anti; ``condition`` is an additional join predicate; with
    ``null_safe`` a null key matches a null key. If ``df`` is expensive to compute, pass a cheaper table with
    the same keys as ``skewed_like`` for hot key detection. Setting ``broadcast`` means the caller has verified
    that ``lookup_df`` can be broadcast even if it is over the threshold.
    """
    if how not in ("inner", "left", "semi", "anti"):
        raise ValueError(f"A lookup cannot be a {how} join.")
    keys = as_list(on)
    if fits_broadcast(lookup_df):
        return _join(df, lookup_df, keys, how, condition, null_safe)
    if broadcast:
        return _join(df, F.broadcast(lookup_df), keys, how, condition, null_safe)
    hot_keys = HotKeys.of(df if skewed_like is None else skewed_like, keys)
    if not hot_keys.hashes:
        return _join(df, lookup_df, keys, how, condition, null_safe)
    cast_lookup_df = lookup_df.withColumns(
        {key: F.col(key).cast(df.schema[key].dataType) for key in keys}
    )
    return _join(
        hot_keys.scatter(df),
        hot_keys.replicate(cast_lookup_df),
        [*keys, SALT],
        how,
        condition,
        null_safe,
    ).drop(SALT)


def lookup_small(
    df: DataFrame, small_df: DataFrame, on: str | Sequence[str], how: str = "left"
) -> DataFrame:
    """Join a table that does not grow with data volume, such as the calendar, broadcasting it after a size check."""
    if estimate_size_bytes(small_df) <= MAX_SMALL_TABLE_BYTES:
        return df.join(F.broadcast(small_df), as_list(on), how)
    return lookup(df, small_df, on, how)


def _compute_covering_ranges(
    keys_df: DataFrame, column: str, min_value: Any, max_value: Any
) -> list[tuple[Any, Any]]:
    """Return up to ``MAX_RANGES`` ranges that cover a column's values, excluding the widest gaps between them."""
    data_type = keys_df.schema[column].dataType
    value = F.col(column)
    if min_value == max_value or not isinstance(
        data_type, (IntegralType, DateType, TimestampNTZType)
    ):
        return [(min_value, max_value)]

    def offset_from_min(col: Column) -> Column:
        if isinstance(data_type, IntegralType):
            return col.cast("double") - min_value
        return timestamp_diff(
            "SECOND",
            lit(str(min_value)).cast("timestamp_ntz"),
            col.cast("timestamp_ntz"),
        )

    bucket = floor(
        try_divide(offset_from_min(value), offset_from_min(lit(str(max_value))))
        * _RANGE_BUCKETS
    )
    buckets = (
        keys_df.filter(value.isNotNull())
        .groupBy(bucket)
        .agg(F.min(value), F.max(value))
    )
    bucket_ranges = sorted(row[1:] for row in buckets.collect())
    widest_gaps = sorted(
        range(1, len(bucket_ranges)),
        key=lambda i: bucket_ranges[i - 1][1] - bucket_ranges[i][0],
    )
    split_points = [0, *sorted(widest_gaps[: MAX_RANGES - 1]), len(bucket_ranges)]
    return [
        (bucket_ranges[start][0], bucket_ranges[end - 1][1])
        for start, end in pairwise(split_points)
    ]


def filter_by_ranges(df: DataFrame, keys_df: DataFrame, column: str) -> DataFrame:
    """Keep the rows whose ``column`` falls in one of a few ranges that cover its values in ``keys_df``.

    Ids and timestamps increase as data arrives, so a batch has a narrow range of recent values and a few old ones.
    Filtering on literal bounds lets Parquet statistics skip the rest. Small tables are not worth the extra jobs
    and are returned unfiltered.
    """
    if fits_broadcast(df):
        return df
    data_type = df.schema[column].dataType
    value = F.col(column)
    min_value, max_value, has_null = keys_df.agg(
        F.min(value), F.max(value), bool_or(value.isNull())
    ).first()
    ranges = (
        []
        if min_value is None
        else _compute_covering_ranges(keys_df, column, min_value, max_value)
    )
    predicates = (
        value.between(*(lit(str(bound)).cast(data_type) for bound in bounds))
        for bounds in ranges
    )
    return df.filter(
        reduce(
            lambda acc, predicate: acc | predicate,
            predicates,
            value.isNull() if has_null else lit(False),
        )
    )


def build_key_set(df: DataFrame, on: str | Sequence[str]) -> DataFrame:
    """Select the join keys of ``df`` for use as the small side of a semi or anti join.

    Unless they are known to be broadcastable, they are deduplicated and materialized, which also gives their true size.
    """
    keys = df.select(*as_list(on))
    return keys if fits_broadcast(keys) else materialize(keys.distinct())


def build_id_bitmap(df: DataFrame, id_col: str) -> DataFrame:
    """Pack the non-null integer ids of ``df`` into a bitmap: 64 consecutive ids per row, as the ``_bits`` of a ``_word``.

    Ids are assigned sequentially, so the bitmap can be broadcast long after a plain list of them has grown too large.
    """
    by_word = df.filter(f"{id_col} IS NOT NULL").groupBy(
        expr(f"{bitmap_word_sql(id_col)} AS _word")
    )
    return by_word.agg(expr(f"bit_or(shiftleft(1L, int({id_col} & 63))) AS _bits"))


def bitmap_word_sql(id_col: str) -> str:
    """Return the SQL expression for the ``_word`` that holds an id in an id bitmap."""
    return f"shiftright(bigint({id_col}), 6)"


def bitmap_contains_sql(id_col: str) -> str:
    """Return a SQL predicate that checks whether an id is set in the ``_bits`` of its word."""
    return f"getbit(_bits, int({id_col} & 63)) = 1"


def lookup_ids(df: DataFrame, id_bitmap: DataFrame, id_col: str, how: str) -> DataFrame:
    """Semi or anti join ``df`` against a bitmap from ``build_id_bitmap``."""
    with_word = df.withColumn("_word", expr(bitmap_word_sql(id_col)))
    is_member = expr(bitmap_contains_sql(id_col))
    return lookup(
        with_word,
        id_bitmap,
        "_word",
        how,
        condition=is_member,
        broadcast=should_broadcast(id_bitmap, df),
    ).drop("_word")


def filter_by_keys(
    df: DataFrame,
    keys_df: DataFrame,
    on: str | Sequence[str],
    *,
    null_safe: bool = False,
) -> DataFrame:
    """Keep the rows of a large table whose key occurs in ``keys_df``, scanning as little of it as possible."""
    key_set = build_key_set(keys_df, on)
    return lookup(
        filter_by_ranges(df, key_set, key_set.columns[0]),
        key_set,
        on,
        "semi",
        null_safe=null_safe,
    )


def find_orphan_keys(
    child: DataFrame, foreign_key: str, parent: DataFrame, parent_key: str
) -> DataFrame:
    """Return the ``foreign_key`` values missing from ``parent``, with their counts as ``rows``. Nulls are ignored."""
    key_counts = (
        child.filter(F.col(foreign_key).isNotNull())
        .groupBy(foreign_key)
        .agg(count("*").alias("rows"))
    )
    return key_counts.join(
        parent.select(F.col(parent_key).alias(foreign_key)), foreign_key, "anti"
    )


def join_aggregates(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join two aggregates on their grouping columns, using null-safe equality so that null groups match."""
    return _join(left, right, list(keys), how, None, null_safe=True)
