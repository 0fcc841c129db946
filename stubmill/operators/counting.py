"""Exact distinct counts of integer ids, using bitmaps.

Spark's built-in distinct count shuffles one row per id. Here 64 consecutive ids share one row, as the bits
of a word. Ids are assigned sequentially, so this needs far fewer rows, and sparse ids never need more.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_or,
    broadcast,
    col,
    count,
    count_distinct,
    explode,
    expr,
    lit,
    posexplode,
    sequence,
    when,
    xxhash64,
)

from stubmill.operators.joins import join_aggregates, lookup_ids
from stubmill.operators.scratch import materialize_for_size_stats
from stubmill.operators.sizing import should_broadcast
from stubmill.session import create_local_df


def _aggregate_bitmaps(
    df: DataFrame, keys: Sequence[str], id_col: str, *aggs: Column
) -> DataFrame:
    """Aggregate ids into a ``bits`` bitmap per group and ``word``. Both columns are null for null ids."""
    word = expr(f"shiftright({id_col}, 6) AS word")
    return df.groupBy(*keys, word).agg(
        expr(f"bit_or(shiftleft(1L, int({id_col} & 63))) AS bits"), *aggs
    )


def _count_bits(condition: str = "true") -> Column:
    return expr(f"coalesce(sum(bit_count(bits)) FILTER (WHERE {condition}), 0)")


def _find_duplicate_ids(df: DataFrame, id_col: str) -> DataFrame:
    """Return each ``_word`` that has duplicate ids, with a ``_repeated`` bitmap covering at least those ids.

    The bitmap is exact if the ids that occur an even number of times account for all duplicate rows.
    """
    odd_bits = expr(f"bit_xor(shiftleft(1L, int({id_col} & 63))) AS odd")
    bitmaps = _aggregate_bitmaps(
        df, [], id_col, odd_bits, count(id_col).alias("ids")
    ).filter("ids > bit_count(bits)")
    duplicate_bits = (
        "IF(ids = bit_count(bits) + bit_count(bits ^ odd), bits ^ odd, bits)"
    )
    return bitmaps.selectExpr("word AS _word", f"{duplicate_bits} AS _repeated")


def count_distinct_ids(
    df: DataFrame,
    keys: Sequence[str],
    id_col: str,
    output_col: str,
    *,
    mostly_unique: bool = False,
) -> DataFrame:
    """Return each group's ``keys`` and its count of distinct non-null ids as ``output_col``.

    When groups interleave, few of a group's ids share a word. With ``mostly_unique``, a first pass finds duplicate ids
    across all groups. If they are few enough to broadcast, all other ids use a plain count. The result is the same.
    """
    duplicate_ids = (
        materialize_for_size_stats(_find_duplicate_ids(df, id_col))
        if mostly_unique
        else None
    )
    if duplicate_ids is None or not should_broadcast(duplicate_ids, df):
        return (
            _aggregate_bitmaps(df, keys, id_col)
            .groupBy(*keys)
            .agg(_count_bits().alias(output_col))
        )
    flagged = df.join(
        broadcast(duplicate_ids), expr(f"shiftright({id_col}, 6) = _word"), "left"
    )
    flagged = flagged.selectExpr(
        "*",
        f"IF(getbit(_repeated, int({id_col} & 63)) = 1, {id_col}, NULL) AS _doubtful",
    )
    bitmaps = _aggregate_bitmaps(
        flagged,
        keys,
        "_doubtful",
        expr(f"count({id_col}) - count(_doubtful) AS single"),
    )
    return bitmaps.groupBy(*keys).agg(
        (_count_bits() + expr("coalesce(sum(single), 0)")).alias(output_col)
    )


def aggregate_with_distinct(
    df: DataFrame,
    keys: Sequence[str],
    labels: Sequence[str],
    id_col: str,
    output_col: str,
    *aggs: Column,
) -> DataFrame:
    """Group by ``keys`` and ``labels``, computing ``aggs`` and the distinct id count as ``output_col``.

    Meant for high-cardinality groups, which are shuffled only once: all ids are counted alongside ``aggs``, then
    duplicates are counted separately and subtracted. That step uses a hash of the labels to distinguish a key's groups.
    """
    label_hash = xxhash64(*labels, *(col(label).isNull() for label in labels)).alias(
        "_labels"
    )
    duplicate_ids = materialize_for_size_stats(
        _find_duplicate_ids(df, id_col)
    ).withColumnRenamed("_repeated", "_bits")
    candidates = lookup_ids(
        df.select(*keys, label_hash, id_col), duplicate_ids, id_col, "semi"
    )
    num_duplicates = count(id_col) - count_distinct(id_col)
    duplicate_counts = materialize_for_size_stats(
        candidates.groupBy(*keys, "_labels")
        .agg(num_duplicates.alias("_repeats"))
        .filter("_repeats > 0")
    )
    if should_broadcast(duplicate_counts, df):
        duplicate_counts = broadcast(duplicate_counts)
    totals = (
        df.groupBy(*keys, *labels)
        .agg(count(id_col).alias(output_col), *aggs)
        .select("*", label_hash)
    )
    joined = join_aggregates(totals, duplicate_counts, [*keys, "_labels"], "left")
    return joined.withColumn(
        output_col, expr(f"{output_col} - coalesce(_repeats, 0)")
    ).drop("_labels", "_repeats")


def rollup_with_distinct(
    df: DataFrame,
    levels: Sequence[str],
    distinct_cols: Mapping[str, str],
    sum_cols: Sequence[str],
) -> DataFrame:
    """Group by every prefix of ``levels``; ``depth`` is the prefix length, and the grand total is always included.

    ``distinct_cols`` maps output names to id columns. Only the bitmaps of the finest-grained groups are
    replicated to the coarser levels, not the input rows.
    """
    ids = df.select(
        *levels,
        *sum_cols,
        posexplode(array(*distinct_cols.values())).alias("measure", "id"),
    )
    first_measure_sums = (
        F.sum(when(col("measure") == 0, col(name))).alias(name) for name in sum_cols
    )
    sum_aggs = [F.sum(name).alias(name) for name in sum_cols]
    masked_levels = {
        name: when(col("depth") >= depth, col(name))
        for depth, name in enumerate(levels, start=1)
    }
    return (
        _aggregate_bitmaps(ids, [*levels, "measure"], "id", *first_measure_sums)
        .withColumn("depth", explode(sequence(lit(0), lit(len(levels)))))
        .unionByName(
            create_local_df(df.sparkSession, [(0,)], "depth int"),
            allowMissingColumns=True,
        )
        .withColumns(masked_levels)
        .groupBy("depth", *levels, "measure", "word")
        .agg(bit_or("bits").alias("bits"), *sum_aggs)
        .groupBy("depth", *levels)
        .agg(
            *(
                _count_bits(f"measure = {measure}").alias(name)
                for measure, name in enumerate(distinct_cols)
            ),
            *sum_aggs,
        )
    )
