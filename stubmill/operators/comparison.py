"""Diff two snapshots of a table by key, where a key may have any number of rows on either side.

Instead of a join, each row is reduced to 64-bit hashes that are summed per key, with one side negated.
A non-zero sum indicates a difference. This takes one shuffle, and duplicates are partially aggregated before it.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, isnull, lit, xxhash64


def _null_safe_hash(columns: Sequence[str]) -> Column:
    """Hash the columns together with their null flags, because Spark's hash skips nulls."""
    return xxhash64(*columns, *(isnull(column) for column in columns)).cast(
        "decimal(20,0)"
    )


def _compare_by_key(
    old: DataFrame,
    new: DataFrame,
    keys: Sequence[str],
    column_groups: Mapping[str, Sequence[str]],
) -> DataFrame:
    """Return ``old_rows`` and ``new_rows`` per key, plus a flag per column group that is true if it differs."""
    old_hashes, new_hashes = (
        df.select(
            *keys,
            lit(sign).alias("_sign"),
            *(
                _null_safe_hash(columns).alias(name)
                for name, columns in column_groups.items()
            ),
        )
        for df, sign in ((old, -1), (new, 1))
    )
    return (
        old_hashes.union(new_hashes)
        .groupBy(*keys)
        .agg(
            expr("count_if(_sign < 0) AS old_rows"),
            expr("count_if(_sign > 0) AS new_rows"),
            *(
                expr(f"sum(IF(_sign < 0, -`{name}`, `{name}`)) <> 0 AS `{name}`")
                for name in column_groups
            ),
        )
    )


def find_changed_keys(old: DataFrame, new: DataFrame, key: str) -> DataFrame:
    """Return the keys whose rows differ in any column of ``new``, with their ``old_rows`` and ``new_rows`` counts."""
    return (
        _compare_by_key(old, new, [key], {"_differs": new.columns})
        .filter("_differs")
        .drop("_differs")
    )


def summarize_column_changes(
    old: DataFrame, new: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Count added keys, removed keys and, for each common column, the matched keys whose values changed.

    Returns ``change``, ``column_name`` and ``keys``, omitting rows with a zero count.
    """
    common_columns = [
        column for column in new.columns if column in old.columns and column not in keys
    ]
    count_exprs = [
        "'added', CAST(NULL AS STRING), count_if(old_rows = 0)",
        "'removed', CAST(NULL AS STRING), count_if(new_rows = 0)",
        *(
            f"'changed', '{column}', count_if(old_rows > 0 AND new_rows > 0 AND `{column}`)"
            for column in common_columns
        ),
    ]
    return (
        _compare_by_key(old, new, keys, {column: [column] for column in common_columns})
        .selectExpr(
            f"stack({len(count_exprs)}, {', '.join(count_exprs)}) AS (change, column_name, keys)"
        )
        .filter("keys > 0")
    )
