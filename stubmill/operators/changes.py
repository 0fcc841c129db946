"""Change data capture (CDC) operators for change logs where the latest version of a row replaces earlier ones."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct
from pyspark.sql.types import IntegralType

from stubmill.functions.times import moment
from stubmill.operators.joins import (
    ID_BITMAP_SCHEMA,
    as_list,
    build_id_bitmap,
    build_key_set,
    lookup,
    lookup_ids,
)
from stubmill.operators.scratch import materialize_for_size_stats


def newer_than(rows: DataFrame, time_column: str, bound: datetime | None) -> DataFrame:
    """Return rows strictly after ``bound``, or all rows if it is None. A literal bound allows predicate pushdown."""
    return rows if bound is None else rows.filter(col(time_column) > moment(bound))


def get_latest_per_key(
    rows: DataFrame,
    key: str | Sequence[str],
    order_by: str | Sequence[str],
    *aggregates: Column,
) -> DataFrame:
    """Return the latest row per key according to ``order_by``, with any ``aggregates`` over all its versions.

    Uses an aggregation rather than a window, so that hot keys are partially aggregated before the shuffle.
    """
    keys = as_list(key)
    order_columns = as_list(order_by)
    value_columns = [
        column for column in rows.columns if column not in keys + order_columns
    ]
    latest = rows.groupBy(*keys).agg(
        F.max(struct(*order_columns, *value_columns)).alias("_latest"), *aggregates
    )
    return latest.select(*keys, "_latest.*", *latest.columns[len(keys) + 1 :])


def filter_unapplied_changes(
    latest: DataFrame, applied: DataFrame, key: str, order_by: str
) -> DataFrame:
    """Return the changes in ``latest`` (one per key) that are newer than every ``applied`` change for their key."""
    watermarks = applied.groupBy(key).agg(F.max(order_by).alias("_applied"))
    is_newer = col("_applied").isNull() | (col(order_by) > col("_applied"))
    return latest.join(watermarks, key, "left").filter(is_newer).drop("_applied")


def apply_changes(
    base: DataFrame, changes: DataFrame, key: str, order_by: str
) -> DataFrame:
    """Upsert ``changes`` into ``base``, replacing all rows of each changed key with its latest change.

    Columns that exist only in ``changes`` are null in the unchanged rows.
    """
    if all(
        isinstance(rows.select(key).schema[0].dataType, IntegralType)
        for rows in (base, changes)
    ):
        unchanged = lookup_ids(
            base, materialize_for_size_stats(build_id_bitmap(changes, key)), key, "anti"
        )
    else:
        unchanged = lookup(base, build_key_set(changes, key), key, "anti")
    return unchanged.unionByName(
        get_latest_per_key(changes, key, order_by), allowMissingColumns=True
    )


@dataclass(frozen=True)
class Patch:
    """Stored changes that are merged on read, so that the table does not have to be copied.

    The ``removed`` directory holds a bitmap (see ``build_id_bitmap``) of the ``key`` values to delete, and ``added``
    holds the rows to insert. A column that exists on only one side is null in the rows from the other.
    """

    key: str
    removed: str
    added: str
    base_columns: list[str]
    added_columns: list[str]

    def applied_to(self, base: DataFrame) -> DataFrame:
        spark = base.sparkSession
        unchanged = lookup_ids(
            base,
            spark.read.schema(ID_BITMAP_SCHEMA).parquet(self.removed),
            self.key,
            "anti",
        )
        return unchanged.unionByName(
            spark.read.parquet(self.added), allowMissingColumns=True
        )
