"""Intermediate results, materialized as Parquet in the shared folder so that they survive executor loss.

Unlike a checkpoint, such a result has size statistics and supports column pruning.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from typing import Any
from weakref import WeakKeyDictionary

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from stubmill.files import HadoopFileSystem, UniqueDirectory
from stubmill.operators.sizing import fits_broadcast
from stubmill.session import get_shared_folder

_FOLDERS: WeakKeyDictionary[DataFrame, UniqueDirectory] = WeakKeyDictionary()
_PENDING_CLEANUP: ContextVar[list[UniqueDirectory]] = ContextVar("scratch folders")


@contextmanager
def temporary_results() -> Iterator[None]:
    """On exit, delete every result that was materialized within the block."""
    folders: list[UniqueDirectory] = []
    token = _PENDING_CLEANUP.set(folders)
    try:
        yield
    finally:
        _PENDING_CLEANUP.reset(token)
        for folder in folders:
            folder.remove()


def materialize(df: DataFrame, reader: SparkSession | None = None) -> DataFrame:
    """Write ``df`` to Parquet and return a scan of the result, in its own session or in the ``reader`` session.

    Use this for results that are read several times or must not vary between reads, and to truncate a long lineage.
    """
    spark = reader or df.sparkSession
    scratch_root = f"{get_shared_folder(spark)}/stubmill/scratch"
    folder = UniqueDirectory(HadoopFileSystem(spark, scratch_root), scratch_root)
    _PENDING_CLEANUP.get([]).append(folder)
    df.write.parquet(folder.path)
    materialized_df = spark.read.schema(df.schema).parquet(folder.path)
    _FOLDERS[materialized_df] = folder
    return materialized_df


def materialize_with_metrics(
    df: DataFrame, *metric_exprs: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Materialize ``df`` and aggregate ``metric_exprs`` over it in the same pass."""
    observation = Observation()
    return materialize(df.observe(observation, *metric_exprs)), observation.get


def materialize_for_size_stats(df: DataFrame) -> DataFrame:
    """Materialize ``df`` to give Spark accurate size statistics, unless it is already known to be broadcastable.

    Meant for results that are usually small although their input is large, such as exception lists. Once measured
    they can be broadcast, which avoids shuffling the large side of a join; a large one is joined like any other table.
    """
    return df if fits_broadcast(df) else materialize(df)


def release(materialized_df: DataFrame) -> None:
    """Delete the files of a ``materialize`` result that will not be read again."""
    _FOLDERS.pop(materialized_df).remove()
