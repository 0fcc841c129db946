"""SparkSession configuration and shared session utilities."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterable, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from functools import cache
from typing import Any

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"
# spark.checkpoint.dir cannot be set at runtime, so cloned sessions receive the directory through this key.
_INHERITED_FOLDER_SETTING = "spark.stubmill.sharedFolder"

STARTUP_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    # A run executes many short queries with similar plans. These settings avoid recompiling generated code,
    # loading classes through a per-session class loader, and capturing a call site for every expression.
    "spark.sql.codegen.cache.maxEntries": "5000",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}
# Cluster and spark-submit settings take precedence over these defaults.
SQL_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    # Use a shuffled hash join when a dimension's partitions fit this threshold, to avoid sorting the sales.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
}


def build_session(
    master: str | None = None, settings: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. ``master`` defaults to the one set by spark-submit."""
    builder = SparkSession.builder.appName("stubmill").config(
        map=STARTUP_SETTINGS | (settings or {})
    )
    spark = (builder.master(master) if master else builder).getOrCreate()
    for name, value in SQL_DEFAULTS.items():
        if spark.conf.get(name, None) is None:
            spark.conf.set(name, value)
    return spark


def clone_session(spark: SparkSession, settings: dict[str, str]) -> SparkSession:
    """Create a new session with ``settings`` as overrides, leaving the original session unchanged.

    The clone inherits the original's configuration, except for settings that cannot be modified at runtime.
    """
    clone = spark.newSession()
    inherited_conf = clone.conf.getAll
    for name, value in spark.conf.getAll.items():
        if inherited_conf.get(name) != value:
            try:
                clone.conf.set(name, value)
            except AnalysisException as error:
                if not (error.getCondition() or "").startswith("CANNOT_MODIFY"):
                    raise
    for name, value in settings.items():
        clone.conf.set(name, value)
    if shared_dir := spark.conf.get(SHARED_FOLDER_SETTING, None):
        clone.conf.set(_INHERITED_FOLDER_SETTING, shared_dir)
    return clone


def get_shared_folder(spark: SparkSession) -> str:
    """Return the directory for intermediate files, which must be accessible to all executors."""
    sc = spark.sparkContext
    configured_dir = spark.conf.get(_INHERITED_FOLDER_SETTING, None) or spark.conf.get(
        SHARED_FOLDER_SETTING, None
    )
    if shared_dir := configured_dir or sc.getCheckpointDir():
        return shared_dir.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"Set {SHARED_FOLDER_SETTING} to a folder that all executors can reach."
        )
    return _create_local_temp_folder()


@cache
def _create_local_temp_folder() -> str:
    return f"file:{tempfile.mkdtemp(prefix='stubmill-')}"


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared directory."""
    return f"{get_shared_folder(spark)}/stubmill/{prefix}-{uuid.uuid4().hex}"


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence[Any]], schema: str | StructType
) -> DataFrame:
    """Create a small DataFrame via Arrow, so it needs no Python worker and has size statistics."""
    struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    columns = list(zip(*rows, strict=True)) or [()] * len(struct_type)
    return spark.createDataFrame(
        pa.table(columns, schema=to_arrow_schema(struct_type)), struct_type
    )


def run_concurrently(
    spark: SparkSession, jobs: Iterable[Callable[[], Any]]
) -> list[Any]:
    """Run independent Spark actions concurrently in the caller's job group and return their results in order."""
    jobs = [inheritable_thread_target(spark)(job) for job in jobs]
    with ThreadPoolExecutor(max_workers=max(len(jobs), 1)) as pool:
        futures = [pool.submit(copy_context().run, job) for job in jobs]
        return [future.result() for future in futures]
