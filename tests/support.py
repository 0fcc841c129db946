"""Helpers for building small tables and for comparing results."""

from __future__ import annotations

import math
import os
import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager
from datetime import datetime
from decimal import Decimal
from pathlib import Path
from typing import Any

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession

from stubmill.session import build_session, create_local_df
from stubmill.sources import SourceTable, tables

ALL_TABLES = [
    value for value in vars(tables).values() if isinstance(value, SourceTable)
]

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "smallint": pa.int16(),
    "string": pa.string(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    tables.MONEY: pa.decimal128(8, 2),
    tables.TIME: pa.timestamp("us"),
}


def start_spark(folder: Path) -> SparkSession:
    """Start a local session with task retries and a DST time zone, which must not affect any result."""
    settings = {
        "spark.sql.shuffle.partitions": "4",
        "spark.sql.session.timeZone": "America/New_York",
        "spark.driver.memory": "2g",
        "spark.buffer.pageSize": "1m",
        "spark.checkpoint.dir": str(folder / "checkpoints"),
        "spark.sql.warehouse.dir": str(folder / "catalog"),
        "spark.sql.ui.explainMode": "simple",
        "spark.sql.ui.retainedExecutions": "10",
        "spark.log.level": "OFF",
    }
    return build_session("local[4,2]", settings)


@contextmanager
def setting(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    original_value = spark.conf.get(name)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        spark.conf.set(name, original_value)


def data_dir(scale: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("TEST_DATA_DIR does not name a folder of sample tables.")
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def at(text: str) -> datetime:
    return datetime.fromisoformat(text)


def money(amount: float | str) -> Decimal:
    return Decimal(str(amount)).quantize(Decimal("0.01"))


def _cast_value(value: Any, data_type: str) -> Any:
    if value is None:
        return None
    if data_type.startswith("decimal"):
        return money(value)
    if isinstance(value, str) and data_type in ("timestamp_ntz", "date"):
        return at(value) if data_type == "timestamp_ntz" else at(value).date()
    return value


def _to_records(table: SourceTable, rows: Iterable[dict[str, Any]]) -> list[list[Any]]:
    rows = list(rows)
    unknown_columns = {name for row in rows for name in row} - set(table.staged_names)
    assert not unknown_columns, f"{table.name} has no column {unknown_columns}"
    return [
        [
            _cast_value(row.get(staged_name), data_type)
            for _, staged_name, data_type in table.columns
        ]
        for row in rows
    ]


def make_staged_df(
    spark: SparkSession, table: SourceTable, rows: Iterable[dict[str, Any]]
) -> DataFrame:
    """Build a DataFrame with the table's staged schema from dictionaries; missing columns are null."""
    return create_local_df(spark, _to_records(table, rows), table.staged_schema)


def write_table(path: Path, table: SourceTable, rows: Iterable[dict[str, Any]]) -> None:
    """Write a raw Parquet file from dictionaries keyed by staged column name."""
    records = [dict(zip(table.raw_names, row)) for row in _to_records(table, rows)]
    path.parent.mkdir(parents=True, exist_ok=True)
    schema = pa.schema(
        (raw_name, _ARROW_TYPES[data_type]) for raw_name, _, data_type in table.columns
    )
    pq.write_table(pa.Table.from_pylist(records, schema), path)


def write_sources(folder: Path, **rows_by_table: Iterable[dict[str, Any]]) -> str:
    """Write every raw table; tables missing from `rows_by_table` are written empty."""
    for table in ALL_TABLES:
        write_table(
            folder / f"{table.name}.parquet", table, rows_by_table.pop(table.name, [])
        )
    assert not rows_by_table, f"There is no table {list(rows_by_table)}"
    return str(folder)


def connect_duckdb(folder: str) -> duckdb.DuckDBPyConnection:
    connection = duckdb.connect()
    for table in ALL_TABLES:
        path = Path(folder, f"{table.name}.parquet")
        connection.sql(
            f"CREATE VIEW {table.name} AS FROM '{path / '*.parquet' if path.is_dir() else path}'"
        )
    return connection


def _row_sort_key(row: Sequence[Any]) -> tuple:
    non_float_keys = [
        (value is None, value) for value in row if not isinstance(value, float)
    ]
    return repr(non_float_keys), [value for value in row if isinstance(value, float)]


def _values_match(one: Any, other: Any) -> bool:
    if isinstance(one, float) and isinstance(other, float):
        return math.isclose(one, other, rel_tol=1e-9, abs_tol=1e-12)
    return one == other


def to_sorted_tuples(data: DataFrame | pa.Table) -> list[tuple]:
    """Return all rows as tuples in a deterministic order."""
    table = data.toArrow() if isinstance(data, DataFrame) else data
    return sorted(
        zip(*(column.to_pylist() for column in table.columns)), key=_row_sort_key
    )


def assert_rows_equal(
    actual: DataFrame | pa.Table, expected: Iterable[Sequence[Any]]
) -> None:
    """Assert that both inputs contain the same rows, including duplicates, in any order."""
    actual_rows = to_sorted_tuples(actual)
    expected_rows = sorted(map(tuple, expected), key=_row_sort_key)
    count_message = f"{len(actual_rows)} rows for {len(expected_rows)}"
    for got, want in zip(actual_rows, expected_rows):
        assert len(got) == len(want) and all(
            map(_values_match, got, want)
        ), f"{got} is not {want}; {count_message}"
    assert len(actual_rows) == len(expected_rows), count_message


def assert_matches_sql(actual: DataFrame, sql: str, folder: str) -> None:
    """Assert that column names, types and rows match the result of running `sql` in DuckDB."""
    actual_table = actual.toArrow()
    expected_table = connect_duckdb(folder).sql(sql).to_arrow_table()
    assert [(field.name, field.type) for field in actual_table.schema] == [
        (field.name, field.type) for field in expected_table.schema
    ]
    assert_rows_equal(actual_table, to_sorted_tuples(expected_table))


def measure_shuffle_rows(
    spark: SparkSession, action: Callable[[], Any]
) -> tuple[Any, int]:
    """Run `action` and return its result and the number of shuffle records its jobs wrote."""
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        result = action()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    store = sc._jsc.sc().statusStore()
    stages = {
        stage
        for job in tracker.getJobIdsForGroup(job_group)
        for stage in tracker.getJobInfo(job).stageIds
    }
    tracked_stages = (stage for stage in stages if tracker.getStageInfo(stage))
    return result, sum(
        store.lastStageAttempt(stage).shuffleWriteRecords() for stage in tracked_stages
    )


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def sum_operator_metric(df: DataFrame, operator_prefix: str, metric: str) -> int:
    """Execute `df` and sum a metric over operators matching the name prefix. The plan must not use AQE."""
    df.collect()
    stack = [df._jdf.queryExecution().executedPlan()]
    total = 0
    while stack:
        node = stack.pop()
        stack += [node.children().apply(i) for i in range(node.children().size())]
        total += (
            node.metrics().apply(metric).value()
            if node.nodeName().startswith(operator_prefix)
            else 0
        )
    return total
