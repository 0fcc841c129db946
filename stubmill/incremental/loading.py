"""Watermark-based incremental loading, with a lookback window for late-arriving rows."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import datetime, timedelta

from pyspark.sql import DataFrame

from stubmill.warehouse import Table, Tally, Upsert
from stubmill.warehouse.table import Properties

LOOKBACK_WINDOW = timedelta(days=1)


@dataclass(frozen=True)
class LoadResult:
    """Summary of a load. ``lower_bound`` is None if all source rows were loaded."""

    lower_bound: datetime | None
    rows_added: int
    rows_removed: int


def load_incremental(
    table: Table,
    read_source: Callable[[datetime | None], DataFrame],
    key: str | Sequence[str],
    *,
    overlap: timedelta = LOOKBACK_WINDOW,
    full_refresh: bool = False,
    properties: Properties | None = None,
    record: Callable[[LoadResult, Tally], Properties] | None = None,
) -> LoadResult:
    """Upsert source rows newer than the table's high watermark minus the lookback window ``overlap``.

    ``read_source`` returns the rows after a lower bound (all rows for None), which lets it filter its scan
    before any joins. Rows that fall outside the lookback window or have a null timestamp are
    missed until a ``full_refresh``; deletes are not propagated. The first run is a full load.
    ``record`` maps the upsert result to properties that are committed together with the rows.
    """
    current_version = table.current()
    if current_version is None or full_refresh:
        write_stats = table.replace(read_source(None), properties)
        return LoadResult(
            None, write_stats.rows, current_version.tally.rows if current_version else 0
        )

    watermark = table.latest_time()
    lower_bound = watermark - overlap if watermark else None

    def build_commit_properties(upsert: Upsert, stats: Tally) -> Properties:
        result = LoadResult(lower_bound, upsert.rows_added, upsert.rows_removed)
        return {**(properties or {}), **(record(result, stats) if record else {})}

    upsert = table.upsert(read_source(lower_bound), key, build_commit_properties)
    return LoadResult(lower_bound, upsert.rows_added, upsert.rows_removed)
