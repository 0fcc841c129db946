"""Date and TIMESTAMP_NTZ helpers that are independent of the session time zone."""

from __future__ import annotations

from datetime import date, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import col, expr, lit, trunc


def moment(value: datetime | date | str) -> Column:
    """Return a TIMESTAMP_NTZ literal; ``F.lit`` would interpret a datetime in the system time zone."""
    return lit(str(value)).cast("timestamp_ntz")


def month_start(day: date, month_offset: int = 0) -> date:
    """Return the first day of the month containing ``day``, shifted by ``month_offset`` months."""
    year, month = divmod(day.year * 12 + day.month - 1 + month_offset, 12)
    return date(year, month + 1, 1)


def to_utc_ntz(time_col: str) -> Column:
    """Convert a time-zone-aware timestamp to TIMESTAMP_NTZ in UTC."""
    return expr(
        f"TIMESTAMP_NTZ '1970-01-01' + unix_micros({time_col}) * INTERVAL 1 MICROSECOND"
    )


def start_of_hour(time_col: str) -> Column:
    return expr(
        f"CAST(CAST({time_col} AS DATE) AS TIMESTAMP_NTZ) + make_dt_interval(0, hour({time_col}))"
    )


def start_of_month(time_col: str) -> Column:
    return trunc(col(time_col).cast("date"), "month")


def month_number(time_col: str) -> Column:
    """Return a sequential month index for computing differences in calendar months."""
    return expr(f"year({time_col}) * 12 + month({time_col}) - 1")


def whole_periods_between(start_col: str, end_col: str, period: timedelta) -> Column:
    """Return the number of whole periods from ``start_col`` to ``end_col``, truncated towards zero."""
    return expr(
        f"({end_col} - {start_col}) DIV INTERVAL {int(period.total_seconds())} SECONDS"
    )
