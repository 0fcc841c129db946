"""Monetary arithmetic: sums are exact decimals, while means and ratios are doubles."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, expr, lit, try_divide, when

MONEY_TOTAL = "decimal(18,2)"


def _to_column(value: Column | str) -> Column:
    return col(value) if isinstance(value, str) else value


def safe_divide(numerator: Column | str, denominator: Column | str) -> Column:
    """Divide two columns, returning 0 for a zero denominator and null for a null denominator."""
    divisor = _to_column(denominator).cast("double")
    return when(divisor == 0, 0.0).otherwise(
        _to_column(numerator).cast("double") / divisor
    )


def net_revenue() -> Column:
    """Return the seller's revenue after commission, or null if the price or commission is null."""
    return expr("price_paid - commission")


def total(amount: Column | str) -> Column:
    """Sum an amount, returning null if the group has no non-null values."""
    return F.sum(amount).cast(MONEY_TOTAL)


def or_zero(amount: Column | str) -> Column:
    return coalesce(amount, lit(0)).cast(MONEY_TOTAL)


def sum_or_zero(amount: Column | str) -> Column:
    return or_zero(F.sum(amount))


def mean(amount: Column | str) -> Column:
    """Compute the mean from the exact sum, since Spark's decimal average rounds to six places."""
    return try_divide(F.sum(amount).cast("double"), count(amount))
