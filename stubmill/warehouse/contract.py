"""Schema contracts: the columns, data types and not-null constraints that a table guarantees."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame


class PublishRefused(Exception):
    """A write was rejected and the published table is unchanged. This error is not retryable."""


class ContractViolation(PublishRefused):
    """The data violates a contract. ``problem`` is missing_column, extra_column, wrong_type or null_value."""

    def __init__(self, problem: str, column: str, bad_rows: int = 0):
        super().__init__(
            f"{problem}: {column}" + (f" in {bad_rows} rows" if bad_rows else "")
        )
        self.problem = problem
        self.column = column
        self.bad_rows = bad_rows


@dataclass(frozen=True)
class Contract:
    """A table's column names and types, in published order, and its non-nullable columns.

    An ``extensible`` table may add columns after the declared ones; once added, they are never dropped or retyped.
    """

    columns: Mapping[str, str]
    not_null: tuple[str, ...] = ()
    extensible: bool = False

    def conform(self, df: DataFrame) -> DataFrame:
        """Validate the schema and return ``df`` in the declared column order. Mismatches raise; nothing is cast."""
        actual_types = dict(df.dtypes)
        for name, dtype in self.columns.items():
            if name not in actual_types:
                raise ContractViolation("missing_column", name)
            if actual_types[name] != dtype:
                raise ContractViolation("wrong_type", name)
        extra_columns = [name for name in actual_types if name not in self.columns]
        if extra_columns and not self.extensible:
            raise ContractViolation("extra_column", extra_columns[0])
        column_order = [*self.columns, *extra_columns]
        return (
            df
            if list(actual_types) == column_order
            else df.selectExpr(*(f"`{name}`" for name in column_order))
        )
