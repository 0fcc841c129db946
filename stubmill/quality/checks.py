"""Data quality check types and functions for running them against a table.

A check passes when it has no failures. Null values fail only not-null checks.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, lit, when

from stubmill.operators.joins import lookup, find_orphan_keys
from stubmill.operators.scratch import materialize_for_size_stats
from stubmill.warehouse import PublishRefused

Parents = Mapping[str, DataFrame]


@dataclass(frozen=True)
class RowRule:
    """A row-level check that counts one failure per row matching the SQL condition ``broken_when``."""

    name: str
    column: str
    broken_when: str


def not_null(*columns: str) -> tuple[RowRule, ...]:
    """Create a not-null check for each column. Empty strings are not treated as null."""
    return tuple(
        RowRule("not_null", column, f"`{column}` IS NULL") for column in columns
    )


def is_positive(*columns: str) -> tuple[RowRule, ...]:
    """Create one check per column that fails on zero or negative values."""
    return tuple(
        RowRule("is_positive", column, f"`{column}` <= 0") for column in columns
    )


@dataclass(frozen=True)
class ValueRule:
    """Base class for checks that find invalid values in a column. By default, each value counts as one failure."""

    column: str

    name = ""
    failures = "count(*)"

    def offending_values(self, df: DataFrame, parents: Parents) -> DataFrame:
        """Return one row per invalid value, with its row count in the ``rows`` column."""
        raise NotImplementedError

    def _counted(self, df: DataFrame) -> DataFrame:
        return df.groupBy(self.column).agg(F.count("*").alias("rows"))


@dataclass(frozen=True)
class Unique(ValueRule):
    """Counts one failure per duplicated value, regardless of how often it occurs."""

    name = "unique"

    def offending_values(self, df: DataFrame, parents: Parents) -> DataFrame:
        return self._counted(df.filter(col(self.column).isNotNull())).filter("rows > 1")


@dataclass(frozen=True)
class AcceptedValues(ValueRule):
    """Counts one failure per distinct value with no exact match in ``values``."""

    values: tuple[str, ...]

    name = "accepted_values"

    def is_broken(self) -> Column:
        return ~col(self.column).isin(*self.values)

    def offending_values(self, df: DataFrame, parents: Parents) -> DataFrame:
        return self._counted(df.filter(self.is_broken()))


@dataclass(frozen=True)
class Relationship(ValueRule):
    """A referential integrity check that counts one failure per row with no matching ``field`` in ``parent``."""

    parent: str
    field: str

    name = "relationships"
    failures = "coalesce(sum(rows), 0)"

    def offending_values(self, df: DataFrame, parents: Parents) -> DataFrame:
        return find_orphan_keys(df, self.column, parents[self.parent], self.field)


Check = RowRule | ValueRule


@dataclass(frozen=True)
class CheckResult:
    """The result of one check. ``failures`` is None if the check could not run, which counts as failing."""

    check: Check
    failures: int | None

    @property
    def passed(self) -> bool:
        return self.failures == 0

    @property
    def status(self) -> str:
        return "pass" if self.passed else "fail"

    def __str__(self) -> str:
        return f"{self.check.name} {self.check.column}: {self.failures}"


class ChecksFailed(PublishRefused):
    """Raised when a ``make_quality_gate`` audit rejects the data. ``results`` holds the failed checks."""

    def __init__(self, results: Sequence[CheckResult]):
        super().__init__("; ".join(map(str, results)))
        self.results = results


def run_checks(
    df: DataFrame, checks: Sequence[Check], parents: Parents | None = None
) -> list[CheckResult]:
    """Run all of a table's checks in a single Spark action.

    All row rules share one scan. Each value rule reads only its own column.
    """
    row_rules = [check for check in checks if isinstance(check, RowRule)]
    value_rules = [check for check in checks if isinstance(check, ValueRule)]
    count_dfs = [
        rule.offending_values(df, parents or {}).selectExpr(
            f"{index} AS part", f"array({rule.failures}) AS counts"
        )
        for index, rule in enumerate(value_rules)
    ]
    if row_rules:
        count_exprs = ", ".join(f"count_if({rule.broken_when})" for rule in row_rules)
        count_dfs.append(
            df.selectExpr(
                f"{len(count_dfs)} AS part", f"array({count_exprs}) AS counts"
            )
        )
    count_rows = (
        sorted(reduce(DataFrame.union, count_dfs).collect()) if count_dfs else []
    )
    failure_counts = dict(
        zip(
            [*value_rules, *row_rules],
            (count for _, counts in count_rows for count in counts),
        )
    )
    return [CheckResult(check, failure_counts[check]) for check in checks]


def make_quality_gate(
    checks: Sequence[Check], parents: Parents | None = None
) -> Callable[[DataFrame], None]:
    """Create an audit callback for ``Table.replace`` that raises ``ChecksFailed`` if any check fails."""

    def audit(df: DataFrame) -> None:
        failed_results = [
            result for result in run_checks(df, checks, parents) if not result.passed
        ]
        if failed_results:
            raise ChecksFailed(failed_results)

    return audit


def with_rejection_reason(
    df: DataFrame,
    checks_by_reason: Mapping[str, Sequence[Check]],
    parents: Parents | None = None,
) -> DataFrame:
    """Add a ``reason`` column with the first reason for which the row fails a check, or null for valid rows.

    Rows are joined to the small set of invalid values rather than to the large parent tables, which usually
    avoids shuffling them. Rules on the same column share a join.
    """
    cases = []
    violations_by_column = defaultdict(list)
    for reason, checks in checks_by_reason.items():
        for check in checks:
            if isinstance(check, RowRule):
                is_invalid = expr(check.broken_when)
            elif isinstance(check, AcceptedValues):
                is_invalid = check.is_broken()
            else:
                invalid_values_df = check.offending_values(df, parents or {})
                violations_by_column[check.column].append(
                    invalid_values_df.select(
                        check.column, lit(len(cases)).alias("_case")
                    )
                )
                is_invalid = col(f"_case_of_{check.column}") == len(cases)
            cases.append(when(is_invalid, reason))
    flagged_df = df
    for column, violation_dfs in violations_by_column.items():
        first_case_df = (
            reduce(DataFrame.union, violation_dfs)
            .groupBy(column)
            .agg(F.min("_case").alias(f"_case_of_{column}"))
        )
        flagged_df = lookup(
            flagged_df,
            materialize_for_size_stats(first_case_df),
            column,
            skewed_like=df,
        )
    return flagged_df.select(
        *(f"`{name}`" for name in df.drop("reason").columns),
        coalesce(*cases).alias("reason"),
    )


def get_failing_rows(
    df: DataFrame, check: Check, parents: Parents | None = None
) -> DataFrame:
    """Return the rows that fail ``check``."""
    return (
        with_rejection_reason(df, {check.name: [check]}, parents)
        .filter(col("reason").isNotNull())
        .drop("reason")
    )
