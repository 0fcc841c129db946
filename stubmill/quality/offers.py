"""Publishing of candidate tables subject to a data contract."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame

from stubmill.session import create_local_df
from stubmill.warehouse import ContractViolation, Table, Tally

_RESULT_SCHEMA = (
    "candidate_no int, accepted boolean, problem string, column_name string, bad_rows bigint, "
    "published_rows bigint, published_total decimal(18,2)"
)


def try_publish_candidates(table: Table, candidates: Iterable[DataFrame]) -> DataFrame:
    """Try to overwrite the table with each candidate; report any violation and the published totals per attempt."""
    results = []
    for candidate_no, candidate in enumerate(candidates, start=1):
        try:
            table.replace(candidate)
            outcome = (True, None, None, 0)
        except ContractViolation as violation:
            outcome = (False, violation.problem, violation.column, violation.bad_rows)
        published_stats = table.tally() if table.exists() else Tally()
        results.append(
            (candidate_no, *outcome, published_stats.rows, published_stats.total or 0)
        )
    return create_local_df(table.spark, results, _RESULT_SCHEMA)
