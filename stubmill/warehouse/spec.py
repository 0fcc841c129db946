"""Specifications for published tables."""

from __future__ import annotations

from dataclasses import dataclass

from stubmill.warehouse.contract import Contract


@dataclass(frozen=True)
class TableSpec:
    """A table's name, schema contract and storage layout.

    ``control_column`` is the amount column summed for the control total. Rows are clustered by the SQL
    expression ``cluster_by``, so that an upsert of related rows rewrites few files. If
    ``arrives_clustered`` is set, writers supply pre-clustered rows and only rewritten rows are shuffled.
    The maximum of ``time_column`` is tracked as the high-water mark for incremental runs.
    """

    namespace: str
    name: str
    contract: Contract | None = None
    control_column: str | None = None
    cluster_by: str | None = None
    arrives_clustered: bool = False
    time_column: str | None = None
