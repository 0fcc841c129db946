"""Per-model run outcomes, as an in-memory report and a persistent run log."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field
from decimal import Decimal
from typing import Any

from pyspark.sql import DataFrame

from stubmill.quality.checks import CheckResult
from stubmill.session import create_local_df
from stubmill.warehouse import Warehouse

# Reportable outcome columns and their Spark SQL types.
OUTCOME_COLUMNS = {
    "run_id": "string",
    "attempt": "int",
    "command": "string",
    "namespace": "string",
    "model": "string",
    "outcome": "string",
    "status": "string",
    "tries": "int",
    "row_count": "bigint",
    "control_total": "decimal(18,2)",
    "checks": "int",
    "failed_checks": "int",
    "failures": "bigint",
    "seconds": "double",
    "error": "string",
}


@dataclass
class ModelOutcome:
    """The result of running one model.

    ``outcome`` is built, kept, tested, failed or upstream_failed. ``results`` is None if checks were skipped.
    """

    run_id: str
    attempt: int
    command: str
    namespace: str
    model: str
    outcome: str = "upstream_failed"
    tries: int = 0
    row_count: int | None = None
    control_total: Decimal | None = None
    results: Sequence[CheckResult] | None = None
    seconds: float = 0.0
    error: str | None = None

    @property
    def checks(self) -> int | None:
        return None if self.results is None else len(self.results)

    @property
    def failed_checks(self) -> int | None:
        return (
            None
            if self.results is None
            else sum(not result.passed for result in self.results)
        )

    @property
    def failures(self) -> int | None:
        return (
            None
            if self.results is None
            else sum(result.failures or 0 for result in self.results)
        )

    @property
    def status(self) -> str:
        if self.outcome == "upstream_failed":
            return "skipped"
        return "failed" if self.outcome == "failed" or self.failed_checks else "passed"


class RunFailed(Exception):
    """Raised when a model fails to publish or fails a check. See ``report`` for details."""

    def __init__(self, report: RunReport):
        super().__init__(report.summary())
        self.report = report


@dataclass
class RunReport:
    """The outcomes of one attempt, iterable in project order and indexed by model name."""

    warehouse: Warehouse
    run_id: str
    outcomes: list[ModelOutcome] = field(default_factory=list)

    def __iter__(self) -> Iterator[ModelOutcome]:
        return iter(self.outcomes)

    def __getitem__(self, model: str) -> ModelOutcome:
        return {outcome.model: outcome for outcome in self}[model]

    @property
    def failed_models(self) -> list[str]:
        return [outcome.model for outcome in self if outcome.status == "failed"]

    def summary(self) -> str:
        if not self.failed_models:
            return f"Run {self.run_id} succeeded."
        skipped_count = sum(outcome.status == "skipped" for outcome in self)
        return f"Run {self.run_id} failed in {', '.join(self.failed_models)}; {skipped_count} models were skipped."

    def raise_on_failure(self) -> RunReport:
        if self.failed_models:
            raise RunFailed(self)
        return self

    def to_frame(self, *columns: str) -> DataFrame:
        """Return one row per model with the requested ``OUTCOME_COLUMNS`` (all by default)."""
        names = columns or tuple(OUTCOME_COLUMNS)
        rows = [[getattr(outcome, name) for name in names] for outcome in self]
        return create_local_df(
            self.warehouse.spark,
            rows,
            ", ".join(f"{name} {OUTCOME_COLUMNS[name]}" for name in names),
        )

    def checks_frame(self) -> DataFrame:
        """Return one row per check result."""
        rows = [
            (
                outcome.model,
                result.check.name,
                result.check.column,
                result.failures,
                result.status,
            )
            for outcome in self
            for result in outcome.results or ()
        ]
        schema = "model string, check_name string, column_name string, failures bigint, status string"
        return create_local_df(self.warehouse.spark, rows, schema)


class RunLog:
    """Run history stored as one small JSON file per attempt and per model outcome, written as the run progresses."""

    def __init__(self, warehouse: Warehouse):
        self._warehouse = warehouse
        self._folder = warehouse.state_path("runs")

    def open_attempt(self, run_id: str, attempt: int, request: dict[str, Any]) -> None:
        self._warehouse.files.create_json(
            f"{self._folder}/{run_id}/attempts/{attempt:04d}.json", request
        )

    def record(self, outcome: ModelOutcome) -> None:
        path = f"{self._folder}/{outcome.run_id}/outcomes/{outcome.attempt:04d}-{outcome.model}.json"
        self._warehouse.files.create_json(
            path, {name: getattr(outcome, name) for name in OUTCOME_COLUMNS}
        )

    def knows(self, run_id: str) -> bool:
        return (
            self._warehouse.files.last_name(f"{self._folder}/{run_id}/attempts/*.json")
            is not None
        )

    def last_attempt(
        self, run_id: str | None = None
    ) -> tuple[str, int, dict[str, Any]]:
        """Return the run ID, attempt number and request of a run's last attempt. Defaults to the latest run."""
        files = self._warehouse.files
        run_id = run_id or files.last_name(f"{self._folder}/*")
        filename = run_id and files.last_name(
            f"{self._folder}/{run_id}/attempts/*.json"
        )
        if not filename:
            raise LookupError("There is no such run to resume.")
        return (
            run_id,
            int(filename.removesuffix(".json")),
            files.read_json(f"{self._folder}/{run_id}/attempts/{filename}"),
        )

    def read(self) -> DataFrame:
        """Read the model outcomes of all runs."""
        schema = ", ".join(
            f"{name} {data_type}" for name, data_type in OUTCOME_COLUMNS.items()
        )
        reader = self._warehouse.spark.read.schema(schema)
        return reader.options(recursiveFileLookup=True, pathGlobFilter="*-*.json").json(
            self._folder
        )
