"""Pipeline runner that builds and checks each model as soon as its inputs are ready."""

from __future__ import annotations

import logging
import time
import uuid
from collections.abc import Callable, Iterable
from concurrent.futures import Future
from dataclasses import asdict, dataclass
from datetime import datetime, timezone
from functools import partial

from stubmill.incremental.loading import load_incremental
from stubmill.models.staging import build_staging_view
from stubmill.operators.changes import newer_than
from stubmill.plans.project import MARKETPLACE, Model, Project
from stubmill.plans.report import ModelOutcome, RunLog, RunReport
from stubmill.quality.checks import CheckResult, Relationship, run_checks
from stubmill.session import run_concurrently
from stubmill.sources import Sources, SourceSchemaError
from stubmill.warehouse import PublishRefused, Table, Warehouse

logger = logging.getLogger(__name__)

COMMANDS = ("run", "test", "build")
Selector = str | Iterable[str] | None
FailureHandler = Callable[[RunReport], object]


def new_run_id() -> str:
    """Generate a unique run ID that sorts chronologically."""
    return f"{datetime.now(timezone.utc):%Y%m%dT%H%M%S%f}-{uuid.uuid4().hex[:8]}"


@dataclass
class Pipeline:
    """Runs a project, reading from ``sources`` and writing to ``warehouse``.

    A failed model is retried up to ``retries`` times, ``retry_pause`` seconds apart; a failure blocks
    only downstream models. Inputs missing from the warehouse are read from ``fallback``. ``on_failure``
    is called with the report of a failed run, for example to send an alert.
    """

    warehouse: Warehouse
    sources: Sources
    project: Project = MARKETPLACE
    retries: int = 2
    retry_pause: float = 30.0
    fallback: Warehouse | None = None
    on_failure: FailureHandler | None = None

    def run(
        self, selector: Selector = None, *, full_refresh: bool = False
    ) -> RunReport:
        """Publish the selected models without checking them."""
        return self.execute("run", selector, full_refresh=full_refresh)

    def test(self, selector: Selector = None) -> RunReport:
        """Check the published data of the selected models. A failing check does not stop the others."""
        return self.execute("test", selector)

    def build(
        self,
        selector: Selector = None,
        *,
        full_refresh: bool = False,
        gated: bool = True,
    ) -> RunReport:
        """Publish and check each selected model. If ``gated``, a failing check blocks downstream models."""
        return self.execute("build", selector, full_refresh=full_refresh, gated=gated)

    def execute(
        self,
        command: str = "build",
        selector: Selector = "fct_sales+",
        *,
        full_refresh: bool = False,
        gated: bool = True,
    ) -> RunReport:
        """Execute one of ``COMMANDS`` on the models matched by ``Project.select``."""
        if command not in COMMANDS:
            raise ValueError(
                f"The command must be one of {', '.join(COMMANDS)}, not {command!r}."
            )
        model_names = [model.name for model in self.project.select(selector)]
        return self._attempt(
            new_run_id(), 1, _RunRequest(command, model_names, full_refresh, gated)
        )

    def run_as(self, run_id: str, *, full_refresh: bool = False) -> RunReport:
        """Publish all models under a caller-supplied run ID, or resume that run if it already exists."""
        if RunLog(self.warehouse).knows(run_id):
            return self.resume(run_id)
        return self._attempt(
            run_id,
            1,
            _RunRequest(
                "run", [model.name for model in self.project], full_refresh, True
            ),
        )

    def resume(self, run_id: str | None = None) -> RunReport:
        """Resume a run, by default the latest. Models that it has already published are not rebuilt."""
        run_id, number, request = RunLog(self.warehouse).last_attempt(run_id)
        return self._attempt(run_id, number + 1, _RunRequest(**request))

    def publish_missing_inputs(self, selector: Selector) -> None:
        """Publish any upstream dependencies of the selected models that do not exist yet."""
        selected = {model.name for model in self.project.select(selector)}
        missing = [
            name
            for name in self.project.with_upstream(selected) - selected
            if not self.table_of(name).exists()
        ]
        if missing:
            self.run(missing).raise_on_failure()

    def table_of(self, model_name: str) -> Table:
        """Return the table to read a model from, using ``fallback`` if it is missing from the warehouse."""
        spec = self.project[model_name].spec
        table = self.warehouse.table(spec)
        return (
            self.fallback.table(spec) if self.fallback and not table.exists() else table
        )

    def _attempt(self, run_id: str, number: int, request: _RunRequest) -> RunReport:
        report = _RunAttempt(self, run_id, number, request).carry_out()
        if report.failed_models:
            logger.error(report.summary())
            if self.on_failure:
                self.on_failure(report)
        return report


@dataclass(frozen=True)
class _RunRequest:
    """The parameters of a run, persisted so that it can be resumed."""

    command: str
    models: list[str]
    full_refresh: bool
    gated: bool


class _RunAttempt:
    """A single attempt at a run, with one thread per model so that independent models run concurrently.

    For each model, ``_published`` signals whether it exists and ``_cleared`` whether downstream models may start.
    """

    def __init__(
        self, pipeline: Pipeline, run_id: str, number: int, request: _RunRequest
    ):
        self._pipeline = pipeline
        self._run_id = run_id
        self._number = number
        self._request = request
        self._log = RunLog(pipeline.warehouse)
        self._published: dict[str, Future[bool]] = {
            name: Future() for name in request.models
        }
        self._cleared: dict[str, Future[bool]] = {
            name: Future() for name in request.models
        }

    def carry_out(self) -> RunReport:
        warehouse = self._pipeline.warehouse
        self._log.open_attempt(self._run_id, self._number, asdict(self._request))
        models = self._pipeline.project.in_order(self._request.models)
        outcomes = run_concurrently(
            warehouse.spark, [partial(self._handle, model) for model in models]
        )
        return RunReport(warehouse, self._run_id, outcomes)

    def _handle(self, model: Model) -> ModelOutcome:
        table = self._pipeline.warehouse.table(model.spec)
        outcome = ModelOutcome(
            self._run_id,
            self._number,
            self._request.command,
            table.spec.namespace,
            model.name,
        )
        try:
            if self._may_start(model):
                start_time = time.monotonic()
                self._work(model, table, outcome)
                outcome.seconds = time.monotonic() - start_time
        finally:
            _resolve_future(self._published[model.name], False)
            _resolve_future(self._cleared[model.name], outcome.status == "passed")
        self._log.record(outcome)
        return outcome

    def _may_start(self, model: Model) -> bool:
        upstream_futures = (
            self._cleared[name] for name in model.inputs if name in self._cleared
        )
        return self._request.command == "test" or all(
            future.result() for future in upstream_futures
        )

    def _work(self, model: Model, table: Table, outcome: ModelOutcome) -> None:
        should_run_checks = self._request.command != "run"
        try:
            outcome.outcome = self._provide(model, table, outcome)
            _resolve_future(self._published[model.name], table.exists())
            if not (should_run_checks and self._request.gated):
                _resolve_future(self._cleared[model.name], True)
            if should_run_checks:
                outcome.results = self._check(model, table)
            totals = table.tally()
            outcome.row_count, outcome.control_total = totals.rows, totals.total
        except Exception as error:
            outcome.outcome, outcome.error = "failed", _summarize_error(error)
            logger.error(
                "%s failed: %s",
                model.name,
                outcome.error,
                exc_info=logger.isEnabledFor(logging.DEBUG),
            )
            if should_run_checks:
                outcome.results = [CheckResult(check, None) for check in model.checks]

    def _provide(self, model: Model, table: Table, outcome: ModelOutcome) -> str:
        """Publish the model if needed, with retries. Return ``tested``, ``kept`` or ``built``."""
        if self._request.command == "test":
            if model.source:
                self._pipeline.sources.verify(model.source)
            return "tested"
        if table.get("run_id") == self._run_id:
            return "kept"
        while True:
            outcome.tries += 1
            try:
                self._publish(model, table)
                return "built"
            except Exception as error:
                if (
                    isinstance(error, (PublishRefused, SourceSchemaError))
                    or outcome.tries > self._pipeline.retries
                ):
                    raise
                logger.warning(
                    "%s will be tried again after: %s",
                    model.name,
                    _summarize_error(error),
                )
                time.sleep(self._pipeline.retry_pause)

    def _publish(self, model: Model, table: Table) -> None:
        pipeline = self._pipeline
        properties = {"run_id": self._run_id}
        if model.source:
            table.define_view(
                build_staging_view(pipeline.sources, model.source), properties
            )
            return
        df = model.build(*(pipeline.table_of(name).read() for name in model.inputs))
        if model.incremental:
            get_recent_rows = partial(newer_than, df, model.spec.time_column)
            load_incremental(
                table,
                get_recent_rows,
                model.key,
                full_refresh=self._request.full_refresh,
                properties=properties,
            )
        else:
            table.replace(df, properties)

    def _check(self, model: Model, table: Table) -> list[CheckResult]:
        """Run a model's checks, skipping relationship checks whose parent table is unavailable."""
        parents = {
            name: self._pipeline.table_of(name).read()
            for name in model.parents
            if self._is_there(name)
        }
        runnable_checks = [
            check
            for check in model.checks
            if not isinstance(check, Relationship) or check.parent in parents
        ]
        return run_checks(table.read(), runnable_checks, parents)

    def _is_there(self, name: str) -> bool:
        return (
            self._published[name].result()
            if name in self._published
            else self._pipeline.table_of(name).exists()
        )


def _resolve_future(future: Future[bool], value: bool) -> None:
    """Set the future's result unless it is already done."""
    if not future.done():
        future.set_result(value)


def _summarize_error(error: Exception) -> str:
    first_line = str(error).strip().partition("\n")[0]
    return f"{type(error).__name__}: {first_line}"
