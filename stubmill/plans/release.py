"""Pull request builds and post-merge deployment of changed models."""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from stubmill.operators.comparison import summarize_column_changes
from stubmill.operators.scratch import materialize
from stubmill.plans.fingerprint import compute_fingerprints
from stubmill.plans.pipeline import Pipeline
from stubmill.plans.project import Project
from stubmill.plans.report import ModelOutcome, RunFailed, RunReport
from stubmill.session import create_local_df
from stubmill.warehouse import Tally, Warehouse

_PASSING_CHECKS_KEY = "passing checks"


class Release:
    """A version of the project, compared with the last version deployed to production."""

    def __init__(self, production: Warehouse, project: Project):
        self._files = production.files
        self._folder = production.state_path("deployments")
        self._fingerprints = compute_fingerprints(production.spark, project)
        latest_file = self._files.last_name(f"{self._folder}/*.json")
        self._number = int(latest_file.removesuffix(".json")) + 1 if latest_file else 1
        self._deployed = (
            self._files.read_json(f"{self._folder}/{latest_file}")
            if latest_file
            else {}
        )
        self._passing: dict[str, list[str]] = self._deployed.get(
            _PASSING_CHECKS_KEY, {}
        )

    @property
    def changed_models(self) -> set[str]:
        """The names of new or modified models. Before the first deployment, this includes every model."""
        return {
            name
            for name, fingerprint in self._fingerprints.items()
            if self._deployed.get(name) != fingerprint
        }

    def breaks_checks(self, report: RunReport) -> bool:
        """Return True if a check that passed when its model was last deployed now fails."""
        failed_checks = (
            (outcome.model, check)
            for outcome in report
            for check in _get_check_labels(outcome, passed=False)
        )
        return any(
            check in self._passing.get(model, ()) for model, check in failed_checks
        )

    def mark_deployed(self, report: RunReport) -> None:
        passing_checks = self._passing | {
            outcome.model: _get_check_labels(outcome, passed=True) for outcome in report
        }
        self._store({**self._fingerprints, _PASSING_CHECKS_KEY: passing_checks})

    def mark_failed(self, report: RunReport) -> None:
        """Invalidate the stored fingerprints of the models in ``report``, so that a revert also rebuilds them."""
        affected = {outcome.model for outcome in report}
        self._store(
            {
                name: state
                for name, state in self._deployed.items()
                if name not in affected
            }
        )

    def _store(self, state: dict) -> None:
        self._files.create_json(f"{self._folder}/{self._number:010d}.json", state)


def _get_check_labels(outcome: ModelOutcome, passed: bool) -> list[str]:
    results = outcome.results or ()
    return [
        f"{result.check.name} {result.check.column}"
        for result in results
        if result.passed == passed
    ]


@dataclass(frozen=True)
class PullRequestBuild:
    """Build and check results for the models rebuilt in a pull request's namespaces."""

    production: Pipeline
    built: RunReport
    tested: RunReport

    def comparison(self) -> DataFrame:
        """Compare each rebuilt model's row count and control total with production."""
        rows = []
        for outcome in self.built:
            table = self.production.warehouse.table(
                self.production.project[outcome.model].spec
            )
            prod_totals = table.tally() if table.exists() else Tally()
            rows.append(
                (
                    outcome.namespace,
                    outcome.model,
                    outcome.row_count,
                    outcome.control_total,
                    prod_totals.rows,
                    prod_totals.total,
                )
            )
        schema = (
            "namespace string, model string, row_count bigint, control_total decimal(18,2), "
            "production_row_count bigint, production_total decimal(18,2)"
        )
        return create_local_df(self.production.warehouse.spark, rows, schema)

    def changes(self) -> DataFrame:
        """Diff each rebuilt model against production, counting added keys, removed keys and changed keys per column.

        Totals can match even when rows differ. The result is materialized, so it outlives the pull request's namespaces.
        """
        schema = "model string, change string, column_name string, keys bigint"
        changes_df = create_local_df(self.production.warehouse.spark, [], schema)
        for model in self.production.project.in_order(
            outcome.model for outcome in self.built if outcome.outcome == "built"
        ):
            new_df = self.built.warehouse.read(model.spec)
            prod_table = self.production.warehouse.table(model.spec)
            old_df = prod_table.read() if prod_table.exists() else new_df.limit(0)
            changes_df = changes_df.unionByName(
                summarize_column_changes(old_df, new_df, model.key).withColumn(
                    "model", lit(model.name)
                )
            )
        return materialize(changes_df)


def build_pull_request(production: Pipeline, pr_number: int) -> PullRequestBuild:
    """Fully rebuild and check the changed models and their direct dependents in the pull request's namespaces.

    ``production`` must hold the pull request's version of the project. All other inputs are read from
    production, and nothing is written there.
    """
    changed = Release(production.warehouse, production.project).changed_models
    selected = changed | production.project.readers(changed)
    close_pull_request(production.warehouse, pr_number)
    pr_pipeline = replace(
        production,
        warehouse=production.warehouse.for_pull_request(pr_number),
        fallback=production.warehouse,
    )
    return PullRequestBuild(
        production,
        pr_pipeline.run(selected, full_refresh=True),
        pr_pipeline.test(selected),
    )


def close_pull_request(production: Warehouse, pr_number: int) -> None:
    """Drop the pull request's namespaces, whether or not it was merged."""
    production.for_pull_request(pr_number).drop_trial_namespaces()


def deploy(production: Pipeline, accept_failures: bool = False) -> DataFrame:
    """Rebuild and check the models changed since the last deployment, and all downstream models.

    Incremental tables get a full refresh, because their existing rows came from the old logic. The new state is
    saved only if every model builds and, unless ``accept_failures`` is set, no check has regressed since the last
    deployment; existing source data issues do not block it. A failed deployment is therefore retried by the next one.
    Returns one row per model with its ``action`` (changed, affected or unchanged), totals and check counts.
    """
    project = production.project
    release = Release(production.warehouse, project)
    changed = release.changed_models
    affected = project.with_downstream(changed)
    report = production.build(affected, full_refresh=True, gated=False)
    if any(model.outcome != "built" for model in report) or (
        release.breaks_checks(report) and not accept_failures
    ):
        release.mark_failed(report)
        raise RunFailed(report)
    release.mark_deployed(report)

    rows = []
    for model in project:
        action = (
            "changed"
            if model.name in changed
            else "affected" if model.name in affected else "unchanged"
        )
        version = production.warehouse.table(model.spec).current()
        totals = (
            (None, None) if version.view else (version.tally.rows, version.tally.total)
        )
        check_counts = (
            (report[model.name].checks, report[model.name].failed_checks)
            if action != "unchanged"
            else (None, None)
        )
        rows.append(
            (model.layer, model.name, action, version.number, *totals, *check_counts)
        )
    schema = (
        "namespace string, model string, action string, version int, row_count bigint, control_total decimal(18,2), "
        "checks int, failed_checks int"
    )
    return create_local_df(production.warehouse.spark, rows, schema)
