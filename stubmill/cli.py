"""Command-line interface. Commands exit with code 1 if a model or check fails, so schedulers can detect failures."""

from __future__ import annotations

import inspect
import logging
import os
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from dataclasses import replace
from datetime import date, datetime, timezone
from functools import partial
from typing import Any

from pyspark.sql import DataFrame

from stubmill.feed.landing import verify_landing
from stubmill.feed.loader import FeedLoader
from stubmill.feed.to_fact import add_feed_sales
from stubmill.history.users import UserSnapshot
from stubmill.incremental.fact import SalesFact
from stubmill.jobs import JOBS, STREAMS
from stubmill.operators.scratch import temporary_results
from stubmill.plans import release
from stubmill.plans.alerts import format_failure_message, post_to_webhook
from stubmill.plans.backfill import Backfill
from stubmill.plans.daily import with_changes_applied
from stubmill.plans.pipeline import Pipeline
from stubmill.plans.project import MARKETPLACE
from stubmill.plans.report import RunFailed, RunLog, RunReport
from stubmill.quality.checks import with_rejection_reason
from stubmill.quality.freshness import source_freshness
from stubmill.quality.quarantine import screen_sources
from stubmill.reports.operations import table_inventory, latest_outcomes
from stubmill.session import build_session
from stubmill.sources import Sources
from stubmill.warehouse import Warehouse

ALERT_URL_ENV_VAR = "STUBMILL_ALERT_URL"
MAX_DISPLAY_ROWS = 100


def _require_option(args: Namespace, option: str) -> str:
    if not getattr(args, option):
        raise SystemExit(f"{args.command} needs --{option}.")
    return getattr(args, option)


def _sources(args: Namespace) -> Sources:
    return Sources(build_session(), _require_option(args, "data"))


def _warehouse(args: Namespace) -> Warehouse:
    return Warehouse(
        build_session(), _require_option(args, "warehouse"), catalog=args.catalog
    )


def _pipeline(args: Namespace) -> Pipeline:
    webhook_url = os.environ.get(ALERT_URL_ENV_VAR)
    send_alert = partial(post_to_webhook, webhook_url) if webhook_url else None
    pipeline = Pipeline(
        _warehouse(args),
        _sources(args),
        retry_pause=args.retry_pause,
        on_failure=send_alert,
    )
    if args.with_changes:
        pipeline = replace(
            pipeline, sources=with_changes_applied(pipeline.warehouse, pipeline.sources)
        )
    if args.quarantine:
        pipeline = replace(
            pipeline,
            sources=screen_sources(pipeline.warehouse, pipeline.sources).sources,
        )
    return pipeline


def _resolve_run_time(args: Namespace) -> datetime:
    return args.at or datetime.now(timezone.utc).replace(tzinfo=None)


def _write_or_show(df: DataFrame, args: Namespace) -> None:
    if args.output:
        df.write.parquet(args.output)
    else:
        df.show(MAX_DISPLAY_ROWS, truncate=False)


def _handle_run_report(report: RunReport, args: Namespace) -> None:
    _write_or_show(
        report.to_frame(
            "namespace", "model", "outcome", "status", "row_count", "failed_checks"
        ),
        args,
    )
    report.raise_on_failure()


def _execute(args: Namespace) -> None:
    _handle_run_report(
        _pipeline(args).execute(
            args.command, args.selector or None, full_refresh=args.full_refresh
        ),
        args,
    )


def _resume(args: Namespace) -> None:
    _handle_run_report(_pipeline(args).resume(args.run_id), args)


def _deploy(args: Namespace) -> None:
    _write_or_show(release.deploy(_pipeline(args), args.accept_failures), args)


def _backfill(args: Namespace) -> None:
    if args.with_changes or args.quarantine:
        raise SystemExit(
            "A backfill applies each date's changes itself, without --with-changes or --quarantine."
        )
    _write_or_show(
        Backfill(args.first, args.last, args.full_refresh, args.with_deletes).run(
            _pipeline(args)
        ),
        args,
    )


def _try_pull_request(args: Namespace) -> None:
    pr_build = release.build_pull_request(_pipeline(args), args.number)
    pr_build.built.raise_on_failure()
    _write_or_show(
        pr_build.changes() if args.by_column else pr_build.comparison(), args
    )
    pr_build.tested.raise_on_failure()


def _close_pull_request(args: Namespace) -> None:
    release.close_pull_request(_warehouse(args), args.number)


def _snapshot(args: Namespace) -> None:
    snapshot_df = UserSnapshot(_warehouse(args)).take(
        _sources(args).users, _resolve_run_time(args)
    )
    _write_or_show(snapshot_df.groupBy("action").count(), args)


def _freshness(args: Namespace) -> int:
    freshness_df = source_freshness(
        build_session(), _require_option(args, "data"), [_resolve_run_time(args)]
    )
    _write_or_show(freshness_df, args)
    return 0 if freshness_df.filter("status = 'error'").isEmpty() else 1


def _failures(args: Namespace) -> None:
    warehouse = _warehouse(args)
    model = MARKETPLACE[args.model]
    parents = {name: warehouse.read(MARKETPLACE[name].spec) for name in model.parents}
    checks_by_reason = {
        f"{check.name} {check.column}": [check] for check in model.checks
    }
    _write_or_show(
        with_rejection_reason(
            warehouse.read(model.spec), checks_by_reason, parents
        ).filter("reason IS NOT NULL"),
        args,
    )


def _ingest(args: Namespace) -> None:
    if args.to_fact and args.every:
        raise SystemExit(
            "--to-fact follows a load that ends, so it cannot go with --every."
        )
    loader = FeedLoader(_warehouse(args), args.landing_dir, args.max_files)
    loader.start(args.every).awaitTermination()
    if args.to_fact:
        add_feed_sales(
            SalesFact(loader.warehouse, _sources(args)).load_if_absent(),
            loader.table.read(),
        )
    _write_or_show(loader.rejected_files(), args)


def _verify_feed(args: Namespace) -> None:
    _write_or_show(verify_landing(_warehouse(args), args.landing_dir), args)


def _stream(args: Namespace) -> None:
    job = STREAMS[args.name](_warehouse(args), _sources(args), args.max_files)
    if args.every:
        job.start(args.every).awaitTermination()
    else:
        job.drain()


def _parse_job_settings(
    job: Callable[..., DataFrame], assignments: Sequence[str]
) -> dict[str, Any]:
    """Parse NAME=VALUE pairs, converting each value to the type of the job parameter's default."""
    parsers = {datetime: datetime.fromisoformat, date: date.fromisoformat, int: int}
    param_types = {
        name: type(parameter.default)
        for name, parameter in inspect.signature(job).parameters.items()
    }
    settings = {}
    for name, _, raw_value in (assignment.partition("=") for assignment in assignments):
        if param_types.get(name) not in parsers:
            raise SystemExit(f"{job.__name__} has no setting {name}.")
        settings[name] = parsers[param_types[name]](raw_value)
    return settings


def _job(args: Namespace) -> None:
    job, failed_runs = JOBS[args.name], []
    optional_kwargs = {
        "warehouse_dir": args.warehouse,
        "on_failure": failed_runs.append,
    }
    job_kwargs = {
        name: value
        for name, value in optional_kwargs.items()
        if name in inspect.signature(job).parameters
    }
    _write_or_show(
        job(
            build_session(),
            _require_option(args, "data"),
            **job_kwargs,
            **_parse_job_settings(job, args.set),
        ),
        args,
    )
    for report in failed_runs:
        report.raise_on_failure()


def _list_jobs(args: Namespace) -> None:
    for name, job in JOBS.items():
        print(f"{name}: {inspect.getdoc(job).splitlines()[0]}")


def _list_models(args: Namespace) -> None:
    for model in MARKETPLACE.select(args.selector or None):
        inputs = ", ".join(model.inputs) or model.source.name
        print(f"{model.layer}.{model.name}: reads {inputs}; {len(model.checks)} checks")


def _inventory(args: Namespace) -> None:
    _write_or_show(table_inventory(_warehouse(args)), args)


def _history(args: Namespace) -> None:
    _write_or_show(latest_outcomes(RunLog(_warehouse(args)).read()), args)


def _superseded(args: Namespace) -> None:
    for path in _warehouse(args).superseded_paths():
        print(path)


def _build_parser() -> ArgumentParser:
    common_options = ArgumentParser(add_help=False)
    common_options.add_argument("--data", help="folder of the raw tables")
    common_options.add_argument("--warehouse", help="folder of the published tables")
    common_options.add_argument(
        "--catalog",
        action="store_true",
        help="also show published tables in Spark's catalog",
    )
    common_options.add_argument(
        "--output",
        help="new folder for the whole result as Parquet; otherwise its start is printed",
    )

    build_options = ArgumentParser(add_help=False, parents=[common_options])
    build_options.add_argument(
        "--with-changes",
        action="store_true",
        help="first apply the change log to the sales",
    )
    build_options.add_argument(
        "--quarantine", action="store_true", help="first set unsound source rows aside"
    )
    build_options.add_argument(
        "--retry-pause", type=float, default=Pipeline.retry_pause, metavar="SECONDS"
    )

    stream_options = ArgumentParser(add_help=False, parents=[common_options])
    stream_options.add_argument(
        "--every",
        help='keep running and look for new rows this often, as in "1 minute"',
    )
    stream_options.add_argument(
        "--max-files", type=int, help="the most files that one batch takes"
    )

    parser = ArgumentParser(
        prog="stubmill", description="Analytics for a ticket resale marketplace."
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")

    def add_command(
        name: str, handler: Callable, summary: str, *parents: ArgumentParser
    ) -> ArgumentParser:
        subparser = subparsers.add_parser(
            name, parents=parents, help=summary, description=summary
        )
        subparser.set_defaults(handler=handler)
        return subparser

    selector_help = "MODEL, +MODEL with its inputs, MODEL+ with its readers, or a layer; by default all"
    for name, summary in {
        "run": "publish models",
        "test": "check published models",
        "build": "publish and check models, skipping the readers of one that fails",
    }.items():
        execute_parser = add_command(name, _execute, summary, build_options)
        execute_parser.add_argument("selector", nargs="*", help=selector_help)
        execute_parser.add_argument(
            "--full-refresh",
            action="store_true",
            help="reload incremental tables whole",
        )
    add_command(
        "resume",
        _resume,
        "finish a run that failed, by default the latest",
        build_options,
    ).add_argument("--run-id")
    backfill_parser = add_command(
        "backfill",
        _backfill,
        "replay the daily run for a range of dates",
        build_options,
    )
    for name in ("first", "last"):
        backfill_parser.add_argument(name, type=date.fromisoformat)
    backfill_parser.add_argument(
        "--full-refresh", action="store_true", help="reload the fact in the first run"
    )
    backfill_parser.add_argument(
        "--with-deletes",
        action="store_true",
        help="leave out the sales that have been deleted",
    )
    deploy_parser = add_command(
        "deploy",
        _deploy,
        "rebuild and check what changed since the last deployment",
        build_options,
    )
    deploy_parser.add_argument(
        "--accept-failures",
        action="store_true",
        help="record it although checks newly fail",
    )
    try_pr_parser = add_command(
        "try-pr",
        _try_pull_request,
        "build changed models in a pull request's namespaces",
        build_options,
    )
    try_pr_parser.add_argument("number", type=int)
    try_pr_parser.add_argument(
        "--by-column",
        action="store_true",
        help="compare with production by column, not by totals",
    )
    close_pr_parser = add_command(
        "close-pr",
        _close_pull_request,
        "drop a pull request's namespaces",
        common_options,
    )
    close_pr_parser.add_argument("number", type=int)

    for name, handler, summary in (
        ("snapshot", _snapshot, "take the present user table into the user history"),
        ("freshness", _freshness, "tell whether sales and listings are fresh"),
    ):
        as_of_parser = add_command(name, handler, summary, common_options)
        as_of_parser.add_argument(
            "--at", type=datetime.fromisoformat, help="by default now, in UTC"
        )
    failures_parser = add_command(
        "failures",
        _failures,
        "list the rows behind a model's failing checks",
        common_options,
    )
    failures_parser.add_argument(
        "model", choices=[model.name for model in MARKETPLACE], metavar="MODEL"
    )

    ingest_parser = add_command(
        "ingest",
        _ingest,
        "load dropped CSV files and list the rejected ones",
        stream_options,
    )
    ingest_parser.add_argument("landing_dir")
    ingest_parser.add_argument(
        "--to-fact", action="store_true", help="then add the sales that the fact lacks"
    )
    verify_parser = add_command(
        "verify-feed",
        _verify_feed,
        "hold the landing table against the watched folder",
        common_options,
    )
    verify_parser.add_argument("landing_dir")
    add_command(
        "stream", _stream, "keep a table current from a stream", stream_options
    ).add_argument("name", choices=STREAMS)

    job_parser = add_command("job", _job, "run one of the jobs", common_options)
    job_parser.add_argument("name", choices=JOBS, metavar="NAME")
    job_parser.add_argument(
        "--set",
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="a date, time or count",
    )
    add_command("jobs", _list_jobs, "list the jobs")
    add_command("models", _list_models, "list the models").add_argument(
        "selector", nargs="*", help=selector_help
    )
    add_command(
        "inventory",
        _inventory,
        "list the published tables, largest first",
        common_options,
    )
    add_command("history", _history, "list what the latest runs did", common_options)
    add_command(
        "superseded",
        _superseded,
        "list the files that no current table uses",
        common_options,
    )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and return its exit code."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("stubmill").setLevel(logging.INFO)
    try:
        with temporary_results():
            return args.handler(args) or 0
    except RunFailed as exc:
        print(format_failure_message(exc.report))
        return 1
