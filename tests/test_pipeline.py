import json
from dataclasses import replace
from io import BytesIO

import pyarrow.parquet as pq
import pytest

from stubmill.plans.alerts import post_to_webhook
from stubmill.plans.pipeline import Pipeline
from stubmill.plans.project import MARKETPLACE, Project
from stubmill.plans.report import RunFailed, RunLog
from stubmill.reports.operations import latest_outcomes
from stubmill.sources import Sources
from stubmill.warehouse import Contract, Warehouse
from tests.small_project import SMALL_PROJECT, prices
from tests.sound_data import sale, write_valid_sources
from tests.support import assert_rows_equal, to_sorted_tuples


@pytest.fixture
def pipeline(spark, warehouse, tmp_path):
    """Return a pipeline whose ``first`` model fails a check because one sale has a zero price."""
    sources = Sources(
        spark,
        write_valid_sources(tmp_path, ticket_sales=[sale(1), sale(2, price_paid=0)]),
    )
    return Pipeline(warehouse, sources, SMALL_PROJECT, retry_pause=0)


def make_failing_build(num_failures):
    errors = [OSError("storage is away")] * num_failures

    def build(sales):
        if errors:
            raise errors.pop()
        return prices(sales)

    return build


def get_field_by_model(report, field):
    return {outcome.model: getattr(outcome, field) for outcome in report}


@pytest.mark.parametrize(
    ("selector", "expected"),
    [
        ("second", "second"),
        ("+second", "sales first second"),
        ("first+", "first second third"),
        ("+second+", "sales first second third"),
        ("third middle", "first aside third"),
        ([], ""),
    ],
)
def test_selectors(selector, expected):
    assert [model.name for model in SMALL_PROJECT.select(selector)] == expected.split()


def test_rejects_unknown_commands_models_and_inputs(pipeline):
    with pytest.raises(ValueError, match="run, test, build"):
        pipeline.execute("drop", "first")
    with pytest.raises(ValueError, match="fourth"):
        pipeline.run("fourth+")
    with pytest.raises(ValueError, match="before its inputs"):
        Project(reversed(list(SMALL_PROJECT)))


def test_valid_sources_pass_all_checks(spark, warehouse, tmp_path):
    report = (
        Pipeline(warehouse, Sources(spark, write_valid_sources(tmp_path)))
        .build()
        .raise_on_failure()
    )
    assert get_field_by_model(report, "status") == {
        model.name: "passed" for model in MARKETPLACE
    }
    assert sum(get_field_by_model(report, "checks").values()) == 86


def test_failing_check_skips_only_downstream_models_and_is_reported(pipeline):
    alerts = []
    report = replace(pipeline, on_failure=alerts.append).build()
    assert list(get_field_by_model(report, "status").values()) == [
        "passed",
        "failed",
        "passed",
        "skipped",
        "skipped",
    ]
    assert pipeline.warehouse.namespaces() == ["middle", "staging"]
    assert alerts == [report]
    with pytest.raises(RunFailed, match="failed in first"):
        report.raise_on_failure()


def test_ungated_build_and_test_do_not_skip_downstream_models(pipeline):
    assert pipeline.build(gated=False)["third"].row_count == 2
    assert pipeline.test().failed_models == ["first"]
    assert {table.current().number for table in pipeline.warehouse.tables()} == {1}


def test_transient_error_is_retried(pipeline):
    report = replace(
        pipeline, project=SMALL_PROJECT.with_model("first", build=make_failing_build(2))
    ).run("+first")
    assert (report["first"].outcome, report["first"].tries) == ("built", 3)


def test_contract_violation_is_not_retried(pipeline):
    spec_with_contract = replace(
        SMALL_PROJECT["first"].spec, contract=Contract({"sale_id": "bigint"})
    )
    outcome = replace(
        pipeline, project=SMALL_PROJECT.with_model("first", spec=spec_with_contract)
    ).run("+first")["first"]
    assert (outcome.tries, outcome.error) == (
        1,
        "ContractViolation: extra_column: price_paid",
    )


def test_resume_builds_only_incomplete_models_even_if_stale_tables_exist(
    spark, pipeline
):
    pipeline.run()
    failed_report = replace(
        pipeline,
        project=SMALL_PROJECT.with_model("second", build=make_failing_build(3)),
    ).run()
    assert list(get_field_by_model(failed_report, "outcome").values()) == [
        "built",
        "built",
        "built",
        "failed",
        "upstream_failed",
    ]

    resumed_report = Pipeline(
        Warehouse(spark, pipeline.warehouse.root), pipeline.sources, SMALL_PROJECT
    ).resume()
    assert list(get_field_by_model(resumed_report, "outcome").values()) == [
        "kept",
        "kept",
        "kept",
        "built",
        "built",
    ]
    assert {table.current().number for table in pipeline.warehouse.tables()} == {2}

    run_log_df = latest_outcomes(RunLog(pipeline.warehouse).read(), 10).filter(
        "model = 'second'"
    )
    assert_rows_equal(
        run_log_df.select("attempt", "error"),
        [(1, "OSError: storage is away"), (2, None)],
    )


def test_resume_raises_without_previous_run(pipeline):
    with pytest.raises(LookupError):
        pipeline.resume()


def test_staging_views_rename_columns_and_preserve_values(spark, warehouse, odd_dir):
    Pipeline(warehouse, Sources(spark, odd_dir)).run("staging")
    for model in MARKETPLACE.select("staging"):
        view_df = warehouse.read(model.spec)
        assert view_df.columns == model.source.staged_names
        assert_rows_equal(
            view_df,
            to_sorted_tuples(pq.read_table(f"{odd_dir}/{model.source.name}.parquet")),
        )


def test_view_is_not_materialized_and_reflects_source_changes(pipeline, tmp_path):
    pipeline.run("sales")
    write_valid_sources(tmp_path, ticket_sales=[sale(7)])
    assert_rows_equal(
        pipeline.warehouse.read("staging.sales").select("sale_id"), [(7,)]
    )
    assert not list((tmp_path / "warehouse").rglob("*.parquet"))


def test_alert_lists_failing_checks_and_suppresses_connection_errors(
    pipeline, monkeypatch
):
    report, payloads = pipeline.build("+first"), []

    def capture_request(request, timeout):
        payloads.append(json.loads(request.data))
        return BytesIO()

    def refuse_connection(request, timeout):
        raise ConnectionRefusedError

    for fake_urlopen in (capture_request, refuse_connection):
        monkeypatch.setattr("stubmill.plans.alerts.urlopen", fake_urlopen)
        post_to_webhook("https://chat.example.org/hook", report)
    assert [payload["text"].splitlines()[1] for payload in payloads] == [
        "first: is_positive price_paid: 1"
    ]
