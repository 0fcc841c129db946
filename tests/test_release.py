from dataclasses import replace
from functools import partial

import pytest
from pyspark.sql.functions import col, lit

from stubmill.functions.segments import BUYER_THRESHOLDS
from stubmill.plans.fingerprint import compute_fingerprints
from stubmill.plans.pipeline import Pipeline
from stubmill.plans.project import MARKETPLACE
from stubmill.plans.release import (
    Release,
    close_pull_request,
    deploy,
    build_pull_request,
)
from stubmill.plans.report import RunFailed
from stubmill.sources import Sources
from tests.small_project import SMALL_PROJECT, prices
from tests.sound_data import sale, write_valid_sources
from tests.support import assert_rows_equal, money, setting


def prices_above(least, sales):
    return prices(sales).filter(col("price_paid") > least)


EDITED_PROJECT = SMALL_PROJECT.with_model("first", build=partial(prices_above, 10))


@pytest.fixture
def production(spark, warehouse, tmp_path):
    sources = Sources(
        spark,
        write_valid_sources(tmp_path, ticket_sales=[sale(1), sale(2, price_paid=5)]),
    )
    pipeline = Pipeline(warehouse, sources, SMALL_PROJECT, retries=0)
    deploy(pipeline)
    return pipeline


def get_actions(deployment_df):
    return [row["action"] for row in deployment_df.collect()]


def test_fingerprint_detects_helper_constant_change_and_ignores_session_config(
    spark, monkeypatch
):
    before = compute_fingerprints(spark, MARKETPLACE)
    monkeypatch.setitem(BUYER_THRESHOLDS, "VIP", 501)
    with setting(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"):
        after = compute_fingerprints(spark, MARKETPLACE)
    assert [name for name in before if before[name] != after[name]] == [
        "mart_user_segments"
    ]


def test_fingerprint_is_unchanged_for_equivalent_code(spark):
    def select_prices(df):
        columns = ["sale_id", "price_paid"]
        return df.selectExpr(*columns)

    assert compute_fingerprints(
        spark, SMALL_PROJECT.with_model("first", build=select_prices)
    ) == compute_fingerprints(spark, SMALL_PROJECT)


def test_fingerprint_detects_string_literal_change_in_last_column_of_wide_schema(spark):
    def fingerprint_wide_model(last_value):
        columns = {f"c{i}": lit(i) for i in range(60)} | {"last": lit(last_value)}
        return compute_fingerprints(
            spark,
            SMALL_PROJECT.with_model("third", build=lambda df: df.withColumns(columns)),
        )

    assert fingerprint_wide_model("gate #1") != fingerprint_wide_model("gate #2")


def test_deploy_rebuilds_changed_and_downstream_models_once(production):
    edited_pipeline = replace(production, project=EDITED_PROJECT)
    assert get_actions(deploy(edited_pipeline)) == [
        "unchanged",
        "changed",
        "unchanged",
        "affected",
        "affected",
    ]
    assert production.warehouse.read("top.third").count() == 1
    assert set(get_actions(deploy(edited_pipeline))) == {"unchanged"}


def test_failed_deployment_is_not_recorded(spark, warehouse, tmp_path):
    with pytest.raises(RunFailed):
        deploy(
            Pipeline(
                warehouse,
                Sources(spark, str(tmp_path / "nothing")),
                SMALL_PROJECT,
                retries=0,
            )
        )
    assert len(Release(warehouse, SMALL_PROJECT).changed_models) == 5


def test_pull_request_builds_changed_model_and_direct_dependents_in_isolation(
    production,
):
    def get_table_versions():
        return {
            str(table): table.current().number
            for table in production.warehouse.tables()
        }

    before = get_table_versions()
    pr_build = build_pull_request(replace(production, project=EDITED_PROJECT), 12)
    metrics = (1, money(100), 2, money(105))
    assert_rows_equal(
        pr_build.comparison(),
        [("ci_pr_12_middle", "first", *metrics), ("ci_pr_12_top", "second", *metrics)],
    )
    assert_rows_equal(
        pr_build.changes(),
        [("first", "removed", None, 1), ("second", "removed", None, 1)],
    )
    assert pr_build.tested["first"].checks == 1

    close_pull_request(production.warehouse, 1)
    assert get_table_versions() == before | {
        "ci_pr_12_middle.first": 1,
        "ci_pr_12_top.second": 1,
    }
    close_pull_request(production.warehouse, 12)
    assert get_table_versions() == before
    assert production.warehouse.namespaces() == ["middle", "staging", "top"]


def test_deployment_with_failed_check_is_not_recorded_unless_accepted(production):
    def negate_prices(sales):
        return prices(sales).withColumn("price_paid", -col("price_paid"))

    failing_pipeline = replace(
        production, project=SMALL_PROJECT.with_model("first", build=negate_prices)
    )
    with pytest.raises(RunFailed, match="first"):
        deploy(failing_pipeline)
    assert Release(production.warehouse, SMALL_PROJECT).changed_models == {
        "first",
        "second",
        "third",
    }
    with pytest.raises(RunFailed):
        deploy(failing_pipeline)
    deployment_df = deploy(failing_pipeline, accept_failures=True)
    assert_rows_equal(
        deployment_df.filter("checks > 0").select("model", "failed_checks"),
        [("first", 1)],
    )
    assert set(get_actions(deploy(failing_pipeline))) == {"unchanged"}
