import pytest

from stubmill.cli import main
from stubmill.jobs import JOBS
from tests.sound_data import change, sale, write_valid_sources
from tests.support import assert_rows_equal


@pytest.fixture
def call(spark, tmp_path, capsys):
    """Provide a CLI runner that returns the exit code and stdout. The sources include one zero-price sale."""
    sales = [sale(1), sale(2, price_paid=0)]
    data_dir = write_valid_sources(
        tmp_path / "data", ticket_sales=sales, sale_changes=[change(1, 3)]
    )

    def run_cli(*args):
        exit_code = main(
            [
                *map(str, args),
                "--data",
                data_dir,
                "--warehouse",
                str(tmp_path / "warehouse"),
            ]
        )
        return exit_code, capsys.readouterr().out

    return run_cli


def test_build_reports_failed_check_and_succeeds_with_quarantine(call, warehouse):
    exit_code, stdout = call("build", "+int_sales_enriched")
    assert exit_code == 1 and "int_sales_enriched: is_positive price_paid: 1" in stdout
    assert "is_positive price_paid" in call("failures", "int_sales_enriched")[1]
    assert "failed" in call("history")[1]

    assert (
        call("build", "+int_sales_enriched", "--quarantine", "--with-changes")[0] == 0
    )
    assert_rows_equal(
        warehouse.read("intermediate.int_sales_enriched").select("sale_id"),
        [(1,), (3,)],
    )
    assert "quarantine" in call("inventory")[1]
    assert "int_sales_enriched/data/" in call("superseded")[1]


def test_freshness_fails_for_stale_source(call):
    exit_code, stdout = call("freshness", "--at", "2026-02-11 06:00")
    assert exit_code == 1 and "pass" in stdout and "error" in stdout


def test_first_snapshot_inserts_all_users(call):
    assert "|inserted|2" in call("snapshot")[1]


def test_ingest_and_stream_write_to_same_fact_table(call, warehouse, tmp_path):
    (tmp_path / "landing" / "sales-feed").mkdir(parents=True)
    (tmp_path / "landing" / "sales-feed" / "a.csv").write_text("header\n9,,,,,,,,,")
    assert call("ingest", tmp_path / "landing", "--to-fact")[0] == 0
    assert "sales-feed/a.csv|loaded|1" in call("verify-feed", tmp_path / "landing")[1]
    assert call("stream", "fct_sales_upsert")[0] == 0
    fact_df = warehouse.read("marts.fct_sales")
    assert_rows_equal(
        fact_df.select("sale_id", "change_no"),
        [(1, None), (2, None), (3, 1), (9, None)],
    )


def test_backfill_prints_each_table_per_date(call):
    exit_code, stdout = call("backfill", "2026-03-01", "2026-03-01", "--with-deletes")
    assert exit_code == 0 and stdout.count("2026-03-01 06:00") == 8


def test_job_accepts_settings_and_writes_output(spark, call, tmp_path):
    month_args = ("--set", "first_month=2026-02-01", "--set", "last_month=2026-03-01")
    call("job", "buyer_segment_migration", *month_args, "--output", tmp_path / "result")
    assert (
        spark.read.parquet(str(tmp_path / "result"))
        .select("sale_month")
        .distinct()
        .count()
        == 2
    )
    with pytest.raises(SystemExit, match="no setting colour"):
        call("job", "recent_queries", "--set", "colour=red")


def test_jobs_and_models_commands_print_descriptions(capsys):
    main(["jobs"])
    assert len(capsys.readouterr().out.splitlines()) == len(JOBS)
    main(["models", "fct_sales"])
    assert (
        capsys.readouterr().out
        == "marts.fct_sales: reads int_sales_enriched; 16 checks\n"
    )
