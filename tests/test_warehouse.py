from pathlib import Path
from urllib.parse import urlsplit

import pytest
from pyspark import TaskContext
from pyspark.errors import PySparkException

from stubmill.operators.joins import filter_by_ranges
from stubmill.reports.operations import table_inventory
from stubmill.session import create_local_df
from stubmill.warehouse import Contract, ContractViolation, TableSpec, Upsert, Warehouse
from tests.support import (
    assert_rows_equal,
    at,
    sum_operator_metric,
    money,
    setting,
    to_sorted_tuples,
)

SCHEMA = "k bigint, v decimal(8,2)"
AMOUNTS_SPEC = TableSpec("books", "amounts", control_column="v")
SPEC_WITH_CONTRACT = TableSpec(
    "books", "guarded", Contract({"k": "bigint", "v": "decimal(8,2)"}, not_null=("k",))
)


@pytest.fixture
def amounts(spark):
    return lambda *rows: create_local_df(
        spark, [(key, money(value)) for key, value in rows], SCHEMA
    ).coalesce(1)


def read_rows(table):
    return [(key, float(value)) for key, value in to_sorted_tuples(table.read())]


def test_reads_are_snapshot_isolated(warehouse, amounts):
    before_df = warehouse.publish(AMOUNTS_SPEC, amounts((1, 1)))
    after_df = warehouse.publish(AMOUNTS_SPEC, before_df.union(amounts((2, 2))))
    assert (before_df.count(), after_df.count()) == (1, 2)


def test_failed_write_leaves_table_unchanged_with_no_orphan_files(warehouse, amounts):
    table = warehouse.table(AMOUNTS_SPEC)
    table.replace(amounts((1, 1)))
    with pytest.raises(PySparkException):
        table.replace(table.read().selectExpr("k DIV (k - 1) AS k", "v"))
    assert read_rows(table) == [(1, 1)]
    assert table.superseded_paths() == []


def test_task_retries_are_not_double_counted(spark, warehouse):
    def fail_at_end_of_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("the executor is gone")

    df = spark.range(100, numPartitions=2).selectExpr(
        "id AS k", "CAST(1 AS DECIMAL(8, 2)) AS v"
    )
    table = warehouse.table(AMOUNTS_SPEC)
    write_stats = table.replace(df.mapInArrow(fail_at_end_of_first_attempt, df.schema))
    assert (write_stats.rows, write_stats.total, table.read().count()) == (
        100,
        money(100),
        100,
    )


@pytest.mark.parametrize(
    ("columns", "problem", "column"),
    [
        (["k"], "missing_column", "v"),
        (["k", "v", "1 AS more"], "extra_column", "more"),
        (["int(k) AS k", "v"], "wrong_type", "k"),
        (["nullif(k, 2) AS k", "v"], "null_value", "k"),
    ],
)
def test_contract_rejects_invalid_data(warehouse, amounts, columns, problem, column):
    table = warehouse.table(SPEC_WITH_CONTRACT)
    with pytest.raises(ContractViolation) as exc_info:
        table.replace(amounts((1, 1), (2, 2)).selectExpr(*columns))
    assert (exc_info.value.problem, exc_info.value.column) == (problem, column)
    assert not table.exists()


def test_contract_determines_column_order(warehouse, amounts):
    assert warehouse.publish(
        SPEC_WITH_CONTRACT, amounts((1, 1)).select("v", "k")
    ).columns == ["k", "v"]


def check_upserts(table, amounts):
    table.replace(amounts((1, 1), (1, 2), (2, 3), (None, 4)))
    table.append(amounts((8, 8)))
    unaffected_files = set(table.read_last_append().inputFiles())
    assert table.upsert(amounts((1, 10), (3, 30), (3, 30), (None, 40)), "k") == Upsert(
        4, 3, files_rewritten=1
    )
    assert read_rows(table) == [(1, 10), (2, 3), (3, 30), (3, 30), (8, 8), (None, 40)]
    assert unaffected_files <= set(table.read().inputFiles())

    table.upsert(amounts(), "k", also_remove=amounts((3, 0)))
    assert read_rows(table) == [(1, 10), (2, 3), (8, 8), (None, 40)]
    assert (table.tally().rows, table.tally().total) == (4, money(61))


def test_upsert_replaces_all_matching_rows_and_rewrites_only_affected_files(
    warehouse, amounts
):
    check_upserts(warehouse.table(AMOUNTS_SPEC), amounts)


def test_upsert_with_batch_too_large_to_broadcast(warehouse, amounts, as_if_large):
    check_upserts(warehouse.table(AMOUNTS_SPEC), amounts)


def test_upsert_into_empty_table(warehouse, amounts):
    table = warehouse.table(AMOUNTS_SPEC)
    table.replace(amounts())
    assert table.upsert(amounts((1, 1)), "k") == Upsert(1, 0)
    assert read_rows(table) == [(1, 1)]


def test_warehouse_path_supports_special_characters(spark, tmp_path, amounts):
    check_upserts(
        Warehouse(spark, tmp_path / "our data=100%").table(AMOUNTS_SPEC), amounts
    )


def test_clustering_large_table_limits_upsert_to_one_file(
    spark, warehouse, as_if_large
):
    table = warehouse.table(TableSpec("books", "clustered", cluster_by="day"))
    df = spark.range(4000, numPartitions=4).selectExpr("id", "id % 40 AS day")
    with setting(spark, "spark.sql.files.maxPartitionBytes", "1k"):
        table.replace(df)
    assert len(table.read().inputFiles()) == 4
    assert table.upsert(df.filter("day = 39"), "id") == Upsert(
        100, 100, files_rewritten=1
    )


def test_upsert_adds_new_columns_but_rejects_type_changes(warehouse, amounts):
    table = warehouse.table(AMOUNTS_SPEC)
    table.replace(amounts((1, 1)))
    table.upsert(amounts((2, 2)).selectExpr("'web' AS channel", "k", "v"), "k")
    table.upsert(amounts((3, 3)), "k")
    assert_rows_equal(
        table.read(), [(1, money(1), None), (2, money(2), "web"), (3, money(3), None)]
    )
    with pytest.raises(ContractViolation):
        table.upsert(amounts((4, 4)).selectExpr("k", "double(v) AS v"), "k")


def test_latest_time_decreases_when_latest_row_is_replaced(spark, warehouse):
    table = warehouse.table(TableSpec("books", "timed", time_column="t"))
    schema = "k int, t timestamp_ntz"
    table.replace(
        create_local_df(
            spark,
            [(1, at("2026-01-05")), (2, at("2026-01-09 00:00:00.5")), (3, None)],
            schema,
        )
    )
    assert table.latest_time() == at("2026-01-09 00:00:00.5")
    table.upsert(create_local_df(spark, [(2, at("2026-01-01"))], schema), "k")
    assert table.latest_time() == at("2026-01-05")


def test_small_folders_are_compacted_when_limit_is_exceeded(
    warehouse, amounts, monkeypatch
):
    monkeypatch.setattr("stubmill.warehouse.table.MAX_SMALL_FOLDERS", 2)
    table = warehouse.table(AMOUNTS_SPEC)
    for key in range(4):
        table.append(amounts((key, 1)), {"batch": key})
    assert len(table.current().folders) == 2
    assert read_rows(table) == [(key, 1) for key in range(4)]
    assert_rows_equal(table.read_last_append(), [(3, money(1))])
    assert table.get("batch") == 3


def test_conflicting_concurrent_commit_is_rejected(warehouse, amounts):
    table = warehouse.table(AMOUNTS_SPEC)
    with pytest.raises(FileExistsError):
        table.replace(amounts((1, 1)), audit=lambda df: table.replace(amounts((2, 2))))
    assert read_rows(table) == [(2, 2)]


def test_deleting_superseded_files_preserves_current_version(warehouse, amounts):
    table = warehouse.table(AMOUNTS_SPEC)
    table.replace(amounts((0, 0)))
    table.replace(amounts((1, 1), (2, 2)).repartitionByRange(2, "k"))
    table.upsert(amounts((2, 20)), "k")
    superseded = [Path(urlsplit(path).path) for path in warehouse.superseded_paths()]
    assert [path.suffix for path in superseded] == [".json", ".json", "", ".parquet"]
    for path in superseded:
        for file in path.iterdir() if path.is_dir() else [path]:
            file.unlink()
    assert read_rows(table) == [(1, 1), (2, 20)]


def test_catalog_reflects_current_version(spark, tmp_path, amounts):
    pr_warehouse = Warehouse(spark, tmp_path, catalog=True).for_pull_request(4)
    table = pr_warehouse.table(AMOUNTS_SPEC)
    table.replace(amounts((1, 1), (2, 2)).repartitionByRange(2, "k"))
    table.upsert(amounts((2, 20)).selectExpr("*", "'web' AS channel"), "k")
    table.append(amounts((3, 3)))
    assert_rows_equal(
        spark.sql("SELECT * FROM ci_pr_4_books.amounts"), to_sorted_tuples(table.read())
    )
    pr_warehouse.drop_trial_namespaces()
    assert not spark.catalog.databaseExists("ci_pr_4_books")


def test_production_namespaces_cannot_be_dropped(warehouse):
    with pytest.raises(ValueError):
        warehouse.drop_trial_namespaces()


def test_inventory_lists_published_tables(warehouse, amounts):
    published_df = warehouse.publish(AMOUNTS_SPEC, amounts((1, 1), (1, 1)))
    warehouse.publish(SPEC_WITH_CONTRACT, amounts())
    warehouse.table("other.kept").replace(amounts((1, 1)))
    warehouse.table("other.dropped").replace(amounts((1, 1)))
    warehouse.table("other.dropped").drop()
    inventory_df = table_inventory(warehouse)
    expected = [
        ("books", "amounts", 2, 2, 1),
        ("other", "kept", 1, 1, 2),
        ("books", "guarded", 0, 2, 3),
    ]
    assert_rows_equal(inventory_df.drop("size_bytes"), expected)
    assert inventory_df.first()["size_bytes"] == sum(
        Path(urlsplit(file).path).stat().st_size for file in published_df.inputFiles()
    )


def test_batch_with_old_and_new_ids_scans_and_rewrites_only_matching_files(
    spark, warehouse, as_if_large
):
    table = warehouse.table("books.many_files")
    table.replace(spark.range(4000, numPartitions=40))
    batch_df = create_local_df(spark, [(5,), (3990,)], "id bigint")
    assert (
        sum_operator_metric(
            filter_by_ranges(table.read(), batch_df, "id"), "Scan", "numOutputRows"
        )
        == 200
    )
    assert table.upsert(batch_df, "id") == Upsert(2, 2, files_rewritten=2)


def test_folder_is_rewritten_when_most_files_are_superseded(spark, warehouse):
    table = warehouse.table("books.many_files")
    table.replace(spark.range(100, numPartitions=10))
    table.upsert(spark.range(0, 40, 10), "id")
    assert sum(len(folder.retired) for folder in table.current().folders) == 4
    table.upsert(spark.range(40, 60, 10), "id")
    assert not any(folder.retired for folder in table.current().folders)
    assert_rows_equal(table.read(), [(i,) for i in range(100)])


def test_external_commits_are_visible_without_relisting_versions(
    spark, warehouse, amounts, monkeypatch
):
    warehouse.publish(AMOUNTS_SPEC, amounts((1, 1)))
    monkeypatch.setattr(warehouse.files, "last_name", None)
    for key in (2, 3):
        Warehouse(spark, warehouse.root).table(AMOUNTS_SPEC).append(amounts((key, 1)))
    assert warehouse.table(AMOUNTS_SPEC).tally().rows == 3


def test_monotonic_ids_and_timestamps_compress_well(spark, warehouse):
    df = spark.range(200_000, numPartitions=1).selectExpr(
        "id", "timestamp_seconds(7 * id + id % 5) AS sold_at"
    )
    table = warehouse.table(TableSpec("books", "ordered"))
    assert (
        table.replace(df.selectExpr("id", "CAST(sold_at AS TIMESTAMP_NTZ)")).size
        < 200_000
    )
    assert table.read().selectExpr("count(DISTINCT sold_at)", "sum(id)").first() == (
        200_000,
        sum(range(200_000)),
    )
