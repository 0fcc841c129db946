"""Streaming results must match a single batch run regardless of row order, micro-batch boundaries or failure point."""

from random import Random

import pytest
from pyspark.errors import StreamingQueryException
from stubmill.operators.joins import filter_by_ranges
from stubmill.sources import Sources, tables
from stubmill.sqltext import statement
from stubmill.streaming.buyer_totals import BuyerTotals
from stubmill.streaming.hourly_revenue import HourlyCategoryRevenue
from stubmill.warehouse import Table
from tests.odd_data import generate_edge_case_rows
from tests.sound_data import change, sale, user, write_valid_sources
from tests.support import (
    ALL_TABLES,
    assert_rows_equal,
    sum_operator_metric,
    setting,
    write_table,
)

STREAMED_TABLES = {
    tables.SALES,
    tables.LISTINGS,
    tables.SALE_CHANGES,
    tables.USER_EXTRACTS,
}
NUM_PARTS = 3


@pytest.fixture(scope="module")
def split_dir(tmp_path_factory):
    """Write edge-case rows in random order, splitting each streamed table across several files."""
    source_dir = tmp_path_factory.mktemp("split")
    rows_by_table = generate_edge_case_rows(seed=2)
    for table in ALL_TABLES:
        Random(0).shuffle(rows_by_table[table.name])
        num_parts = NUM_PARTS if table in STREAMED_TABLES else 1
        for part in range(num_parts):
            write_table(
                source_dir / f"{table.name}.parquet" / f"{part}.parquet",
                table,
                rows_by_table[table.name][part::num_parts],
            )
    return str(source_dir)


def crash_in_second_batch(job, monkeypatch, after_commit):
    """Run the job and inject a failure just before or after its second micro-batch commits the result table."""
    original_commit = Table._commit
    original_apply = job.apply

    def commit_with_failure(table, version):
        if str(table) != str(job.table) or after_commit:
            original_commit(table, version)
        if str(table) == str(job.table):
            raise OSError("the machine is gone")

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="the machine is gone"
    ):

        def apply_with_fault_injection(batch):
            if batch.number == 1:
                patch.setattr(Table, "_commit", commit_with_failure)
            original_apply(batch)

        patch.setattr(job, "apply", apply_with_fault_injection)
        job.drain()


def test_small_batch_only_appends_buyer_deltas(spark, warehouse, tmp_path):
    users = [user(key) for key in range(100)]
    changes = [change(1, 1, buyer_id=7, price_paid=500)]
    source_dir = write_valid_sources(tmp_path, ticket_users=users, sale_changes=changes)
    job = BuyerTotals(warehouse, Sources(spark, source_dir))
    job.start().awaitTermination()
    expected = [(2, 1, 100, "Occasional", "Regular"), (7, 1, 500, "VIP", "Inactive")]
    assert job.table.current().number == 1
    assert_rows_equal(job.current().filter("total_purchases > 0"), expected)
    job.fold()
    for totals_df in (job.table.read(), job.current()):
        assert_rows_equal(totals_df.filter("total_purchases > 0"), expected)


def test_revenue_batch_with_old_and_new_sales_scans_only_matching_days(
    spark, warehouse, tmp_path, as_if_large
):
    sales = [sale(day, sale_at=f"2026-01-{day:02d}") for day in range(1, 21)]
    job = HourlyCategoryRevenue(
        warehouse, Sources(spark, write_valid_sources(tmp_path, ticket_sales=sales))
    )
    with setting(spark, "spark.sql.shuffle.partitions", "150"):
        job.drain()
    digests_df = job.ledger("category_revenue_digests").read()
    assert digests_df.columns == ["sale_day", "sale_id", "digest"]
    pruned_df = filter_by_ranges(
        digests_df, digests_df.filter("sale_id IN (1, 20)"), "sale_day"
    )
    assert sum_operator_metric(pruned_df, "Scan", "numOutputRows") <= 4
