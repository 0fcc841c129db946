"""Tests for sales feed ingestion. All feed files are synthetic, and many are intentionally malformed."""

import os

import pytest
from pyspark.errors import StreamingQueryException

from stubmill.feed import archive
from stubmill.feed.archive import audit_files
from stubmill.feed.landing import list_landing_files, verify_landing
from stubmill.feed.layout import FEED_COLUMN_TYPES
from stubmill.feed.loader import FeedLoader
from stubmill.session import build_session
from stubmill.sources.tables import FEED_FILES
from tests.sound_data import write_valid_sources
from tests.support import (
    assert_rows_equal,
    at,
    money,
    get_executed_plan,
    setting,
    make_staged_df,
    to_sorted_tuples,
)

VALID_RECORD = dict(
    zip(
        FEED_COLUMN_TYPES,
        [
            "1",
            "2",
            "3",
            "4",
            "1",
            "20260210",
            "2",
            "100.5",
            "15",
            "2026-02-10 12:00:00",
        ],
    )
)


def make_csv_line(**overrides):
    return ",".join(str(value) for value in (VALID_RECORD | overrides).values())


def make_csv_body(*lines):
    return "\n".join(["header", *lines])


@pytest.fixture
def drop(tmp_path):
    def write_landing_file(name, text, dropped_at=1_770_000_000):
        path = tmp_path / "landing" / name
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes(text.encode())
        os.utime(path, (dropped_at, dropped_at))
        return path

    return write_landing_file


@pytest.fixture
def loader(warehouse, tmp_path):
    return FeedLoader(warehouse, tmp_path / "landing")


def test_audit_validates_lines_against_feed_schema(spark):
    valid_lines = [
        ",,,,,,,,,",
        make_csv_line(sale_id=2**63 - 1, qty_sold=-32768),
        make_csv_line(sale_id='"007"', price_paid='""'),
        make_csv_line(price_paid="-999999.99", sale_at="2025-03-09 02:30:00"),
    ]
    malformed_lines = [
        make_csv_line() + ",",
        " ",
        *(
            make_csv_line(sale_id=value)
            for value in (2**63, "+1", " 1", "1.0", "1e3", "١", '"1')
        ),
        make_csv_line(qty_sold=32768),
        *(
            make_csv_line(price_paid=value)
            for value in ("1000000", "1.234", ".5", "5.", '"1,5"', "NaN")
        ),
        *(
            make_csv_line(sale_at=value)
            for value in ("2026-02-30 00:00:00", "2026-02-10", "2026-02-10T12:00:00")
        ),
        *(
            make_csv_line(sale_at=f"2026-02-10 {time}")
            for time in ("24:00:00", "23:59:60", "12:00:00.5")
        ),
    ]
    files = [
        {
            "file_name": f"sales-feed/{line}",
            "body": make_csv_body("", line, make_csv_line()),
        }
        for line in valid_lines + malformed_lines
    ]
    expected = [
        (f"sales-feed/{line}", *((2, None) if line in valid_lines else (0, 3)))
        for line in valid_lines + malformed_lines
    ]
    assert_rows_equal(
        audit_files(make_staged_df(spark, FEED_FILES, files)).select(
            "file_name", "rows_loaded", "first_bad_line"
        ),
        expected,
    )


def test_files_load_atomically(loader, drop):
    drop("sales-feed/a b+c%.csv", f"h\r\n{make_csv_line()}\r\n\r\n,,,,,,,,,\r\n")
    drop(
        "sales-feed/2026/broken.csv",
        make_csv_body(make_csv_line(sale_id=2), "", "oops"),
    )
    drop("sales-feed/empty.csv", "")
    drop("sales-feed/header.csv", make_csv_line(sale_id=3))
    drop("sales-feed-test/other.csv", make_csv_body(make_csv_line(sale_id=4)))
    loader.drain()
    expected_row = (
        1,
        2,
        3,
        4,
        1,
        20260210,
        2,
        money(100.5),
        money(15),
        at("2026-02-10 12:00"),
    )
    assert_rows_equal(
        loader.table.read().filter("loaded_at IS NOT NULL").select(*FEED_COLUMN_TYPES),
        [expected_row, (None,) * 10],
    )
    assert_rows_equal(
        loader.history.read()
        .filter("status = 'loaded'")
        .select("file_name", "rows_loaded"),
        [
            ("sales-feed/a b+c%.csv", 2),
            ("sales-feed/empty.csv", 0),
            ("sales-feed/header.csv", 0),
        ],
    )
    assert_rows_equal(
        loader.rejected_files(),
        [("sales-feed/2026/broken.csv", at("2026-02-02 02:40"), 1, 4)],
    )


def test_large_file_split_across_partitions_preserves_line_numbers(spark, loader, drop):
    drop(
        "sales-feed/large.csv",
        make_csv_body(*(make_csv_line(sale_id=line_no) for line_no in range(2, 1001))),
    )
    with setting(spark, "spark.sql.files.maxPartitionBytes", "8k"):
        loader.drain()
    assert_rows_equal(
        loader.table.read().select("sale_id", "line_no"),
        [(line_no, line_no) for line_no in range(2, 1001)],
    )


def test_loads_late_file_with_same_content_but_never_reloads_processed_files(
    loader, drop
):
    drop("sales-feed/new.csv", make_csv_body(make_csv_line()))
    loader.drain()
    initial_rows = to_sorted_tuples(loader.table.read())
    drop("sales-feed/old.csv", make_csv_body(make_csv_line()), dropped_at=1_000_000_000)
    loader.drain()
    loader.checkpoint += "-after-losing-the-first"
    loader.drain()
    assert loader.file_counts() == {"loaded": 2, "rejected": 0}
    assert loader.table.read().count() == 2
    assert_rows_equal(
        loader.table.read().filter("file_name = 'sales-feed/new.csv'"), initial_rows
    )


def test_running_loader_discovers_files_across_source_log_compaction(
    spark, loader, drop
):
    with setting(spark, "spark.sql.streaming.fileSource.log.compactInterval", "2"):
        query = loader.start(every="100 milliseconds")
    try:
        for i in range(3):
            upload_path = drop(
                f"sales-feed/_{i}.csv", make_csv_body(make_csv_line(sale_id=i))
            )
            upload_path.rename(upload_path.with_name(f"{i}.csv"))
            # Wait twice: the first call may return after a file listing that started before the rename.
            query.processAllAvailable()
            query.processAllAvailable()
    finally:
        query.stop()
    assert_rows_equal(loader.table.read().select("sale_id"), [(0,), (1,), (2,)])


@pytest.mark.parametrize("step", ["land", "record"])
def test_restart_after_crash_loads_rows_exactly_once(loader, drop, monkeypatch, step):
    drop("sales-feed/a.csv", make_csv_body(make_csv_line(), make_csv_line()))
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(loader, step, lambda *args: 1 / 0)
        loader.drain()
    loader.drain()
    assert loader.table.read().count() == 2
    assert loader.file_counts() == {"loaded": 1, "rejected": 0}


def test_loader_and_audit_handle_line_endings_consistently(spark, loader, drop):
    line_endings = {
        "none": "",
        "lf": "\n",
        "crlf": "\r\n",
        "cr": "\r",
        "lone cr": "\n\r",
        "two cr": "\r\r\n",
    }
    files = [
        {
            "file_name": f"sales-feed/{name}{len(bom)}.csv",
            "body": bom + make_csv_body(make_csv_line()) + ending,
        }
        for name, ending in line_endings.items()
        for bom in ("", "\ufeff")
    ]
    for file in files:
        drop(file["file_name"], file["body"])
    loader.drain()
    valid_endings = ("none", "lf", "crlf")
    expected = [
        (f"sales-feed/{name}{bom_length}.csv", int(name in valid_endings))
        for name in line_endings
        for bom_length in (0, 1)
    ]
    assert_rows_equal(
        loader.history.read().select("file_name", "rows_loaded"), expected
    )
    assert_rows_equal(
        audit_files(make_staged_df(spark, FEED_FILES, files)).select(
            "file_name", "rows_loaded"
        ),
        expected,
    )


def test_hidden_file_is_recorded_as_skipped_and_loads_once_renamed(loader, drop):
    hidden_path = drop("sales-feed/_a.csv", make_csv_body(make_csv_line()))
    drop("sales-feed/.upload/b.csv", make_csv_body(make_csv_line()))
    loader.drain()
    hidden_path.rename(hidden_path.with_name("a.csv"))
    loader.drain()
    assert_rows_equal(
        loader.history.read().select("file_name", "status"),
        [
            ("sales-feed/_a.csv", "skipped"),
            ("sales-feed/.upload/b.csv", "skipped"),
            ("sales-feed/a.csv", "loaded"),
        ],
    )
    assert loader.rejected_files().count() == 2


def test_distributed_listing_returns_all_files_present_at_call_time(
    spark, drop, tmp_path
):
    assert list_landing_files(spark, tmp_path / "landing").isEmpty()
    file_names = [
        f"sales-feed/{name}"
        for name in ("a.csv", "_b.csv", ".up/c.csv", "é 1%/d.csv", "x/y/e.csv")
    ]
    for name in [*file_names, "other/f.csv"]:
        drop(name, "")
    files_df = list_landing_files(spark, tmp_path / "landing")
    drop("sales-feed/x/later.csv", "")
    assert_rows_equal(files_df, [(name, at("2026-02-02 02:40")) for name in file_names])
    assert files_df.inputFiles() and "LocalTableScan" not in get_executed_plan(files_df)


def test_ingest_works_after_repeated_build_session_call(loader, drop):
    build_session(
        settings={"spark.driver.memory": "3g", "spark.ui.showConsoleProgress": "true"}
    )
    drop("sales-feed/a.csv", make_csv_body(make_csv_line()))
    loader.drain()
    assert loader.table.tally().rows == 1


def test_reports_reflect_ingested_data(spark, loader, drop, tmp_path):
    drop(
        "sales-feed/a.csv",
        make_csv_body(make_csv_line(), make_csv_line(sale_id=9, price_paid="")),
        dropped_at=1_760_000_000,
    )
    drop(
        "sales-feed/again.csv",
        make_csv_body(make_csv_line(), make_csv_line(sale_id=9, price_paid="")),
    )
    drop("sales-feed/broken.csv", make_csv_body("oops"))
    loader.drain()
    drop("sales-feed/waiting.csv", "")
    report_args = (spark, write_valid_sources(tmp_path), loader.warehouse.root)
    [(loaded_at,)] = to_sorted_tuples(
        loader.table.read().select("loaded_at").distinct()
    )

    loaded_summary = ("loaded", 2, money(100.5), at("2026-02-10 12:00"), loaded_at)
    assert_rows_equal(
        verify_landing(loader.warehouse, loader.landing_dir),
        [
            ("sales-feed/a.csv", *loaded_summary),
            ("sales-feed/again.csv", *loaded_summary),
            ("sales-feed/broken.csv", "rejected", 0, None, None, None),
            ("sales-feed/waiting.csv", "pending", 0, None, None, None),
        ],
    )
    assert_rows_equal(
        archive.sales_feed_newest_rows(*report_args).select("loaded_at"),
        [(loaded_at,)] * 4,
    )
    assert_rows_equal(
        archive.sales_feed_daily_loads(*report_args).select(
            "files_loaded", "files_rejected"
        ),
        [(1, 0), (1, 1)],
    )
    resent_df = archive.sales_feed_resent_files(*report_args).select(
        "file_name", "original_name", "rows_doubled"
    )
    assert_rows_equal(resent_df, [("sales-feed/again.csv", "sales-feed/a.csv", 2)])
    reconciled_df = archive.sales_feed_reconcile(*report_args).select(
        "sale_id", "status"
    )
    assert_rows_equal(
        reconciled_df, [(1, "differs"), (2, "source_only"), (9, "feed_only")]
    )
