from stubmill.operators.comparison import summarize_column_changes, find_changed_keys
from stubmill.session import create_local_df
from tests.support import assert_rows_equal

SCHEMA = "k string, a int, b int"
OLD_ROWS = [
    ("same", 1, 1),
    ("same", 2, 2),
    ("moved", None, 5),
    ("doubled", 1, 1),
    ("gone", 1, 1),
    (None, 1, 1),
]
NEW_ROWS = [
    ("same", 2, 2),
    ("same", 1, 1),
    ("moved", 5, None),
    *[("doubled", 1, 1)] * 3,
    ("new", 1, 1),
    (None, 1, 2),
]


def test_find_changed_keys_detects_value_and_count_changes_ignoring_order(spark):
    actual_df = find_changed_keys(
        create_local_df(spark, OLD_ROWS, SCHEMA),
        create_local_df(spark, NEW_ROWS, SCHEMA),
        "k",
    )
    assert_rows_equal(
        actual_df,
        [
            ("moved", 1, 1),
            ("doubled", 1, 3),
            ("gone", 1, 0),
            ("new", 0, 1),
            (None, 1, 1),
        ],
    )


def test_changes_are_counted_per_column(spark):
    actual_df = summarize_column_changes(
        create_local_df(spark, OLD_ROWS, SCHEMA),
        create_local_df(spark, NEW_ROWS, SCHEMA),
        ["k"],
    )
    assert_rows_equal(
        actual_df,
        [
            ("added", None, 1),
            ("removed", None, 1),
            ("changed", "a", 2),
            ("changed", "b", 3),
        ],
    )
