import pytest

from stubmill.history.users import UserSnapshot, users_as_of, users_snapshot_next_run
from stubmill.sources.tables import USER_EXTRACTS, USERS
from tests.sound_data import user
from tests.support import assert_rows_equal, at, make_staged_df, write_sources

JANUARY, FEBRUARY, MARCH, APRIL = (at(f"2025-{month:02d}-01") for month in (1, 2, 3, 4))
EXTRACTS = [
    user(1, extract_at=JANUARY),
    user(1, extract_at=FEBRUARY, city="a"),
    user(1, extract_at=FEBRUARY, city="a"),
    user(1, extract_at=MARCH),
    user(2, extract_at=JANUARY, city=None),
    user(2, extract_at=FEBRUARY, city=None, username="renamed"),
    user(3, extract_at=FEBRUARY),
    user(3, extract_at=MARCH, likes_sports=False),
]
VERSIONS = [
    (1, "user1", "A", JANUARY, FEBRUARY),
    (1, "user1", "a", FEBRUARY, MARCH),
    (1, "user1", "A", MARCH, None),
    (2, "user2", None, JANUARY, None),
    (3, "user3", "A", FEBRUARY, MARCH),
    (3, "user3", "A", MARCH, None),
]


@pytest.fixture
def snapshot(spark, warehouse):
    user_snapshot = UserSnapshot(warehouse)
    user_snapshot.apply(make_staged_df(spark, USER_EXTRACTS, EXTRACTS))
    return user_snapshot


def assert_versions(snapshot, expected):
    history_df = snapshot.table.read()
    assert_rows_equal(
        history_df.select("user_id", "username", "city", "valid_from", "valid_to"),
        expected,
    )
    assert history_df.select("scd_id").distinct().count() == len(expected)


def test_apply_versions_only_tracked_changes_and_is_idempotent(spark, snapshot):
    snapshot.apply(make_staged_df(spark, USER_EXTRACTS, EXTRACTS))
    assert_versions(snapshot, VERSIONS)


def test_incremental_runs_match_single_batch_history(spark, warehouse):
    snapshot = UserSnapshot(warehouse)
    for extract_at in (None, JANUARY, FEBRUARY, MARCH):
        snapshot.apply(
            make_staged_df(
                spark,
                USER_EXTRACTS,
                [row for row in EXTRACTS if row["extract_at"] == extract_at],
            )
        )
    assert_versions(snapshot, VERSIONS)


def test_snapshot_of_current_users_reports_changes_and_rejects_backdating(
    spark, snapshot
):
    users_df = make_staged_df(
        spark,
        USERS,
        [
            user(1, state="NY", likes_sports=True),
            user(2, city=None, phone="1"),
            user(4),
        ],
    )
    assert_rows_equal(
        snapshot.take(users_df, APRIL).select(
            "user_id", "action", "changed_columns", "versions", "open_since"
        ),
        [
            (1, "changed", 2, 4, APRIL),
            (2, "unchanged", 0, 1, JANUARY),
            (3, "absent", None, 2, MARCH),
            (4, "inserted", None, 1, APRIL),
        ],
    )
    snapshot.take(users_df, APRIL)
    assert snapshot.table.tally().rows == len(VERSIONS) + 2
    with pytest.raises(ValueError, match="already reaches"):
        snapshot.take(users_df, MARCH)


def test_valid_from_is_inclusive(spark, warehouse, snapshot, tmp_path):
    as_of_df = users_as_of(spark, str(tmp_path), warehouse.root, FEBRUARY)
    assert_rows_equal(
        as_of_df.select("user_id", "city"), [(1, "a"), (2, None), (3, "A")]
    )


def test_extract_split_across_batches_retains_all_users(spark, warehouse):
    snapshot = UserSnapshot(warehouse)
    snapshot.apply(make_staged_df(spark, USER_EXTRACTS, EXTRACTS[:4] + EXTRACTS[6:7]))
    snapshot.apply(make_staged_df(spark, USER_EXTRACTS, EXTRACTS))
    assert_versions(snapshot, VERSIONS)


def test_late_row_conflicting_with_closed_version_is_rejected(spark, snapshot):
    with pytest.raises(ValueError, match="User 1 .* contradicts"):
        snapshot.apply(
            make_staged_df(
                spark, USER_EXTRACTS, [user(1, extract_at=at("2025-01-15"), city="Z")]
            )
        )
    assert_versions(snapshot, VERSIONS)


def test_run_time_advances_one_second_when_equal_to_latest_extract(
    spark, warehouse, tmp_path
):
    data_dir = write_sources(tmp_path, user_extracts=EXTRACTS, ticket_users=[user(9)])
    for action in ("inserted", "unchanged"):
        actual_df = users_snapshot_next_run(
            spark, data_dir, warehouse.root, run_at=MARCH
        ).filter("user_id = 9")
        assert_rows_equal(
            actual_df.select("action", "versions", "open_since"),
            [(action, 1, at("2025-03-01 00:00:01"))],
        )
