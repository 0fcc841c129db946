"""Job tests on small synthetic inputs covering ties, nulls and boundaries, with hand-calculated expected results."""

import pytest

from stubmill.jobs import JOBS
from tests.sound_data import change, sale, user, write_valid_sources
from tests.support import assert_rows_equal, at, money

JANUARY, FEBRUARY, MARCH = (at(f"2025-{month:02d}-01") for month in (1, 2, 3))
USER_EXTRACTS = [
    user(1, extract_at=MARCH, likes_sports=True, likes_concerts=True),
    *[user(1, extract_at=JANUARY, likes_musicals=True)] * 2,
    user(2, extract_at=JANUARY),
    user(2, extract_at=FEBRUARY, email="new@example.org"),
    user(2, extract_at=MARCH, likes_sports=False),
]


def make_feed_file(name, dropped_at, *lines):
    return {
        "file_name": name,
        "dropped_at": dropped_at,
        "body": "\n".join(["header", *lines]),
    }


def feed_line(sale_id, price=100):
    return f"{sale_id},1,1,2,1,20260210,2,{price},15,"


FEED_FILES = [
    make_feed_file(
        "sales-feed/b", "2026-02-01 23:59", feed_line(1, 7), "", feed_line(9)
    ),
    make_feed_file(
        "sales-feed/a", "2026-02-01 23:59", feed_line(1, 7), "", feed_line(9)
    ),
    make_feed_file("sales-feed/c", "2026-02-02 00:00", feed_line(1), feed_line(2, "")),
    make_feed_file("sales-feed/broken", "2026-02-02 09:00", feed_line(3), "oops"),
    make_feed_file("other/d", "2026-02-03 00:00", feed_line(3)),
]


@pytest.fixture
def job(spark, tmp_path):
    return lambda name, **rows_by_table: JOBS[name](
        spark, write_valid_sources(tmp_path, **rows_by_table)
    )


def test_top_events_break_ties_by_id_and_are_limited_to_ten(job):
    sales = [sale(key, event_id=key) for key in range(1, 12)]
    sales += [
        sale(12, event_id=12, price_paid=101, quantity_sold=0),
        sale(13, event_id=13, commission=None),
    ]
    ranked_df = job(
        "top_events_ranked",
        ticket_sales=sales,
        ticket_events=[{"event_id": key} for key in range(1, 14)],
    )
    expected = [(1, 12, 0.0), *((key + 1, key, 42.5) for key in range(1, 10))]
    assert_rows_equal(
        ranked_df.select("revenue_rank", "event_id", "revenue_per_ticket"), expected
    )


def test_seat_fill_ranks_ties_equally_and_is_null_for_unmatched_venue(job):
    events = [
        {"event_id": key, "venue_id": venue_id}
        for key, venue_id in enumerate([1, 1, 1, 2, 99])
    ]
    sales = [
        sale(1, event_id=0),
        sale(2, event_id=1, quantity_sold=3),
        sale(3, event_id=1, quantity_sold=-1),
    ]
    venues = [{"venue_id": 1, "seats": 4}, {"venue_id": 2, "seats": 0}]
    seat_fill_df = job(
        "event_seat_fill",
        ticket_events=events,
        venues=venues,
        ticket_sales=[*sales, sale(4, event_id=3)],
    )
    assert_rows_equal(
        seat_fill_df.select(
            "event_id", "venue_id", "tickets_sold", "seat_fill_rate", "venue_rank"
        ),
        [
            (0, 1, 2, 0.5, 1),
            (1, 1, 2, 0.5, 1),
            (2, 1, 0, 0.0, 3),
            (3, 2, 2, 0.0, 1),
            (4, None, 0, None, None),
        ],
    )


def test_booking_curve_buckets_sales_by_whole_weeks_before_event(job):
    timestamps = [
        "2026-02-03 12:00",
        "2026-02-03 12:00:01",
        "2026-02-10 12:00",
        "2026-02-10 12:00:01",
        None,
    ]
    sales = [
        *(sale(key, sale_at=ts) for key, ts in enumerate(timestamps)),
        sale(9, price_paid=0),
    ]
    curve_df = job(
        "event_booking_curve",
        ticket_sales=sales,
        ticket_events=[{"event_id": 1, "start_at": timestamps[2]}],
    )
    assert_rows_equal(
        curve_df, [(None, None, 0, 4, 50.0, 1.0), (None, None, 1, 2, 50.0, 1 / 3)]
    )


def test_holiday_lift_includes_zero_sales_days_for_each_group(job):
    days = [
        {"date_id": key, "is_holiday": is_holiday}
        for key, is_holiday in enumerate([True, False, False, None])
    ]
    sales = [
        sale(1, date_id=0, price_paid=300),
        sale(2, date_id=1),
        sale(3, date_id=2, event_id=None),
    ]
    assert_rows_equal(
        job(
            "holiday_revenue_lift",
            calendar_days=days,
            ticket_sales=[*sales, sale(4, date_id=3)],
        ),
        [
            ("Sports", 1, 2, 300, 100, 300.0, 50.0, 6.0),
            (None, 1, 2, 0, 100, 0.0, 50.0, 0.0),
        ],
    )


def test_segment_matrix_at_segment_threshold(job):
    sales = [
        sale(1, price_paid=400),
        sale(2, event_id=None),
        sale(3, buyer_id=1, price_paid=None),
        sale(4, buyer_id=9),
    ]
    assert_rows_equal(
        job(
            "segment_revenue_matrix",
            ticket_sales=sales,
            ticket_users=[user(1), user(2, likes_broadway=True)],
        ),
        [
            ("VIP", "Shows", "Sports", 1, 1, 400, 0.8),
            ("VIP", "Shows", None, 1, 1, 100, 0.2),
            ("Inactive", "General", "Sports", 1, 1, 0, 0.0),
        ],
    )


def test_late_arrival_profile_uses_whole_days_and_classifies_updates_as_corrections(
    job,
):
    timestamps = ["2026-02-28 00:00", "2026-02-28 00:00:01", "2026-03-09", None]
    changes = [
        change(key, 10 + key, sale_at=ts) for key, ts in enumerate(timestamps)
    ] * 2
    assert_rows_equal(
        job(
            "late_arrival_profile",
            sale_changes=[*changes, change(8, 10, price_paid=None), change(9, 1)],
        ),
        [
            ("new", 0, 2, 200, 2 / 3),
            ("new", 1, 1, 100, 1.0),
            ("new", None, 1, 100, None),
            ("correction", 18, 2, 100, 1.0),
        ],
    )


def test_transitions_skip_missing_extracts_and_treat_null_as_false(job):
    assert_rows_equal(
        job("interest_segment_transitions", user_extracts=USER_EXTRACTS),
        [
            (JANUARY, None, "Shows", 1),
            (JANUARY, None, "General", 1),
            (MARCH, "Shows", "Sports", 1),
        ],
    )


def test_feed_reconciliation_uses_latest_record(job):
    sales = [
        sale(1),
        sale(2),
        sale(2, price_paid=5),
        sale(3),
        sale(4, sale_at="2026-03-01"),
    ]
    assert_rows_equal(
        job("sales_feed_reconcile", feed_files=FEED_FILES, ticket_sales=sales),
        [
            (1, "match", 3, 1, 100, 100),
            (2, "differs", 1, 2, None, 100),
            (3, "source_only", 0, 1, None, 100),
            (9, "feed_only", 2, 0, 100, None),
        ],
    )


def test_feed_rows_break_timestamp_ties_by_file_name_and_line_number(job):
    expected_order = [("c", 2), ("c", 3), ("a", 2), ("a", 4), ("b", 2), ("b", 4)]
    assert_rows_equal(
        job("sales_feed_newest_rows", feed_files=FEED_FILES).select(
            "position", "file_name", "line_no"
        ),
        [
            (position, f"sales-feed/{name}", line_no)
            for position, (name, line_no) in enumerate(expected_order, start=1)
        ],
    )


def test_daily_loads_split_at_midnight_and_do_not_count_rejected_files_as_loaded(job):
    assert_rows_equal(
        job("sales_feed_daily_loads", feed_files=FEED_FILES).drop("drop_date"),
        [
            (2, 0, 0, 4, 0, at("2026-02-01 23:59")),
            (1, 1, 0, 2, 1, at("2026-02-02")),
            (0, 0, 1, 0, 0, None),
        ],
    )


def test_duplicate_file_detection_breaks_timestamp_ties_by_name(job):
    resent_df = job("sales_feed_resent_files", feed_files=FEED_FILES).select(
        "file_name", "original_name", "rows_doubled"
    )
    assert_rows_equal(resent_df, [("sales-feed/b", "sales-feed/a", 2)])


def test_recommendations_return_upcoming_unpurchased_events_and_break_ties_by_id(job):
    events = [
        {"event_id": key, "start_at": "2026-03-01" if key else "2026-02-28 23:59:59"}
        for key in range(4)
    ]
    purchases = [(2, 0), (2, 1), (2, 3), (2, 3), (3, 2), (3, 3)]
    sales = [
        sale(1, buyer_id=buyer_id, event_id=event_id, price_paid=0)
        for buyer_id, event_id in purchases
    ]
    users = [user(2), user(3), user(4), user(5, likes_sports=True)]
    assert_rows_equal(
        job(
            "segment_event_recommendations",
            ticket_events=events,
            ticket_sales=sales,
            ticket_users=users,
        ),
        [(2, 1, 2, 1), (3, 1, 1, 1), (4, 1, 3, 2), (4, 2, 1, 1), (4, 3, 2, 1)],
    )


def test_null_check_reports_each_null_and_ignores_empty_strings(job):
    sales = [
        sale(1, buyer_id=None, price_paid=None),
        *[sale(2, event_id=None, commission=None)] * 2,
    ]
    assert_rows_equal(
        job(
            "check_null_rows",
            ticket_sales=sales,
            ticket_users=[user(1, email=""), user(2, email=None)],
        ),
        [
            ("stg_sales", "buyer_id", 1),
            ("stg_sales", "price_paid", 1),
            *[("stg_sales", "event_id", 2)] * 2,
        ]
        + [("stg_users", "email", 2)],
    )


def test_duplicate_key_check_detects_conflicts_with_null_safe_equality(job):
    sales = [
        *[sale(1, buyer_id=None)] * 2,
        *[sale(2)] * 2,
        sale(2, commission=None),
        sale(3),
    ]
    duplicates_df = job("check_duplicate_keys", ticket_sales=sales)
    assert_rows_equal(
        duplicates_df, [("stg_sales", 1, 2, 1, False), ("stg_sales", 2, 3, 2, True)]
    )


def test_accepted_values_check_is_case_sensitive_and_allows_nulls(job):
    groups = ["", "shows", None, "Shows"]
    categories = [
        {"category_id": key, "category_group": group}
        for key, group in enumerate(groups)
    ]
    assert_rows_equal(
        job("check_accepted_values", categories=categories),
        [
            ("stg_categories", "", 1),
            ("stg_categories", "shows", 1),
            ("fct_sales", "shows", 2),
        ],
    )


def test_revenue_rules_use_cent_precision(job):
    amounts = [(15, 14.99), (15, 15), (15, 15.01), (0, None), (None, 5)]
    sales = [
        sale(key, price_paid=price, commission=commission)
        for key, (price, commission) in enumerate(amounts)
    ]
    assert_rows_equal(
        job("check_revenue_rules", ticket_sales=sales).drop("price_paid", "commission"),
        [
            (1, 0, False, True, False, True),
            (2, money(-0.01), False, True, True, True),
            (3, None, True, *[False] * 3),
        ],
    )


def test_streaming_upsert_applies_highest_change_number_and_keeps_unmatched_duplicates(
    job,
):
    changes = [
        change(5, 1, price_paid=None),
        change(2, 1, price_paid=22, arrived_at="2026-03-09"),
        change(3, 7),
    ]
    fact_df = job(
        "stream_fct_sales_upsert",
        ticket_sales=[sale(1), sale(1), sale(2), sale(2)],
        sale_changes=changes,
    )
    assert_rows_equal(
        fact_df.select("sale_id", "price_paid", "change_no"),
        [(1, None, 5), *[(2, 100, None)] * 2, (7, 100, 3)],
    )


def test_streaming_scd2_distinguishes_null_from_false_and_ignores_email_changes(job):
    assert_rows_equal(
        job("stream_users_snapshot", user_extracts=USER_EXTRACTS).select(
            "user_id", "version_no", "valid_from", "valid_to"
        ),
        [
            (1, 1, JANUARY, MARCH),
            (1, 2, MARCH, None),
            (2, 1, JANUARY, MARCH),
            (2, 2, MARCH, None),
        ],
    )


def test_streaming_revenue_deduplicates_by_full_row_not_by_id(job):
    sales = [
        *[sale(1, commission=None)] * 2,
        sale(1, sale_at="2026-02-10 12:59:59.9"),
        sale(2, sale_at=None),
    ]
    sales.append(
        sale(
            3,
            sale_at="2026-02-10 13:00",
            event_id=9,
            price_paid=None,
            quantity_sold=None,
        )
    )
    assert_rows_equal(
        job("stream_category_revenue", ticket_sales=sales),
        [
            (at("2026-02-10 12:00"), "Sports", 2, 4, 200, 85),
            (at("2026-02-10 13:00"), None, 1, 0, 0, 0),
        ],
    )


def test_streaming_totals_retract_corrected_sale_from_original_buyer(job):
    totals_df = job(
        "stream_buyer_segments",
        sale_changes=[change(1, 1, buyer_id=1, price_paid=500)] * 2,
    )
    assert_rows_equal(
        totals_df,
        [(1, 1, 500, "VIP", "Inactive"), (2, 1, 100, "Occasional", "Regular")],
    )


def test_streaming_join_includes_both_bounds_of_24_hour_window(job):
    timestamps = [
        "2026-02-09 11:59:59",
        "2026-02-09 12:00",
        "2026-02-10 12:00",
        "2026-02-10 12:00:00.1",
        None,
    ]
    sales = [sale(key, sale_at=ts) for key, ts in enumerate(timestamps)]
    matched_df = job(
        "stream_listing_sales",
        listings=[{"listing_id": 1, "listed_at": timestamps[1]}] * 2,
        ticket_sales=sales,
    )
    assert_rows_equal(
        matched_df.select("sale_id", "seconds_to_sale"), [(1, 0), (2, 86_400)]
    )


def test_streaming_checks_count_every_violation_but_each_failed_change_once(job):
    changes = [
        *[change(1, 1, event_id=None, buyer_id=9, commission=100)] * 2,
        change(2, 1, price_paid=None),
    ]
    changes.append(change(3, 1, commission=None, arrived_at="2026-03-01 01:00"))
    assert_rows_equal(
        job("stream_sale_checks", sale_changes=changes),
        [
            (at("2026-03-01"), 2, 2, 1, 1, 2, "fail"),
            (at("2026-03-01 01:00"), 1, 0, 0, 0, 0, "pass"),
        ],
    )
