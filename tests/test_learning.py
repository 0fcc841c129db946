"""Test that each model learns a synthetic pattern mixed with edge-case rows, evaluating on held-out data."""

from collections import Counter, defaultdict
from datetime import timedelta
from itertools import count
from random import Random

import numpy as np
import pytest

from stubmill.learning.classifier import Classifier
from stubmill.learning.clusters import CENTRES, buyer_clusters
from stubmill.learning.forecast import category_revenue_forecast, daily_revenue
from stubmill.learning.listing_sale import listing_sale_model
from stubmill.learning.registry import ModelRegistry
from stubmill.learning.repeat_purchase import repeat_purchase_model
from stubmill.recommendations.personal import personal_event_recommendations
from stubmill.sources import Sources
from tests.odd_data import generate_edge_case_rows
from tests.sound_data import sale, user
from tests.support import at, to_sorted_tuples, write_sources

PLANTED = range(1000, 1400)
NEW_YEAR = at("2026-01-01")
FEBRUARY = at("2026-02-01")


@pytest.fixture
def rows():
    return generate_edge_case_rows()


@pytest.fixture
def write(tmp_path):
    counter = count()
    return lambda tables: write_sources(tmp_path / f"sources-{next(counter)}", **tables)


def day(offset):
    return at("2025-01-01 12:00") + timedelta(days=offset)


def filter_sales_before(tables, cutoff):
    return tables | {
        "ticket_sales": [
            row
            for row in tables["ticket_sales"]
            if row["sale_at"] and row["sale_at"] < cutoff
        ]
    }


def brute_force_auc(predictions):
    positives, negatives = (
        np.array([row[-1] for row in predictions if row[-2] == label])
        for label in (True, False)
    )
    return (np.sign(positives[:, None] - negatives).mean() + 1) / 2


def assert_same_predictions(left, right, key_columns=1):
    left, right = (
        {row[:key_columns]: row[-1] for row in predictions}
        for predictions in (left, right)
    )
    assert left == pytest.approx(right, abs=1e-6)


def test_classifier_predicts_base_rate_for_constant_features_or_single_class(spark):
    train_df = spark.range(8).selectExpr("id", "id < 2 AS label")
    null_feature_model = Classifier.fit(train_df, {"nothing": "NULL"}, "label")
    single_class_model = Classifier.fit(
        train_df.filter("label"), {"number": "id"}, "label"
    )
    assert train_df.select(
        null_feature_model.probability(), single_class_model.probability()
    ).first() == pytest.approx((0.3, 0.75))


def test_predicts_repeat_purchases_for_frequent_buyers(spark, warehouse, rows, write):
    rng = Random(1)
    for buyer in PLANTED:
        rows["ticket_users"].append(user(buyer))
        day_offsets = rng.sample(range(424), rng.choice([1, 2, 20]))
        rows["ticket_sales"] += [
            sale(0, buyer_id=buyer, sale_at=day(offset)) for offset in day_offsets
        ]
    predictions = to_sorted_tuples(
        repeat_purchase_model(spark, write(rows), warehouse.root)
    )

    past_purchases = Counter(
        row["buyer_id"] for row in filter_sales_before(rows, NEW_YEAR)["ticket_sales"]
    )
    holdout_buyers = {
        row["buyer_id"]
        for row in rows["ticket_sales"]
        if row["sale_at"] and row["sale_at"] >= NEW_YEAR
    }
    buyers = [
        row["user_id"] for row in rows["ticket_users"] if past_purchases[row["user_id"]]
    ]
    assert sorted(row[:3] for row in predictions) == [
        (buyer, past_purchases[buyer], buyer in holdout_buyers) for buyer in buyers
    ]

    auc = brute_force_auc(predictions)
    assert auc > 0.8
    registered_model = ModelRegistry(warehouse, "repeat_purchases").latest()
    assert registered_model["scores"]["area_under_curve"] == pytest.approx(auc)
    assert Classifier(**registered_model["parameters"]).weights
    assert_same_predictions(
        predictions,
        to_sorted_tuples(
            repeat_purchase_model(spark, write(filter_sales_before(rows, NEW_YEAR)))
        ),
    )


def test_predicts_sales_for_cheap_listings(spark, rows, write):
    rng, sold_in_window = Random(2), {}
    for listing_id in PLANTED:
        price = rng.randrange(20, 200)
        listed_at = day(rng.randrange(280, 396))
        listing = {
            "listing_id": listing_id,
            "event_id": 3,
            "price_per_ticket": price,
            "listed_at": listed_at,
        }
        rows["listings"] += [
            listing,
            listing | {"listed_at": listed_at + timedelta(days=40)},
        ]
        sold_in_window[listing_id] = price + rng.gauss(0, 30) < 100
        time_to_sale = timedelta(
            days=14, microseconds=0 if sold_in_window[listing_id] else 1
        )
        rows["ticket_sales"].append(
            sale(0, listing_id=listing_id, sale_at=listed_at + time_to_sale)
        )
    predictions = to_sorted_tuples(listing_sale_model(spark, write(rows)))

    times_by_listing = defaultdict(list)
    for listing in rows["listings"]:
        times_by_listing[listing["listing_id"]] += (
            [listing["listed_at"]] if listing["listed_at"] else []
        )
    january_listings = {
        (key, min(times))
        for key, times in times_by_listing.items()
        if times and NEW_YEAR <= min(times) < FEBRUARY
    }
    assert sorted(row[:2] for row in predictions) == sorted(january_listings)
    assert all(
        sold == sold_in_window.get(listing_id, sold)
        for listing_id, _, sold, _ in predictions
    )
    assert brute_force_auc(predictions) > 0.8
    assert_same_predictions(
        predictions,
        to_sorted_tuples(
            listing_sale_model(spark, write(filter_sales_before(rows, NEW_YEAR)))
        ),
    )


def test_clusters_are_compact_and_users_are_assigned_to_nearest_centroid(
    spark, warehouse, rows, write
):
    rng = Random(3)
    profiles = [
        (0, 0, 0),
        (0, 0, 40),
        (1, 10, 0),
        (2, 300, 0),
        (30, 300, 0),
        (30, 300, 40),
    ]
    for user_id in PLANTED:
        purchases, price, listings = rng.choice(profiles)
        rows["ticket_users"].append(user(user_id))
        sale_row = sale(
            0, buyer_id=user_id, price_paid=f"{price * rng.uniform(0.5, 2):.2f}"
        )
        rows["ticket_sales"] += [sale_row] * rng.randint(purchases, 2 * purchases)
        rows["listings"] += [{"listing_id": 0, "seller_id": user_id}] * rng.randint(
            listings // 2, listings
        )
    assignments = to_sorted_tuples(buyer_clusters(spark, write(rows), warehouse.root))

    assert len(assignments) == len(rows["ticket_users"])
    points = np.log1p(np.array([row[1:4] for row in assignments], dtype=float).clip(0))
    labels = np.array([row[4] for row in assignments])
    assert set(labels) == set(range(6)) and warehouse.read(CENTRES).count() == 6
    distances = (
        (
            points[:, None]
            - np.array([points[labels == label].mean(0) for label in range(6)])
        )
        ** 2
    ).sum(2)
    assert (distances.argmin(1) == labels).mean() >= 0.95
    assert (
        distances[np.arange(len(assignments)), labels].sum()
        <= 0.15 * ((points - points.mean(0)) ** 2).sum()
    )


def test_clustering_handles_fewer_distinct_points_than_clusters(spark, write):
    assignments_df = buyer_clusters(
        spark,
        write({"ticket_users": [user(1), user(2), user(3)], "ticket_sales": [sale(1)]}),
    )
    assert to_sorted_tuples(assignments_df.select("user_id", "cluster_id")) == [
        (1, 0),
        (2, 1),
        (3, 0),
    ]


def test_forecast_learns_weekly_seasonality_and_ignores_price_outlier(
    spark, warehouse, rows, write
):
    rows["ticket_events"] = [{"event_id": 500, "category_id": 1}]
    for offset in range(424):
        price = 999_999 if offset == 390 else 900 if day(offset).weekday() >= 5 else 100
        rows["ticket_sales"].append(
            sale(0, event_id=500, price_paid=price, sale_at=day(offset))
        )
    forecast = to_sorted_tuples(
        category_revenue_forecast(spark, write(rows), warehouse.root)
    )

    assert len(forecast) == 3 * 28
    for group, date, actual, _, predicted in forecast:
        assert actual == (
            0 if group != "Sports" else 900 if date.weekday() >= 5 else 100
        )
        assert date.day == 1 or predicted == pytest.approx(float(actual))
    metrics = ModelRegistry(warehouse, "category_revenue").latest()["scores"]
    assert metrics["forecast_error"] < metrics["baseline_error"] / 10
    without_holdout = to_sorted_tuples(
        category_revenue_forecast(spark, write(filter_sales_before(rows, FEBRUARY)))
    )
    assert_same_predictions(forecast, without_holdout, key_columns=2)


def test_forecast_training_data_includes_full_history(spark, write):
    old_sale = sale(1, sale_at="1999-01-05")
    tables = {
        "ticket_events": [{"event_id": 1, "category_id": 1}],
        "ticket_sales": [old_sale],
    }
    source_dir = write(
        tables | {"categories": [{"category_id": 1, "category_group": "Sports"}]}
    )
    daily_df = daily_revenue(Sources(spark, source_dir), at("2026-02-01").date())
    assert to_sorted_tuples(daily_df.filter("revenue > 0").select("sale_date")) == [
        (at("1999-01-05").date(),)
    ]
    assert daily_df.count() == 3 * (7 + 28 + 28)


def test_recommendations_match_preferences_and_outperform_popularity_baseline(
    spark, warehouse, rows, write
):
    rng, events = Random(4), range(100, 160)
    for event in events:
        rows["ticket_events"].append(
            {"event_id": event, "category_id": event % 4 + 1, "start_at": day(450)}
        )
    for buyer in PLANTED:
        rows["ticket_users"].append(user(buyer))
        for event, offset in zip(
            rng.sample(events[buyer % 4 :: 4], 4), (9, 380, 390, 400)
        ):
            rows["ticket_sales"].append(
                sale(0, buyer_id=buyer, event_id=event, sale_at=day(offset))
            )
    recommendations = to_sorted_tuples(
        personal_event_recommendations(spark, write(rows), warehouse.root)
    )

    start_times = {row["event_id"]: row["start_at"] for row in rows["ticket_events"]}
    user_ids = {row["user_id"] for row in rows["ticket_users"]}
    events_by_buyer = defaultdict(set)
    for row in filter_sales_before(rows, FEBRUARY)["ticket_sales"]:
        if row["buyer_id"] in user_ids and row["event_id"] in start_times:
            events_by_buyer[row["buyer_id"]].add(row["event_id"])
    candidates = {
        event
        for purchased in events_by_buyer.values()
        for event in purchased
        if start_times[event] and start_times[event] >= FEBRUARY
    }
    assert {row[0] for row in recommendations} <= events_by_buyer.keys()
    for buyer, purchased in events_by_buyer.items():
        buyer_recs = sorted(row[1:] for row in recommendations if row[0] == buyer)
        assert [rank for rank, _, _ in buyer_recs] == list(
            range(1, min(10, len(candidates - purchased)) + 1)
        )
        assert len(
            {event for _, event, _ in buyer_recs} & candidates - purchased
        ) == len(buyer_recs)
        assert [score for _, _, score in buyer_recs] == sorted(
            (score for _, _, score in buyer_recs), reverse=True
        )

    metrics = ModelRegistry(warehouse, "personal_event_recommendations").latest()[
        "scores"
    ]
    holdout_sales = [
        row
        for row in rows["ticket_sales"]
        if row["sale_at"] and row["sale_at"] >= FEBRUARY
    ]
    holdout_pairs = {(row["buyer_id"], row["event_id"]) for row in holdout_sales}
    hits = {
        buyer
        for buyer, _, event, _ in recommendations
        if (buyer, event) in holdout_pairs
    }
    assert metrics["hit_rate"] == len(hits) / len(
        {buyer for buyer, _ in holdout_pairs} & events_by_buyer.keys()
    )
    assert metrics["hit_rate"] > 2 * metrics["popularity_hit_rate"]
    without_holdout = to_sorted_tuples(
        personal_event_recommendations(
            spark, write(filter_sales_before(rows, FEBRUARY))
        )
    )
    assert_same_predictions(recommendations, without_holdout, key_columns=3)
