"""Rules for assigning users to buyer, seller and interest segments."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import expr

# Minimum lifetime spend or listing count for each segment, in descending order.
BUYER_THRESHOLDS = {"VIP": 500, "Regular": 200, "Occasional": 0.01}
SELLER_THRESHOLDS = {"Power Seller": 5, "Active Seller": 2, "New Seller": 1}
# Profile flags for each interest segment; the first match wins.
INTEREST_FLAGS = {
    "Sports": ("likes_sports",),
    "Concerts": ("likes_concerts",),
    "Shows": ("likes_theatre", "likes_broadway", "likes_musicals"),
}

BUYER_SEGMENTS = (*BUYER_THRESHOLDS, "Inactive")
SELLER_SEGMENTS = (*SELLER_THRESHOLDS, "Buyer Only")
INTEREST_SEGMENTS = (*INTEREST_FLAGS, "General")


def _first_match(conditions: list[str], labels: tuple[str, ...]) -> Column:
    """Return the label of the first true condition, defaulting to the last label (e.g. for null inputs)."""
    branches = " ".join(
        f"WHEN {condition} THEN '{label}'"
        for condition, label in zip(conditions, labels)
    )
    return expr(f"CASE {branches} ELSE '{labels[-1]}' END")


def buyer_segment(spend_col: str = "total_spent") -> Column:
    return _first_match(
        [f"{spend_col} >= {threshold}" for threshold in BUYER_THRESHOLDS.values()],
        BUYER_SEGMENTS,
    )


def seller_segment(listings_col: str = "total_listings") -> Column:
    return _first_match(
        [f"{listings_col} >= {threshold}" for threshold in SELLER_THRESHOLDS.values()],
        SELLER_SEGMENTS,
    )


def interest_segment() -> Column:
    return _first_match(
        [" OR ".join(flags) for flags in INTEREST_FLAGS.values()], INTEREST_SEGMENTS
    )
