"""Data quality check suites for each model."""

from __future__ import annotations

from stubmill.functions.segments import (
    BUYER_SEGMENTS,
    INTEREST_SEGMENTS,
    SELLER_SEGMENTS,
)
from stubmill.quality.checks import (
    AcceptedValues,
    Check,
    Relationship,
    RowRule,
    Unique,
    is_positive,
    not_null,
)

CATEGORY_GROUPS = ("Sports", "Shows", "Concerts")

KNOWN_CATEGORY_GROUP = AcceptedValues("category_group", CATEGORY_GROUPS)
NO_NEGATIVE_REVENUE = RowRule("non_negative", "net_revenue", "net_revenue < 0")
COMMISSION_BELOW_PRICE = RowRule(
    "below_price", "commission", "commission >= price_paid"
)
KNOWN_USERS = (
    Relationship("buyer_id", "dim_users", "user_id"),
    Relationship("seller_id", "dim_users", "user_id"),
)
COMPLETE_SALE = not_null(
    "listing_id", "seller_id", "buyer_id", "event_id", "price_paid", "quantity_sold"
)


def _primary_key_checks(column: str) -> tuple[Check, ...]:
    return (Unique(column), *not_null(column))


def _enum_checks(column: str, values: tuple[str, ...]) -> tuple[Check, ...]:
    return (*not_null(column), AcceptedValues(column, values))


CHECKS: dict[str, tuple[Check, ...]] = {
    "stg_sales": (*_primary_key_checks("sale_id"), *COMPLETE_SALE),
    "stg_listings": (
        *_primary_key_checks("listing_id"),
        *not_null("num_tickets", "price_per_ticket"),
    ),
    "stg_users": (*_primary_key_checks("user_id"), *not_null("email")),
    "stg_events": (
        *_primary_key_checks("event_id"),
        *not_null("venue_id", "category_id"),
    ),
    "stg_venues": (*_primary_key_checks("venue_id"), *not_null("venue_name")),
    "stg_categories": (
        *_primary_key_checks("category_id"),
        *not_null("category_group"),
        KNOWN_CATEGORY_GROUP,
    ),
    "stg_dates": (*_primary_key_checks("date_id"), *not_null("year")),
    "int_sales_enriched": (
        *_primary_key_checks("sale_id"),
        *not_null(
            "event_id",
            "buyer_id",
            "seller_id",
            "price_paid",
            "net_revenue",
            "commission_rate",
        ),
        *is_positive("price_paid", "net_revenue"),
    ),
    "int_user_stats": (
        *_primary_key_checks("user_id"),
        *not_null("username", "total_purchases", "total_spent", "total_listings"),
    ),
    "fct_sales": (
        *_primary_key_checks("fct_sale_sk"),
        *_primary_key_checks("sale_id"),
        *not_null("event_id", "buyer_id", "seller_id", "price_paid", "net_revenue"),
        *is_positive("price_paid", "net_revenue"),
        *KNOWN_USERS,
        KNOWN_CATEGORY_GROUP,
        NO_NEGATIVE_REVENUE,
        COMMISSION_BELOW_PRICE,
    ),
    "dim_users": (
        *_primary_key_checks("user_id"),
        *not_null("total_purchases", "total_spent"),
    ),
    "mart_sales_by_category": not_null(
        "category_name", "sale_year", "gross_revenue", "net_revenue"
    ),
    "mart_top_events": (
        *not_null("event_id", "event_name"),
        *is_positive("gross_revenue", "net_revenue", "total_tickets_sold"),
    ),
    "mart_venue_performance": (
        *_primary_key_checks("venue_id"),
        *not_null("venue_name"),
        *is_positive("total_net_revenue"),
    ),
    "mart_user_segments": (
        *_primary_key_checks("user_id"),
        *_enum_checks("buyer_segment", BUYER_SEGMENTS),
        *_enum_checks("seller_segment", SELLER_SEGMENTS),
        *_enum_checks("interest_segment", INTEREST_SEGMENTS),
    ),
}
