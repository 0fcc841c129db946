"""A minimal marketplace dataset that passes every data quality check. All users and addresses are synthetic."""

from __future__ import annotations

from pathlib import Path

from tests.support import write_sources


def sale(sale_id: int, **overrides) -> dict:
    return {
        "sale_id": sale_id,
        "listing_id": 1,
        "seller_id": 1,
        "buyer_id": 2,
        "event_id": 1,
        "date_id": 20260210,
        "quantity_sold": 2,
        "price_paid": 100,
        "commission": 15,
        "sale_at": "2026-02-10 12:00",
    } | overrides


def change(change_no: int, sale_id: int, **overrides) -> dict:
    return sale(sale_id, change_no=change_no, arrived_at="2026-03-01 00:00") | overrides


def user(user_id: int, **overrides) -> dict:
    return {
        "user_id": user_id,
        "username": f"user{user_id}",
        "email": f"u{user_id}@example.org",
        "city": "A",
    } | overrides


def write_valid_sources(folder: Path, **overrides: list[dict]) -> str:
    """Write all raw tables, replacing the default rows of any table named in `overrides`."""
    default_rows = {
        "ticket_sales": [sale(1), sale(2)],
        "listings": [
            {
                "listing_id": 1,
                "seller_id": 1,
                "num_tickets": 4,
                "price_per_ticket": 50,
                "total_price": 200,
            }
        ],
        "ticket_users": [user(1), user(2)],
        "ticket_events": [
            {"event_id": 1, "venue_id": 1, "category_id": 1, "event_name": "Final"}
        ],
        "venues": [{"venue_id": 1, "venue_name": "Arena", "seats": 100}],
        "categories": [
            {"category_id": 1, "category_group": "Sports", "category_name": "Football"}
        ],
        "calendar_days": [
            {"date_id": 20260210, "date": "2026-02-10", "week": 7, "year": 2026}
        ],
    }
    return write_sources(folder, **(default_rows | overrides))
