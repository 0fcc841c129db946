"""Generate a small marketplace dataset with every data quality issue the source schemas allow.

Every nullable column contains some nulls, IDs are duplicated or orphaned, and amounts fall on type and
segment boundaries. Timestamps include ties and values in a daylight-saving gap. Sales are skewed: one event,
one buyer and one seller each account for a third. All names, contact details and malformed lines are synthetic.
"""

from __future__ import annotations

from datetime import date, datetime, timedelta
from pathlib import Path
from random import Random

from stubmill.sources.tables import SALES, TASTES
from tests.support import at, write_sources

PRICES = (0, -20, 0.01, 10, 20, 60, 100, 199.99, 200, 499.99, 500, 999999.99)
COMMISSIONS = (0, -1, 1, 1.5, 3, 9, 20, 100)
CITIES = ("Aville", "aville", " Aville ", "", "Žďár 🎫")
EDGE_TIMES = (
    "2025-03-09 02:30",
    "2025-11-02 01:30",
    "2025-12-31 23:59:59.999999",
    "2026-01-01 00:00",
    "2026-02-01 00:00",
    "2026-02-27 23:00",
    "2026-02-27 23:00:00.000001",
    "2026-02-28 23:00",
)
MALFORMED_LINES = (
    "x,1,1,1,1,1,1,1,1,",
    "1,1,1,1,1,1,1,1,1",
    "1,1,1,1,1,1,1,1,1,2026-02-30 00:00:00",
    " ",
)


class _MarketplaceGenerator:
    def __init__(self, seed: int):
        self.random = Random(seed)
        self.pick = self.random.choice

    def spoiled(self, **values) -> dict:
        return {
            name: None if self.random.random() < 0.05 else value
            for name, value in values.items()
        }

    def with_copies(self, rows: list[dict]) -> list[dict]:
        rows = rows + self.random.sample(rows, len(rows) // 12)
        self.random.shuffle(rows)
        return rows

    def skewed_id(self, max_id: int) -> int:
        return (
            1
            if self.random.random() < 1 / 3
            else self.pick([*range(1, max_id + 1), 2**40])
        )

    def time(self, start: str = "2025-01-01", days: int = 420) -> datetime:
        if self.random.random() < 0.15:
            return at(self.pick(EDGE_TIMES))
        return at(start) + timedelta(hours=self.random.randrange(24 * days))

    def user(self, user_id: int) -> dict:
        return {"user_id": user_id} | self.spoiled(
            username=f"user{user_id}",
            first_name="Kim",
            last_name="Ó'Test",
            city=self.pick(CITIES),
            state=self.pick(["NY", "ny", "CA"]),
            email=self.pick(
                [f"u{user_id}@example.org"] * 4
                + [f" U{user_id - 1}@Example.org ", "", "É@example.org"]
            ),
            phone=self.pick(
                [f"555-01{user_id:02d}"] * 3 + [f"(555) 01{user_id + 1:02d}", "n/a"]
            ),
            **{
                f"likes_{taste}": self.pick([True, False, False, None])
                for taste in TASTES
            },
        )

    def extracts(self, user: dict) -> list[dict]:
        rows = []
        for extract_at in (
            "2025-01-01",
            "2025-03-09 02:30",
            "2025-08-15",
            "2025-11-01",
            "2026-02-15",
        ):
            overrides = self.pick(
                [
                    {},
                    {},
                    {"email": "new@example.org"},
                    {"city": "B"},
                    {"likes_sports": None},
                ]
            )
            if self.random.random() < 0.6:
                rows.append(user | overrides | {"extract_at": extract_at})
        return rows

    def event(self, event_id: int) -> dict:
        return {"event_id": event_id} | self.spoiled(
            venue_id=self.skewed_id(5),
            category_id=self.skewed_id(6),
            event_name=self.pick(['The "Best", live', "Tour", ""]),
            start_at=self.time("2025-10-01", 300),
        )

    def listing(self) -> dict:
        return {"listing_id": self.random.randrange(300)} | self.spoiled(
            seller_id=self.skewed_id(40),
            event_id=self.skewed_id(24),
            num_tickets=self.pick([0, 1, 2, 8, 20]),
            price_per_ticket=self.pick([0, 10, 30, 100]),
            total_price=self.pick(PRICES),
            listed_at=self.time(),
        )

    def sale(self, sale_id: int, listing: dict, sale_at: datetime) -> dict:
        return {"sale_id": sale_id} | self.spoiled(
            listing_id=self.pick([listing["listing_id"]] * 9 + [-1]),
            seller_id=self.pick([listing["seller_id"], self.skewed_id(40)]),
            buyer_id=self.skewed_id(36),
            event_id=self.pick([listing["event_id"], self.skewed_id(24)]),
            date_id=self.pick([int(f"{sale_at:%Y%m%d}")] * 9 + [19000101]),
            quantity_sold=self.pick([-1, 0, 1, 1, 2, 2, 6, 32767]),
            price_paid=self.pick(PRICES),
            commission=self.pick(COMMISSIONS),
            sale_at=sale_at,
        )

    def first_sale(self, sale_id: int, listing: dict) -> dict:
        sale_at = (listing["listed_at"] or self.time()) + timedelta(
            hours=self.pick([-1, 0, 5, 24, 25, 336])
        )
        return self.sale(sale_id, listing, min(sale_at, at(EDGE_TIMES[-1])))

    def change(self, change_no: int, listing: dict) -> dict:
        cdc_metadata = {
            "change_no": change_no,
            "arrived_at": at("2026-03-01") + timedelta(hours=self.pick(range(120))),
        }
        sale = self.sale(
            self.random.randrange(370, 430), listing, self.time("2026-02-24", 10)
        )
        return sale | cdc_metadata | self.spoiled(channel=self.pick(["web", "app"]))

    def feed_line(self, sale: dict) -> str:
        sale = sale | {
            "sale_id": self.pick(
                [sale["sale_id"], sale["sale_id"], 900 + sale["sale_id"] % 7, None]
            )
        }
        fields = (
            "" if sale[name] is None else str(sale[name])[:19]
            for name in SALES.staged_names
        )
        return ",".join(self.pick([field, f'"{field}"']) for field in fields)

    def feed_files(self, sales: list[dict]) -> list[dict]:
        bodies = ["", "header", "\n\n"]
        for _ in range(18):
            lines = [self.feed_line(sale) for sale in self.random.sample(sales, 6)]
            lines.insert(
                self.pick(range(6)), self.pick([""] * 10 + list(MALFORMED_LINES))
            )
            line_ending = self.pick(["\n", "\r\n"])
            bodies.append(
                line_ending.join(["header", *lines]) + self.pick(["", line_ending])
            )
        prefixes = ["sales-feed/"] * 8 + [
            "sales-feed/deep er/",
            "sales-feed-test/",
            "Sales-feed/",
        ]
        arrival_times = (
            "2026-02-03 10:00",
            "2026-02-19 23:59",
            "2026-02-20 00:00",
            "2026-03-02 08:00",
        )
        return [
            {
                "file_name": f"{self.pick(prefixes)}{i}.csv",
                "dropped_at": self.pick(arrival_times),
                "body": body,
            }
            for i, body in enumerate(bodies + bodies[::3])
        ]

    def statement(self, query_id: int) -> dict:
        return {
            "query_id": query_id,
            "user_id": self.pick(range(8)),
            "start_time": self.time(days=1),
        } | self.spoiled(
            status="success",
            elapsed_time=self.pick([0, 4_999, 5_000, -5_000, 1_005_000, 2**53 + 1]),
            query_text=self.pick(["select 1\n  from t", "🎫" * 250]),
        )


def make_calendar_rows() -> list[dict]:
    days = (date(2025, 1, 1) + timedelta(days=offset) for offset in range(730))
    return [
        {
            "date_id": int(f"{day:%Y%m%d}"),
            "date": day,
            "day": f"{day:%a}"[:2].upper(),
            "week": day.isocalendar().week,
            "month": f"{day:%b}".upper(),
            "quarter": str((day.month + 2) // 3),
            "year": day.year,
            "is_holiday": day.day == 1,
        }
        for day in days
    ]


def generate_edge_case_rows(seed: int = 1) -> dict[str, list[dict]]:
    """Generate rows for every raw table, using staged column names."""
    generator = _MarketplaceGenerator(seed)
    users = [generator.user(user_id) for user_id in range(1, 46)]
    listings = [generator.listing() for _ in range(150)]
    sale_ids = [*range(400), *range(0, 400, 25)]
    sales = [
        generator.first_sale(sale_id, generator.pick(listings)) for sale_id in sale_ids
    ]
    category_groups = ("Sports", "Shows", "Concerts", "Concerts", "shows", None)
    return {
        "ticket_sales": generator.with_copies(sales),
        "listings": generator.with_copies(listings),
        "ticket_users": users[:40],
        "ticket_events": [generator.event(event_id) for event_id in range(1, 27)],
        "venues": [
            {
                "venue_id": i,
                "venue_name": "Hall" if seats != 7 else None,
                "state": "NY",
                "seats": seats,
            }
            for i, seats in enumerate([500, 0, None, 7, 2**31 - 1], start=1)
        ],
        "categories": [
            {
                "category_id": i,
                "category_group": group,
                "category_name": f"c{i}" if i != 4 else None,
            }
            for i, group in enumerate(category_groups, start=1)
        ],
        "calendar_days": [
            generator.spoiled(**day) | {"date_id": day["date_id"]}
            for day in make_calendar_rows()
        ],
        "sale_changes": generator.with_copies(
            [generator.change(i, generator.pick(listings)) for i in range(90)]
        ),
        "user_extracts": generator.with_copies(
            [row for user in users[3:] for row in generator.extracts(user)]
        ),
        "feed_files": generator.feed_files(sales),
        "query_log": [generator.statement(query_id) for query_id in range(90)],
        "sale_deletes": [
            {"sale_id": sale_id, "deleted_at": "2026-03-02"}
            for sale_id in (0, 0, 25, 399, 410, 999)
        ],
    }


def write_edge_case_sources(folder: Path, seed: int = 1) -> str:
    return write_sources(folder, **generate_edge_case_rows(seed))
