"""Raw table schemas and their raw-to-staged column name mappings."""

from __future__ import annotations

from dataclasses import dataclass

MONEY = "decimal(8,2)"
TIME = "timestamp_ntz"


@dataclass(frozen=True)
class SourceTable:
    """A raw table definition. Each column is a (raw name, staged name, type) tuple; the first column is the key."""

    name: str
    columns: tuple[tuple[str, str, str], ...]

    @property
    def key(self) -> str:
        return self.columns[0][1]

    @property
    def raw_names(self) -> list[str]:
        return [raw for raw, _, _ in self.columns]

    @property
    def staged_names(self) -> list[str]:
        return [staged for _, staged, _ in self.columns]

    @property
    def raw_schema(self) -> str:
        return ", ".join(f"`{raw}` {dtype}" for raw, _, dtype in self.columns)

    @property
    def staged_schema(self) -> str:
        return ", ".join(f"`{staged}` {dtype}" for _, staged, dtype in self.columns)

    @property
    def renames(self) -> list[str]:
        return [f"`{raw}` AS `{staged}`" for raw, staged, _ in self.columns]


SALES = SourceTable(
    "ticket_sales",
    (
        ("salesid", "sale_id", "bigint"),
        ("listid", "listing_id", "bigint"),
        ("sellerid", "seller_id", "bigint"),
        ("buyerid", "buyer_id", "bigint"),
        ("eventid", "event_id", "bigint"),
        ("dateid", "date_id", "bigint"),
        ("qtysold", "quantity_sold", "smallint"),
        ("pricepaid", "price_paid", MONEY),
        ("commission", "commission", MONEY),
        ("saletime", "sale_at", TIME),
    ),
)

LISTINGS = SourceTable(
    "listings",
    (
        ("listid", "listing_id", "bigint"),
        ("sellerid", "seller_id", "bigint"),
        ("eventid", "event_id", "bigint"),
        ("dateid", "date_id", "bigint"),
        ("numtickets", "num_tickets", "smallint"),
        ("priceperticket", "price_per_ticket", MONEY),
        ("totalprice", "total_price", MONEY),
        ("listtime", "listed_at", TIME),
    ),
)

# Interests that users can select as preferences.
TASTES = (
    "sports",
    "theatre",
    "concerts",
    "jazz",
    "classical",
    "opera",
    "rock",
    "vegas",
    "broadway",
    "musicals",
)

USERS = SourceTable(
    "ticket_users",
    (
        ("userid", "user_id", "bigint"),
        ("username", "username", "string"),
        ("firstname", "first_name", "string"),
        ("lastname", "last_name", "string"),
        ("city", "city", "string"),
        ("state", "state", "string"),
        ("email", "email", "string"),
        ("phone", "phone", "string"),
        *((f"like{interest}", f"likes_{interest}", "boolean") for interest in TASTES),
    ),
)

EVENTS = SourceTable(
    "ticket_events",
    (
        ("eventid", "event_id", "bigint"),
        ("venueid", "venue_id", "bigint"),
        ("catid", "category_id", "bigint"),
        ("dateid", "date_id", "bigint"),
        ("eventname", "event_name", "string"),
        ("starttime", "start_at", TIME),
    ),
)

VENUES = SourceTable(
    "venues",
    (
        ("venueid", "venue_id", "bigint"),
        ("venuename", "venue_name", "string"),
        ("venuecity", "city", "string"),
        ("venuestate", "state", "string"),
        ("venueseats", "seats", "int"),
    ),
)

CATEGORIES = SourceTable(
    "categories",
    (
        ("catid", "category_id", "bigint"),
        ("catgroup", "category_group", "string"),
        ("catname", "category_name", "string"),
        ("catdesc", "category_description", "string"),
    ),
)

DATES = SourceTable(
    "calendar_days",
    (
        ("dateid", "date_id", "bigint"),
        ("caldate", "date", "date"),
        ("day", "day", "string"),
        ("week", "week", "smallint"),
        ("month", "month", "string"),
        ("qtr", "quarter", "string"),
        ("year", "year", "smallint"),
        ("holiday", "is_holiday", "boolean"),
    ),
)

SALE_CHANGES = SourceTable(
    "sale_changes",
    (
        ("change_no", "change_no", "bigint"),
        ("arrived_at", "arrived_at", TIME),
        *SALES.columns,
        ("channel", "channel", "string"),
    ),
)

SALE_DELETES = SourceTable(
    "sale_deletes",
    (("salesid", "sale_id", "bigint"), ("deleted_at", "deleted_at", TIME)),
)

USER_EXTRACTS = SourceTable(
    "user_extracts", (*USERS.columns, ("extract_at", "extract_at", TIME))
)

FEED_FILES = SourceTable(
    "feed_files",
    (
        ("file_name", "file_name", "string"),
        ("dropped_at", "dropped_at", TIME),
        ("body", "body", "string"),
    ),
)

QUERY_LOG = SourceTable(
    "query_log",
    (
        ("query_id", "query_id", "bigint"),
        ("user_id", "user_id", "bigint"),
        ("status", "status", "string"),
        ("start_time", "start_time", TIME),
        ("elapsed_time", "elapsed_time", "bigint"),
        ("query_text", "query_text", "string"),
    ),
)
