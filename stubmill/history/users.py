"""Maintain and query the SCD Type 2 table ``snapshots.users_snapshot``."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, expr, lit, struct

from stubmill.functions.keys import surrogate_key
from stubmill.functions.times import moment
from stubmill.operators.history import as_of, valid_at, build_scd2_history
from stubmill.operators.scratch import materialize
from stubmill.sources import Sources, tables
from stubmill.warehouse import TableSpec, Warehouse

# A change in one of these columns opens a new version; changes in the others are ignored.
TRACKED_COLUMNS = {
    "city": "string",
    "state": "string",
    "likes_sports": "boolean",
    "likes_concerts": "boolean",
    "likes_theatre": "boolean",
    "likes_broadway": "boolean",
    "likes_musicals": "boolean",
}

# Store closed versions separately from open ones, so that later runs neither read nor rewrite them.
USERS_SNAPSHOT = TableSpec("snapshots", "users_snapshot", cluster_by="valid_to IS NULL")

_VERSION_KEY = ("user_id", "valid_from")
_USER_COLUMNS = tables.USERS.staged_names
_SCHEMA = (
    f"{tables.USERS.staged_schema}, "
    "scd_id string, updated_at timestamp_ntz, valid_from timestamp_ntz, valid_to timestamp_ntz"
)


def build_user_versions(extracts: DataFrame) -> DataFrame:
    """Build SCD Type 2 versions from the extracts. Each version retains all values from its first row."""
    return build_scd2_history(extracts, "user_id", "extract_at", list(TRACKED_COLUMNS))


def _with_audit_columns(history: DataFrame) -> DataFrame:
    return history.select(
        *_USER_COLUMNS,
        surrogate_key(*_VERSION_KEY).alias("scd_id"),
        col("valid_from").alias("updated_at"),
        "valid_from",
        "valid_to",
    )


def _detect_changes(open_versions: DataFrame, candidates: DataFrame) -> DataFrame:
    """Return each user's ``action``, ``closing`` and ``opening`` versions, and current attributes after the merge."""
    old = open_versions.select("user_id", struct("*").alias("old"))
    new = candidates.select("user_id", struct("*").alias("new"))
    diff_count = expr(
        " + ".join(f"int(NOT old.{name} <=> new.{name})" for name in TRACKED_COLUMNS)
    )
    action = (
        F.when(col("old").isNull(), "inserted")
        .when(col("new").isNull(), "absent")
        .when(diff_count > 0, "changed")
        .otherwise("unchanged")
    )
    new_version = F.when(col("action").isin("inserted", "changed"), col("new"))
    current_version = coalesce(new_version, "old")
    return (
        old.join(new, "user_id", "full")
        .withColumn("action", action)
        .select(
            "user_id",
            "action",
            F.when(col("action").isin("changed", "unchanged"), diff_count).alias(
                "changed_columns"
            ),
            F.when(col("action") == "changed", col("old")).alias("closing"),
            new_version.alias("opening"),
            current_version["valid_from"].alias("open_since"),
            current_version["city"].alias("city"),
            current_version["email"].alias("email"),
        )
    )


class UserSnapshot:
    """Persisted SCD Type 2 user history. A user who is missing from an extract keeps their open version."""

    def __init__(self, warehouse: Warehouse):
        self.table = warehouse.table(USERS_SNAPSHOT)

    def open_versions(self) -> DataFrame:
        return self.table.read().filter(col("valid_to").isNull())

    def apply(self, extracts: DataFrame) -> datetime | None:
        """Merge rows not yet reflected in the history and return the latest extract timestamp.

        All extracts are processed in one pass, with the same result as applying them in chronological order.
        Changes are detected per user, so an extract may arrive in parts. Late rows that conflict with the
        history up to the start of the user's open version raise ValueError, as closed versions are immutable.
        """
        latest = extracts.agg(F.max("extract_at")).first()[0]
        watermark = self.table.get("taken_through")
        properties = {
            "taken_through": max(
                filter(None, [latest, watermark and datetime.fromisoformat(watermark)]),
                default=None,
            )
        }
        if not self.table.exists():
            self.table.replace(
                _with_audit_columns(build_user_versions(extracts)), properties
            )
        elif latest is not None:
            self.table.upsert(
                _with_audit_columns(build_user_versions(self._due(extracts))),
                _VERSION_KEY,
                properties,
            )
        return latest

    def _due(self, extracts: DataFrame) -> DataFrame:
        """Return the open version and all later extract rows for each user with pending changes."""
        history = self.table.read().select(
            "valid_from",
            "valid_to",
            struct("user_id", *TRACKED_COLUMNS).alias("stored"),
        )
        is_applied = (struct("user_id", *TRACKED_COLUMNS) == col("stored")) & valid_at(
            col("extract_at")
        )
        pending = (
            extracts.join(history, is_applied, "anti")
            .groupBy("user_id")
            .agg(F.min("extract_at").alias("earliest"))
        )
        users = materialize(pending.join(self.open_versions(), "user_id", "left"))
        if conflict := users.filter("earliest <= valid_from").first():
            raise ValueError(
                f"User {conflict.user_id} has a row of {conflict.earliest} that contradicts the stored history."
            )
        new_rows = extracts.join(users.select("user_id", "valid_from"), "user_id")
        new_rows = new_rows.filter(
            "valid_from IS NULL OR extract_at > valid_from"
        ).drop("valid_from")
        open_rows = users.filter("valid_from IS NOT NULL").select(
            *_USER_COLUMNS, col("valid_from").alias("extract_at")
        )
        return open_rows.unionByName(new_rows)

    def take(self, users: DataFrame, run_at: datetime) -> DataFrame:
        """Merge a snapshot of the user table as of ``run_at`` and return the outcome for each user."""
        watermark = self.table.get("taken_through")
        if watermark and run_at < datetime.fromisoformat(watermark):
            raise ValueError(
                f"The history already reaches {watermark}, which is later than {run_at}."
            )
        self.table.create_if_absent(_SCHEMA)

        validity = {
            "valid_from": moment(run_at),
            "valid_to": lit(None).cast(tables.TIME),
        }
        changes = materialize(
            _detect_changes(
                self.open_versions(), _with_audit_columns(users.withColumns(validity))
            )
        )
        to_close = changes.filter(col("closing.valid_from") < moment(run_at)).select(
            "closing.*"
        )
        to_open = changes.filter(col("opening").isNotNull()).select("opening.*")
        self.table.upsert(
            to_close.withColumn("valid_to", moment(run_at)).union(to_open),
            _VERSION_KEY,
            {"taken_through": run_at},
        )

        version_counts = (
            self.table.read().groupBy("user_id").agg(count("*").alias("versions"))
        )
        return changes.join(version_counts, "user_id").select(
            "user_id",
            "action",
            "changed_columns",
            "versions",
            "open_since",
            "city",
            "email",
        )


def users_snapshot(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Merge all new user extracts into the history and return it."""
    snapshot = UserSnapshot(Warehouse(spark, warehouse_dir))
    snapshot.apply(Sources(spark, data_dir).user_extracts)
    return snapshot.table.read()


def users_snapshot_next_run(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    run_at: datetime = datetime(2026, 3, 1, 6),
) -> DataFrame:
    """Merge the current user table into the history of earlier extracts and report the outcome per user.

    If the latest extract is at or after ``run_at``, the run timestamp is set to one second after that extract.
    """
    sources = Sources(spark, data_dir)
    snapshot = UserSnapshot(Warehouse(spark, warehouse_dir))
    latest = snapshot.apply(sources.user_extracts)
    return snapshot.take(
        sources.users,
        latest + timedelta(seconds=1) if latest and latest >= run_at else run_at,
    )


def users_as_of(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    when: datetime = datetime(2025, 8, 15),
) -> DataFrame:
    """Return each user's version as of ``when``, from the warehouse if given or otherwise from the extracts."""
    if warehouse_dir:
        history = Warehouse(spark, warehouse_dir).read(USERS_SNAPSHOT)
    else:
        extracts = Sources(spark, data_dir).user_extracts
        history = build_user_versions(
            extracts.select("user_id", "extract_at", "email", *TRACKED_COLUMNS)
        )
    flag_columns = [name for name in TRACKED_COLUMNS if name.startswith("likes_")]
    return as_of(history, when).select(
        "user_id", "valid_from", "valid_to", "city", "state", "email", *flag_columns
    )
