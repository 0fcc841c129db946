"""Quarantine invalid rows with a rejection reason so that valid rows can be published."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit

from stubmill.models.intermediate import with_category
from stubmill.models.marts import SALES_FACT, build_fact_rows
from stubmill.models.staging import STAGED_SOURCES
from stubmill.operators.scratch import materialize, temporary_results
from stubmill.quality.checks import (
    Check,
    Parents,
    Relationship,
    Unique,
    make_quality_gate,
    is_positive,
    not_null,
    with_rejection_reason,
)
from stubmill.quality.suites import (
    CHECKS,
    COMMISSION_BELOW_PRICE,
    COMPLETE_SALE,
    KNOWN_CATEGORY_GROUP,
    KNOWN_USERS,
)
from stubmill.session import run_concurrently
from stubmill.sources import Sources, tables
from stubmill.warehouse import TableSpec, Warehouse

QUARANTINED_SALES = TableSpec("quarantine", "fct_sales")

KNOWN_EVENT = Relationship("event_id", "events", "event_id")
VALID_AMOUNTS = (*is_positive("price_paid"), COMMISSION_BELOW_PRICE)

# Reasons for excluding a sale from the fact table. The first matching reason is assigned.
SALE_REJECTION_REASONS: dict[str, Sequence[Check]] = {
    "missing_value": (*COMPLETE_SALE, *not_null("commission")),
    "duplicate_id": (Unique("sale_id"),),
    "unknown_event": (KNOWN_EVENT,),
    "unknown_user": KNOWN_USERS,
    "bad_amount": VALID_AMOUNTS,
    "bad_category": (Relationship("event_id", "acceptable_events", "event_id"),),
}

# Applied to source rows on top of the staging checks, so that the intermediate tables pass their own checks.
EXTRA_SOURCE_CHECKS: dict[str, Sequence[Check]] = {
    "stg_users": not_null("username"),
    "stg_sales": (KNOWN_EVENT, *KNOWN_USERS, *not_null("commission"), *VALID_AMOUNTS),
}


def _split_valid_and_rejected(checked_df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split into valid and rejected rows, materializing first so the checks run only once for both outputs."""
    checked_df = materialize(checked_df)
    return checked_df.filter(col("reason").isNull()).drop("reason"), checked_df.filter(
        col("reason").isNotNull()
    )


@temporary_results()
def publish_sound_sales(warehouse: Warehouse, sources: Sources) -> DataFrame:
    """Overwrite the fact table with valid sales and the quarantine table with rejected ones; return the latter."""
    has_valid_category = ~coalesce(KNOWN_CATEGORY_GROUP.is_broken(), lit(False))
    parents = {
        "events": sources.events,
        "acceptable_events": with_category(sources.events, sources.categories).filter(
            has_valid_category
        ),
        "dim_users": sources.users,
    }
    valid_df, rejected_df = _split_valid_and_rejected(
        with_rejection_reason(sources.whole_sales, SALE_REJECTION_REASONS, parents)
    )
    fact = warehouse.table(SALES_FACT)
    run_concurrently(
        warehouse.spark,
        [
            partial(warehouse.table(QUARANTINED_SALES).replace, rejected_df),
            partial(
                fact.replace,
                build_fact_rows(fact, sources, valid_df),
                audit=make_quality_gate(CHECKS["fct_sales"], parents),
            ),
        ],
    )
    return warehouse.read(QUARANTINED_SALES)


@dataclass(frozen=True)
class ScreeningResult:
    """Sources containing only valid rows, and the rejected row count per staging view."""

    sources: Sources
    refused_rows: Mapping[str, int]


@temporary_results()
def _screen_source(
    warehouse: Warehouse, sources: Sources, model: str, parents: Parents
) -> tuple[str, int]:
    table = STAGED_SOURCES[model]
    source_df = sources.whole_sales if table == tables.SALES else sources.read(table)
    checks = (*CHECKS[model], *EXTRA_SOURCE_CHECKS.get(model, ()))
    reasons = {f"{check.name} {check.column}": [check] for check in checks}
    valid_df, rejected_df = _split_valid_and_rejected(
        with_rejection_reason(source_df, reasons, parents)
    )
    valid_raw_df = valid_df.withColumnsRenamed(
        dict(zip(table.staged_names, table.raw_names))
    )
    screened = warehouse.table(TableSpec("screened", table.name))
    quarantine = warehouse.table(TableSpec("quarantine", table.name))
    _, rejected_stats = run_concurrently(
        warehouse.spark,
        [
            partial(screened.replace, valid_raw_df),
            partial(quarantine.replace, rejected_df),
        ],
    )
    return screened.location(), rejected_stats.rows


def screen_sources(warehouse: Warehouse, sources: Sources) -> ScreeningResult:
    """Split each source into ``screened.<table>`` and ``quarantine.<table>``.

    Events and users are screened first because sales are checked against their valid rows.
    """
    results: dict[str, tuple[str, int]] = {}

    def get_screened_sources() -> Sources:
        return sources.relocated(
            {
                STAGED_SOURCES[model].name: location
                for model, (location, _) in results.items()
            }
        )

    def screen_models(models: list[str], parents: Parents) -> None:
        jobs = [
            partial(_screen_source, warehouse, sources, model, parents)
            for model in models
        ]
        results.update(zip(models, run_concurrently(warehouse.spark, jobs)))

    screen_models(["stg_events", "stg_users"], {})
    screened_sources = get_screened_sources()
    remaining_models = [model for model in STAGED_SOURCES if model not in results]
    screen_models(
        remaining_models,
        {"events": screened_sources.events, "dim_users": screened_sources.users},
    )
    return ScreeningResult(
        get_screened_sources(),
        {model: n_rejected for model, (_, n_rejected) in results.items()},
    )


def sales_quarantine(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Publish a sales fact table that passes its checks, and return the quarantined sales."""
    rejected_df = publish_sound_sales(
        Warehouse(spark, warehouse_dir), Sources(spark, data_dir)
    )
    return rejected_df.select(
        "sale_id", "buyer_id", "event_id", "price_paid", "sale_at", "reason"
    )
