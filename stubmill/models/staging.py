"""Staging layer: one view per source that renames its columns without copying data."""

from __future__ import annotations

from dataclasses import replace

from stubmill.files import HadoopFileSystem
from stubmill.sources import Sources, SourceTable, tables
from stubmill.warehouse.version import View

STAGED_SOURCES = {
    "stg_sales": tables.SALES,
    "stg_listings": tables.LISTINGS,
    "stg_users": tables.USERS,
    "stg_events": tables.EVENTS,
    "stg_venues": tables.VENUES,
    "stg_categories": tables.CATEGORIES,
    "stg_dates": tables.DATES,
}


def build_staging_view(sources: Sources, table: SourceTable) -> View:
    """Validate that a source has all its required columns and build its staging view.

    Extra columns in the sales source pass through under their original names so that they reach the fact table.
    """
    verified_table = sources.verify(table)
    path = sources.path(table)
    patch = sources.patches.get(table.name)
    exposed_table = verified_table if table == tables.SALES else table
    base_table = replace(sources, patches={}).verify(table) if patch else exposed_table
    return View(
        HadoopFileSystem(sources.spark, path).absolute(path),
        base_table.raw_schema,
        exposed_table.renames,
        patch,
    )
