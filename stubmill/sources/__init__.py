"""Schemas and readers for the marketplace's raw tables."""

from stubmill.sources.reader import SourceSchemaError, Sources
from stubmill.sources.tables import SourceTable

__all__ = ["SourceSchemaError", "SourceTable", "Sources"]
