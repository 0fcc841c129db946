"""Storage layer for published results: namespaces of Parquet tables with atomic commits."""

from stubmill.warehouse.contract import Contract, ContractViolation, PublishRefused
from stubmill.warehouse.namespaces import Warehouse
from stubmill.warehouse.spec import TableSpec
from stubmill.warehouse.table import Table, Upsert
from stubmill.warehouse.version import Tally

__all__ = [
    "Contract",
    "ContractViolation",
    "PublishRefused",
    "Table",
    "TableSpec",
    "Tally",
    "Upsert",
    "Warehouse",
]
