"""Manifest metadata that describes one version of a table."""

from __future__ import annotations

from dataclasses import asdict, dataclass, field, replace
from decimal import Decimal
from typing import Any

from stubmill.operators.changes import Patch

LAST_APPEND = "appended"


@dataclass(frozen=True)
class Tally:
    """Row count, size in bytes and control total. These statistics are additive, so table totals need no scan."""

    rows: int = 0
    size: int = 0
    amounts: int = 0
    cents: int = 0

    @property
    def total(self) -> Decimal | None:
        return Decimal(self.cents).scaleb(-2) if self.amounts else None

    def __add__(self, other: Tally) -> Tally:
        return Tally(
            self.rows + other.rows,
            self.size + other.size,
            self.amounts + other.amounts,
            self.cents + other.cents,
        )

    def __sub__(self, other: Tally) -> Tally:
        return self + Tally(-other.rows, -other.size, -other.amounts, -other.cents)


@dataclass(frozen=True)
class Folder:
    """The output of one write. ``retired`` lists its files that later writes have logically deleted.

    ``width`` is the table's column count at write time, and ``newest`` is the maximum time column value written.
    """

    name: str
    width: int
    tally: Tally
    newest: str | None = None
    retired: tuple[str, ...] = ()
    retired_rows: int = 0

    def without(self, file_stats: dict[str, Tally]) -> Folder:
        """Return a copy with the given files marked as retired and their statistics subtracted."""
        removed_stats = sum(file_stats.values(), Tally())
        updates = {
            "retired": (*self.retired, *file_stats),
            "retired_rows": self.retired_rows + removed_stats.rows,
        }
        return replace(self, tally=self.tally - removed_stats, **updates)


@dataclass(frozen=True)
class View:
    """A projection over external files, evaluated after applying the optional ``patch`` to their rows."""

    location: str
    schema: str
    expressions: list[str]
    patch: Patch | None = None

    @classmethod
    def from_json(cls, record: dict[str, Any]) -> View:
        return cls(
            **{**record, "patch": record.get("patch") and Patch(**record["patch"])}
        )


@dataclass(frozen=True)
class Version:
    """The manifest of a table version. ``properties`` let a job commit its progress atomically with the data."""

    number: int
    columns: dict[str, str] = field(default_factory=dict)
    folders: list[Folder] = field(default_factory=list)
    view: View | None = None
    properties: dict[str, Any] = field(default_factory=dict)
    dropped: bool = False

    @property
    def tally(self) -> Tally:
        return sum((folder.tally for folder in self.folders), Tally())

    @property
    def schema(self) -> str:
        return ", ".join(f"`{name}` {dtype}" for name, dtype in self.columns.items())

    @property
    def last_append(self) -> str | None:
        """The name of the most recently appended folder."""
        return self.properties.get(LAST_APPEND)

    def to_json(self) -> dict[str, Any]:
        return asdict(self)

    @classmethod
    def from_json(cls, record: dict[str, Any]) -> Version:
        folders = [
            Folder(
                **{
                    **folder,
                    "tally": Tally(**folder["tally"]),
                    "retired": tuple(folder["retired"]),
                }
            )
            for folder in record["folders"]
        ]
        return cls(
            **{
                **record,
                "folders": folders,
                "view": record["view"] and View.from_json(record["view"]),
            }
        )
