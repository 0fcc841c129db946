"""Plain SQL statements of what the jobs compute.

Each package keeps them in its ``sql`` folder, in DuckDB's dialect over the raw tables. The jobs do not
run them and they are not installed with the library; the tests compare every job with its statement.
``${name}`` stands for another statement.
"""

from __future__ import annotations

import re
from pathlib import Path

_PACKAGE = Path(__file__).parent
_INCLUDE = re.compile(r"\$\{(\w+)\}")


def list_statement_names(*more_roots: Path) -> set[str]:
    """The names of all statements, including those that only serve as parts of others."""
    return {
        path.stem
        for root in (_PACKAGE, *more_roots)
        for path in root.glob("*/sql/*.sql")
    }


def statement(name: str, *more_roots: Path) -> str:
    """Return the statement in ``<name>.sql`` with everything that it includes filled in."""
    for root in (_PACKAGE, *more_roots):
        for path in root.glob(f"*/sql/{name}.sql"):
            return _INCLUDE.sub(
                lambda match: f"(\n{statement(match[1], *more_roots)})",
                path.read_text("utf-8"),
            )
    raise LookupError(f"No SQL statement is named {name}.")
