"""Load the reference SQL statements that define the expected query results.

Each package stores its statements in its ``sql`` folder. They are written for DuckDB, read the raw tables, and
favour simplicity over performance, which makes them an independent test of the Spark jobs.
"""

from __future__ import annotations

import re
from pathlib import Path

_SQL_DIR = Path(__file__).parent
_INCLUDE_PATTERN = re.compile(r"\$\{(\w+)\}")


def statement(name: str) -> str:
    """Load the SQL statement from ``<name>.sql`` and expand its includes."""
    for path in _SQL_DIR.glob(f"*/sql/{name}.sql"):
        return expand_includes(path.read_text(encoding="utf-8"))
    raise KeyError(f"no SQL statement is named {name!r}")


def expand_includes(sql: str) -> str:
    """Replace each ``${name}`` placeholder in ``sql`` with the named statement as a subquery."""
    return _INCLUDE_PATTERN.sub(
        lambda match: f"(\n{statement(match[1])}\n)", sql.strip()
    )
