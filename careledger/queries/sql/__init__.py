"""Reference implementations of the queries in DuckDB SQL, written for clarity and used as test oracles.

Each file is one SELECT named after the query it implements. It may reference data tables and other files by name.
Files prefixed with an underscore are shared CTEs, or cover only the exact (non-approximate) part of a query's result.
"""

from __future__ import annotations

import re
from functools import cache
from importlib.resources import files


@cache
def _load_sql_files() -> dict[str, str]:
    entries = (
        entry for entry in files(__name__).iterdir() if entry.name.endswith(".sql")
    )
    return {
        entry.name.removesuffix(".sql"): entry.read_text(encoding="utf-8")
        for entry in entries
    }


def names() -> list[str]:
    """Return the names of the queries that have a complete reference implementation."""
    return sorted(name for name in _load_sql_files() if not name.startswith("_"))


def _resolve_dependencies(name: str) -> list[str]:
    dependencies = [
        table
        for table in re.findall(r"(?:FROM|JOIN) (\w+)", _load_sql_files()[name])
        if table in _load_sql_files()
    ]
    return [
        *(cte for table in dependencies for cte in _resolve_dependencies(table)),
        name,
    ]


def statement(name: str) -> str:
    """Build a self-contained SQL statement that includes each dependency as a common table expression."""
    ctes = ",\n".join(
        f"{cte} AS (\n{_load_sql_files()[cte]})"
        for cte in dict.fromkeys(_resolve_dependencies(name))
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"
