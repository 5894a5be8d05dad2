"""Reference SQL for validating query results with DuckDB.

Statements refer to the dataset's tables by name. A ``{{name}}`` placeholder expands to the named
statement as a subquery, so shared steps are defined only once.
"""

from __future__ import annotations

import re
from importlib.resources import files

SQL_DIR = files(__package__) / "sql"
INCLUDE_PATTERN = re.compile(r"\{\{(\w+)\}\}")


def has_sql_statement(name: str) -> bool:
    """Return whether the query ``name`` has reference SQL for its full result."""
    return (SQL_DIR / f"{name}.sql").is_file()


def statement(name: str) -> str:
    """Load the SQL for a query or a step in ``sql/shared``, with includes expanded."""
    directory = SQL_DIR if has_sql_statement(name) else SQL_DIR / "shared"
    return expand_includes((directory / f"{name}.sql").read_text(encoding="utf-8"))


def expand_includes(sql: str) -> str:
    """Replace each ``{{name}}`` placeholder in ``sql`` with the named statement as a subquery."""
    return INCLUDE_PATTERN.sub(lambda match: f"(\n{statement(match.group(1))})", sql)
