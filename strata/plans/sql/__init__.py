"""Reference SQL (DuckDB dialect) stating what some queries return.

Each ``<query>.sql`` file computes the same result as the query of that name
over the staged tables registered as views under their own names. The
tests compare the Spark queries with these statements.
"""

from __future__ import annotations

from importlib import resources


def reference_sql() -> dict[str, str]:
    """Map of query name to its reference SQL text."""
    folder = resources.files(__name__)
    return {entry.name[:-4]: entry.read_text(encoding="utf-8")
            for entry in folder.iterdir() if entry.name.endswith(".sql")}
