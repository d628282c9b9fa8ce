"""Reference SQL (DuckDB dialect) stating what some queries return.

Each ``operators/sql/<query>.sql`` file computes a query's full result
from the raw tables, registered as views under their table names. Tests run
it next to the Spark query and compare the rows.
"""

from __future__ import annotations

from importlib import resources


def sql_files() -> dict[str, str]:
    """Query name to SQL text for every reference SQL file."""
    folder = resources.files("jobsift.operators").joinpath("sql")
    return {p.name.removesuffix(".sql"): p.read_text(encoding="utf-8")
            for p in folder.iterdir() if p.name.endswith(".sql")}
