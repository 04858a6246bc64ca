"""DuckDB reference queries defining the jobs' expected output. Used by tests and excluded from the installed package.

The SQL files share no code with the jobs. A file can select from another by name, and a
``-- let a = b`` directive makes ``a`` an alias for ``b`` in all of that file's dependencies.
"""

from __future__ import annotations

import re
from functools import cache
from pathlib import Path


def get_reference_sql(job_name: str) -> str | None:
    """Return the query that reproduces a job's output from an extract's tables, or None if there is none."""
    return (
        prepend_definitions(_load_definitions()[job_name])
        if job_name in _load_definitions()
        else None
    )


def prepend_definitions(query: str) -> str:
    """Return ``query`` with all the SQL files it depends on prepended as CTEs."""
    definitions = _load_definitions() | {"result": query}
    ctes: dict[str, str] = {}

    def add_cte(name: str) -> None:
        sql = definitions[name]
        for alias, target in re.findall(r"^-- let (\w+) = (\w+)$", sql, re.MULTILINE):
            definitions[alias] = f"SELECT * FROM {target}\n"
        for dependency in re.findall(r"\b(?:FROM|JOIN) (\w+)", sql):
            if dependency in definitions and dependency not in ctes:
                add_cte(dependency)
        ctes[name] = f"{name} AS (\n{sql})"

    add_cte("result")
    return "WITH " + ",\n".join(ctes.values()) + "\nSELECT * FROM result"


@cache
def _load_definitions() -> dict[str, str]:
    return {
        path.stem: path.read_text("utf-8")
        for path in Path(__file__).parent.glob("*/*.sql")
    }
