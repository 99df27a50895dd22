"""Reference DuckDB SQL for the jobs whose output is exactly specified.

Each statement lives in a ``sql`` folder next to its job and shares no code with it, so tests can
compare the two results. A ``-- uses: a, b = c`` directive includes statement ``a`` under its own
name and statement ``c`` under the alias ``b``. If an alias is declared more than once, the first
declaration takes precedence. Input tables must be registered as views.
"""

import re
from pathlib import Path

_SQL_FILES = {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}


def statement_names() -> list[str]:
    """Return the names of all statements, including those used only as dependencies."""
    return sorted(_SQL_FILES)


def duckdb_sql(name: str) -> str:
    """Build the query for the named statement, with its dependencies as common table expressions."""
    ctes: dict[str, str] = {}

    def add_cte(alias: str, statement_name: str) -> None:
        if alias in ctes:
            return
        sql = _SQL_FILES[statement_name].read_text(encoding="utf-8")
        for directive in re.findall(r"^-- uses: (.+)$", sql, re.MULTILINE):
            for dependency in directive.split(", "):
                dependency_alias, _, dependency_name = dependency.partition(" = ")
                add_cte(dependency_alias, dependency_name or dependency_alias)
        ctes[alias] = sql

    add_cte(name, name)
    cte_definitions = ",\n".join(
        f"{alias} AS MATERIALIZED (\n{sql})" for alias, sql in ctes.items()
    )
    return f"WITH {cte_definitions}\nSELECT * FROM {name}"
