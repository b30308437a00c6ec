"""SQL versions of the queries, written in DuckDB's dialect against views named after the input tables.

A file may declare dependencies with a leading `-- uses: a, b`. Those statements are prepended as CTEs.
"""

import re
from collections.abc import Iterable
from pathlib import Path

_SQL_FILES = {path.stem: path for path in Path(__file__).parent.glob("*/*.sql")}


def has_statement(name: str) -> bool:
    return name in _SQL_FILES


def build_statement(name: str) -> str:
    """Build a self-contained SELECT for the named statement."""
    return prepend_ctes([name], f"SELECT * FROM {name}")


def prepend_ctes(names: Iterable[str], select_sql: str) -> str:
    """Prepend the named statements and their transitive dependencies to `select_sql` as CTEs."""
    ctes: dict[str, str] = {}
    for name in names:
        _collect_ctes(name, ctes)
    cte_sql = ",\n".join(f"{name} AS (\n{sql})" for name, sql in ctes.items())
    return f"WITH {cte_sql}\n{select_sql}"


def _collect_ctes(name: str, ctes: dict[str, str]) -> None:
    sql = _SQL_FILES[name].read_text(encoding="utf-8")
    if uses_match := re.match(r"-- uses: (.+)", sql):
        for dependency in uses_match[1].split(", "):
            if dependency not in ctes:
                _collect_ctes(dependency, ctes)
    ctes[name] = sql
