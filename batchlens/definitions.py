"""Reference SQL definitions of the queries.

Each is stored in the ``sql`` folder next to its query and uses the DuckDB dialect. They are written
for clarity rather than scale, and the tests validate the Spark jobs against them. A header like
``-- uses: owned_readings`` declares other definitions that the statement reads as tables.
"""

from __future__ import annotations

import re
from functools import cache
from pathlib import Path

_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


def load_sql_definition(name: str) -> str:
    """Load the named SQL definition with all its dependencies inlined."""
    return expand_sql(_files()[name].read_text(encoding="utf-8"))


def get_definition_names() -> set[str]:
    return set(_files())


def expand_sql(statement: str) -> str:
    """Prepend the dependencies of ``statement`` as common table expressions."""
    dependencies: dict[str, str] = {}
    _collect_dependencies(statement, dependencies)
    if not dependencies:
        return statement
    ctes = ",\n".join(
        f"{name} AS MATERIALIZED (\n{sql})" for name, sql in dependencies.items()
    )
    return f"WITH {ctes}\nSELECT * FROM (\n{statement})"


def _collect_dependencies(statement: str, dependencies: dict[str, str]) -> None:
    for line in _USES_PATTERN.findall(statement):
        for name in line.split(", "):
            if name not in dependencies:
                sql = _files()[name].read_text(encoding="utf-8")
                _collect_dependencies(sql, dependencies)
                dependencies[name] = sql


@cache
def _files() -> dict[str, Path]:
    return {path.stem: path for path in Path(__file__).parent.rglob("*.sql")}
