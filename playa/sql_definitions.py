"""DuckDB reference SQL that the tests use to verify query results.

Each definition is stored in the ``sql`` folder next to its query. A ``-- uses: a, b`` line declares
dependencies on other definitions, which the statement references as tables.
"""

import re
from functools import cache
from pathlib import Path

_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


def list_definition_names() -> set[str]:
    return set(_find_sql_files())


def load_sql(name: str) -> str:
    """Load the named definition as a single statement over the raw tables."""
    return with_dependencies(_read_definition(name))


def with_dependencies(statement: str) -> str:
    """Prepend the dependencies of ``statement`` as common table expressions."""
    ctes = ",\n".join(
        f"{name} AS (\n{sql})" for name, sql in _resolve_dependencies(statement).items()
    )
    return f"WITH {ctes}\nSELECT * FROM (\n{statement})" if ctes else statement


def _resolve_dependencies(statement: str) -> dict[str, str]:
    dependencies: dict[str, str] = {}
    for line in _USES_PATTERN.findall(statement):
        for name in line.split(", "):
            sql = _read_definition(name)
            dependencies |= _resolve_dependencies(sql) | {name: sql}
    return dependencies


def _read_definition(name: str) -> str:
    return _find_sql_files()[name].read_text(encoding="utf-8")


@cache
def _find_sql_files() -> dict[str, Path]:
    return {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}
