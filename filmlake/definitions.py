"""Reference SQL definitions of the queries, used for documentation and for cross-checking results.

Each package stores them in its ``sql`` directory. They use DuckDB's dialect and refer to source tables by name.
A statement declares its dependencies in a comment line: ``-- uses: first, second``.
"""

import re
from functools import cache
from pathlib import Path

USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


@cache
def statements() -> dict[str, str]:
    """Return the SQL text of every definition, keyed by name."""
    return {
        path.stem: path.read_text("utf-8")
        for path in sorted(Path(__file__).parent.glob("*/sql/*.sql"))
    }


def build_definition_sql(name: str) -> str:
    """Build a self-contained SQL statement for the named definition."""
    return with_dependency_ctes(statements()[name])


def with_dependency_ctes(statement: str) -> str:
    """Prepend a statement's dependencies as common table expressions."""
    dependencies = dict.fromkeys(_resolve_dependencies(statement))
    if not dependencies:
        return statement
    ctes = ",\n".join(f"{name} AS (\n{statements()[name]})" for name in dependencies)
    return f"WITH {ctes}\nSELECT * FROM (\n{statement})"


def _resolve_dependencies(statement: str) -> list[str]:
    direct_deps = [
        name for line in USES_PATTERN.findall(statement) for name in line.split(", ")
    ]
    return [
        dep
        for name in direct_deps
        for dep in [*_resolve_dependencies(statements()[name]), name]
    ]
