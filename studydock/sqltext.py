"""DuckDB reference queries that define each job's expected output for comparison in tests.

A job's statement is sql/JOB.sql in its package. A `-- uses: a, b` line declares the other
statements it depends on and reads as views.
"""

import re
from pathlib import Path

_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)
_SQL_FILES = {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}


def has_statement(name: str) -> bool:
    return name in _SQL_FILES


def build_statement(name: str) -> str:
    """Build the named statement as one query over the input tables, with dependencies as CTEs."""
    ctes = ",\n".join(
        f"{view} AS (\n{_read_sql(view)})" for view in _resolve_dependencies(name)
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"


def _read_sql(name: str) -> str:
    return _SQL_FILES[name].read_text(encoding="utf-8")


def _resolve_dependencies(name: str) -> list[str]:
    """Return a statement's dependencies in topological order, followed by the statement itself."""
    direct_deps = [
        view
        for line in _USES_PATTERN.findall(_read_sql(name))
        for view in line.split(", ")
    ]
    return list(
        dict.fromkeys(
            [
                *(view for dep in direct_deps for view in _resolve_dependencies(dep)),
                name,
            ]
        )
    )
