"""Independent reference queries in plain DuckDB SQL. The tests compare each job's output with its reference query.

Each query is a file in the `sql` directory next to the jobs. It reads the input tables as views and refers to other
queries by name, declaring those dependencies in a `-- uses:` line.
"""

import re
from pathlib import Path

_SQL_FILES = {file.stem: file for file in Path(__file__).parent.glob("*/sql/*.sql")}


def names() -> list[str]:
    return sorted(_SQL_FILES)


def build_query(name: str) -> str:
    """Return the named reference query as self-contained SQL."""
    return with_dependencies(_read_sql(name))


def with_dependencies(sql: str) -> str:
    """Prepend the direct and transitive dependencies of `sql` as CTEs."""
    ctes = ",\n".join(
        f"{name} AS MATERIALIZED (\n{_read_sql(name)})"
        for name in _resolve_dependencies(sql)
    )
    return f"WITH {ctes}\nSELECT * FROM (\n{sql})" if ctes else sql


def _read_sql(name: str) -> str:
    return _SQL_FILES[name].read_text(encoding="utf-8")


def _resolve_dependencies(sql: str) -> list[str]:
    direct_deps = [
        name
        for line in re.findall(r"^-- uses: (.*)", sql, re.MULTILINE)
        for name in line.split(", ")
    ]
    return list(
        dict.fromkeys(
            name
            for dep in direct_deps
            for name in [*_resolve_dependencies(_read_sql(dep)), dep]
        )
    )
