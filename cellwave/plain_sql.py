"""Reference SQL implementations of the queries.

A ``<query>.sql`` file next to a query's code defines its expected result in DuckDB SQL, over views
named after the input tables and without regard for scale. It documents the query, and the tests
compare both results. A ``-- uses: a, b`` line lets a file select from ``a.sql`` and ``b.sql``.
"""

import re
from functools import cache
from pathlib import Path

_USES = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


def get_query_sql(name: str) -> str | None:
    """Return the SQL for query ``name`` with its dependencies as CTEs, or None if it has no SQL."""
    if name not in _load_statements():
        return None
    *deps, _ = dict.fromkeys(_resolve_dependencies(name))
    if not deps:
        return _load_statements()[name]
    ctes = ",\n".join(f"{dep} AS (\n{_load_statements()[dep]})" for dep in deps)
    return f"WITH {ctes}\nSELECT * FROM (\n{_load_statements()[name]})"


def _resolve_dependencies(name: str) -> list[str]:
    deps = [
        dep
        for line in _USES.findall(_load_statements()[name])
        for dep in line.split(", ")
    ]
    return [
        *(resolved for dep in deps for resolved in _resolve_dependencies(dep)),
        name,
    ]


@cache
def _load_statements() -> dict[str, str]:
    files = Path(__file__).parent.rglob("*.sql")
    return {file.stem: file.read_text(encoding="utf-8") for file in files}
