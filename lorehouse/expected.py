"""Reference SQL for the expected query results, which the tests run on DuckDB.

Each statement is a file in the `sql` directory next to the code it verifies. A line such as
`-- needs: people, films` declares dependencies on other statements, which are included as CTEs.
"""

from __future__ import annotations

from functools import cache
from pathlib import Path

_DEPENDENCY_PREFIX = "-- needs:"


@cache
def _read_sql_statements() -> dict[str, str]:
    return {
        path.stem: path.read_text(encoding="utf-8")
        for path in Path(__file__).parent.glob("*/sql/*.sql")
    }


def _resolve_dependencies(name: str) -> list[str]:
    dependency_lines = [
        line.removeprefix(_DEPENDENCY_PREFIX)
        for line in _read_sql_statements()[name].splitlines()
        if line.startswith(_DEPENDENCY_PREFIX)
    ]
    direct_deps = " ".join(dependency_lines).replace(",", " ").split()
    return list(
        dict.fromkeys(
            [
                *(
                    resolved
                    for dep in direct_deps
                    for resolved in _resolve_dependencies(dep)
                ),
                name,
            ]
        )
    )


def expected_sql(name: str) -> str:
    """Build a self-contained SELECT that computes the named result from the input tables."""
    ctes = ",\n".join(
        f"{cte_name} AS (\n{_read_sql_statements()[cte_name]})"
        for cte_name in _resolve_dependencies(name)
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"
