"""Reference SQL for the named queries, used to validate their results against a second engine (DuckDB).

Each statement is in the ``sql`` directory next to the code it mirrors and references the input tables by name.
A ``-- uses: a, b`` line declares dependencies on other statements, which are included as CTEs.
"""

import re
from functools import cache
from pathlib import Path

_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


@cache
def _load_statements() -> dict[str, str]:
    files = Path(__file__).parent.glob("**/sql/*.sql")
    return {file.stem: file.read_text(encoding="utf-8") for file in files}


def _resolve_dependencies(name: str) -> list[str]:
    """Return the transitive dependencies of ``name`` in topological order."""
    direct_deps = [
        dep
        for line in _USES_PATTERN.findall(_load_statements()[name])
        for dep in line.split(", ")
    ]
    return list(
        dict.fromkeys(
            cte_name
            for dep in direct_deps
            for cte_name in [*_resolve_dependencies(dep), dep]
        )
    )


def has_sql(name: str) -> bool:
    return name in _load_statements()


def build_sql(name: str) -> str:
    """Build a self-contained SELECT for ``name``, with its dependencies as CTEs."""
    statements = _load_statements()
    ctes = ",\n".join(
        f"{dep} AS (\n{statements[dep]})" for dep in _resolve_dependencies(name)
    )
    return (
        f"WITH {ctes}\nSELECT * FROM (\n{statements[name]})"
        if ctes
        else statements[name]
    )
