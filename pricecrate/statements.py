"""Reference DuckDB queries for the jobs, used to cross-check results with a second engine.

The queries live in the ``sql`` folder next to each job's module and expect the input tables as views.
They are written to be easy to verify on small data, not to scale.
"""

import re
from importlib.resources import files

_PACKAGES = ("analytics", "jobs", "streaming")
_USES_PATTERN = re.compile(r"^-- Uses: (.+)$", re.MULTILINE)


def _read_sql(name: str) -> str:
    for package in _PACKAGES:
        path = files(f"pricecrate.{package}") / "sql" / f"{name}.sql"
        if path.is_file():
            return path.read_text(encoding="utf-8")
    raise KeyError(f"there is no statement called {name!r}")


def _resolve_dependencies(name: str) -> list[str]:
    direct_deps = [
        dep
        for line in _USES_PATTERN.findall(_read_sql(name))
        for dep in line.split(", ")
    ]
    return list(
        dict.fromkeys(
            dep
            for direct_dep in direct_deps
            for dep in (*_resolve_dependencies(direct_dep), direct_dep)
        )
    )


def load_statement(name: str) -> str:
    """Return the statement ``name`` as a single query, with its ``-- Uses:`` dependencies prepended as CTEs."""
    ctes = ",\n".join(
        f"{cte_name} AS (\n{_read_sql(cte_name)})"
        for cte_name in (*_resolve_dependencies(name), name)
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"
