"""Reference definitions of the job outputs, written in DuckDB SQL over the input tables.

The statements live in ``plans/sql``. They implement the definitions directly, without
optimization, so they serve as both a readable specification and a test oracle for the jobs.
A ``-- uses: a, b`` line declares a statement's dependencies.
"""

from importlib.resources import files

_SQL_DIR = files("fleetmend.plans") / "sql"
_USES_PREFIX = "-- uses:"


def list_sql_definitions() -> list[str]:
    """Return the sorted names of all SQL definitions."""
    return sorted(entry.name.removesuffix(".sql") for entry in _SQL_DIR.iterdir())


def build_sql_definition(name: str) -> str:
    """Build a self-contained query for the named definition, with its dependencies as CTEs."""
    ctes = ",\n".join(
        f"{cte} AS (\n{_read_statement(cte)})" for cte in _resolve_dependencies(name)
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"


def _read_statement(name: str) -> str:
    return (_SQL_DIR / f"{name}.sql").read_text(encoding="utf-8")


def _resolve_dependencies(name: str) -> list[str]:
    """Return a statement's transitive dependencies in topological order, followed by ``name``."""
    lines = [
        line
        for line in _read_statement(name).splitlines()
        if line.startswith(_USES_PREFIX)
    ]
    direct_deps = [
        dep.strip()
        for line in lines
        for dep in line.removeprefix(_USES_PREFIX).split(",")
    ]
    return list(
        dict.fromkeys(
            [*(cte for dep in direct_deps for cte in _resolve_dependencies(dep)), name]
        )
    )
