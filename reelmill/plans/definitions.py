"""DuckDB reference SQL that defines the expected query results. The statements read the raw tables by name."""

import re
from importlib.resources import files

_SQL_DIR = files(__package__) / "sql"


def _read_statements(directory) -> dict[str, str]:
    entries = sorted(directory.iterdir(), key=lambda entry: entry.name)
    return {
        e.name.removesuffix(".sql"): e.read_text(encoding="utf-8")
        for e in entries
        if e.name.endswith(".sql")
    }


def with_shared_ctes(statement: str) -> str:
    """Prepend the CTEs from ``sql/shared`` that ``statement`` depends on, directly or transitively."""
    shared_ctes = _read_statements(_SQL_DIR / "shared")
    required = {}

    def collect_dependencies(sql: str) -> None:
        for name, definition in shared_ctes.items():
            if name not in required and re.search(rf"\b(?:FROM|JOIN) {name}\b", sql):
                collect_dependencies(definition)
                required[name] = definition

    collect_dependencies(statement)
    ctes = ",\n".join(
        f"{name} AS (\n{sql.strip()}\n)"
        for name, sql in (required | {"outcome": statement}).items()
    )
    return f"WITH {ctes}\nSELECT * FROM outcome"


def load_sql_definitions() -> dict[str, str]:
    """Return the complete SQL statement for each query that has one, keyed by query name."""
    return {
        name: with_shared_ctes(statement)
        for name, statement in _read_statements(_SQL_DIR).items()
    }
