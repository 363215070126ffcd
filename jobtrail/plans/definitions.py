"""Load the SQL definitions stored alongside the plans, one ``.sql`` file per result.

The queries target DuckDB and favor clarity over scalability. They serve as executable
documentation and as reference implementations in the tests. A query may reference another
definition by name as if it were a table.
"""

import re
from functools import cache
from pathlib import Path


@cache
def _load_definitions() -> dict[str, str]:
    files = Path(__file__).parent.parent.rglob("*.sql")
    return {file.stem: file.read_text(encoding="utf-8").strip() for file in files}


def exists(name: str) -> bool:
    """Return whether a SQL definition with this name exists."""
    return name in _load_definitions()


def _resolve_dependencies(name: str) -> list[str]:
    """Return a definition's transitive dependencies in topological order, followed by ``name``."""
    tables = re.findall(r"\b(?:FROM|JOIN)\s+(\w+)", _load_definitions()[name])
    dependencies = [
        dep for table in tables if exists(table) for dep in _resolve_dependencies(table)
    ]
    return list(dict.fromkeys([*dependencies, name]))


def sql_for(name: str) -> str:
    """Build a single SQL statement that computes the named result from the input table views."""
    ctes = (
        f"{cte_name} AS MATERIALIZED (\n{_load_definitions()[cte_name]}\n)"
        for cte_name in _resolve_dependencies(name)
    )
    return f"WITH {', '.join(ctes)}\nSELECT * FROM {name}"
