"""Reference SQL definitions of the tables and reports.

Each package has one DuckDB query per result in its `sql` directory. The queries specify each job's
expected output without regard to scale, and the tests validate the Spark jobs against them. A
query references source tables and other definitions by name.
"""

from __future__ import annotations

import re
from functools import cache
from pathlib import Path


@cache
def sql_definitions() -> dict[str, str]:
    """Return the SQL text of every definition, keyed by name."""
    files = sorted(Path(__file__).parent.glob("*/sql/*.sql"))
    return {file.stem: file.read_text(encoding="utf-8") for file in files}


def _resolve_dependencies(query: str) -> list[str]:
    """Return the definitions a query transitively depends on, in topological order."""
    dependencies = [
        name
        for name in re.findall(r"(?:FROM|JOIN) (\w+)", query)
        if name in sql_definitions()
    ]
    chains = [
        [*_resolve_dependencies(sql_definitions()[name]), name] for name in dependencies
    ]
    return list(dict.fromkeys(name for chain in chains for name in chain))


def build_standalone_query(query: str) -> str:
    """Inline a query's dependencies as CTEs so that it only needs the source tables."""
    ctes = ",\n".join(
        f"{name} AS (\n{sql_definitions()[name]})"
        for name in _resolve_dependencies(query)
    )
    return f"WITH {ctes}\nSELECT * FROM (\n{query}\n)" if ctes else query


def get_definition_sql(name: str) -> str:
    """Return the standalone SQL for a table or report."""
    return build_standalone_query(sql_definitions()[name])
