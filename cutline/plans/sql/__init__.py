"""Reference implementations of the deterministic queries in DuckDB SQL, used by the tests to verify results.

Each file is a single SELECT over the input tables and other files in this directory, which it references as tables.
"""

import re
from functools import cache
from graphlib import TopologicalSorter
from importlib.resources import files


@cache
def _load_sql_files() -> dict[str, str]:
    sql_files = (
        file for file in files(__name__).iterdir() if file.name.endswith(".sql")
    )
    return {
        file.name.removesuffix(".sql"): file.read_text(encoding="utf-8").strip()
        for file in sql_files
    }


def names() -> list[str]:
    return sorted(_load_sql_files())


def build_statement(name: str) -> str:
    """Build a standalone statement for the named query, including its transitive dependencies as CTEs."""
    queries = _load_sql_files()
    dependencies = {}
    pending = [name]
    while pending:
        cte_name = pending.pop()
        dependencies[cte_name] = sorted(
            set(re.findall(r"\b(?:FROM|JOIN)\s+(\w+)", queries[cte_name]))
            & queries.keys()
        )
        pending.extend(
            dependency
            for dependency in dependencies[cte_name]
            if dependency not in dependencies
        )
    ctes = ",\n".join(
        f"{cte_name} AS MATERIALIZED (\n{queries[cte_name]}\n)"
        for cte_name in TopologicalSorter(dependencies).static_order()
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"
