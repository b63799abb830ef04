"""Reference DuckDB SQL for each deterministic job's output with the default settings.

The queries are written independently of the Spark code and are not optimised. The tests compare the jobs'
results against them. A SQL file may select from another by its name.
"""

from __future__ import annotations

import re
from functools import cache
from importlib.resources import files


@cache
def _texts() -> dict[str, str]:
    scripts = (
        script for script in files(__name__).iterdir() if script.name.endswith(".sql")
    )
    return {
        script.name.removesuffix(".sql"): script.read_text(encoding="utf-8")
        for script in scripts
    }


def names() -> list[str]:
    return sorted(_texts())


def build_sql_statement(name: str, **overrides: str) -> str:
    """Build a self-contained query over the input tables. A keyword argument overrides the SQL file of that name."""
    queries = {**_texts(), **overrides}
    ctes: dict[str, str] = {}

    def add_cte(cte_name: str) -> None:
        for dependency in re.findall(r"\b(?:FROM|JOIN) (\w+)", queries[cte_name]):
            if dependency in queries and dependency not in ctes:
                add_cte(dependency)
        ctes[cte_name] = f"{cte_name} AS (\n{queries[cte_name]}\n)"

    add_cte(name)
    return "WITH " + ",\n".join(ctes.values()) + f"\nSELECT * FROM {name}"
