"""Reference SQL definitions of job results.

In each package, ``sql/<name>.sql`` defines the expected output of the function ``<name>`` under the
default rules and the dry-run sender. The queries use DuckDB and favour clarity over scalability.
Tests compare the Spark jobs against them. A definition can reference another as ``{{name}}``.
"""

from __future__ import annotations

import re
from functools import cache
from pathlib import Path

_PLACEHOLDER_PATTERN = re.compile(r"\{\{(\w+)\}\}")


@cache
def _load_sql_statements() -> dict[str, str]:
    files = Path(__file__).parent.glob("*/sql/*.sql")
    return {file.stem: file.read_text(encoding="utf-8") for file in files}


def has_sql_definition(name: str) -> bool:
    """Return whether a SQL definition exists for ``name``."""
    return name in _load_sql_statements()


def render_sql_definition(name: str) -> str:
    """Render ``name`` as a single query over the input tables, with its dependencies as CTEs."""
    ctes: dict[str, str] = {}

    def add_cte(cte_name: str) -> str:
        if cte_name not in ctes:
            ctes[cte_name] = _PLACEHOLDER_PATTERN.sub(
                lambda match: add_cte(match[1]), _load_sql_statements()[cte_name]
            )
        return cte_name

    add_cte(name)
    clauses = ",\n".join(f"{cte_name} AS (\n{sql})" for cte_name, sql in ctes.items())
    return f"WITH {clauses}\nSELECT * FROM {name}"
