"""Reference SQL statements for validating job results against a second engine.

Each package stores them in its `sql` folder, one file per result, in the DuckDB dialect. They
define the expected output and are not tuned for scale. Statements can reference others by name.
"""

from __future__ import annotations

import functools
import re
from graphlib import TopologicalSorter
from pathlib import Path

_TABLE_NAME = re.compile(r"\b(?:FROM|JOIN)\s+(\w+)")


def list_statement_names() -> list[str]:
    """Return the sorted names of all statements."""
    return sorted(_load_statements())


def build_sql(name: str) -> str:
    """Build the query for statement `name`, with its dependencies prepended as CTEs."""
    statements = _load_statements()
    dependencies: dict[str, list[str]] = {}
    pending = [name]
    while pending:
        current = pending.pop()
        dependencies[current] = sorted(
            set(_TABLE_NAME.findall(statements[current])) & statements.keys()
        )
        pending.extend(dep for dep in dependencies[current] if dep not in dependencies)
    cte_names = TopologicalSorter(dependencies).static_order()
    ctes = (f"{cte_name} AS (\n{statements[cte_name]})" for cte_name in cte_names)
    return "WITH " + ",\n".join(ctes) + f"\nSELECT * FROM {name}"


@functools.cache
def _load_statements() -> dict[str, str]:
    files = Path(__file__).parent.glob("*/sql/*.sql")
    return {file.stem: file.read_text(encoding="utf-8") for file in files}
