"""Load the DuckDB reference SQL that is stored next to the queries and defines their expected results.

The statements favor clarity over speed, and the tests compare every query with its reference statement.
A file may begin with ``-- uses: a, b`` to read the results of the files ``a.sql`` and ``b.sql`` as
tables. The statements expect the UTC time zone and one table or view per input table.
"""

from __future__ import annotations

import re
from graphlib import TopologicalSorter
from pathlib import Path

_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


def load_statements(*extra_folders: Path) -> dict[str, str]:
    """Return the SQL statements by name, with their dependencies inlined as CTEs."""
    folders = (Path(__file__).parent, *extra_folders)
    sql_by_name = {
        path.stem: path.read_text(encoding="utf-8")
        for folder in folders
        for path in folder.rglob("*.sql")
    }
    return {name: _inline_dependencies(name, sql_by_name) for name in sql_by_name}


def _inline_dependencies(name: str, sql_by_name: dict[str, str]) -> str:
    dependencies, pending = {}, [name]
    while pending:
        current = pending.pop()
        dependencies[current] = [
            dep
            for line in _USES_PATTERN.findall(sql_by_name[current])
            for dep in line.split(", ")
        ]
        pending += dependencies[current]
    ctes = ",\n".join(
        f"{cte} AS (\n{sql_by_name[cte]})"
        for cte in TopologicalSorter(dependencies).static_order()
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"
