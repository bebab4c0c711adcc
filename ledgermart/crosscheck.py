"""Reference SQL for validating job results against a second engine.

A ``.sql`` file next to a job's code defines its expected result in DuckDB SQL, favoring simplicity over scalability.
It can select from the six raw tables and from other SQL files by name. Surrogate keys are omitted.
"""

from __future__ import annotations

import re
from functools import cache
from graphlib import TopologicalSorter
from pathlib import Path


@cache
def _read_sql_files(folder: Path) -> dict[str, str]:
    return {
        path.stem: path.read_text(encoding="utf-8") for path in folder.rglob("*.sql")
    }


def build_reference_sql(name: str, extra_sql_dir: Path | None = None) -> str:
    """Build a self-contained query over the raw tables, with the named SQL file and its dependencies as CTEs.

    ``extra_sql_dir`` is a directory of additional SQL files. The query must run in the UTC time zone.
    """
    statements = _read_sql_files(Path(__file__).parent) | (
        _read_sql_files(extra_sql_dir) if extra_sql_dir else {}
    )
    dependencies: dict[str, list[str]] = {}
    pending = [name]
    while pending:
        current = pending.pop()
        dependencies[current] = sorted(
            statements.keys()
            & re.findall(r"(?:FROM|JOIN)\s+(\w+)", statements[current])
        )
        pending += [
            dependency
            for dependency in dependencies[current]
            if dependency not in dependencies
        ]
    ctes = (
        f"{cte} AS MATERIALIZED (\n{statements[cte]})"
        for cte in TopologicalSorter(dependencies).static_order()
    )
    return "WITH " + ",\n".join(ctes) + f"\nSELECT * FROM {name}"
