"""Reference DuckDB SQL that defines each job's expected output, with the input tables exposed as views.

Each statement is a file in the ``sql`` directory next to its job. A ``-- uses: a, b`` line declares its dependencies
on other statements.
"""

from __future__ import annotations

import re
from graphlib import TopologicalSorter
from pathlib import Path

_SQL_FILES = {
    path.stem: path for path in Path(__file__).parents[1].glob("**/sql/*.sql")
}


def statement_names() -> list[str]:
    return sorted(_SQL_FILES)


def load_statement(name: str) -> str:
    """Return the named statement as a single query, with its transitive dependencies as CTEs in topological order."""
    sql_by_name = {}
    dependencies = {}
    pending = [name]
    while pending:
        current = pending.pop()
        sql_by_name[current] = _SQL_FILES[current].read_text(encoding="utf-8")
        dependencies[current] = re.findall(
            r"\w+",
            " ".join(re.findall(r"^-- uses: (.*)", sql_by_name[current], re.MULTILINE)),
        )
        pending += [
            dependency
            for dependency in dependencies[current]
            if dependency not in sql_by_name
        ]
    ctes = ",\n".join(
        f"{cte_name} AS (\n{sql_by_name[cte_name]})"
        for cte_name in TopologicalSorter(dependencies).static_order()
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"
