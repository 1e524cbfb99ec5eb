"""Load the DuckDB reference queries used in tests from the ``.sql`` files next to the code.

The queries favour clarity over performance. A query may select from another by its file name.
"""

import re
from graphlib import TopologicalSorter
from pathlib import Path

_TABLE_REFERENCE = re.compile(r"\b(?:FROM|JOIN)\s+(\w+)")


def plain_sql(name: str, *extra_dirs: Path) -> str:
    """Build the query ``name`` over the raw tables, with its dependencies prepended as CTEs."""
    search_dirs = (Path(__file__).parent, *extra_dirs)
    files = {
        path.stem: path
        for directory in search_dirs
        for path in directory.rglob("*.sql")
    }
    queries, dependencies, pending = {}, {}, [name]
    while pending:
        cte = pending.pop()
        queries[cte] = files[cte].read_text(encoding="utf-8")
        dependencies[cte] = sorted(
            files.keys() & set(_TABLE_REFERENCE.findall(queries[cte]))
        )
        pending += [dep for dep in dependencies[cte] if dep not in queries]
    ctes = (
        f"{cte} AS (\n{queries[cte]})"
        for cte in TopologicalSorter(dependencies).static_order()
    )
    return "WITH " + ",\n".join(ctes) + f"\nSELECT * FROM {name}"
