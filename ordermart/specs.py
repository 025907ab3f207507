"""Reference implementations, in plain DuckDB SQL, of the jobs that produce exact results.

Each statement lives in the ``sql`` directory next to its job and is written for clarity, not for
scale. The tests run them on the same tables as the Spark jobs and compare the results. A
statement may select from another by its file name.
"""

from __future__ import annotations

import re
from functools import cache
from pathlib import Path


@cache
def statements() -> dict[str, str]:
    """Load all SQL statements, keyed by name."""
    files = Path(__file__).parent.glob("*/sql/*.sql")
    return {path.stem: path.read_text("utf-8") for path in files}


def _resolve_dependencies(query: str) -> list[str]:
    """Return the names of all statements a query depends on, in topological order."""
    direct_deps = [
        name
        for name in re.findall(r"(?:FROM|JOIN) (\w+)", query)
        if name in statements()
    ]
    all_deps = (
        dep
        for name in direct_deps
        for dep in (*_resolve_dependencies(statements()[name]), name)
    )
    return list(dict.fromkeys(all_deps))


def expand_query(query: str) -> str:
    """Make a query self-contained by defining its dependencies as CTEs."""
    ctes = ",\n".join(
        f"{name} AS (\n{statements()[name]})" for name in _resolve_dependencies(query)
    )
    return f"WITH {ctes}\nSELECT * FROM (\n{query})" if ctes else query


def get_spec_query(name: str) -> str:
    """Return the named statement as a self-contained query over the source tables."""
    return expand_query(statements()[name])
