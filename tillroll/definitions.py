"""Reference SQL definitions of the expected query results.

Each package stores its definitions in its ``sql`` directory. They run on DuckDB against the tables
in a data directory and favor clarity over speed; the tests compare the Spark output against them.
A definition declares its dependencies in ``-- uses:`` lines, as ``name`` or ``name as alias``.
"""

import re
from collections.abc import Iterator
from pathlib import Path

_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


def load_sql_definition(name: str) -> str:
    """Return the SQL query for ``name``, with its dependencies included as CTEs."""
    ctes = dict(_resolve_dependencies(name))
    ctes_sql = ",\n".join(f"{cte_name} AS (\n{sql})" for cte_name, sql in ctes.items())
    return f"WITH {ctes_sql}\nSELECT * FROM {name}"


def _resolve_dependencies(name: str) -> Iterator[tuple[str, str]]:
    path = next(Path(__file__).parent.glob(f"*/sql/{name}.sql"), None)
    if path is None:
        raise KeyError(f"There is no SQL definition called {name!r}")
    sql = path.read_text(encoding="utf-8")
    for dependencies in _USES_PATTERN.findall(sql):
        for entry in dependencies.split(", "):
            dependency, _, alias = entry.partition(" as ")
            yield from _resolve_dependencies(dependency)
            if alias:
                yield alias, f"SELECT * FROM {dependency}\n"
    yield name, sql
