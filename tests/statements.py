"""Build DuckDB statements from the ``.sql`` files stored alongside the queries.

Each file contains one ``SELECT`` over the input feeds and other files, which it references as tables. A
``${name}`` placeholder instead inlines that file and its dependencies, resolved against the enclosing file's CTEs.
"""

import re
from collections.abc import Set
from pathlib import Path

from daybook import plans

_TABLE_REF_PATTERN = re.compile(r"\b(?:FROM|JOIN) (\w+)")
_CTE_PATTERN = re.compile(r"\b(\w+) AS \(")
_PLACEHOLDER_PATTERN = re.compile(r"\$\{(\w+)\}")


def statement(name: str, *extra_dirs: Path) -> str:
    """Return the named SQL file as a statement that depends only on the input feeds."""
    search_dirs = (Path(plans.__file__).parent, *extra_dirs)
    sql_files = {
        path.stem: path
        for directory in search_dirs
        for path in directory.rglob("*.sql")
    }
    return _with_dependencies(name, sql_files, given=frozenset())


def _with_dependencies(name: str, sql_files: dict[str, Path], given: Set[str]) -> str:
    cte_bodies: dict[str, str] = {}

    def add_cte(table: str) -> None:
        if table in sql_files and table not in cte_bodies and table not in given:
            sql = sql_files[table].read_text(encoding="utf-8")
            for dependency in _TABLE_REF_PATTERN.findall(sql):
                add_cte(dependency)
            local_ctes = set(_CTE_PATTERN.findall(sql))
            cte_bodies[table] = _PLACEHOLDER_PATTERN.sub(
                lambda match: _with_dependencies(match[1], sql_files, local_ctes), sql
            )

    add_cte(name)
    cte_definitions = ",\n".join(
        f"{table} AS (\n{body})" for table, body in cte_bodies.items()
    )
    return f"WITH {cte_definitions}\nSELECT * FROM {name}"
