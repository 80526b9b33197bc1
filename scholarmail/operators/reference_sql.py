"""Reference SQL of the queries, used as an independent check of the DataFrame plans.

Each ``<name>.sql`` file beside this module states in plain SQL (DuckDB dialect) what the query of that name
returns, over the input tables registered as views under their own names. A file may read the result of other
files by name; its first line then says ``-- uses: a, b``. ``reference_sql(name)`` inlines those as CTEs, so the
returned statement only needs the input tables.

The SQL follows the definitions in their most literal form (self-joins, exploding joins, conditional sums),
deliberately unlike the Spark plans, so that agreement between the two means something.
"""

from __future__ import annotations

import re
from functools import cache
from pathlib import Path

SQL_DIR = Path(__file__).parent
_USES = re.compile(r"^--\s*uses:\s*(.+)$", re.M)


@cache
def sql_body(name: str) -> str:
    return (SQL_DIR / f"{name}.sql").read_text().strip().rstrip(";")


def sql_dependencies(name: str) -> list[str]:
    found = _USES.search(sql_body(name))
    return [d.strip() for d in found.group(1).split(",") if d.strip()] if found else []


def available() -> list[str]:
    return sorted(p.stem for p in SQL_DIR.glob("*.sql"))


def reference_sql(name: str) -> str:
    """A self-contained statement for query ``name`` over the input tables."""
    order: list[str] = []

    def visit(n: str, path: tuple[str, ...] = ()) -> None:
        if n in path:
            raise ValueError(f"cyclic SQL dependency: {' -> '.join(path + (n,))}")
        for dep in sql_dependencies(n):
            visit(dep, path + (n,))
        if n not in order:
            order.append(n)

    visit(name)
    views = order[:-1]
    if not views:
        return sql_body(name)
    ctes = ",\n".join(f"{v} AS (\n{sql_body(v)}\n)" for v in views)
    return f"WITH {ctes}\nSELECT * FROM (\n{sql_body(name)}\n) AS result"
