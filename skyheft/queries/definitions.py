"""Reference implementations of the queries in plain DuckDB SQL over the input tables.

The files in ``sql/`` are written for clarity rather than scale, and the tests compare each query
with its reference SQL. A ``-- uses: a, b`` directive includes ``a.sql`` and ``b.sql`` as CTEs;
``a as b`` includes ``a.sql`` under the alias ``b``, which also applies to files included after it.
"""

from __future__ import annotations

import re
from importlib.resources import files

_SQL_FOLDER = files(__package__) / "sql"


def has_sql(name: str) -> bool:
    """Return whether a SQL file with the given name exists."""
    return (_SQL_FOLDER / f"{name}.sql").is_file()


def get_sql(name: str) -> str:
    """Build an executable SQL statement for the named query, with its dependencies as CTEs."""
    ctes: dict[str, str] = {}
    _collect_ctes(name, name, ctes)
    cte_definitions = ",\n".join(
        f"{cte_name} AS MATERIALIZED (\n{body})" for cte_name, body in ctes.items()
    )
    return f"WITH {cte_definitions}\nSELECT * FROM {name}"


def _collect_ctes(name: str, cte_name: str, ctes: dict[str, str]) -> None:
    if cte_name in ctes:
        return
    body = (_SQL_FOLDER / f"{name}.sql").read_text(encoding="utf-8")
    for directive in re.findall(r"-- uses: (.*)", body):
        for dependency, alias in re.findall(r"(\w+)(?: as (\w+))?", directive):
            _collect_ctes(dependency, alias or dependency, ctes)
    ctes[cte_name] = body
