"""Helpers for quoting and composing SQL expression strings."""

from __future__ import annotations

import math
from collections.abc import Iterable, Mapping


def quoted(name: str) -> str:
    """Quote a column name with backticks, escaping any embedded backticks."""
    return "`" + name.replace("`", "``") + "`"


def column_list(names: Iterable[str]) -> str:
    """Build a comma-separated list of quoted column names."""
    return ", ".join(quoted(name) for name in names)


def literal(value: str | float | None) -> str:
    """Format a value as a SQL literal. Floats keep full precision, and ``None`` becomes a null double."""
    if value is None:
        return "double(NULL)"
    if isinstance(value, str):
        return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"
    if isinstance(value, int):
        return str(value)
    return f"{float(value)!r}D" if math.isfinite(value) else f"double('{value}')"


def array_of(values: Iterable[str | float | None]) -> str:
    """Build a SQL array of literals."""
    return f"array({', '.join(literal(value) for value in values)})"


def case(branches: Mapping[str, str], otherwise: str = "NULL") -> str:
    """Build a CASE WHEN expression from a mapping of conditions to results, evaluated in order."""
    clauses = " ".join(
        f"WHEN {condition} THEN {result}" for condition, result in branches.items()
    )
    return f"CASE {clauses} ELSE {otherwise} END"


def only_if(condition: str, value: str) -> str:
    """Return ``value`` if the condition is true, otherwise null."""
    return f"if({condition}, {value}, NULL)"


def alias_expressions(expressions: Mapping[str, str]) -> list[str]:
    """Build ``expr AS name`` select items from a mapping of names to expressions."""
    return [f"{expr} AS {quoted(name)}" for name, expr in expressions.items()]
