"""Clean and impute numeric columns. Statistics are computed first and applied separately."""

from __future__ import annotations

import math
from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame

from skyheft.functions.numeric import is_infinite
from skyheft.functions.sql import literal, quoted
from skyheft.operators.columns import with_columns
from skyheft.operators.quantiles import compute_table_quantiles

Replacements = Mapping[str, float | None]


def compute_medians(df: DataFrame, columns: Iterable[str]) -> dict[str, float | None]:
    """Compute each column's exact median, including infinite values. Non-finite medians become ``None``."""
    medians = compute_table_quantiles(
        df, {name: quoted(name) for name in columns}, [0.5]
    )
    return {
        name: value if value is not None and math.isfinite(value) else None
        for name, [value] in medians.items()
    }


def replace_infinite(df: DataFrame, replacements: Replacements) -> DataFrame:
    """Replace positive and negative infinity with each column's replacement value."""
    return _replace_where(df, is_infinite("{column}"), replacements)


def replace_negative(df: DataFrame, replacements: Replacements) -> DataFrame:
    """Replace negative values with each column's replacement value."""
    return _replace_where(df, "{column} < 0", replacements)


def fill_missing(df: DataFrame, replacements: Replacements) -> DataFrame:
    """Fill nulls with each column's replacement value."""
    return _replace_where(df, "{column} IS NULL", replacements)


def replace_below(
    df: DataFrame, column: str, threshold: float, fallback: str
) -> DataFrame:
    """Replace values of ``column`` below the threshold with those of the ``fallback`` column."""
    return with_columns(
        df,
        {
            column: f"if({quoted(column)} < {literal(threshold)}, {quoted(fallback)}, {quoted(column)})"
        },
    )


def _replace_where(
    df: DataFrame, condition: str, replacements: Replacements
) -> DataFrame:
    exprs = {
        name: f"if({condition.format(column=quoted(name))}, {literal(value)}, {quoted(name)})"
        for name, value in replacements.items()
    }
    return with_columns(df, exprs)
