"""Project, aggregate and reshape DataFrames using named SQL expressions."""

from __future__ import annotations

import re
from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyheft.functions.numeric import finite_or_null
from skyheft.functions.sql import alias_expressions, literal, quoted


def project(
    df: DataFrame, columns: Sequence[str], exprs: Mapping[str, str]
) -> DataFrame:
    """Select ``columns`` followed by ``exprs``. An expression named after a selected column replaces it in place."""
    return df.selectExpr(
        *alias_expressions({**{name: quoted(name) for name in columns}, **exprs})
    )


def with_columns(df: DataFrame, exprs: Mapping[str, str]) -> DataFrame:
    """Add or replace columns in one projection. Every expression is evaluated against the input columns."""
    return df.withColumns({name: F.expr(expr) for name, expr in exprs.items()})


def aggregate(
    df: DataFrame, keys: Sequence[str], exprs: Mapping[str, str]
) -> DataFrame:
    """Group by ``keys`` and evaluate the aggregate expressions. With no keys, return a single row."""
    return df.groupBy(*keys).agg(*map(F.expr, alias_expressions(exprs)))


def get_referenced_columns(df: DataFrame, exprs: Iterable[str]) -> list[str]:
    """Return the columns whose names appear in any of the expressions."""
    sql = " ".join(exprs)
    return [
        name
        for name in df.columns
        if re.search(rf"(?<!\w){re.escape(name)}(?!\w)", sql, re.IGNORECASE)
    ]


def nullify_non_finite(df: DataFrame) -> DataFrame:
    """Replace NaN and infinities with null in every double column."""
    return with_columns(
        df,
        {
            name: finite_or_null(quoted(name))
            for name, data_type in df.dtypes
            if data_type == "double"
        },
    )


def unpivot(
    df: DataFrame,
    id_columns: Sequence[str],
    exprs: Mapping[str, str],
    name_column: str,
    value_column: str,
) -> DataFrame:
    """Unpivot to one row per input row and expression, dropping null values. The expressions must share one type."""
    explode_expr = f"posexplode(array({', '.join(exprs.values())})) AS (_index, {quoted(value_column)})"
    name_expr = f"get(array({', '.join(map(literal, exprs))}), _index)"
    long_df = df.selectExpr(*map(quoted, id_columns), explode_expr).filter(
        f"{quoted(value_column)} IS NOT NULL"
    )
    return project(
        long_df,
        id_columns,
        {name_column: name_expr, value_column: quoted(value_column)},
    )


def unpivot_by_index(
    df: DataFrame, id_columns: Sequence[str], exprs: Iterable[str]
) -> DataFrame:
    """Unpivot numeric expressions, keeping nulls and storing each expression's index in ``_series``.

    This is faster than ``unpivot`` when there are many expressions.
    """
    array_df = project(
        df,
        id_columns,
        {"_items": f"array({', '.join(f'double({expr})' for expr in exprs)})"},
    )
    # The outer variant keeps Spark from building the array a second time to check whether it is empty.
    return array_df.selectExpr(
        *map(quoted, id_columns), "posexplode_outer(_items) AS (_series, _value)"
    ).fillna(0, ["_series"])


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)
