"""Ordered window functions that stay exact when a group is too large for one task.

Regular-sized groups use a plain window. Oversized groups are split into slices: the same window runs
on each slice, and a small table of per-slice aggregates carries results across slice boundaries.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from skyheft.functions.sql import column_list, quoted
from skyheft.operators.columns import aggregate, with_columns, project
from skyheft.operators.joins import materialize_lookup, join_null_safe
from skyheft.operators.skew import GroupedTable, split_into_slices

_PRECEDING_ROWS_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
_ALL_ROWS_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING"


@dataclass(frozen=True)
class WindowValue:
    """A window expression that can be evaluated slice by slice. Create one with the factory functions below.

    Attributes:
        value: The SQL expression evaluated on each row.
        window: Template for the window function, applied to both rows and slice summaries.
        summary: Template for the aggregate that summarises a slice.
        combine: Template that merges the within-slice and cross-slice results.
    """

    value: str
    window: str
    summary: str
    combine: str


def lead(expr: str) -> WindowValue:
    """Define a window expression for the next row's value, or null on the group's last row."""
    return WindowValue(
        expr,
        "lead({value}) OVER ({over})",
        "min_by({value}, {rank})",
        "if(_ends_slice, {outside}, {inside})",
    )


def last_non_null_before(expr: str) -> WindowValue:
    """Define a window expression for the last non-null value before the current row."""
    return WindowValue(
        expr,
        f"last({{value}}, true) OVER ({{over}} {_PRECEDING_ROWS_FRAME})",
        "max_by({value}, {rank}) FILTER (WHERE ({value}) IS NOT NULL)",
        "coalesce({inside}, {outside})",
    )


def count_preceding_rows() -> WindowValue:
    """Define a window expression for the number of preceding rows in the group."""
    return WindowValue(
        "1L",
        f"coalesce(sum({{value}}) OVER ({{over}} {_PRECEDING_ROWS_FRAME}), 0)",
        "count(*)",
        "{inside} + {outside}",
    )


def group_min(expr: str) -> WindowValue:
    """Define a window expression for the group's minimum value."""
    return WindowValue(
        expr,
        f"min({{value}}) OVER ({{over}} {_ALL_ROWS_FRAME})",
        "min({value})",
        "{outside}",
    )


def group_max(expr: str) -> WindowValue:
    """Define a window expression for the group's maximum value."""
    return WindowValue(
        expr,
        f"max({{value}}) OVER ({{over}} {_ALL_ROWS_FRAME})",
        "max({value})",
        "{outside}",
    )


def with_window_values(
    groups: GroupedTable, order_by: Sequence[str], values: Mapping[str, WindowValue]
) -> DataFrame:
    """Add window columns over groups of any size. See ``split_into_slices`` for the constraints on ``order_by``."""
    if not values:
        return groups.rows()
    regular_df, oversized_df = groups.by_size
    result_df = _apply_window_by_group(regular_df, groups.keys, order_by, values)
    return (
        result_df
        if oversized_df is None
        else result_df.unionByName(
            apply_window_by_slice(oversized_df, groups.keys, order_by, values)
        )
    )


def _apply_window_by_group(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    values: Mapping[str, WindowValue],
) -> DataFrame:
    """Add window columns over groups known to fit in one task, using one shuffle and one sort."""
    window_spec = _window_spec_sql(keys, order_by)
    return with_columns(
        df,
        {
            name: item.window.format(value=item.value, over=window_spec)
            for name, item in values.items()
        },
    )


def apply_window_by_slice(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    values: Mapping[str, WindowValue],
) -> DataFrame:
    """Add window values over oversized groups, with no task holding more than one slice at a time."""
    sliced_df, slice_cols = split_into_slices(df, keys, order_by)
    slice_keys = [*slice_cols, *keys]
    sort_key = f"struct({column_list(order_by)})"
    summaries_df = aggregate(
        sliced_df,
        slice_keys,
        {
            name: item.summary.format(value=item.value, rank=sort_key)
            for name, item in values.items()
        },
    )
    cross_slice_exprs = {
        f"_outside_{name}": item.window.format(
            value=quoted(name), over=_window_spec_sql(keys, slice_keys)
        )
        for name, item in values.items()
    }
    cross_slice_df = materialize_lookup(
        project(summaries_df, slice_keys, cross_slice_exprs)
    )
    within_slice_df = _apply_window_by_group(
        sliced_df, slice_keys, order_by, {**values, "_next": lead(quoted(order_by[0]))}
    )
    joined_df = with_columns(
        join_null_safe(within_slice_df, cross_slice_df, slice_keys),
        {"_ends_slice": "_next IS NULL"},
    )
    combined_exprs = {
        name: item.combine.format(
            inside=quoted(name), outside=quoted(f"_outside_{name}")
        )
        for name, item in values.items()
    }
    return project(joined_df, df.columns, combined_exprs)


def _window_spec_sql(keys: Sequence[str], order_by: Sequence[str]) -> str:
    return f"PARTITION BY {column_list(keys)} ORDER BY {column_list(order_by)}"
