"""Skew handling: detect groups that are too large for one task and split them into ordered slices."""

from __future__ import annotations

import operator
import uuid
from collections.abc import Iterable, Sequence
from dataclasses import dataclass, replace
from functools import cached_property, reduce

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql.functions import col, count

from skyheft.functions.sql import column_list, only_if, quoted
from skyheft.operators.columns import (
    aggregate,
    get_referenced_columns,
    with_columns,
    project,
)
from skyheft.operators.joins import (
    materialize_lookup,
    broadcast_if_small,
    join_null_safe,
)
from skyheft.session import max_group_rows, shuffle_partitions
from skyheft.sources.scratch import checkpoint, materialize

# Up to this many hot keys are inlined in a filter that is pushed down to the scan. Beyond that, a join is used.
_MAX_HOT_KEYS = 32

# Split a slice into this many times the partitions that uniformly distributed rows would need.
_OVERPARTITION_FACTOR = 4


@dataclass(frozen=True)
class GroupedTable:
    """A DataFrame and its grouping keys, for operators that need each group's rows co-located.

    Attributes:
        counts: Optional precomputed row ``count`` by these keys or at a finer grain. Saves a scan.
        shared: Whether multiple operators will read the groups. If so, they reuse a single shuffle.
    """

    table: DataFrame
    keys: Sequence[str]
    counts: DataFrame | None = None
    shared: bool = False

    def narrowed_to(self, exprs: Iterable[str]) -> GroupedTable:
        """Prune to the keys and the columns used by ``exprs``, so that no others are materialized or shuffled."""
        return replace(
            self,
            table=self.table.select(
                *map(quoted, get_referenced_columns(self.table, [*self.keys, *exprs]))
            ),
        )

    @cached_property
    def by_size(self) -> tuple[DataFrame, DataFrame | None]:
        """The rows of groups that fit in one task, and the rows of oversized groups (``None`` if there are none).

        Group sizes are checked on first access, in one pre-aggregated pass over the key columns. Oversized
        groups take several passes, so their rows are materialized once to shared storage and read from there.
        """
        regular_df, oversized_df = self._split()
        if self.shared:
            regular_df = _repartition_for_shuffle_reuse(regular_df, self.keys)
        return regular_df, (
            None
            if oversized_df is None
            else materialize(oversized_df, "oversized-groups")
        )

    def rows(self) -> DataFrame:
        """Return all rows, for aggregations that can handle groups of any size."""
        if not self.shared:
            return self.table
        regular_df, oversized_df = self.by_size
        return (
            regular_df if oversized_df is None else regular_df.unionByName(oversized_df)
        )

    def _split(self) -> tuple[DataFrame, DataFrame | None]:
        df, keys = self.table, self.keys
        source_df, count_expr = (
            (df, "count(*)") if self.counts is None else (self.counts, "sum(count)")
        )
        sizes_df = aggregate(source_df, keys, {"_rows": count_expr})
        hot_keys_df = sizes_df.filter(
            f"_rows > {max_group_rows(df.sparkSession)}"
        ).drop("_rows")
        hot_keys = hot_keys_df.take(_MAX_HOT_KEYS + 1)
        if not hot_keys:
            return df, None
        if len(hot_keys) <= _MAX_HOT_KEYS:
            is_oversized = reduce(operator.or_, map(_matches_group_key, hot_keys))
            return df.filter(~is_oversized), df.filter(is_oversized)
        hot_keys_df = materialize_lookup(hot_keys_df)
        return join_null_safe(df, hot_keys_df, keys, "left_anti"), join_null_safe(
            df, hot_keys_df, keys, "left_semi"
        )


def _repartition_for_shuffle_reuse(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Repartition by ``keys`` so that all consumers in a query plan reuse the same shuffle.

    Spark only reuses a shuffle between consumers of the same columns. Observing every column prevents
    per-consumer column pruning, which would scan the source once for each consumer.
    """
    non_null_counts = (count(quoted(name)).alias(name) for name in df.columns)
    return df.repartition(*keys).observe(
        f"filled-values-{uuid.uuid4().hex}", *non_null_counts
    )


def _matches_group_key(group: Row) -> Column:
    return reduce(
        operator.and_,
        (col(key).eqNullSafe(value) for key, value in group.asDict().items()),
    )


def split_into_slices(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> tuple[DataFrame, list[str]]:
    """Split each group into slices of consecutive rows that fit in one task.

    ``order_by`` must name non-null integer columns, and rows that tie on all of them must be exact
    duplicates. Returns the DataFrame with slice columns added, and the names of those columns. Sorting
    a group's slices by these columns preserves row order.

    Oversized slices are repeatedly split into equal-width ranges of their first non-constant sort column
    until none remain. No sampling is used, so a retried task produces the same slices.
    """
    max_rows = max_group_rows(df.sparkSession)
    width_exprs = _partition_width_exprs(order_by, max_rows)
    slice_cols: list[str] = []
    while True:
        slice_keys = [*keys, *slice_cols]
        slice_col = f"_slice_{len(slice_cols)}"
        sizes_df = aggregate(df, slice_keys, {"_rows": "count(*)", **width_exprs})
        oversized_df = checkpoint(sizes_df.filter(f"_rows > {max_rows}").drop("_rows"))
        num_oversized, num_splittable = oversized_df.selectExpr(
            "count(*)", f"count(coalesce({column_list(width_exprs)}))"
        ).first()
        if not num_oversized:
            return df, slice_cols
        oversized_df = broadcast_if_small(oversized_df)
        slice_cols.append(slice_col)
        if not num_splittable:
            return (
                _salt_duplicate_rows(df, oversized_df, slice_keys, slice_col, max_rows),
                slice_cols,
            )
        buckets_sql = ", ".join(
            f"{quoted(column)} DIV {quoted(width)}"
            for column, width in zip(order_by, width_exprs, strict=True)
        )
        df = project(
            join_null_safe(df, oversized_df, slice_keys),
            df.columns,
            {slice_col: f"coalesce({buckets_sql}, 0)"},
        )


def _partition_width_exprs(order_by: Sequence[str], max_rows: int) -> dict[str, str]:
    """Build aggregates for a slice's partition width. All are null except for the first non-constant sort column."""
    num_partitions = f"({_OVERPARTITION_FACTOR} * ceil(count(*) / {max_rows}))"
    width_exprs, constant_checks = {}, []
    for name in order_by:
        min_expr = f"min({quoted(name)})"
        max_expr = f"max({quoted(name)})"
        width = f"greatest({max_expr} DIV {num_partitions} - {min_expr} DIV {num_partitions}, 1)"
        width_exprs[f"_width_{name}"] = only_if(
            " AND ".join([*constant_checks, f"{min_expr} < {max_expr}"]), width
        )
        constant_checks.append(f"{min_expr} = {max_expr}")
    return width_exprs


def _salt_duplicate_rows(
    df: DataFrame,
    hot_keys_df: DataFrame,
    slice_keys: Sequence[str],
    salt_col: str,
    max_rows: int,
) -> DataFrame:
    """Salt slices made up of identical rows by counting the duplicates and regenerating them per salt value."""
    counts_df = aggregate(
        join_null_safe(df, hot_keys_df, slice_keys, "left_semi"),
        df.columns,
        {"_copies": "count(*)"},
    )
    salted_df = with_columns(
        counts_df, {salt_col: f"explode(sequence(0L, (_copies - 1) DIV {max_rows}))"}
    )
    num_partitions = shuffle_partitions(df.sparkSession)
    explode_expr = (
        f"explode(sequence(1L, least(_copies - {salt_col} * {max_rows}, {max_rows})))"
    )
    duplicates_df = with_columns(
        salted_df.repartition(num_partitions, *slice_keys, salt_col),
        {"_copy": explode_expr},
    ).drop("_copies", "_copy")
    return with_columns(
        join_null_safe(df, hot_keys_df, slice_keys, "left_anti"), {salt_col: "0L"}
    ).unionByName(duplicates_df)
