"""Row numbering and top-N ranking without sorting a whole table or group in one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    monotonically_increasing_id,
    row_number,
    spark_partition_id,
)

from skyheft.operators.columns import aggregate, project
from skyheft.operators.joins import join_null_safe
from skyheft.sources.scratch import checkpoint

SortOrder = Sequence[str | Column]


def with_row_number(
    df: DataFrame, order_by: SortOrder, output_col: str, keys: Sequence[str] = ()
) -> DataFrame:
    """Add a 1-based row number within each group.

    The table is globally sorted and checkpointed, which fixes each row's partition. The row number is
    then the row's position within its partition plus the row counts of the preceding partitions.
    """
    position_cols = {
        "_partition": spark_partition_id(),
        "_place": monotonically_increasing_id(),
    }
    sorted_df = checkpoint(df.orderBy(*keys, *order_by).withColumns(position_cols))
    offset_keys = [*keys, "_partition"]
    stats_df = aggregate(
        sorted_df, offset_keys, {"_first_place": "min(_place)", "_rows": "count(*)"}
    )
    preceding_rows = F.sum("_rows").over(
        Window.partitionBy(*keys).orderBy("_partition")
    ) - col("_rows")
    offsets_df = stats_df.select(
        *offset_keys, (preceding_rows - col("_first_place")).alias("_offset")
    )
    return project(
        join_null_safe(sorted_df, offsets_df, offset_keys),
        df.columns,
        {output_col: "_offset + _place + 1"},
    )


def top_n_per_group(
    df: DataFrame,
    order_by: SortOrder,
    n: int,
    output_col: str,
    keys: Sequence[str] = (),
) -> DataFrame:
    """Return the top ``n`` rows of each group, numbered from 1.

    Spark applies the limit in every task before the shuffle, so only each task's top rows are shuffled for a hot key.
    """
    candidates_df = df if keys else df.orderBy(*order_by).limit(n)
    ranked_df = candidates_df.withColumn(
        output_col, row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    )
    return ranked_df.filter(col(output_col) <= n)
