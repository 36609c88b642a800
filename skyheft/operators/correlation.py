"""Compute Pearson correlations between measures and prune redundant ones."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import array_to_vector
from pyspark.ml.stat import Correlation, Summarizer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from skyheft.functions.numeric import is_finite
from skyheft.functions.sql import array_of
from skyheft.sources.scratch import checkpoint

# Correlations that agree to this many decimals count as tied.
_DECIMALS = 9


@dataclass(frozen=True)
class CorrelationMatrix:
    """Correlations over ``row_count`` complete rows, with NaN for constant measures.

    The matrix size depends only on the number of measures, not on the number of rows.
    """

    names: Sequence[str]
    values: np.ndarray
    row_count: int

    def pairs(self, spark: SparkSession) -> DataFrame:
        """Return one row per pair of distinct measures, with the earlier measure first."""
        row_indices, col_indices = np.triu_indices(len(self.names), k=1)
        names = pa.array(self.names, pa.string())
        columns = {
            "measure_a": names.take(row_indices),
            "measure_b": names.take(col_indices),
            "row_count": np.full(len(row_indices), self.row_count, np.int64),
            "correlation": pa.array(
                self.values[row_indices, col_indices], from_pandas=True
            ),
        }
        return spark.createDataFrame(pa.table(columns))

    def redundant(self, cutoff: float = 0.9) -> dict[str, str]:
        """Select measures to drop so that no pair's absolute correlation exceeds the cutoff.

        Each round takes the most correlated pair and drops the measure with the higher mean absolute
        correlation with the remaining measures, or the later one on a tie. The result maps each dropped
        measure to the other measure in its pair.
        """
        abs_corr = np.abs(self.values)
        remaining = [
            index
            for index in range(len(self.names))
            if not np.isnan(abs_corr[index, index])
        ]
        np.fill_diagonal(abs_corr, 0)
        dropped = {}
        while len(remaining) > 1:
            submatrix = abs_corr[np.ix_(remaining, remaining)]
            upper_triangle = np.triu(submatrix.round(_DECIMALS))
            if upper_triangle.max() <= cutoff:
                break
            earlier, later = np.unravel_index(
                upper_triangle.argmax(), upper_triangle.shape
            )
            means = (submatrix.sum(axis=1) / (len(remaining) - 1)).round(_DECIMALS)
            drop_index, keep_index = (
                (earlier, later) if means[earlier] > means[later] else (later, earlier)
            )
            dropped[self.names[remaining[drop_index]]] = self.names[
                remaining[keep_index]
            ]
            del remaining[drop_index]
        return dropped


def compute_correlation_matrix(
    df: DataFrame, array_expr: str, names: Sequence[str]
) -> CorrelationMatrix:
    """Compute correlations between the elements of ``array_expr``, using only rows where all are finite."""
    matrix = np.full((len(names), len(names)), np.nan)
    # Checkpoint before filtering so that the expression is evaluated once for all the passes below.
    finite_df = checkpoint(df.selectExpr(f"{array_expr} AS items")).where(
        f"forall(items, item -> {is_finite('item')})"
    )
    row_count = finite_df.count()
    if row_count < 2 or not names:
        return CorrelationMatrix(names, matrix, row_count)

    bounds = finite_df.select(
        Summarizer.metrics("min", "max").summary(array_to_vector(col("items")))
    ).first()[0]
    mins = bounds.min.toArray()
    ranges = bounds.max.toArray() - bounds.min.toArray()
    non_constant = np.flatnonzero(ranges > 0)
    if non_constant.size:
        # Min-max scaling preserves correlations and keeps Spark from treating a tiny variance as zero.
        scale_expr = f"(items[index] - {array_of(mins.tolist())}[index]) / {array_of(ranges.tolist())}[index]"
        scaled = array_to_vector(
            expr(f"transform({array_of(non_constant.tolist())}, index -> {scale_expr})")
        )
        correlations = Correlation.corr(
            finite_df.select(scaled.alias("scaled")), "scaled"
        ).first()[0]
        matrix[np.ix_(non_constant, non_constant)] = correlations.toArray().clip(-1, 1)
    return CorrelationMatrix(names, matrix, row_count)


def build_pruning_report(
    spark: SparkSession, names: Sequence[str], dropped: Mapping[str, str]
) -> DataFrame:
    """Report whether each measure was kept and, if dropped, in which round and in favor of which measure."""
    drop_rounds = {name: drop_round for drop_round, name in enumerate(dropped, start=1)}
    columns = {
        "measure_name": pa.array(names, pa.string()),
        "kept": pa.array([name not in dropped for name in names], pa.bool_()),
        "drop_round": pa.array(map(drop_rounds.get, names), pa.int32()),
        "dropped_for": pa.array(map(dropped.get, names), pa.string()),
    }
    return spark.createDataFrame(pa.table(columns))
