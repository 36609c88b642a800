"""Encode features of any type as finite numeric inputs for a random forest.

Categorical features are ordinal-encoded, so there is no limit on their cardinality. A feature cross
is encoded as a mixed-radix number whose digits are its operands' ranks. Numeric operands are ranked
against their fitted quantiles, which preserves ordering, handles values first seen at scoring time,
and prevents outliers from compressing the range of the other values.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, expr

from skyheft.features.derived import DISTANCE_LABELS, FIT_LABELS
from skyheft.features.interactions import CROSSES
from skyheft.features.preparation import RARE_THRESHOLDS
from skyheft.features.table import MODEL_INPUTS
from skyheft.functions import calendar
from skyheft.functions.categories import ordinal_encode
from skyheft.functions.numeric import finite_or_null
from skyheft.functions.sql import literal
from skyheft.operators.categories import CategoryLevels
from skyheft.operators.columns import aggregate, unpivot_by_index
from skyheft.operators.joins import join_with_packed_columns
from skyheft.operators.quantiles import compute_table_quantiles
from skyheft.session import run_concurrently
from skyheft.sources.files import Folder

LEARNED_CATEGORIES = (*RARE_THRESHOLDS, "aircraft_family")
FIXED_CATEGORIES = {
    "offblock_time_of_day": calendar.PARTS_OF_DAY,
    "arrival_time_of_day": calendar.PARTS_OF_DAY,
    "offblock_is_peak": calendar.PEAK_LABELS,
    "arrival_is_peak": calendar.PEAK_LABELS,
    "day_of_week": calendar.WEEKDAYS,
    "month_of_year": calendar.MONTHS,
    "distance_category": DISTANCE_LABELS,
    "r_squared_category": FIT_LABELS,
}
NUMERIC_INPUTS = tuple(
    name
    for name in MODEL_INPUTS
    if name not in {*LEARNED_CATEGORIES, *FIXED_CATEGORIES, *CROSSES}
)
NUMERIC_OPERANDS = tuple(
    name
    for name in NUMERIC_INPUTS
    if any(name in operands for operands in CROSSES.values())
)

_QUANTILE_STEPS = 1000


@dataclass(frozen=True)
class Encoder:
    """Fitted encoder holding category levels, numeric input means and each numeric operand's distinct quantiles."""

    levels: CategoryLevels
    means: Mapping[str, float]
    quantiles: Mapping[str, Sequence[float]]

    @classmethod
    def fit(cls, features: DataFrame) -> Encoder:
        """Fit the encoder on the given rows of a feature table."""
        # Cast to single precision to drop the low-order digits, which can vary with summation order.
        mean_agg = {"mean": f"coalesce({finite_or_null('float(avg(_value))')}, 0)"}
        operand_exprs = {name: f"float({name})" for name in NUMERIC_OPERANDS}
        levels, means, quantiles = run_concurrently(
            features.sparkSession,
            lambda: CategoryLevels.fit(features, LEARNED_CATEGORIES),
            lambda: dict(
                aggregate(
                    unpivot_by_index(features, [], NUMERIC_INPUTS),
                    ["_series"],
                    mean_agg,
                ).collect()
            ),
            lambda: compute_table_quantiles(
                features,
                operand_exprs,
                [n / _QUANTILE_STEPS for n in range(_QUANTILE_STEPS + 1)],
            ),
        )
        return cls(
            levels,
            {name: means.get(index, 0.0) for index, name in enumerate(NUMERIC_INPUTS)},
            {name: _distinct_edges(values) for name, values in quantiles.items()},
        )

    def with_vector(
        self, features: DataFrame, input_cols: Sequence[str], output_col: str
    ) -> DataFrame:
        """Add the encoded inputs as an array column. Unknown categories map to 0; missing numbers are mean-imputed."""
        source_cols = list(
            dict.fromkeys(
                source
                for column in input_cols
                for source in CROSSES.get(column, [column])
            )
        )
        indexed_df = join_with_packed_columns(
            features, list(self.levels.counts), self.levels.with_codes
        )
        source_array = expr(
            f"array({', '.join(f'double({self._number(source)})' for source in source_cols)})"
        )
        temp_cols = set(indexed_df.columns) - set(features.columns)
        return indexed_df.withColumn(
            output_col, self._vector(source_array, source_cols, input_cols)
        ).drop(*temp_cols)

    def _number(self, column: str) -> str:
        if column in LEARNED_CATEGORIES:
            return f"{column}_code"
        return (
            ordinal_encode(column, FIXED_CATEGORIES[column])
            if column in FIXED_CATEGORIES
            else column
        )

    def _vector(
        self,
        source_array: Column,
        source_cols: Sequence[str],
        input_cols: Sequence[str],
    ) -> Column:
        """Build the feature vector with an Arrow UDF, as SQL expressions would take longer to compile than to run."""
        crosses = {
            column: CROSSES[column] for column in input_cols if column in CROSSES
        }
        level_counts = {
            operand: self._level_count(operand)
            for cross in crosses.values()
            for operand in cross
        }
        means, quantiles = self.means, self.quantiles

        def rank_operand(operand: str, values: np.ndarray) -> np.ndarray:
            if operand not in quantiles:
                return values
            with np.errstate(over="ignore"):
                rounded = values.astype(np.float32).astype(float)
            # Rank -0.0 below a bin edge at 0.0.
            rounded[(rounded == 0) & np.signbit(rounded)] = -math.ulp(0)
            return np.where(
                np.isnan(values),
                0,
                np.searchsorted(quantiles[operand], rounded, "right") + 1.0,
            )

        def encode_cross(
            operands: Sequence[str], ranks: Mapping[str, np.ndarray]
        ) -> np.ndarray:
            codes, stride = 1.0, 1.0
            for operand in operands:
                codes = codes + stride * (ranks[operand] - 1)
                stride = stride * level_counts[operand]
            return np.where(
                np.all([ranks[operand] > 0 for operand in operands], axis=0), codes, 0
            )

        @arrow_udf("array<double>")
        def encode(batch: pa.Array) -> pa.Array:
            matrix = (
                batch.flatten()
                .to_numpy(zero_copy_only=False)
                .reshape(len(batch), len(source_cols))
            )
            values_by_col = dict(zip(source_cols, matrix.T, strict=True))
            ranks = {
                operand: rank_operand(operand, values_by_col[operand])
                for operand in level_counts
            }
            vectors = np.empty((len(batch), len(input_cols)))
            for index, column in enumerate(input_cols):
                if column in crosses:
                    vectors[:, index] = encode_cross(crosses[column], ranks)
                else:
                    vectors[:, index] = np.where(
                        np.isnan(values_by_col[column]),
                        means.get(column, 0),
                        values_by_col[column],
                    )
            return pa.ListArray.from_arrays(
                np.arange(len(batch) + 1) * len(input_cols), vectors.ravel()
            )

        return encode(source_array)

    def _level_count(self, column: str) -> int:
        if column in FIXED_CATEGORIES:
            return len(FIXED_CATEGORIES[column])
        return (
            self.levels.counts[column]
            if column in LEARNED_CATEGORIES
            else len(self.quantiles[column]) + 1
        )

    def save(self, folder: Folder) -> None:
        """Save the fitted encoder to a new folder."""
        self.levels.save(folder)
        folder.write_json(
            "numbers.json", {"means": self.means, "quantiles": self.quantiles}
        )

    @classmethod
    def load(cls, folder: Folder) -> Encoder:
        """Load an encoder written by ``save``."""
        return cls(CategoryLevels.load(folder), **folder.read_json("numbers.json"))


def _distinct_edges(quantiles: Sequence[float | None]) -> list[float]:
    return sorted(
        {edge + 0.0 for edge in quantiles if edge is not None and math.isfinite(edge)}
    ) or [0.0]
