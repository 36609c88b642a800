"""Per-group least-squares linear regression using mergeable aggregates."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from skyheft.functions.numeric import finite_or_null
from skyheft.functions.sql import only_if
from skyheft.operators.columns import aggregate, project


def fit_linear_regressions(
    df: DataFrame, keys: Sequence[str], x: str, y: str, condition: str = "true"
) -> DataFrame:
    """Regress ``y`` on ``x`` in each group, using the non-null pairs that satisfy ``condition``.

    Returns fit_count, slope, intercept and r_squared per group. If either variable is constant, slope
    and r_squared are 0 and the intercept is the mean of ``y``. A group with no valid rows has a
    fit_count of 0 and nulls for the rest.
    """
    is_valid = f"({condition}) AND ({x}) IS NOT NULL AND ({y}) IS NOT NULL"
    pairs_df = project(
        df, keys, {"_x": only_if(is_valid, x), "_y": only_if(is_valid, y)}
    )
    has_variance = "min(_x) < max(_x) AND min(_y) < max(_y)"
    zero_or_null = only_if("count(_y) > 0", "0D")
    return aggregate(
        pairs_df,
        keys,
        {
            "fit_count": "count(_y)",
            "slope": f"if({has_variance}, regr_slope(_y, _x), {zero_or_null})",
            "intercept": f"if({has_variance}, regr_intercept(_y, _x), avg(_y))",
            "r_squared": f"if({has_variance}, least(regr_r2(_y, _x), 1D), {zero_or_null})",
        },
    )


def linear_prediction_expr(x: str) -> str:
    """Build an expression for the prediction at ``x`` from a row's joined slope and intercept columns."""
    return finite_or_null(f"intercept + slope * ({x})")
