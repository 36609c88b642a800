"""Error metrics and residual diagnostics for weight predictions, overall and by slice.

The reports accept any DataFrame with ``tow`` and ``prediction``, so they work for both the random forest and the
linear baseline. The residual is ``tow - prediction``, so a positive value indicates underprediction.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from statistics import NormalDist

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, asc_nulls_last, col, desc, lit

from skyheft.functions.numeric import ratio
from skyheft.functions.sql import literal
from skyheft.operators.binning import EqualWidthBins, fit_bin_edges, compute_histograms
from skyheft.operators.columns import aggregate, with_columns, union_by_name
from skyheft.operators.joins import materialize_lookup, join_null_safe
from skyheft.operators.quantiles import (
    Quantile,
    compute_group_quantiles,
    compute_table_quantiles,
)
from skyheft.operators.ranking import with_row_number, top_n_per_group
from skyheft.operators.skew import GroupedTable

_MEAN_ABSOLUTE_ERROR = "avg(abs(residual))"
_MEAN_SQUARED_ERROR = "avg(residual * residual)"
_MEAN_ABSOLUTE_PERCENTAGE_ERROR = f"100 * avg(abs({ratio('residual', 'tow')}))"

# Box plot whiskers extend up to this many interquartile ranges beyond the box.
WHISKER_IQR_MULTIPLIER = 1.5


@dataclass(frozen=True)
class Slice:
    """A grouping expression (``value``) for flights, with an optional sort key (``position``) for its groups."""

    value: str
    position: str = "NULL"


CATEGORY_SLICES = {
    name: Slice(name)
    for name in (
        "aircraft_type",
        "aircraft_type_cluster",
        "airline",
        "interaction_aircraft_type_cluster_airline",
        "adep",
        "ades",
        "country_code_adep",
        "country_code_ades",
    )
}
CALENDAR_SLICES = {
    "day_of_week": Slice("day_of_week", "weekday(flight_date)"),
    "week_of_year": Slice("week_of_year", "week_of_year"),
    "month_of_year": Slice("month_of_year", "month(flight_date)"),
}
LENGTH_SLICES = {
    "distance_category": Slice("distance_category"),
    **{
        name: Slice(name, name)
        for name in (
            "distance_bucket",
            "great_circle_distance_bucket",
            "flight_minus_taxiout_duration_bucket",
        )
    },
    "flown_velocity": Slice(
        "try_cast(rint(flown_velocity) AS bigint)", "rint(flown_velocity)"
    ),
}
ALL_SLICES = {**CATEGORY_SLICES, **LENGTH_SLICES, **CALENDAR_SLICES}


def with_residuals(predictions: DataFrame) -> DataFrame:
    """Add a ``residual`` column equal to ``tow - prediction``."""
    return with_columns(predictions, {"residual": "tow - prediction"})


def regression_metrics(
    predictions: DataFrame, train_mean: float | None, keys: Sequence[str] = ()
) -> DataFrame:
    """Compute regression metrics, optionally grouped by ``keys``.

    A positive ``bias`` indicates overprediction. R-squared is computed against the training mean.
    """
    return aggregate(
        with_residuals(predictions),
        keys,
        {
            "test_count": "count(*)",
            "bias": "avg(prediction - tow)",
            "mae": _MEAN_ABSOLUTE_ERROR,
            "mse": _MEAN_SQUARED_ERROR,
            "rmse": f"sqrt({_MEAN_SQUARED_ERROR})",
            "mape": _MEAN_ABSOLUTE_PERCENTAGE_ERROR,
            "r_squared": f"1 - try_divide({_MEAN_SQUARED_ERROR}, avg(pow(tow - {literal(train_mean)}, 2)))",
        },
    )


def error_by_slice(
    residuals: DataFrame, slices: Mapping[str, Slice], ordered: bool = False
) -> DataFrame:
    """Compute error metrics for each value of every slice in a single aggregation.

    If ``ordered`` is set, values within a slice are sorted by ``position``, if any, then by descending flight count.
    """
    stack_args = ", ".join(
        f"{literal(name)}, string({spec.value}), double({spec.position})"
        for name, spec in slices.items()
    )
    stacked_df = residuals.selectExpr(
        "*",
        f"stack({len(slices)}, {stack_args}) AS (slice_name, slice_value, slice_position)",
    )
    report = aggregate(
        stacked_df,
        ["slice_name", "slice_value"],
        {
            "flight_count": "count(*)",
            "pct_of_total": "100D * count(*)",
            "mae": _MEAN_ABSOLUTE_ERROR,
            "rmse": f"sqrt({_MEAN_SQUARED_ERROR})",
            "avg_tow": "avg(tow)",
            "max_pct_tow": ratio(_MEAN_ABSOLUTE_ERROR, "avg(tow)"),
            "mape": _MEAN_ABSOLUTE_PERCENTAGE_ERROR,
            "avg_dist": "avg(flown_distance)",
            **{
                f"{func}_{name}": f"{func}({name})"
                for name in ("prediction", "tow")
                for func in ("min", "max")
            },
            "position": "min(slice_position)",
        },
    ).withColumn(
        "pct_of_total", col("pct_of_total") / residuals.select(F.count("*")).scalar()
    )
    if ordered:
        report = report.orderBy(
            "slice_name",
            asc_nulls_last("position"),
            desc("flight_count"),
            "slice_value",
        )
    return report.drop("position")


def worst_residuals(
    residuals: DataFrame, key: str = "aircraft_type", count: int = 10
) -> DataFrame:
    """Return the flights with the lowest and highest residuals per group, breaking ties by lowest ``flight_id``."""
    flights = residuals.selectExpr(
        key,
        "flight_id",
        "flown_distance",
        "tow AS actual_tow",
        "prediction",
        "residual",
    )
    top_n_dfs = (
        top_n_per_group(
            flights, [order, "flight_id"], count, "side_rank", [key]
        ).withColumn("side", lit(side))
        for side, order in (("lowest", asc("residual")), ("highest", desc("residual")))
    )
    return union_by_name(top_n_dfs).select(
        key, "side", "side_rank", *flights.columns[1:]
    )


def residual_histogram(residuals: DataFrame, bins: int = 50) -> DataFrame:
    """Count flights per equal-width residual bin."""
    return compute_histograms(
        residuals, {"residual": "residual"}, "flight_count", bins
    ).drop("name")


def residuals_by_fitted(residuals: DataFrame, bins: int = 10) -> DataFrame:
    """Compute the mean and standard deviation of the residuals per equal-width prediction bin."""
    binning = EqualWidthBins("prediction", bins)
    [edges] = fit_bin_edges(residuals, {"bin_number": binning}).values()
    return aggregate(
        with_columns(residuals, {"bin_number": binning.formula(edges)}),
        ["bin_number"],
        {
            "flight_count": "count(*)",
            "avg_prediction": "avg(prediction)",
            "avg_residual": "avg(residual)",
            "sd_residual": "stddev_samp(residual)",
        },
    )


def residuals_by_day(residuals: DataFrame) -> DataFrame:
    """Compute the mean, standard deviation, minimum and maximum of the residuals per flight date."""
    agg_funcs = {"avg": "avg", "sd": "stddev_samp", "min": "min", "max": "max"}
    agg_exprs = {
        f"{prefix}_residual": f"{func}(residual)" for prefix, func in agg_funcs.items()
    }
    return aggregate(
        residuals, ["flight_date"], {"flight_count": "count(*)", **agg_exprs}
    )


def residual_normal_quantiles(residuals: DataFrame) -> DataFrame:
    """Return Q-Q plot data: percentiles 1 to 99 of the residuals and of the standard normal distribution."""
    percentiles = range(1, 100)
    probabilities = [percentile / 100 for percentile in percentiles]
    [quantiles] = compute_table_quantiles(
        residuals, {"residual": "residual"}, probabilities
    ).values()
    columns = {
        "percent_point": pa.array(percentiles, pa.int32()),
        "residual_quantile": pa.array(quantiles, pa.float64()),
        "normal_quantile": [
            NormalDist().inv_cdf(probability) for probability in probabilities
        ],
    }
    return residuals.sparkSession.createDataFrame(pa.table(columns))


def residual_box_stats(residuals: DataFrame, key: str = "aircraft_type") -> DataFrame:
    """Compute box plot statistics per group: quartiles, whiskers and outlier count."""
    probabilities = {"p25_residual": 0.25, "median_residual": 0.5, "p75_residual": 0.75}
    quartiles = {
        name: Quantile("residual", probability)
        for name, probability in probabilities.items()
    }
    group_quartiles = materialize_lookup(
        compute_group_quantiles(
            GroupedTable(residuals, [key]).narrowed_to(["residual"]), quartiles
        )
    )
    fence_offset = f"{literal(WHISKER_IQR_MULTIPLIER)} * (p75_residual - p25_residual)"
    is_inlier = f"residual >= p25_residual - {fence_offset} AND residual <= p75_residual + {fence_offset}"
    return aggregate(
        join_null_safe(residuals, group_quartiles, [key]),
        [key],
        {
            "flight_count": "count(*)",
            **{name: f"max({name})" for name in quartiles},
            "lower_whisker": f"min(residual) FILTER (WHERE {is_inlier})",
            "upper_whisker": f"max(residual) FILTER (WHERE {is_inlier})",
            "outlier_count": f"count_if(NOT ({is_inlier}))",
        },
    )


def summarize_predictions(predictions: DataFrame) -> DataFrame:
    """Summarize prediction counts and mean predicted weight per aircraft type, ranked by descending flight count."""
    type_stats = aggregate(
        predictions,
        ["aircraft_type"],
        {
            "flight_count": "count(*)",
            "estimated_count": "count(prediction)",
            "avg_tow": "avg(prediction)",
            "avg_dist": "avg(flown_distance)",
        },
    )
    ranked_df = with_row_number(
        type_stats, [desc("flight_count"), asc_nulls_last("aircraft_type")], "size_rank"
    )
    return with_columns(ranked_df, {"size_rank": "int(size_rank)"})
