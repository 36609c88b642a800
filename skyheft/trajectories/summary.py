"""Aggregate trajectory points into one summary row per flight."""

from __future__ import annotations

import operator
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame

from skyheft.functions.numeric import finite_or_null
from skyheft.operators.columns import aggregate, project
from skyheft.operators.quantiles import compute_group_quantiles
from skyheft.operators.skew import GroupedTable
from skyheft.operators.windows import with_window_values
from skyheft.trajectories import measures
from skyheft.trajectories.measures import MeasureSet
from skyheft.trajectories.points import POINT_ORDER, classify_points

FLIGHT_KEYS = ("flight_id",)
DAILY_FLIGHT_KEYS = ("source_date", "flight_id")

# A single point has no time gap and does not define a trajectory.
MIN_POINTS = 2

# The stored summary is split into two aggregations. Spark only uses whole-stage codegen for up to
# 100 aggregation buffer fields, and a single combined aggregation runs several times slower. The
# first set requires ordered points; the second does not.
SUMMARY_MEASURES = (
    measures.stage_profile()
    | measures.endpoint_distance(numbered=True)
    | measures.ascent_profile()
    | measures.descent_profile()
    | measures.acceleration_extremes()
    | measures.cruise_histograms()
    | measures.phase_transitions()
    | measures.segment_summary()
    | measures.climb_length(),
    measures.distribution_profile()
    | measures.shape_moments()
    | measures.weather_means()
    | measures.phase_summary()
    | measures.phase_wind()
    | measures.power_ratios(),
)

MEASURE_NAMES = tuple(
    name for measure_set in SUMMARY_MEASURES for name in measure_set.measures
)

_COUNT_MEASURES = {
    "count_trajectory_observations",
    "total_phase_transitions",
    *measures.cruise_histograms().measures,
}
MEASURE_TYPES = {
    name: "bigint" if name in _COUNT_MEASURES else "double" for name in MEASURE_NAMES
}


def aggregate_flight_measures(
    points: DataFrame,
    *measure_sets: MeasureSet,
    keys: Sequence[str] = FLIGHT_KEYS,
    counts: DataFrame | None = None,
) -> DataFrame:
    """Compute the measures for each group of points. Keys must be non-null; results are never NaN or infinite.

    Each set runs as one aggregation, plus one for all quantiles. They reuse a single shuffle of the points,
    so joining them needs no further shuffle. The points are also scanned once to count them, unless
    ``counts`` is provided (see ``GroupedTable``), and once more if a group is too large for one task.
    """
    combined = reduce(operator.or_, measure_sets)
    reuse_shuffle = len(measure_sets) > 1 or bool(combined.quantiles)
    grouped_points = GroupedTable(
        classify_points(points), keys, counts, reuse_shuffle
    ).narrowed_to(combined.formulas)
    aggregated_dfs = (
        [compute_group_quantiles(grouped_points, combined.quantiles)]
        if combined.quantiles
        else []
    )
    for measure_set in measure_sets:
        fallbacks = {
            f"{name}_if_empty": expr for name, expr in measure_set.if_empty.items()
        }
        if agg_exprs := {**measure_set.aggregates, **fallbacks}:
            aggregated_dfs.append(
                aggregate(
                    with_window_values(
                        grouped_points, POINT_ORDER, measure_set.windows
                    ),
                    keys,
                    agg_exprs,
                )
            )
    flights = reduce(lambda left, right: left.join(right, list(keys)), aggregated_dfs)

    dtypes = dict(flights.dtypes)
    output_exprs = {
        name: finite_or_null(name) if dtypes[name] == "double" else name
        for name in combined.measures
    }
    output_exprs |= {
        name: f"coalesce({output_exprs[name]}, {name}_if_empty)"
        for name in combined.if_empty
    }
    return project(flights, keys, output_exprs)


def measure_trajectories(points: DataFrame, measure_set: MeasureSet) -> DataFrame:
    """Compute the given measures over each entire flight with at least two points."""
    flights = aggregate_flight_measures(
        points, measure_set | MeasureSet({"reports": "count(*)"})
    )
    return flights.filter(f"reports >= {MIN_POINTS}").drop("reports")


def summarize_trajectories(
    points: DataFrame,
    keys: Sequence[str] = FLIGHT_KEYS,
    counts: DataFrame | None = None,
) -> DataFrame:
    """Compute all 99 measures for each group with at least two points."""
    summaries = aggregate_flight_measures(
        points, *SUMMARY_MEASURES, keys=keys, counts=counts
    )
    return summaries.filter(f"count_trajectory_observations >= {MIN_POINTS}")
