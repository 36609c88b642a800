"""Curvature and turning points of each flight's smoothed altitude profile.

The smoother is a penalised spline (Eilers and Marx, 1996): a piecewise linear function with equally
spaced knots from the flight's first point to its last, and a penalty on its second differences. Its
normal equations are sums over the points, so Spark reduces a flight of any length to one row per
knot, and NumPy only solves the resulting small linear systems.
"""

from __future__ import annotations

import sys

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf

from skyheft.functions.sql import only_if
from skyheft.operators.columns import aggregate, project
from skyheft.operators.skew import GroupedTable
from skyheft.operators.windows import group_max, group_min, with_window_values
from skyheft.trajectories.points import POINT_ORDER, classify_points

# Pickle this module by value so executors need NumPy and Arrow but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Normal equation sums per knot interval; ``share`` is a point's fractional offset from the left knot.
_INTERVAL_AGGREGATES = {
    "left_weight": "sum((1 - share) * (1 - share))",
    "right_weight": "sum(share * share)",
    "cross_weight": "sum(share * (1 - share))",
    "left_altitude": "sum((1 - share) * altitude)",
    "right_altitude": "sum(share * altitude)",
}

_SOLVE_BATCH_SIZE = 512


def compute_altitude_shape_metrics(
    points: DataFrame,
    smoothing: float = 0.5,
    num_knots: int = 48,
    level_threshold_feet: float = 25.0,
) -> DataFrame:
    """Compute two shape metrics per flight from the smoothed altitude at the knots.

    ``curvature`` is the sum of the absolute second differences in feet, 0 for a steady climb.
    ``num_inflection_points`` counts changes between climbing and descending; steps smaller than
    ``level_threshold_feet`` count as level. Both are null without altitudes at two distinct timestamps.

    ``smoothing`` ranges from 0 (a close fit) to about 1.5 (a straight line). The penalty is
    scaled by the weight of the data, so it has the same effect on sparsely and densely sampled flights.
    """
    altitude_time = only_if("altitude IS NOT NULL", "time_us")
    time_bounds = {
        "first_us": group_min(altitude_time),
        "last_us": group_max(altitude_time),
    }
    grouped_points = GroupedTable(classify_points(points), ["flight_id"]).narrowed_to(
        [*POINT_ORDER, "altitude"]
    )
    points_with_bounds = with_window_values(grouped_points, POINT_ORDER, time_bounds)
    position = f"({num_knots - 1} * try_divide({altitude_time} - first_us, last_us - first_us))"
    left_knot = f"int(least(floor({position}), {num_knots - 2}))"
    binned_points = project(
        points_with_bounds,
        ["flight_id", "altitude"],
        {"knot": left_knot, "share": f"{position} - {left_knot}"},
    )
    intervals = aggregate(
        binned_points,
        ["flight_id", "knot"],
        {"reports": "count(altitude)", **_INTERVAL_AGGREGATES},
    )
    intervals_expr = f"collect_list(struct(knot, {', '.join(_INTERVAL_AGGREGATES)})) FILTER (WHERE left_weight IS NOT NULL)"
    flights = aggregate(
        intervals,
        ["flight_id"],
        {"altitude_count": "sum(reports)", "intervals": intervals_expr},
    )

    @arrow_udf("curvature double, num_inflection_points bigint")
    def shape_metrics_udf(batch: pa.Array) -> pa.Array:
        offsets = range(0, len(batch), _SOLVE_BATCH_SIZE)
        profiles = [
            _smooth_altitude_profiles(
                batch.slice(offset, _SOLVE_BATCH_SIZE), num_knots, smoothing
            )
            for offset in offsets
        ]
        return _compute_shape_metrics(np.concatenate(profiles), level_threshold_feet)

    return flights.withColumn("shape", shape_metrics_udf("intervals")).select(
        "flight_id", "altitude_count", "shape.*"
    )


def _smooth_altitude_profiles(
    flights: pa.Array, num_knots: int, smoothing: float
) -> np.ndarray:
    """Return the smoothed altitude at each knot, one row per flight; NaN for a flight without intervals."""
    interval_counts = flights.value_lengths().to_numpy()
    intervals = flights.flatten()
    sums = {name: intervals.field(name).to_numpy() for name in _INTERVAL_AGGREGATES}
    flight_idx = np.repeat(np.arange(len(flights)), interval_counts)
    left_knot = intervals.field("knot").to_numpy()

    gram = np.zeros((len(flights), num_knots, num_knots))
    rhs = np.zeros((len(flights), num_knots, 1))
    for side, knot in (("left", left_knot), ("right", left_knot + 1)):
        gram[flight_idx, knot, knot] += sums[f"{side}_weight"]
        rhs[flight_idx, knot, 0] += sums[f"{side}_altitude"]
    gram[flight_idx, left_knot, left_knot + 1] = gram[
        flight_idx, left_knot + 1, left_knot
    ] = sums["cross_weight"]
    gram[interval_counts == 0], rhs[interval_counts == 0] = np.eye(num_knots), np.nan

    second_diff = np.diff(np.eye(num_knots), n=2, axis=0)
    penalty = second_diff.T @ second_diff
    penalty_weight = (
        256 ** (3 * smoothing - 1)
        * np.trace(gram, axis1=1, axis2=2)
        / np.trace(penalty)
    )
    return np.linalg.solve(gram + penalty_weight[:, None, None] * penalty, rhs)[:, :, 0]


def _compute_shape_metrics(
    profiles: np.ndarray, level_threshold_feet: float
) -> pa.Array:
    """Compute the curvature and number of turning points of each profile."""
    curvature = np.abs(np.diff(profiles, n=2)).sum(axis=1)
    steps = np.diff(profiles)
    flight_idx, step_idx = np.nonzero(np.abs(steps) >= level_threshold_feet)
    is_rising = steps[flight_idx, step_idx] > 0
    is_turning_point = (flight_idx[1:] == flight_idx[:-1]) & (
        is_rising[1:] != is_rising[:-1]
    )
    turning_point_counts = np.bincount(
        flight_idx[1:][is_turning_point], minlength=len(profiles)
    )
    null_mask = np.isnan(curvature)
    columns = [
        pa.array(curvature, mask=null_mask),
        pa.array(turning_point_counts, pa.int64(), mask=null_mask),
    ]
    return pa.StructArray.from_arrays(columns, ["curvature", "num_inflection_points"])
