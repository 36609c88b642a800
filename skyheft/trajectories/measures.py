"""Per-flight trajectory measures.

Each function returns a ``MeasureSet`` of SQL expressions over the columns of ``classify_points``. Sets
combined with ``|`` share one aggregation, and one sort if they need ordered points.

Measures keep the definitions used for the archived summaries, even where a name suggests otherwise;
the docstrings note these cases. ``physical_profile`` provides the physically accurate counterparts.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from itertools import pairwise

from skyheft.functions.calendar import micros_to_seconds
from skyheft.functions.geo import haversine_km
from skyheft.functions.numeric import ratio
from skyheft.functions.sql import column_list, literal, only_if
from skyheft.operators.quantiles import Quantile, interquartile_range, median
from skyheft.operators.windows import (
    WindowValue,
    lead,
    last_non_null_before,
    count_preceding_rows,
)
from skyheft.trajectories.points import (
    ACCELERATION,
    FLIGHT_TIME_BOUNDS,
    TIME_GAP_US,
    LEVEL_FLIGHT_RATE_THRESHOLD,
    NEXT_SPEED,
    NEXT_TIME_WINDOW,
    PHASES,
    POINT_ORDER,
    SEGMENT_SECONDS,
    STAGES,
    phase_condition,
    build_segment_conditions,
)

# Bin edges of the cruise histograms, in feet and knots respectively.
ALTITUDE_BANDS = (*range(0, 40_001, 5000), math.inf)
SPEED_BANDS = (*range(0, 701, 100), math.inf)

PROFILED_COLUMNS = ("altitude", "groundspeed")


@dataclass(frozen=True)
class MeasureSet:
    """A set of named per-flight measures.

    Attributes:
        measures: Aggregate expressions and quantiles over the flight's points.
        windows: Window columns referenced by the aggregate expressions.
        if_empty: Fallback aggregate expressions for quantiles with no input values.
    """

    measures: Mapping[str, str | Quantile]
    windows: Mapping[str, WindowValue] = field(default_factory=dict)
    if_empty: Mapping[str, str] = field(default_factory=dict)

    def __or__(self, other: MeasureSet) -> MeasureSet:
        return MeasureSet(
            {**self.measures, **other.measures},
            {**self.windows, **other.windows},
            {**self.if_empty, **other.if_empty},
        )

    def only(self, names: Sequence[str]) -> MeasureSet:
        """Return a set containing only the named measures."""
        if_empty = {name: expr for name, expr in self.if_empty.items() if name in names}
        return MeasureSet(
            {name: self.measures[name] for name in names}, self.windows, if_empty
        )

    @property
    def aggregates(self) -> dict[str, str]:
        """The measures that support partial aggregation."""
        return {
            name: measure
            for name, measure in self.measures.items()
            if isinstance(measure, str)
        }

    @property
    def quantiles(self) -> dict[str, Quantile]:
        """The quantile measures, which require ranking."""
        return {
            name: measure
            for name, measure in self.measures.items()
            if isinstance(measure, Quantile)
        }

    @property
    def formulas(self) -> list[str]:
        """All expressions evaluated on the points, including any window sort keys."""
        value_exprs = [
            spec.value for spec in (*self.quantiles.values(), *self.windows.values())
        ]
        return [
            *self.aggregates.values(),
            *self.if_empty.values(),
            *value_exprs,
            *(POINT_ORDER if self.windows else ()),
        ]


def _filtered_agg(agg_expr: str, condition: str) -> str:
    return f"{agg_expr} FILTER (WHERE {condition})"


def _any_match(condition: str) -> str:
    return f"({_filtered_agg('count(*)', condition)} > 0)"


def _is_non_constant(expr: str) -> str:
    return f"(min({expr}) < max({expr}))"


def _sum_or_zero(expr: str, condition: str) -> str:
    return f"coalesce({_filtered_agg(f'sum({expr})', condition)}, 0)"


def _mean_or_zero(expr: str, condition: str) -> str:
    """Return the mean over matching points: 0 if none match, null if all their values are null."""
    return (
        f"if({_any_match(condition)}, {_filtered_agg(f'avg({expr})', condition)}, 0D)"
    )


def _time_span_seconds(condition: str) -> str:
    """Return the seconds between the first and last matching points, including interruptions."""
    return micros_to_seconds(
        f"{_filtered_agg('max(time_us)', condition)} - {_filtered_agg('min(time_us)', condition)}"
    )


def _lag_where(expr: str, condition: str) -> WindowValue:
    """Return the value at the previous matching point, or NaN if that point's value is null."""
    return last_non_null_before(only_if(condition, f"coalesce({expr}, double('nan'))"))


def stage_profile() -> MeasureSet:
    """Return seconds and percentage of time per climb stage, attributing each gap to its starting stage."""
    stage_conditions = {
        **{str(stage): f"climb_stage = {stage}" for stage in STAGES},
        "na": "climb_stage IS NULL",
    }
    durations_us = {
        stage: _filtered_agg(f"sum({TIME_GAP_US})", condition)
        for stage, condition in stage_conditions.items()
    }
    totals = {
        f"total_time_climb_{stage}": micros_to_seconds(f"coalesce({duration}, 0)")
        for stage, duration in durations_us.items()
    }
    percentages = {
        f"percentage_time_climb_{stage}": f"if({duration} IS NULL, 0D, 100 * try_divide({duration}, sum({TIME_GAP_US})))"
        for stage, duration in durations_us.items()
    }
    return MeasureSet({**totals, **percentages}, NEXT_TIME_WINDOW)


def endpoint_distance(numbered: bool = False) -> MeasureSet:
    """Return the point count and the great-circle distance in kilometres between the first and last points.

    By default this needs no sort. ``numbered`` is faster when combined with measures that already sort.
    """
    point_struct = f"struct({column_list(POINT_ORDER)}, latitude, longitude)"
    endpoint_coords = [
        (
            f"{agg}_by({coord}, points_before)"
            if numbered
            else f"{agg}({point_struct}).{coord}"
        )
        for agg in ("min", "max")
        for coord in ("latitude", "longitude")
    ]
    return MeasureSet(
        {
            "count_trajectory_observations": "count(*)",
            "great_circle_distance": haversine_km(*endpoint_coords),
        },
        {"points_before": count_preceding_rows()} if numbered else {},
    )


def distribution_profile(columns: Sequence[str] = PROFILED_COLUMNS) -> MeasureSet:
    """Return quantiles and dispersion measures. ``max_*`` is the 0.99 quantile, which excludes outliers."""
    measures: dict[str, str | Quantile] = {"median_track": median("track")}
    for name in columns:
        measures |= {
            f"max_{name}": Quantile(name, 0.99),
            f"median_{name}": median(name),
            f"p25_{name}": Quantile(name, 0.25),
            f"p75_{name}": Quantile(name, 0.75),
            f"iqr_{name}": interquartile_range(name),
            f"sd_{name}": f"stddev_samp({name}) * int({_is_non_constant(name)})",
        }
    return MeasureSet(measures)


def approximate_distribution(
    columns: Sequence[str] = PROFILED_COLUMNS, accuracy: int = 500
) -> MeasureSet:
    """Return counts and quantiles from mergeable sketches, with a rank error of about 1 / ``accuracy``."""
    probabilities = {"p25": 0.25, "median": 0.5, "p75": 0.75, "p99": 0.99}
    measures = {f"{name}_count": f"count({name})" for name in columns}
    for name in columns:
        percentiles = f"percentile_approx({name}, array{tuple(probabilities.values())}, {accuracy})"
        measures |= {
            f"{label}_{name}": f"get({percentiles}, {index})"
            for index, label in enumerate(probabilities)
        }
    return MeasureSet(measures)


def weather_means() -> MeasureSet:
    """Return the mean wind component (see ``functions.wind.headwind``) and mean humidity."""
    return MeasureSet(
        {
            "avg_headwind_tailwind": "avg(headwind)",
            "avg_humidity": "avg(specific_humidity)",
        }
    )


def climb_rates() -> MeasureSet:
    """Return the maximum and mean positive vertical rate."""
    rate = only_if("vertical_rate > 0", "vertical_rate")
    return MeasureSet(
        {
            "max_vertical_rate": f"max({rate})",
            "avg_positive_vertical_rate": f"avg({rate})",
        }
    )


def sink_rates() -> MeasureSet:
    """Return the mean negative vertical rate and, as ``min_vertical_rate``, the negative rate closest to zero."""
    rate = only_if("vertical_rate < 0", "vertical_rate")
    return MeasureSet(
        {
            "min_vertical_rate": f"max({rate})",
            "avg_negative_vertical_rate": f"avg({rate})",
        }
    )


def _vertical_rate_totals(name: str, condition: str) -> MeasureSet:
    """Return total and rate-weighted time between points whose vertical rate matches a condition.

    Each gap runs from one matching point to the next, spanning any non-matching points, but is
    excluded if it crosses a null rate. Gaps are weighted by their starting rate. The last point has
    no following gap, so its rate is weighted by the first gap.
    """
    matches_or_null = f"({condition} OR vertical_rate IS NULL)"
    start_time = f"{name}_start_us"
    start_rate = f"{name}_start_rate"
    gap = only_if(f"{condition} AND NOT isnan({start_rate})", f"time_us - {start_time}")
    first_gap = _filtered_agg(
        f"min_by({gap}, points_before)",
        f"{matches_or_null} AND {start_time} IS NOT NULL",
    )
    last_rate = _filtered_agg("max_by(vertical_rate, points_before)", matches_or_null)
    terms = (
        f"sum({start_rate} * {micros_to_seconds(gap)})",
        f"{last_rate} * {micros_to_seconds(first_gap)}",
    )
    return MeasureSet(
        {
            f"total_time_{name}": micros_to_seconds(f"coalesce(sum({gap}), 0)"),
            f"cumulative_{name}": " + ".join(f"coalesce({term}, 0)" for term in terms),
        },
        {
            start_time: last_non_null_before(only_if(matches_or_null, "time_us")),
            start_rate: _lag_where("vertical_rate", matches_or_null),
            "points_before": count_preceding_rows(),
        },
    )


def ascent_profile(rate_threshold: float = LEVEL_FLIGHT_RATE_THRESHOLD) -> MeasureSet:
    """Return climb rates, plus total time and cumulative rate for points above ``rate_threshold``."""
    return climb_rates() | _vertical_rate_totals(
        "ascent", f"vertical_rate > {literal(rate_threshold)}"
    )


def descent_profile(rate_threshold: float = LEVEL_FLIGHT_RATE_THRESHOLD) -> MeasureSet:
    """Return sink rates, plus time and cumulative rate below ``rate_threshold``. The default includes level flight."""
    return sink_rates() | _vertical_rate_totals(
        "descent", f"vertical_rate < {literal(rate_threshold)}"
    )


def shape_moments(columns: Sequence[str] = PROFILED_COLUMNS) -> MeasureSet:
    """Return skewness and excess kurtosis using the sample standard deviation: b1 and b2 of Joanes and Gill (1998)."""
    measures = {}
    for name in columns:
        correction = f"try_divide(count({name}) - 1, count({name}))"
        measures[f"{name}_skewness"] = only_if(
            _is_non_constant(name), f"skewness({name}) * pow({correction}, 1.5)"
        )
        measures[f"{name}_kurtosis"] = only_if(
            _is_non_constant(name), f"(kurtosis({name}) + 3) * pow({correction}, 2) - 3"
        )
    return MeasureSet(measures)


def _phase_means(columns: Sequence[str], phases: Sequence[str]) -> dict[str, str]:
    return {
        f"avg_{name}_{phase}": _mean_or_zero(name, phase_condition(phase))
        for name in columns
        for phase in phases
    }


def phase_summary(phases: Sequence[str] = PHASES) -> MeasureSet:
    """Return mean altitude, mean speed, time span and altitude IQR per phase; all 0 for an absent phase."""
    time_spans = {
        f"total_time_phase_{phase}": f"coalesce({_time_span_seconds(phase_condition(phase))}, 0)"
        for phase in phases
    }
    altitude_iqrs = {
        f"altitude_iqr_{phase}": interquartile_range(
            only_if(phase_condition(phase), "altitude")
        )
        for phase in phases
    }
    fallbacks = {
        f"altitude_iqr_{phase}": only_if(
            f"NOT {_any_match(phase_condition(phase))}", "0D"
        )
        for phase in phases
    }
    return MeasureSet(
        {**_phase_means(PROFILED_COLUMNS, phases), **time_spans, **altitude_iqrs},
        if_empty=fallbacks,
    )


def acceleration_extremes() -> MeasureSet:
    """Return the maximum and minimum acceleration between consecutive points, in knots per second."""
    return MeasureSet(
        {f"{agg}_acceleration": f"{agg}({ACCELERATION})" for agg in ("max", "min")},
        NEXT_SPEED,
    )


def phase_wind(phases: Sequence[str] = PHASES) -> MeasureSet:
    """Return mean headwind and crosswind per phase; 0 for an absent phase."""
    return MeasureSet(_phase_means(("headwind", "crosswind"), phases))


def cruise_histograms(
    altitude_bands: Sequence[float] = ALTITUDE_BANDS,
    speed_bands: Sequence[float] = SPEED_BANDS,
) -> MeasureSet:
    """Count cruise points per altitude bin and speed bin (upper edge inclusive); null without a cruise phase."""
    is_cruise = phase_condition("cruise")
    measures = {}
    for name, label, edges in (
        ("altitude", "alt", altitude_bands),
        ("groundspeed", "speed", speed_bands),
    ):
        for bin_number, (low, high) in enumerate(pairwise(edges), start=1):
            in_bin = f"{is_cruise} AND {name} {'>=' if bin_number == 1 else '>'} {literal(low)} AND {name} <= {literal(high)}"
            measures[f"{name}_hist_{label}_bin_{bin_number}"] = only_if(
                _any_match(is_cruise), _filtered_agg("count(*)", in_bin)
            )
    return MeasureSet(measures)


def phase_transitions() -> MeasureSet:
    """Count phase changes between consecutive points."""
    transition_count = _filtered_agg("count(*)", "phase_code != next_phase_code")
    return MeasureSet(
        {"total_phase_transitions": transition_count},
        {"next_phase_code": lead("phase_code")},
    )


def segment_summary(length_seconds: int = SEGMENT_SECONDS) -> MeasureSet:
    """Return mean vertical rate, speed and altitude at departure and arrival; 0 for an empty segment."""
    means = {
        f"avg_{name}_segment_{segment}": _mean_or_zero(name, condition)
        for name in ("vertical_rate", "groundspeed", "altitude")
        for segment, condition in build_segment_conditions(length_seconds).items()
    }
    return MeasureSet(means, FLIGHT_TIME_BOUNDS)


def power_ratios() -> MeasureSet:
    """Return mean vertical rate per knot in climb and in descent; null if the flight has neither phase."""
    phases = ("climb", "descent")
    has_either_phase = " OR ".join(
        _any_match(phase_condition(phase)) for phase in phases
    )
    power_ratio = ratio("vertical_rate", "groundspeed")
    return MeasureSet(
        {
            f"power_ratio_{phase}": only_if(
                has_either_phase, _mean_or_zero(power_ratio, phase_condition(phase))
            )
            for phase in phases
        }
    )


def climb_length() -> MeasureSet:
    """Return climb duration in seconds and distance in kilometres, skipping legs with a null endpoint position."""
    is_climb = phase_condition("climb")
    leg_km = haversine_km(
        "climb_start_latitude", "climb_start_longitude", "latitude", "longitude"
    )
    return MeasureSet(
        {
            "climb_duration": _time_span_seconds(is_climb),
            "climb_distance": only_if(
                _any_match(is_climb), _sum_or_zero(f"nanvl({leg_km}, 0D)", is_climb)
            ),
        },
        {
            f"climb_start_{coord}": _lag_where(coord, is_climb)
            for coord in ("latitude", "longitude")
        },
    )


def physical_profile() -> MeasureSet:
    """Return dwell time per phase, feet gained and lost, steepest descent rate and mean true tailwind."""
    altitude_change = f"vertical_rate * {micros_to_seconds(TIME_GAP_US)} / 60"
    return MeasureSet(
        {
            **{
                f"dwell_seconds_{phase}": micros_to_seconds(
                    _sum_or_zero(TIME_GAP_US, phase_condition(phase))
                )
                for phase in PHASES
            },
            "feet_gained": _sum_or_zero(
                altitude_change, f"vertical_rate > {LEVEL_FLIGHT_RATE_THRESHOLD}"
            ),
            "feet_lost": _sum_or_zero(
                f"-{altitude_change}", f"vertical_rate < -{LEVEL_FLIGHT_RATE_THRESHOLD}"
            ),
            "steepest_descent_rate": _filtered_agg(
                "min(vertical_rate)", "vertical_rate < 0"
            ),
            "avg_tailwind": "avg(tailwind)",
        },
        NEXT_TIME_WINDOW,
    )
