"""Derived columns for individual trajectory points (position reports)."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame

from skyheft.functions import wind
from skyheft.functions.binning import fixed_bin
from skyheft.functions.calendar import MICROS_PER_SECOND, micros_to_seconds
from skyheft.functions.numeric import finite_or_null, ratio
from skyheft.functions.sql import array_of, case
from skyheft.operators.columns import with_columns, project
from skyheft.operators.skew import GroupedTable
from skyheft.operators.windows import (
    lead,
    group_max,
    group_min,
    last_non_null_before,
    count_preceding_rows,
    with_window_values,
)

# Bin edges of the seven climb stages in feet per minute, from steep descent to steep climb.
STAGE_EDGES = (-math.inf, -2000, -1000, -300, 300, 1000, 2000, math.inf)
STAGES = range(1, len(STAGE_EDGES))

# Flight phases and their altitude (feet) and vertical rate (feet per minute) thresholds.
PHASES = ("climb", "cruise", "descent", "other")
MIN_CRUISE_ALTITUDE = 10_000
LEVEL_FLIGHT_RATE_THRESHOLD = 300

# Duration of the departure and arrival segments.
SEGMENT_SECONDS = 600

POINT_ORDER = ("time_us", "point_seq")
WIND_COLUMNS = ("u_component_of_wind", "v_component_of_wind")

NEXT_TIME_WINDOW = {"next_time_us": lead("time_us")}
TIME_GAP_US = "(next_time_us - time_us)"

NEXT_SPEED = {**NEXT_TIME_WINDOW, "next_groundspeed": lead("groundspeed")}
ACCELERATION = ratio("next_groundspeed - groundspeed", micros_to_seconds(TIME_GAP_US))

FLIGHT_TIME_BOUNDS = {
    "first_time_us": group_min("time_us"),
    "last_time_us": group_max("time_us"),
}


def phase_condition(phase: str) -> str:
    """Return a SQL condition matching classified points in the given phase."""
    return f"(phase_code = {PHASES.index(phase)})"


def build_segment_conditions(length_seconds: int = SEGMENT_SECONDS) -> dict[str, str]:
    """Build departure and arrival conditions over ``FLIGHT_TIME_BOUNDS``. Departure takes precedence on overlap."""
    length_us = length_seconds * MICROS_PER_SECOND
    is_departure = f"(time_us - first_time_us <= {length_us})"
    return {
        "departure": is_departure,
        "arrival": f"(NOT {is_departure} AND last_time_us - time_us <= {length_us})",
    }


def classify_points(points: DataFrame) -> DataFrame:
    """Add row-level time, stage, phase and wind columns. Spark prunes any that a job does not use.

    Timestamps become integer microseconds so that sums of gaps are exact. The phase is encoded as its
    index in ``PHASES``; points exactly on a threshold, or with a null altitude or rate, are 'other'.
    """
    conditions = {
        "climb": f"altitude < {MIN_CRUISE_ALTITUDE} AND vertical_rate > {LEVEL_FLIGHT_RATE_THRESHOLD}",
        "cruise": f"altitude > {MIN_CRUISE_ALTITUDE} AND abs(vertical_rate) < {LEVEL_FLIGHT_RATE_THRESHOLD}",
        "descent": f"altitude < {MIN_CRUISE_ALTITUDE} AND vertical_rate < -{LEVEL_FLIGHT_RATE_THRESHOLD}",
    }
    phase_cases = {
        condition: str(PHASES.index(phase)) for phase, condition in conditions.items()
    }
    return with_columns(
        points,
        {
            "time_us": "unix_micros(point_time)",
            "climb_stage": fixed_bin("vertical_rate", STAGE_EDGES),
            "phase_code": case(phase_cases, otherwise=str(PHASES.index("other"))),
            "headwind": wind.headwind(*WIND_COLUMNS, "track"),
            "crosswind": wind.crosswind(*WIND_COLUMNS, "track"),
            "tailwind": wind.tailwind(*WIND_COLUMNS, "track"),
        },
    )


def annotate_points(points: DataFrame) -> DataFrame:
    """Return each point's row number within its flight, time gap, acceleration, stage, phase and segment."""
    windows = {
        **NEXT_SPEED,
        **FLIGHT_TIME_BOUNDS,
        "points_before": count_preceding_rows(),
        "previous_phase_code": last_non_null_before("phase_code"),
    }
    segment_cases = {
        condition: f"'{segment}'"
        for segment, condition in build_segment_conditions().items()
    }
    required_columns = [*POINT_ORDER, "groundspeed", "climb_stage", "phase_code"]
    return project(
        with_window_values(
            GroupedTable(classify_points(points), ["flight_id"]).narrowed_to(
                required_columns
            ),
            POINT_ORDER,
            windows,
        ),
        ["flight_id"],
        {
            "point_number": "points_before + 1",
            "point_seq": "point_seq",
            "epoch_seconds": micros_to_seconds("time_us"),
            "gap_seconds": micros_to_seconds(TIME_GAP_US),
            "acceleration": ACCELERATION,
            "climb_stage": "climb_stage",
            "phase": f"get({array_of(PHASES)}, phase_code)",
            "phase_changed": "phase_code != previous_phase_code",
            "segment": case(segment_cases),
        },
    )


def point_wind(points: DataFrame) -> DataFrame:
    """Compute wind speed, direction and track-relative components for each point."""
    return project(
        points,
        ["point_seq", "flight_id"],
        {
            "wind_speed": finite_or_null(wind.wind_speed(*WIND_COLUMNS)),
            "wind_direction": wind.wind_direction(*WIND_COLUMNS),
            "wind_bearing": wind.wind_bearing(*WIND_COLUMNS),
            "relative_wind_angle": wind.relative_wind_angle(*WIND_COLUMNS, "track"),
            "headwind_tailwind": finite_or_null(wind.headwind(*WIND_COLUMNS, "track")),
            "crosswind": finite_or_null(wind.crosswind(*WIND_COLUMNS, "track")),
        },
    )
