"""Duration per flight and climb stage, in long format."""

from __future__ import annotations

from pyspark.sql import DataFrame

from skyheft.functions.calendar import micros_to_seconds
from skyheft.operators.columns import aggregate, project
from skyheft.operators.skew import GroupedTable
from skyheft.operators.windows import with_window_values
from skyheft.trajectories.points import (
    TIME_GAP_US,
    NEXT_TIME_WINDOW,
    POINT_ORDER,
    STAGES,
    classify_points,
)

# In long format, stage 0 represents points with a null vertical rate.
STAGE_CODE = "coalesce(climb_stage, 0)"
STAGE_CODES = (0, *STAGES)


def compute_time_in_stage(points: DataFrame) -> DataFrame:
    """Compute seconds and percentage of time per flight and stage, attributing each gap to its starting stage."""
    grouped_points = GroupedTable(classify_points(points), ["flight_id"]).narrowed_to(
        [*POINT_ORDER, STAGE_CODE]
    )
    gaps = with_window_values(grouped_points, POINT_ORDER, NEXT_TIME_WINDOW)
    return aggregate_stage_durations(
        project(
            gaps, ["flight_id"], {"climb_stage": STAGE_CODE, "credit_us": TIME_GAP_US}
        )
    )


def aggregate_stage_durations(durations: DataFrame) -> DataFrame:
    """Sum (flight_id, climb_stage, credit_us) rows per flight and stage, omitting stages with only null durations."""
    keys = ["flight_id", "climb_stage"]
    stage_totals = aggregate(
        durations.filter("credit_us IS NOT NULL"), keys, {"stage_us": "sum(credit_us)"}
    )
    percentage = (
        "100 * try_divide(stage_us, sum(stage_us) OVER (PARTITION BY flight_id))"
    )
    return project(
        stage_totals,
        keys,
        {"total_time": micros_to_seconds("stage_us"), "percentage_time": percentage},
    )
