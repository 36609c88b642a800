"""Incremental climb stage durations that handle day boundaries and late-arriving reports.

A late report splits an interval that was already counted, so running sums would be incorrect. Instead,
the job stores one partial aggregate per flight and calendar day: the stage durations within that day,
its first and last timestamps, and its last stage. A new file triggers recomputation of only the affected
partials, and each flight's partials are then merged into its output rows. The cost scales with the
new data, even for a flight ID with months of reports.
"""

from __future__ import annotations

from collections.abc import Collection
from datetime import date
from functools import partial

from pyspark.sql import DataFrame

from skyheft.functions.calendar import MICROS_PER_DAY
from skyheft.operators.columns import with_columns
from skyheft.operators.joins import materialize_lookup
from skyheft.sources.files import Folder
from skyheft.sources.keyed_table import FLIGHT_PARTITION_EXPR, KeyedTable
from skyheft.sources.points import distinct_days, read_points
from skyheft.streaming.runner import AVAILABLE_NOW, Pace, foreach_batch_days
from skyheft.trajectories.measures import MeasureSet
from skyheft.trajectories.points import TIME_GAP_US, NEXT_TIME_WINDOW
from skyheft.trajectories.stages import (
    STAGE_CODE,
    STAGE_CODES,
    aggregate_stage_durations,
)
from skyheft.trajectories.summary import aggregate_flight_measures

_SCHEMA = "flight_id bigint, climb_stage int, total_time double, percentage_time double"
_DAILY_PARTIAL_KEYS = ["flight_id", "point_day"]

_DAILY_PARTIAL_MEASURES = MeasureSet(
    {
        "first_file": "min(source_date)",
        "last_file": "max(source_date)",
        "first_us": "min(time_us)",
        "last_us": "max(time_us)",
        "last_stage": f"max({STAGE_CODE}) FILTER (WHERE next_time_us IS NULL)",
        **{
            f"stage_{stage}_us": f"sum({TIME_GAP_US}) FILTER (WHERE {STAGE_CODE} = {stage})"
            for stage in STAGE_CODES
        },
    },
    NEXT_TIME_WINDOW,
)


def watch_stage_times(
    points: Folder, output: Folder, pace: Pace = AVAILABLE_NOW
) -> DataFrame:
    """Maintain each flight's time per climb stage, in seconds and as a percentage, and return the output table."""
    stage_times = KeyedTable(
        output / "stage_times", ["flight_id", "climb_stage"], FLIGHT_PARTITION_EXPR
    )
    daily_partials = KeyedTable(
        output / "pieces", _DAILY_PARTIAL_KEYS, FLIGHT_PARTITION_EXPR
    )
    foreach_batch_days(
        points,
        output,
        pace,
        partial(_refresh_daily_partials, points, daily_partials, stage_times),
    )
    return stage_times.read_or_empty(_SCHEMA)


def _refresh_daily_partials(
    points: Folder, pieces: KeyedTable, times: KeyedTable, days: list[date]
) -> None:
    """Recompute the partials affected by these days, rereading only the earlier files that those partials span."""
    reports = _read_points_with_day(points, days)
    if pieces.exists():
        affected_partials = pieces.read(
            materialize_lookup(reports.select(*_DAILY_PARTIAL_KEYS).distinct())
        )
        affected_partials = materialize_lookup(
            affected_partials.select(*_DAILY_PARTIAL_KEYS, "first_file", "last_file")
        )
        source_dates = distinct_days(
            affected_partials.selectExpr(
                "explode(sequence(first_file, last_file)) AS source_date"
            )
        )
        if earlier_days := set(source_dates) - set(days):
            reports = reports.unionByName(
                _read_points_with_day(points, earlier_days).join(
                    affected_partials, _DAILY_PARTIAL_KEYS, "left_semi"
                )
            )
    updated_partials = pieces.upsert(
        aggregate_flight_measures(
            reports, _DAILY_PARTIAL_MEASURES, keys=_DAILY_PARTIAL_KEYS
        )
    )
    times.upsert(
        _merge_daily_partials(pieces.read(updated_partials.select("flight_id")))
    )


def _read_points_with_day(points: Folder, days: Collection[date]) -> DataFrame:
    return with_columns(
        read_points(points, days),
        {"point_day": f"unix_micros(point_time) DIV {MICROS_PER_DAY}"},
    )


def _merge_daily_partials(pieces: DataFrame) -> DataFrame:
    """Sum each flight's partial aggregates and the gaps between them. A flight has at most one partial per day."""
    gap_expr = (
        "lead(first_us) OVER (PARTITION BY flight_id ORDER BY point_day) - last_us"
    )
    stage_duration_pairs = [
        "last_stage, bridge_us",
        *(f"{stage}, stage_{stage}_us" for stage in STAGE_CODES),
    ]
    unpivot_expr = f"stack({len(stage_duration_pairs)}, {', '.join(stage_duration_pairs)}) AS (climb_stage, credit_us)"
    return aggregate_stage_durations(
        with_columns(pieces, {"bridge_us": gap_expr}).selectExpr(
            "flight_id", unpivot_expr
        )
    )
