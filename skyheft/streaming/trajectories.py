"""Streaming daily summaries and running totals from position reports."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame

from skyheft.operators.columns import aggregate, nullify_non_finite
from skyheft.plans.daily_summaries import daily_output, summarize_days
from skyheft.sources.files import Folder
from skyheft.sources.keyed_table import FLIGHT_PARTITION_EXPR, KeyedTable
from skyheft.sources.points import stream_points
from skyheft.streaming.runner import (
    AVAILABLE_NOW,
    Pace,
    foreach_batch_days,
    upsert_changes,
)
from skyheft.trajectories import measures
from skyheft.trajectories.points import classify_points
from skyheft.trajectories.summary import FLIGHT_KEYS

# These aggregates can be merged in any order, so the streaming state is one small row per flight.
RUNNING_TOTALS = (
    measures.endpoint_distance()
    | measures.MeasureSet(
        {"first_time": "min(point_time)", "last_time": "max(point_time)"}
    )
    | measures.climb_rates()
    | measures.weather_means()
)


def watch_daily_summaries(
    points: Folder, output: Folder, pace: Pace = AVAILABLE_NOW
) -> DataFrame:
    """Summarize each new daily file once, and return all stored daily summaries."""
    foreach_batch_days(points, output, pace, partial(summarize_days, points, output))
    return daily_output(output).read()


def watch_flight_totals(
    points: Folder, output: Folder, pace: Pace = AVAILABLE_NOW
) -> DataFrame:
    """Maintain one row of running totals per flight, and return the output table."""
    classified_points = classify_points(stream_points(points, pace.files_per_batch))
    totals = nullify_non_finite(
        aggregate(classified_points, FLIGHT_KEYS, RUNNING_TOTALS.aggregates)
    )
    return upsert_changes(
        totals, KeyedTable(output, FLIGHT_KEYS, FLIGHT_PARTITION_EXPR), pace
    )
