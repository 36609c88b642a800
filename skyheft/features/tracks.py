"""Compute selected flight measures directly from trajectory points, without stored summaries."""

from __future__ import annotations

from pyspark.sql import DataFrame

from skyheft.features.derived import TRAJECTORY_FEATURES
from skyheft.features.enrichment import SPEC_COLUMNS, with_aircraft_specs
from skyheft.features.preparation import (
    FLIGHT_NUMERIC_COLUMNS,
    impute_missing_values,
    fit_fill_values,
)
from skyheft.sources.scratch import materialize
from skyheft.trajectories import measures
from skyheft.trajectories.summary import measure_trajectories


def impute_flight_numeric_columns(
    flights: DataFrame, specs: DataFrame, points: DataFrame
) -> DataFrame:
    """Return each flight's main numeric columns, with nulls imputed and short track distances repaired."""
    measure_names = (
        "median_altitude",
        "median_groundspeed",
        "avg_humidity",
        "avg_headwind_tailwind",
        "great_circle_distance",
    )
    available_measures = (
        measures.distribution_profile()
        | measures.weather_means()
        | measures.endpoint_distance()
    )
    summaries = measure_trajectories(points, available_measures.only(measure_names))
    joined = with_aircraft_specs(flights, specs).join(summaries, "flight_id", "left")
    numeric_df = materialize(
        joined.select(
            "flight_id", *FLIGHT_NUMERIC_COLUMNS, "tow", *SPEC_COLUMNS, *measure_names
        )
    )
    return impute_missing_values(
        numeric_df,
        fit_fill_values(
            numeric_df, [*FLIGHT_NUMERIC_COLUMNS, *SPEC_COLUMNS, *measure_names]
        ),
    )


def build_trajectory_features(flights: DataFrame, points: DataFrame) -> DataFrame:
    """Derive features from uncleaned trajectory measures, dropping flights that have no trajectory."""
    quartile_columns = [
        f"{quartile}_{name}"
        for name in measures.PROFILED_COLUMNS
        for quartile in ("p25", "median", "p75")
    ]
    phase_durations = (measures.ascent_profile() | measures.descent_profile()).only(
        ["total_time_ascent", "total_time_descent"]
    )
    required_measures = (
        measures.distribution_profile().only(quartile_columns)
        | phase_durations
        | measures.weather_means()
    )
    joined = flights.select("flight_id", "flight_duration").join(
        measure_trajectories(points, required_measures), "flight_id"
    )
    return TRAJECTORY_FEATURES.add_to(materialize(joined)).select(
        "flight_id", *TRAJECTORY_FEATURES.features
    )
