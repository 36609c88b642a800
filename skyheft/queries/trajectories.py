"""Queries on the position reports of each flight."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from skyheft.operators import fourier
from skyheft.operators.skew import GroupedTable
from skyheft.plans.inputs import Inputs
from skyheft.trajectories import measures, points, shape, stages
from skyheft.trajectories.summary import (
    DAILY_FLIGHT_KEYS,
    aggregate_flight_measures,
    measure_trajectories,
)


def stage_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each flight's total time and share of time in each of the seven vertical-rate stages."""
    return measure_trajectories(
        Inputs(spark, data_dir).points(), measures.stage_profile()
    )


def time_in_stage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute stage durations in long format, with one row per flight and observed stage."""
    return stages.compute_time_in_stage(Inputs(spark, data_dir).points())


def endpoint_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each flight's point count and the distance between its first and last points."""
    return aggregate_flight_measures(
        Inputs(spark, data_dir).points(), measures.endpoint_distance()
    )


def distribution_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact quantiles and dispersion of each flight's altitude and ground speed."""
    return aggregate_flight_measures(
        Inputs(spark, data_dir).points(), measures.distribution_profile()
    )


def approx_distribution_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate quantiles of each flight's altitude and ground speed in a single pass."""
    return aggregate_flight_measures(
        Inputs(spark, data_dir).points(), measures.approximate_distribution()
    )


def weather_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean wind component and humidity per flight."""
    return aggregate_flight_measures(
        Inputs(spark, data_dir).points(), measures.weather_means()
    )


def ascent_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each flight's climb rates, time in ascent and cumulative ascent."""
    return aggregate_flight_measures(
        Inputs(spark, data_dir).points(), measures.ascent_profile()
    )


def descent_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each flight's descent rates, time not climbing and cumulative descent."""
    return aggregate_flight_measures(
        Inputs(spark, data_dir).points(), measures.descent_profile()
    )


def shape_moments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the skewness and kurtosis of each flight's altitude and ground speed."""
    return aggregate_flight_measures(
        Inputs(spark, data_dir).points(), measures.shape_moments()
    )


def acceleration_extremes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each flight's peak acceleration and deceleration."""
    return aggregate_flight_measures(
        Inputs(spark, data_dir).points(), measures.acceleration_extremes()
    )


def segment_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean vertical rate, speed and altitude for each flight's first and last ten minutes."""
    return aggregate_flight_measures(
        Inputs(spark, data_dir).points(), measures.segment_summary()
    )


def phase_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean altitude, mean speed, duration and altitude dispersion per flight and phase."""
    return aggregate_flight_measures(
        Inputs(spark, data_dir).points(), measures.phase_summary()
    )


def phase_wind(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean headwind and crosswind per flight and phase."""
    return aggregate_flight_measures(
        Inputs(spark, data_dir).points(), measures.phase_wind()
    )


def cruise_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each flight's cruise points by altitude bin and by speed bin."""
    return aggregate_flight_measures(
        Inputs(spark, data_dir).points(), measures.cruise_histograms()
    )


def phase_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count phase transitions per flight."""
    return aggregate_flight_measures(
        Inputs(spark, data_dir).points(), measures.phase_transitions()
    )


def power_ratios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each flight's mean ratio of vertical rate to ground speed in climb and in descent."""
    return aggregate_flight_measures(
        Inputs(spark, data_dir).points(), measures.power_ratios()
    )


def climb_length(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the duration and ground distance of each flight's climb below 10,000 feet."""
    return aggregate_flight_measures(
        Inputs(spark, data_dir).points(), measures.climb_length()
    )


def physical_flight_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each flight's actual time per phase, altitude gain and loss, steepest descent and tailwind."""
    return aggregate_flight_measures(
        Inputs(spark, data_dir).points(), measures.physical_profile()
    )


def annotate_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Annotate each point with its stage, phase, segment, time gap and acceleration."""
    return points.annotate_points(Inputs(spark, data_dir).points())


def point_wind(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the absolute and track-relative wind at each point."""
    return points.point_wind(Inputs(spark, data_dir).points())


def altitude_profile_shape(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the curvature and turning point count of each flight's smoothed altitude profile."""
    return shape.compute_altitude_shape_metrics(Inputs(spark, data_dir).points())


def dominant_frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the dominant frequency of altitude and ground speed per flight and daily file."""
    grouped_points = GroupedTable(
        points.classify_points(Inputs(spark, data_dir).points()), DAILY_FLIGHT_KEYS
    )
    time_series = grouped_points.narrowed_to(
        [*points.POINT_ORDER, *measures.PROFILED_COLUMNS]
    )
    return fourier.dominant_frequencies(
        time_series, points.POINT_ORDER, measures.PROFILED_COLUMNS
    )
