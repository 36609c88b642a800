"""Queries that build, write, combine and analyze flight summaries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from skyheft.features.summaries import (
    FEATURE_MEASURES,
    SummaryFillValues,
    attach_summaries,
)
from skyheft.operators.correlation import (
    CorrelationMatrix,
    compute_correlation_matrix,
    build_pruning_report,
)
from skyheft.plans import daily_summaries, flight_summaries
from skyheft.plans.inputs import Inputs
from skyheft.sources.outputs import Output
from skyheft.sources.points import list_days, read_points
from skyheft.sources.scratch import scratch_folder, materialize
from skyheft.sources.summary_files import SummaryArchive
from skyheft.sources.tables import read_raw_table
from skyheft.trajectories.summary import DAILY_FLIGHT_KEYS, MEASURE_NAMES

# Representative subset of the 99 measures (one or two of each kind), used when displaying stored summaries.
HEADLINE_MEASURES = (
    "total_time_climb_4",
    "percentage_time_climb_na",
    "count_trajectory_observations",
    "great_circle_distance",
    "max_altitude",
    "median_groundspeed",
    "avg_headwind_tailwind",
    "cumulative_ascent",
    "cumulative_descent",
    "altitude_kurtosis",
    "total_time_phase_climb",
    "altitude_iqr_cruise",
    "max_acceleration",
    "avg_crosswind_cruise",
    "altitude_hist_alt_bin_7",
    "groundspeed_hist_speed_bin_5",
    "total_phase_transitions",
    "avg_altitude_segment_arrival",
    "power_ratio_climb",
    "climb_distance",
)

# Position reports arrive in weekly batches of daily files.
DAYS_PER_DELIVERY = 7


def summarize_daily_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write one summary per flight and daily file, with a separate output for each day."""
    output_dir = scratch_folder(spark, "daily-summaries")
    daily_summaries.summarize_days(Inputs(spark, data_dir).points_folder, output_dir)
    return (
        daily_summaries.daily_output(output_dir)
        .read()
        .select(*DAILY_FLIGHT_KEYS, *HEADLINE_MEASURES)
    )


def process_pending_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill summaries for days missing from the output listing and report the status of every day."""
    inputs = Inputs(spark, data_dir)
    output_dir = scratch_folder(spark, "daily-summaries")
    completed_days = daily_summaries.get_listed_days(inputs.table("output_listing"))
    backfilled_days = daily_summaries.summarize_pending_days(
        inputs.points_folder, output_dir, completed_days
    )
    return daily_summaries.build_backfill_report(
        inputs.points_folder, output_dir, backfilled_days
    )


def summarize_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write one summary per flight, aggregated across daily files."""
    output_dir = scratch_folder(spark, "flight-summaries")
    flight_summaries.write_flight_summaries(
        Inputs(spark, data_dir).points(), output_dir
    )
    return (
        flight_summaries.summary_table(output_dir)
        .read()
        .select("flight_id", *HEADLINE_MEASURES)
    )


def refresh_flight_summaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write flight summaries excluding the latest batch, apply that batch incrementally and report the changes."""
    inputs = Inputs(spark, data_dir)
    output_dir = scratch_folder(spark, "flight-summaries")
    days = list_days(inputs.points_folder)
    flight_summaries.write_flight_summaries(
        read_points(inputs.points_folder, days[:-DAYS_PER_DELIVERY]), output_dir
    )
    changes_df = flight_summaries.refresh_flight_summaries(
        inputs.points(), output_dir, days[-DAYS_PER_DELIVERY:]
    )
    refreshed_df = (
        flight_summaries.summary_table(output_dir)
        .read()
        .join(changes_df, "flight_id", "left")
    )
    return refreshed_df.fillna("unchanged", ["change_kind"]).select(
        "flight_id", "change_kind", *HEADLINE_MEASURES
    )


def combine_daily_summaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the archived daily files, whose schemas differ, and write them as one numeric CSV table."""
    lines_df = Inputs(spark, data_dir).summary_lines()
    return daily_summaries.combine_summaries(
        lines_df, scratch_folder(spark, "combined-summaries")
    ).select(
        *DAILY_FLIGHT_KEYS,
        "total_time_climb_1",
        "total_time_climb_4",
        "total_time_climb_na",
        "percentage_time_climb_na",
        "count_trajectory_observations",
        "great_circle_distance",
        "median_track",
        "max_altitude",
        "median_altitude",
        "p25_altitude",
        "p75_altitude",
        "avg_headwind_tailwind",
        "avg_humidity",
        "max_vertical_rate",
        "min_vertical_rate",
        "max_acceleration",
        "min_acceleration",
        "power_ratio_climb",
        "power_ratio_descent",
        "climb_distance",
    )


def clean_summary_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the archived summaries with infinite values and negative altitudes replaced by medians."""
    summaries_df = materialize(_load_archive(spark, data_dir).table(FEATURE_MEASURES))
    cleaned_df = SummaryFillValues.fit(summaries_df).apply(summaries_df)
    output_df = Output(scratch_folder(spark, "repaired-summaries")).replace(cleaned_df)
    return output_df.select(
        *DAILY_FLIGHT_KEYS,
        "total_time_climb_1",
        "total_time_climb_4",
        "total_time_climb_na",
        "percentage_time_climb_na",
        "great_circle_distance",
        "max_altitude",
        "median_altitude",
        "p25_altitude",
        "p75_altitude",
        "iqr_altitude",
        "avg_headwind_tailwind",
        "avg_humidity",
        "max_vertical_rate",
        "min_vertical_rate",
        "avg_altitude_other",
        "max_acceleration",
        "min_acceleration",
        "power_ratio_climb",
        "power_ratio_descent",
        "climb_distance",
    )


def attach_daily_summaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join every flight with its best archived summary and write the result without cleaning it."""
    flights = read_raw_table(spark, data_dir, "flights")
    joined_df = attach_summaries(
        flights, _load_archive(spark, data_dir).table(MEASURE_NAMES)
    )
    output_df = Output(scratch_folder(spark, "flights-with-summaries")).replace(
        joined_df
    )
    return output_df.select(
        "flight_id",
        "aircraft_type",
        "tow",
        "summary_count",
        "source_date",
        "total_time_climb_1",
        "total_time_climb_4",
        "total_time_climb_na",
        "percentage_time_climb_na",
        "count_trajectory_observations",
        "great_circle_distance",
        "median_track",
        "max_altitude",
        "median_altitude",
        "avg_headwind_tailwind",
        "avg_humidity",
        "max_vertical_rate",
        "min_vertical_rate",
        "max_acceleration",
        "min_acceleration",
        "power_ratio_climb",
        "climb_distance",
    )


def summary_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise correlations of the measures present in every archived file, using complete rows only."""
    return _correlate(_load_archive(spark, data_dir)).pairs(spark)


def prune_correlated_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the archived summaries without redundant measures and report which were retained or dropped."""
    archive = _load_archive(spark, data_dir)
    matrix = _correlate(archive)
    dropped_measures = matrix.redundant()
    retained_measures = [
        name for name in archive.names() if name not in dropped_measures
    ]
    Output(scratch_folder(spark, "pruned-summaries")).replace(
        archive.table(retained_measures)
    )
    return build_pruning_report(spark, matrix.names, dropped_measures)


def _load_archive(spark: SparkSession, data_dir: str) -> SummaryArchive:
    return SummaryArchive(Inputs(spark, data_dir).summary_lines())


def _correlate(archive: SummaryArchive) -> CorrelationMatrix:
    measure_names = archive.names(in_every_file=True)
    return compute_correlation_matrix(
        archive.values(measure_names), "measures", measure_names
    )
