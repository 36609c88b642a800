"""Queries that backfill the streaming jobs from stored tables and return their output tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from skyheft.plans import training
from skyheft.plans.inputs import Inputs
from skyheft.queries.models import VERSION
from skyheft.queries.summaries import HEADLINE_MEASURES
from skyheft.sources.files import Folder
from skyheft.sources.points import is_partitioned_by_day, write_daily_points
from skyheft.sources.scratch import scratch_folder
from skyheft.streaming.flights import watch_airport_traffic, score_flight_stream
from skyheft.streaming.stage_times import watch_stage_times
from skyheft.streaming.trajectories import watch_daily_summaries, watch_flight_totals
from skyheft.trajectories.summary import DAILY_FLIGHT_KEYS


def stream_daily_summaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each daily file of position reports as it is ingested."""
    summaries_df = watch_daily_summaries(
        _ensure_daily_files(spark, data_dir), scratch_folder(spark, "daily-summaries")
    )
    return summaries_df.select(*DAILY_FLIGHT_KEYS, *HEADLINE_MEASURES)


def stream_stage_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update each flight's time per climb stage as daily files are ingested."""
    return watch_stage_times(
        _ensure_daily_files(spark, data_dir), scratch_folder(spark, "stage-times")
    )


def stream_flight_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain one row of running aggregates per flight."""
    return watch_flight_totals(
        Inputs(spark, data_dir).points_folder, scratch_folder(spark, "flight-totals")
    ).select(
        "flight_id",
        "count_trajectory_observations",
        "first_time",
        "last_time",
        "great_circle_distance",
        "max_vertical_rate",
        "avg_humidity",
        "avg_headwind_tailwind",
    )


def stream_airport_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain running departure and arrival counts per airport and day."""
    return watch_airport_traffic(
        Folder(spark, data_dir) / "flights.parquet",
        scratch_folder(spark, "airport-traffic"),
    )


def stream_score_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save the random forest, then score the unlabelled flights as a stream."""
    inputs = Inputs(spark, data_dir)
    side_tables = inputs.side_tables()
    training_table = training.build_training_table(
        inputs.table("flights"), side_tables, with_unlabelled=False
    )
    model = training.fit_model(training_table, scratch_folder(spark, "models"), VERSION)
    output_dir = scratch_folder(spark, "estimates")
    return score_flight_stream(
        inputs.folder / "flights.parquet", side_tables, model, output_dir
    )


def _ensure_daily_files(spark: SparkSession, data_dir: str) -> Folder:
    """Return a folder of position reports partitioned by day, writing a partitioned copy if needed."""
    inputs = Inputs(spark, data_dir)
    if is_partitioned_by_day(inputs.points_folder):
        return inputs.points_folder
    return write_daily_points(inputs.points(), scratch_folder(spark, "daily-points"))
