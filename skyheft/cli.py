"""Command-line interface. Each command runs one job from ``skyheft.plans`` or ``skyheft.streaming``."""

from __future__ import annotations

import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from skyheft.features.preparation import SideTables
from skyheft.features.table import build_features
from skyheft.modelling.forest import ForestSettings
from skyheft.plans import (
    daily_summaries,
    feature_tables,
    flight_summaries,
    input_tables,
    training,
)
from skyheft.plans.diagnosis import diagnose_model
from skyheft.plans.end_to_end import estimate_weights_end_to_end
from skyheft.plans.exports import export_output
from skyheft.plans.inputs import Inputs
from skyheft.plans.scoring import EstimatesFile, score_flights
from skyheft.queries.catalog import all_queries
from skyheft.session import create_session
from skyheft.sources.files import Folder
from skyheft.sources.flight_lists import read_flight_lines, deduplicate_flights
from skyheft.sources.outputs import Output
from skyheft.sources.points import list_days, read_points
from skyheft.sources.summary_files import list_archived_days, read_summary_lines
from skyheft.streaming.flights import watch_airport_traffic, score_flight_stream
from skyheft.streaming.runner import Pace
from skyheft.streaming.stage_times import watch_stage_times
from skyheft.streaming.trajectories import watch_daily_summaries, watch_flight_totals

_MAX_DISPLAY_ROWS = 50

_WATCHED_TABLES = {
    "daily-summaries": watch_daily_summaries,
    "flight-totals": watch_flight_totals,
    "stage-times": watch_stage_times,
    "airport-traffic": watch_airport_traffic,
}


def summarize_days(spark: SparkSession, args: Namespace) -> None:
    """Summarise daily files of position reports, replacing those days' outputs."""
    points_dir = Folder(spark, args.points)
    if args.days and (
        missing_days := sorted(set(args.days) - set(list_days(points_dir)))
    ):
        raise SystemExit(
            f"There are no position reports for {', '.join(map(str, missing_days))}."
        )
    daily_summaries.summarize_days(points_dir, Folder(spark, args.output), args.days)


def catch_up(spark: SparkSession, args: Namespace) -> DataFrame:
    """Summarise only the days that have no output yet."""
    points_dir = Folder(spark, args.points)
    output_dir = Folder(spark, args.output)
    archived_days = (
        list_archived_days(Folder(spark, args.skip_archived))
        if args.skip_archived
        else ()
    )
    return daily_summaries.build_backfill_report(
        points_dir,
        output_dir,
        daily_summaries.summarize_pending_days(points_dir, output_dir, archived_days),
    )


def summarize_flights(spark: SparkSession, args: Namespace) -> None:
    """Summarise whole flights: all of them, or those that the given days' files touch."""
    points = read_points(Folder(spark, args.points))
    output_dir = Folder(spark, args.output)
    if args.days:
        flight_summaries.refresh_flight_summaries(points, output_dir, args.days)
    else:
        flight_summaries.write_flight_summaries(points, output_dir)


def combine(spark: SparkSession, args: Namespace) -> None:
    """Combine daily summary CSV files with differing headers into one numeric CSV table."""
    lines = read_summary_lines(Folder(spark, args.archive))
    daily_summaries.combine_summaries(
        lines, Folder(spark, args.output), _read_stored_summaries(spark, args)
    )


def load_flights(spark: SparkSession, args: Namespace) -> DataFrame:
    """Type and stack CSV flight lists, and count the good and bad lines of each."""
    flight_list = input_tables.write_flight_list(
        read_flight_lines(spark, *args.lists), Folder(spark, args.output)
    )
    if args.usable:
        Output(Folder(spark, args.usable)).replace(deduplicate_flights(flight_list))
    return (
        flight_list.groupBy("file_name", "status")
        .count()
        .orderBy("file_name", "status")
    )


def cluster(spark: SparkSession, args: Namespace) -> DataFrame:
    """Write the lookup of aircraft type clusters."""
    return input_tables.write_type_clusters(
        Inputs(spark, args.data).table("flights"), Folder(spark, args.output)
    )


def prepare(spark: SparkSession, args: Namespace) -> None:
    """Write the joined, repaired and filled flight table."""
    feature_tables.write_prepared_flights(
        *_load_flights_and_side_tables(spark, args), Folder(spark, args.output)
    )


def features(spark: SparkSession, args: Namespace) -> None:
    """Write the feature table."""
    feature_tables.write_feature_table(
        build_features(*_load_flights_and_side_tables(spark, args)),
        Folder(spark, args.output),
    )


def train(spark: SparkSession, args: Namespace) -> DataFrame:
    """Train the weight forest, save it under a version and measure it."""
    models_dir = Folder(spark, args.models)
    return training.train_model(
        *_load_flights_and_side_tables(spark, args),
        models_dir,
        args.version,
        _build_forest_settings(args),
    ).metrics


def compare(spark: SparkSession, args: Namespace) -> DataFrame:
    """Compare the forest, with and without trajectory features, with simple estimates."""
    models_dir = Folder(spark, args.models)
    return training.compare_models(
        *_load_flights_and_side_tables(spark, args),
        models_dir,
        args.version,
        _build_forest_settings(args),
    )


def importances(spark: SparkSession, args: Namespace) -> DataFrame:
    """Show the leading model inputs of every training run."""
    return training.importance_history(Folder(spark, args.models)).orderBy(
        "importance_rank", "run"
    )


def diagnose(spark: SparkSession, args: Namespace) -> None:
    """Write all error reports on a saved model's held-out flights."""
    diagnose_model(
        training.SavedModel(Folder(spark, args.models), args.version),
        Folder(spark, args.output),
    )


def score(spark: SparkSession, args: Namespace) -> None:
    """Write a saved model's estimates for the unlabelled flights."""
    models_dir = Folder(spark, args.models)
    predictions_file = _build_estimates_file(spark, args)
    score_flights(
        *_load_flights_and_side_tables(spark, args),
        models_dir,
        predictions_file,
        args.single_part,
        args.count_new_traffic,
    )


def run_all(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run, or resume, everything from position reports to the estimates file."""
    inputs = Inputs(spark, args.data)
    work_dir = Folder(spark, args.work)
    return estimate_weights_end_to_end(
        inputs,
        work_dir,
        _build_estimates_file(spark, args),
        _build_forest_settings(args),
    )


def watch(spark: SparkSession, args: Namespace) -> None:
    """Keep a table current while files arrive."""
    _WATCHED_TABLES[args.table](
        Folder(spark, args.source),
        Folder(spark, args.output),
        _build_trigger_settings(args),
    )


def watch_estimates(spark: SparkSession, args: Namespace) -> None:
    """Estimate the weight of unlabelled flights as their files arrive."""
    model = training.SavedModel(Folder(spark, args.models), args.version)
    source_dir = Folder(spark, args.source)
    output_dir = Folder(spark, args.output)
    score_flight_stream(
        source_dir,
        _load_side_tables(spark, args),
        model,
        output_dir,
        _build_trigger_settings(args),
    )


def query(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run one of the ready-made queries."""
    result = all_queries()[args.query](spark, args.data)
    return Output(Folder(spark, args.save)).replace(result) if args.save else result


def export(spark: SparkSession, args: Namespace) -> None:
    """Copy the current rows of an output to a new, plain Parquet or CSV folder that any tool can read."""
    export_output(Folder(spark, args.stored), Folder(spark, args.target), args.part)


def _read_stored_summaries(spark: SparkSession, args: Namespace) -> DataFrame | None:
    return (
        daily_summaries.daily_output(Folder(spark, args.summaries)).read()
        if args.summaries
        else None
    )


def _load_side_tables(spark: SparkSession, args: Namespace) -> SideTables:
    return Inputs(spark, args.data).side_tables(_read_stored_summaries(spark, args))


def _load_flights_and_side_tables(
    spark: SparkSession, args: Namespace
) -> tuple[DataFrame, SideTables]:
    return Inputs(spark, args.data).table("flights"), _load_side_tables(spark, args)


def _build_forest_settings(args: Namespace) -> ForestSettings:
    params = {
        name: getattr(args, name)
        for name in ("trees", "max_depth", "split_candidates", "max_train_rows")
    }
    return ForestSettings(**params)


def _build_estimates_file(spark: SparkSession, args: Namespace) -> EstimatesFile:
    return EstimatesFile(
        Folder(spark, args.output), args.name, args.version, args.run_id
    )


def _build_trigger_settings(args: Namespace) -> Pace:
    return Pace(args.files_per_batch, args.interval)


_ARGUMENTS = {
    "points": {
        "help": "position reports: a Parquet table, or a folder of YYYY-MM-DD.parquet files"
    },
    "archive": {"help": "folder of YYYY-MM-DD.csv summaries"},
    "lists": {"nargs": "+", "help": "CSV flight lists, labelled or not"},
    "data": {"help": "folder of input tables"},
    "models": {"help": "folder of saved models"},
    "version": {"help": "name of the model version"},
    "work": {"help": "folder for the stages' outputs; give the same one to resume"},
    "output": {"help": "folder for the result"},
    "table": {"choices": list(_WATCHED_TABLES)},
    "source": {"help": "folder in which the Parquet files arrive"},
    "query": {
        "choices": sorted(all_queries()),
        "metavar": "query",
        "help": "one of: %(choices)s",
    },
    "stored": {"help": "folder that another command wrote"},
    "target": {"help": "new folder; CSV if its name ends in .csv"},
    "--part": {"help": "which table, if the output has several, e.g. features"},
    "--days": {
        "nargs": "+",
        "type": date.fromisoformat,
        "metavar": "YYYY-MM-DD",
        "help": "default: all days",
    },
    "--skip-archived": {
        "metavar": "FOLDER",
        "help": "also count days with a YYYY-MM-DD.csv here as done",
    },
    "--summaries": {
        "metavar": "FOLDER",
        "help": "use these stored daily summaries for the position reports",
    },
    "--usable": {
        "metavar": "FOLDER",
        "help": "also store one row per flight here, e.g. DATA/flights.parquet",
    },
    "--trees": {"type": int, "default": ForestSettings.trees},
    "--max-depth": {"type": int, "default": ForestSettings.max_depth},
    "--split-candidates": {"type": int, "default": ForestSettings.split_candidates},
    "--max-train-rows": {
        "type": int,
        "default": ForestSettings.max_train_rows,
        "help": "bounds the model's size",
    },
    "--count-new-traffic": {
        "action": "store_true",
        "help": "count airport traffic on days the model has not seen",
    },
    "--name": {
        "default": "estimates",
        "help": "first part of the estimates file's name",
    },
    "--run-id": {"required": True, "help": "last part of the estimates file's name"},
    "--single-part": {
        "action": "store_true",
        "help": "write the estimates as one part file",
    },
    "--files-per-batch": {"type": int, "default": Pace.files_per_batch},
    "--interval": {
        "help": "keep running and look for files this often, e.g. '5 minutes'"
    },
    "--save": {"metavar": "FOLDER", "help": "store the whole result as Parquet"},
}

_FOREST_OPTIONS = "--trees --max-depth --split-candidates --max-train-rows"
_COMMANDS = {
    summarize_days: "points output --days",
    catch_up: "points output --skip-archived",
    summarize_flights: "points output --days",
    combine: "archive output --summaries",
    load_flights: "lists output --usable",
    cluster: "data output",
    prepare: "data output --summaries",
    features: "data output --summaries",
    train: f"data models version --summaries {_FOREST_OPTIONS}",
    compare: f"data models version --summaries {_FOREST_OPTIONS}",
    importances: "models",
    diagnose: "models version output",
    score: "data models version output --name --run-id --single-part --summaries --count-new-traffic",
    run_all: f"data work version output --name --run-id {_FOREST_OPTIONS}",
    watch: "table source output --files-per-batch --interval",
    watch_estimates: "source data models version output --summaries --files-per-batch --interval",
    query: "query data --save",
    export: "stored target --part",
}


def build_parser() -> ArgumentParser:
    """Build the argument parser, with one subparser per command."""
    parser = ArgumentParser(
        prog="skyheft",
        description="Flight trajectory analytics and take-off weight estimation.",
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for handler, arg_names in _COMMANDS.items():
        subparser = subparsers.add_parser(
            handler.__name__.replace("_", "-"),
            help=handler.__doc__,
            description=handler.__doc__,
        )
        subparser.set_defaults(run=handler)
        for name in arg_names.split():
            subparser.add_argument(name, **_ARGUMENTS[name])
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run a command and show the first rows of its report, if it returns one."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("skyheft").setLevel(logging.INFO)
    report = args.run(SparkSession.getActiveSession() or create_session(), args)
    if report is not None:
        report.show(_MAX_DISPLAY_ROWS, truncate=False)
