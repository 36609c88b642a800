"""Read the jobs' input tables from a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from skyheft.features.preparation import SideTables
from skyheft.features.summaries import union_summaries
from skyheft.session import run_concurrently
from skyheft.sources import schemas
from skyheft.sources.files import Folder
from skyheft.sources.points import read_points
from skyheft.sources.scratch import materialize
from skyheft.sources.summary_files import SummaryArchive, read_summary_lines
from skyheft.sources.tables import read_table
from skyheft.trajectories.summary import (
    DAILY_FLIGHT_KEYS,
    MEASURE_NAMES,
    summarize_trajectories,
)

LOOKUPS = ("aircraft_specs", "aircraft_clusters", "airports")
_FILE_SUFFIXES = ("", ".parquet", ".csv")


class Inputs:
    """Reader for the input tables in a data folder.

    The folder contains ``flights``, ``aircraft_specs``, ``aircraft_clusters`` and ``airports`` as Parquet
    or CSV; position reports as ``trajectory_points.parquet`` or as daily files in ``trajectories/``;
    and, optionally, archived summaries as ``summary_csv_lines.parquet`` or in ``summaries/``.
    """

    def __init__(self, spark: SparkSession, data_dir: str) -> None:
        self.folder = Folder(spark, data_dir)

    def table(self, name: str) -> DataFrame:
        """Read one of the declared input tables by name."""
        return read_table(self.folder.spark, self.folder.path, name)

    @property
    def points_folder(self) -> Folder:
        """The location of the position reports."""
        return self.folder / (
            "trajectories"
            if self.folder.holds("trajectories")
            else "trajectory_points.parquet"
        )

    def points(self) -> DataFrame:
        """Read all position reports."""
        return read_points(self.points_folder)

    def summary_lines(self) -> DataFrame:
        """Read the archived summary lines, or return an empty DataFrame if there is no archive."""
        if self.folder.holds("summary_csv_lines.parquet"):
            return self.table("summary_csv_lines")
        if self.folder.holds("summaries"):
            return read_summary_lines(self.folder / "summaries")
        return self.folder.spark.createDataFrame(
            [], schemas.to_ddl(schemas.TABLES["summary_csv_lines"])
        )

    def daily_summaries(self, computed_df: DataFrame | None = None) -> DataFrame:
        """Union the computed and archived daily summaries, recomputing the former unless ``computed_df`` is given."""
        summary_dfs = run_concurrently(
            self.folder.spark,
            lambda: (
                summarize_trajectories(self.points(), DAILY_FLIGHT_KEYS)
                if computed_df is None
                else computed_df
            ),
            lambda: SummaryArchive(self.summary_lines()).table(MEASURE_NAMES),
        )
        return union_summaries(*summary_dfs)

    def lookups(self) -> list[DataFrame]:
        """Read the aircraft specification, aircraft cluster and airport lookup tables."""
        return [self.table(name) for name in LOOKUPS]

    def fingerprint(self, *table_names: str) -> str:
        """Return a fingerprint that changes whenever any file of the given tables changes, in any supported format."""
        paths = self.folder.find(
            "{"
            + ",".join(
                f"{name}{suffix}" for name in table_names for suffix in _FILE_SUFFIXES
            )
            + "}"
        )
        return " ".join(
            f"{path}:{digest}"
            for path in paths
            for digest in (self.folder / path).fingerprints().values()
        )

    def side_tables(self, computed_df: DataFrame | None = None) -> SideTables:
        """Load the tables joined to flights. Pass saved daily summaries to avoid reading the position reports."""
        return SideTables(
            materialize(
                self.daily_summaries(computed_df), "summaries", dictionary=False
            ),
            *self.lookups(),
        )
