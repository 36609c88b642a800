"""Jobs that build input tables for a data folder: the combined flight list and the aircraft clusters."""

from __future__ import annotations

from pyspark.sql import DataFrame

from skyheft.modelling.aircraft_types import cluster_types, profile_types
from skyheft.sources.files import Folder
from skyheft.sources.flight_lists import parse_flight_lines
from skyheft.sources.outputs import Output
from skyheft.sources.scratch import checkpoint

_CLUSTER_COLUMNS = (
    "aircraft_type",
    "aircraft_type_cluster",
    "median_tow",
    "median_flown_distance",
    "flight_count",
)


def write_flight_list(lines_df: DataFrame, output: Folder) -> DataFrame:
    """Parse the lines of labelled and unlabelled CSV flight lists and write them as one typed table."""
    return Output(output).replace(parse_flight_lines(lines_df))


def write_type_clusters(
    flights_df: DataFrame, output: Folder, num_clusters: int = 5
) -> DataFrame:
    """Cluster the aircraft types and write the lookup table as CSV, ordered by cluster."""
    lookup_df = checkpoint(
        cluster_types(profile_types(flights_df), num_clusters).select(*_CLUSTER_COLUMNS)
    )
    Output(output).replace_with_csv(
        lookup_df.orderBy("aircraft_type_cluster", "aircraft_type")
    )
    return lookup_df
