"""Queries that load, enrich, clean and profile the flight list."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from skyheft.features import derived, enrichment, preparation, routes
from skyheft.features.coverage import compute_join_coverage
from skyheft.features.tracks import impute_flight_numeric_columns
from skyheft.features.weight_lines import fit_weight_regressions_on_complete_flights
from skyheft.modelling import aircraft_types
from skyheft.operators.binning import compute_histograms
from skyheft.operators.categories import collapse_rare, fit_common_values
from skyheft.plans.feature_tables import write_prepared_flights
from skyheft.plans.input_tables import write_flight_list, write_type_clusters
from skyheft.plans.inputs import Inputs
from skyheft.sources.scratch import scratch_folder, materialize
from skyheft.sources.tables import read_table


def load_flight_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the raw CSV flight lists into one typed table, flagging invalid lines."""
    return write_flight_list(
        read_table(spark, data_dir, "flight_csv_lines"),
        scratch_folder(spark, "flight-list"),
    )


def enrich_aircraft(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each flight with its aircraft type's weights, range and cluster."""
    inputs = Inputs(spark, data_dir)
    flights = enrichment.with_aircraft_specs(
        inputs.table("flights"), inputs.table("aircraft_specs")
    )
    flights = enrichment.with_aircraft_cluster(
        flights, inputs.table("aircraft_clusters")
    )
    return derived.AIRCRAFT_FEATURES.add_to(flights).select(
        "flight_id",
        "aircraft_type",
        *enrichment.SPEC_COLUMNS,
        "aircraft_type_cluster",
        *derived.AIRCRAFT_FEATURES.features,
    )


def enrich_airports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each flight with the coordinates and elevation of its departure and arrival airports."""
    fields = ("latitude", "longitude", "elevation_ft")
    airport_columns = [
        f"{field}_{role}" for role in enrichment.AIRPORT_ROLES for field in fields
    ]
    enriched_df = enrichment.with_airports(
        read_table(spark, data_dir, "flights"), read_table(spark, data_dir, "airports")
    )
    return enriched_df.select("flight_id", *enrichment.AIRPORT_ROLES, *airport_columns)


def route_geometry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each flight's great-circle distance, detour ratio and elevation difference."""
    inputs = Inputs(spark, data_dir)
    flights = inputs.table("flights").select(
        "flight_id", "adep", "ades", "flown_distance"
    )
    routes_df = routes.with_direct_routes(
        flights, inputs.table("airports"), inputs.points()
    ).drop("adep", "ades")
    return derived.ROUTE_FEATURES.add_to(materialize(routes_df)).drop("flown_distance")


def top_detours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten flights with the highest ratio of flown to great-circle distance between their airports."""
    inputs = Inputs(spark, data_dir)
    return routes.get_top_detours(inputs.table("flights"), inputs.table("airports"))


def detour_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a histogram of the ratio of flown to great-circle distance between the airports."""
    inputs = Inputs(spark, data_dir)
    detours_df = routes.compute_detours(
        inputs.table("flights"), inputs.table("airports")
    )
    return compute_histograms(
        detours_df, {"detour": "flown_distance_over_great_circle"}, "flight_count"
    ).drop("name")


def impute_flight_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing values in the main numeric flight columns and correct too-short trajectory distances."""
    inputs = Inputs(spark, data_dir)
    return impute_flight_numeric_columns(
        inputs.table("flights"), inputs.table("aircraft_specs"), inputs.points()
    )


def collapse_rare_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each flight's codes with rare airlines, types, airports and countries collapsed into one label."""
    flights = read_table(spark, data_dir, "flights").select(
        "flight_id", *preparation.RARE_THRESHOLDS
    )
    common_values = fit_common_values(flights, preparation.RARE_THRESHOLDS)
    return derived.CODE_FEATURES.add_to(
        collapse_rare(
            flights, common_values, preparation.RARE_THRESHOLDS, preparation.RARE
        )
    )


def prepare_flight_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join flights with aircraft, summaries and airports, then clean, impute, collapse rare categories and write."""
    inputs = Inputs(spark, data_dir)
    prepared_df = write_prepared_flights(
        inputs.table("flights"), inputs.side_tables(), scratch_folder(spark, "prepared")
    )
    return prepared_df.select(
        "flight_id",
        "adep",
        "country_code_ades",
        "aircraft_type",
        "airline",
        "flight_duration",
        "flown_distance",
        "tow",
        "mtow",
        "lm_predicted_tow",
        "lm_predicted_tow_r_squared",
        "total_time_climb_na",
        "great_circle_distance",
        "median_altitude",
        "avg_humidity",
        "max_acceleration",
        "climb_distance",
        "aircraft_type_cluster",
        "latitude_adep",
        "elevation_ft_ades",
        "great_circle_distance_adep_ades",
        "adep_ades_elevation_ft_diff",
    )


def input_coverage_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report unmatched flights per day for each join."""
    inputs = Inputs(spark, data_dir)
    return compute_join_coverage(
        inputs.table("flights"),
        inputs.points(),
        inputs.summary_lines(),
        *inputs.lookups(),
    )


def aircraft_type_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each aircraft type by flight count, operator count, distance, velocity and take-off weight."""
    return aircraft_types.profile_types(read_table(spark, data_dir, "flights")).select(
        "aircraft_type",
        "flight_count",
        "distinct_operators",
        "median_flown_distance",
        "min_flown_distance",
        "max_flown_distance",
        "median_flown_velocity",
        "max_flown_velocity",
        "median_tow",
        "p25_tow",
    )


def approx_type_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate operator counts and medians per aircraft type in a single pass."""
    return aircraft_types.approximate_type_profile(
        read_table(spark, data_dir, "flights")
    )


def cluster_aircraft_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group aircraft types into five clusters by usage profile and write the lookup table."""
    return write_type_clusters(
        read_table(spark, data_dir, "flights"),
        scratch_folder(spark, "aircraft-clusters"),
    )


def type_weight_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a linear regression of take-off weight on flown distance per aircraft type."""
    inputs = Inputs(spark, data_dir)
    return fit_weight_regressions_on_complete_flights(
        inputs.table("flights"), inputs.table("aircraft_specs")
    )
