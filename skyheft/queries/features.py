"""Queries for each feature group and for the full feature table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from skyheft.features import derived, enrichment
from skyheft.features.coverage import estimate_cross_cardinality
from skyheft.features.encoding import NUMERIC_INPUTS
from skyheft.features.feature_set import FeatureSet
from skyheft.features.interactions import (
    CROSSES,
    INTERACTIONS,
    PRODUCTS,
    with_interactions,
)
from skyheft.features.preparation import FLIGHT_NUMERIC_COLUMNS
from skyheft.features.table import build_features
from skyheft.features.tracks import build_trajectory_features
from skyheft.features.weight_lines import (
    REGRESSION_COLUMNS,
    fit_weight_regressions_on_complete_flights,
    with_regression_estimate,
)
from skyheft.operators.binning import compute_histograms
from skyheft.operators.categories import CategoryLevels
from skyheft.operators.columns import project
from skyheft.operators.joins import materialize_lookup
from skyheft.operators.quantiles import approximate_quantiles
from skyheft.plans.feature_tables import write_feature_table
from skyheft.plans.inputs import Inputs
from skyheft.sources.scratch import scratch_folder, materialize
from skyheft.sources.tables import read_table


def time_and_calendar_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute time-of-day, peak-hour, weekday, week and month features for each flight."""
    return _compute_features(
        read_table(spark, data_dir, "flights"), derived.CALENDAR_FEATURES
    )


def flight_numeric_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute ratios, logarithms, squares and roots of each flight's distance, duration and taxi time."""
    return _compute_features(
        read_table(spark, data_dir, "flights"), derived.NUMERIC_FEATURES
    )


def relative_distance_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each flight's distance and velocity relative to the mean for its aircraft type and airline."""
    return _compute_features(
        read_table(spark, data_dir, "flights"), derived.RELATIVE_DISTANCE_FEATURES
    )


def airport_traffic_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute same-day traffic at each flight's departure and arrival airports."""
    return _compute_features(
        read_table(spark, data_dir, "flights"), derived.AIRPORT_TRAFFIC_FEATURES
    )


def equal_width_buckets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bin taxi time, log distance, and distance relative to route and type into ten equal-width buckets."""
    return _compute_features(
        read_table(spark, data_dir, "flights"), derived.EQUAL_WIDTH_BUCKETS
    )


def distance_and_duration_buckets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bin distance, duration and velocity into fixed-width buckets, separating out outliers."""
    return _compute_features(
        read_table(spark, data_dir, "flights"), derived.LENGTH_BUCKETS
    )


def linear_weight_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each flight's weight by per-type regression, adding power, product and goodness-of-fit features."""
    features_df = with_interactions(
        derived.REGRESSION_FEATURES.add_to(_linear_predictions(spark, data_dir)),
        PRODUCTS,
    )
    *power_columns, fit_quality_column = derived.REGRESSION_FEATURES.features
    return features_df.select(
        "flight_id", *REGRESSION_COLUMNS, *power_columns, *PRODUCTS, fit_quality_column
    )


def predicted_weight_deciles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each flight's linear weight prediction to a decile."""
    return derived.REGRESSION_DECILE_FEATURES.add_to(
        _linear_predictions(spark, data_dir).select("flight_id", "lm_predicted_tow")
    )


def trajectory_derived_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive range, power, time-fraction and bucket features for each flight with trajectory data."""
    inputs = Inputs(spark, data_dir)
    return build_trajectory_features(inputs.table("flights"), inputs.points())


def category_crosses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build feature crosses of each flight's aircraft, operator, route, distance and calendar categories."""
    inputs = Inputs(spark, data_dir)
    flights = enrichment.with_aircraft_cluster(
        inputs.table("flights"), inputs.table("aircraft_clusters")
    )
    crosses = [
        "interaction_aircraft_type_airline",
        "interaction_aircraft_type_adep",
        "interaction_adep_ades",
        "interaction_adep_ades_airline",
        "interaction_country_code_ades_country_code_adep",
        "interaction_aircraft_type_cluster_airline",
        "interaction_aircraft_type_cluster_month_of_year",
        "interaction_aircraft_type_month_of_year",
        "interaction_aircraft_type_distance_category",
        "interaction_aircraft_family_distance_category",
    ]
    base_features_df = (
        derived.CALENDAR_FEATURES | derived.CODE_FEATURES | derived.HAUL_FEATURES
    ).add_to(flights)
    return with_interactions(base_features_df, crosses).select("flight_id", *crosses)


def encode_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save category levels on labelled flights, then ordinal-encode the categories and their crosses."""
    categories = [["aircraft_type"], ["airline"], ["adep"], ["ades"]]
    crosses = [
        ["aircraft_type", "airline"],
        ["adep", "ades"],
        ["adep", "ades", "airline"],
    ]
    column_groups = [*categories, *crosses, ["taxiout_time", "flown_distance"]]
    flights = read_table(spark, data_dir, "flights")
    output_dir = scratch_folder(spark, "levels")
    levels = CategoryLevels.fit(
        flights.filter("tow IS NOT NULL"),
        {name for columns in column_groups for name in columns},
    )
    levels.save(output_dir)
    code_exprs = {
        f"{'_'.join(columns)}_code": levels.cross_code(columns)
        for columns in column_groups
    }
    return project(levels.with_codes(flights), ["flight_id"], code_exprs)


def build_feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the feature table for labelled and unlabelled flights, plus the artifacts needed to score new ones."""
    inputs = Inputs(spark, data_dir)
    feature_table = build_features(inputs.table("flights"), inputs.side_tables())
    return write_feature_table(feature_table, scratch_folder(spark, "features")).select(
        "flight_id",
        "offblock_time_of_day",
        "week_of_year",
        "is_domestic",
        "aircraft_family",
        "log_flown_velocity",
        "taxiout_to_flight_duration_sqrt",
        "distance_category",
        "distance_bucket",
        "relative_distance_aircraft_type_airline",
        "relative_distance_adep_ades",
        "departure_traffic",
        "arrival_traffic_bucket",
        "flown_distance_over_great_circle",
        "great_circle_distance_bucket",
        "log_median_altitude",
        "pct_total_time_ascent",
        "avg_humidity_bucket",
        "flown_distance_pct_range",
        "predicted_tow_category",
        "log_lm_predicted_tow",
        "r_squared_category",
    )


def build_interaction_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build all 110 interaction features per flight: 106 categorical crosses and four numeric products."""
    inputs = Inputs(spark, data_dir)
    feature_table = build_features(inputs.table("flights"), inputs.side_tables())
    return with_interactions(feature_table.rows, CROSSES).selectExpr(
        "flight_id", *INTERACTIONS
    )


def feature_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute histograms of the numeric flight and aircraft features, in long format."""
    inputs = Inputs(spark, data_dir)
    flights = enrichment.with_aircraft_specs(
        inputs.table("flights"), inputs.table("aircraft_specs")
    )
    columns = {
        name: name for name in (*FLIGHT_NUMERIC_COLUMNS, *enrichment.SPEC_COLUMNS)
    }
    feature_exprs = {
        **columns,
        "flown_velocity": derived.VELOCITY,
        **derived.AIRCRAFT_FEATURES.features,
    }
    return compute_histograms(flights, feature_exprs, "flight_count").withColumnRenamed(
        "name", "feature_name"
    )


def model_input_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute histograms of all numeric model inputs after cleaning and imputation."""
    inputs = Inputs(spark, data_dir)
    numeric_df = materialize(
        build_features(inputs.table("flights"), inputs.side_tables()).rows.selectExpr(
            *NUMERIC_INPUTS
        )
    )
    histograms_df = compute_histograms(
        numeric_df, {name: name for name in NUMERIC_INPUTS}, "flight_count"
    )
    return histograms_df.withColumnRenamed("name", "feature_name")


def approx_fit_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate deciles and outlier caps of numeric flight columns in one pass, for imputation and bucketing."""
    feature_exprs = {
        **{name: name for name in FLIGHT_NUMERIC_COLUMNS},
        "flown_velocity": derived.VELOCITY,
        "flight_minus_taxiout_duration": derived.MINUTES_AFTER_TAXI,
    }
    return approximate_quantiles(
        read_table(spark, data_dir, "flights"),
        feature_exprs,
        [*range(100, 1000, 100), 999],
    )


def approx_cross_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the cardinality of each cross of raw columns, to detect those that are nearly unique per flight."""
    crosses = [
        ("aircraft_type", "airline"),
        ("aircraft_type", "adep"),
        ("aircraft_type", "ades"),
        ("adep", "airline"),
        ("ades", "airline"),
        ("adep", "ades"),
        ("adep", "ades", "airline"),
        ("country_code_ades", "country_code_adep"),
        ("taxiout_time", "flown_distance"),
    ]
    return estimate_cross_cardinality(read_table(spark, data_dir, "flights"), crosses)


def _compute_features(flights: DataFrame, feature_set: FeatureSet) -> DataFrame:
    return feature_set.add_to(flights).select("flight_id", *feature_set.features)


def _linear_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    flights = read_table(spark, data_dir, "flights")
    specs = read_table(spark, data_dir, "aircraft_specs")
    return with_regression_estimate(
        flights,
        materialize_lookup(fit_weight_regressions_on_complete_flights(flights, specs)),
    )
