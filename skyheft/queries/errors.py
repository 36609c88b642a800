"""Error analysis queries for the baseline weight regressions, fitted per aircraft type.

``plans.diagnosis`` produces the same reports for a trained random forest.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from skyheft.features import derived
from skyheft.features.enrichment import with_aircraft_cluster
from skyheft.features.interactions import with_interactions
from skyheft.features.preparation import FLIGHT_NUMERIC_COLUMNS
from skyheft.features.routes import with_direct_routes
from skyheft.modelling import baselines, evaluation
from skyheft.plans.inputs import Inputs
from skyheft.sources.scratch import materialize
from skyheft.sources.tables import read_table


def holdout_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute overall error metrics on a deterministic 80/20 holdout split."""
    return baselines.evaluate_baseline_on_holdout(
        read_table(spark, data_dir, "flights")
    )


def prediction_summary_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report count, mean prediction and mean distance of unlabelled flights per type, as a pre-delivery check."""
    return evaluation.summarize_predictions(
        baselines.predict_unlabelled(read_table(spark, data_dir, "flights"))
    )


def error_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute error metrics by aircraft type, cluster, airline, airport and country."""
    clustered_df = with_aircraft_cluster(
        _baseline_residuals(spark, data_dir),
        read_table(spark, data_dir, "aircraft_clusters"),
    )
    interactions_df = with_interactions(
        clustered_df, ["interaction_aircraft_type_cluster_airline"]
    )
    return evaluation.error_by_slice(interactions_df, evaluation.CATEGORY_SLICES)


def error_by_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute error metrics by weekday, week and month."""
    return evaluation.error_by_slice(
        derived.CALENDAR_FEATURES.add_to(_baseline_residuals(spark, data_dir)),
        evaluation.CALENDAR_SLICES,
    )


def error_by_flight_length(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute error metrics by buckets of flown distance, great-circle distance, duration and velocity."""
    inputs = Inputs(spark, data_dir)
    flights = inputs.table("flights").select(
        "flight_id", "adep", "ades", "aircraft_type", *FLIGHT_NUMERIC_COLUMNS, "tow"
    )
    routes_df = materialize(
        with_direct_routes(flights, inputs.table("airports"), inputs.points())
    )
    bucketed_df = (
        derived.NUMERIC_FEATURES | derived.LENGTH_BUCKETS | derived.ROUTE_FEATURES
    ).add_to(routes_df)
    return evaluation.error_by_slice(
        baselines.line_residuals(bucketed_df), evaluation.LENGTH_SLICES
    )


def worst_residuals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most overpredicted and ten most underpredicted flights per aircraft type."""
    return evaluation.worst_residuals(_baseline_residuals(spark, data_dir))


def residual_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a 50-bin histogram of the residuals."""
    return evaluation.residual_histogram(_baseline_residuals(spark, data_dir))


def residuals_by_fitted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize residuals by predicted weight to check for bias and heteroscedasticity."""
    return evaluation.residuals_by_fitted(_baseline_residuals(spark, data_dir))


def residuals_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize residuals by day to check for drift."""
    return evaluation.residuals_by_day(_baseline_residuals(spark, data_dir))


def residual_normal_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare residual quantiles with those of a normal distribution, as in a Q-Q plot."""
    return evaluation.residual_normal_quantiles(_baseline_residuals(spark, data_dir))


def residual_box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute residual quartiles, whiskers and outlier counts per aircraft type."""
    return evaluation.residual_box_stats(_baseline_residuals(spark, data_dir))


def _baseline_residuals(spark: SparkSession, data_dir: str) -> DataFrame:
    return baselines.line_residuals(read_table(spark, data_dir, "flights"))
