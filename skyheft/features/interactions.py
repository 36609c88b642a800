"""The 110 interaction features: 106 feature crosses of two or three columns, and four numeric products."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame

from skyheft.functions.categories import cross_label
from skyheft.functions.numeric import product
from skyheft.operators.columns import with_columns


def _define_cross(
    *operands: str, name: str | None = None
) -> tuple[str, tuple[str, ...]]:
    return f"interaction_{name or '_'.join(operands)}", operands


# Input columns of each feature cross, least significant first. The feature name is built from the
# column names unless it is overridden to preserve an established name.
_CROSS_DEFINITIONS = (
    _define_cross("aircraft_type_cluster", "log_great_circle_distance_adep_ades"),
    _define_cross("aircraft_type_cluster", "log_flown_distance"),
    _define_cross("aircraft_type_cluster", "log_flight_duration"),
    _define_cross("aircraft_type_cluster", "flown_distance_squared"),
    _define_cross("aircraft_type_cluster", "cruise_duration"),
    _define_cross(
        "airline", "aircraft_type_cluster", name="aircraft_type_cluster_airline"
    ),
    _define_cross("adep", "aircraft_type_cluster", name="aircraft_type_cluster_adep"),
    _define_cross("ades", "aircraft_type_cluster", name="aircraft_type_cluster_ades"),
    _define_cross(
        "distance_bucket",
        "aircraft_type_cluster",
        name="aircraft_type_cluster_distance_bucket",
    ),
    _define_cross("aircraft_type_cluster", "flown_velocity_bucket"),
    _define_cross("aircraft_type_cluster", "median_altitude"),
    _define_cross("aircraft_type_cluster", "log_median_altitude"),
    _define_cross("aircraft_type_cluster", "p25_altitude"),
    _define_cross("aircraft_type_cluster", "max_altitude"),
    _define_cross(
        "total_time_ascent",
        "aircraft_type_cluster",
        name="aircraft_type_cluster_total_time_ascent",
    ),
    _define_cross(
        "total_time_descent",
        "aircraft_type_cluster",
        name="aircraft_type_cluster_total_time_descent",
    ),
    _define_cross(
        "total_time_climb_4",
        "aircraft_type_cluster",
        name="aircraft_type_cluster_total_time_climb_4",
    ),
    _define_cross(
        "percentage_time_climb_4",
        "aircraft_type_cluster",
        name="aircraft_type_cluster_percentage_time_climb_4",
    ),
    _define_cross("aircraft_type_cluster", "month_of_year"),
    _define_cross("aircraft_type_cluster", "country_code_ades"),
    _define_cross("aircraft_type_cluster", "log_flown_velocity"),
    _define_cross("aircraft_family", "distance_category"),
    _define_cross("aircraft_type_cluster", "product_departure_traffic_arrival_traffic"),
    _define_cross(
        "distance_bucket",
        "aircraft_type",
        "aircraft_type",
        name="aircraft_type_distance_bucket_airline",
    ),
    _define_cross(
        "distance_bucket", "aircraft_type", name="aircraft_type_distance_bucket"
    ),
    _define_cross(
        "flight_minus_taxiout_duration_bucket",
        "aircraft_type",
        name="aircraft_type_flight_minus_taxiout_duration_bucket",
    ),
    _define_cross("aircraft_type", "flown_velocity_bucket"),
    _define_cross("aircraft_type", "median_altitude"),
    _define_cross(
        "aircraft_type",
        "pct_max_flown_distance_by_aircraft_type",
        name="aircraft_type_pct_max_distance_flown_by_aircraft_type",
    ),
    _define_cross("aircraft_type", "altitude_range_bucket"),
    _define_cross("aircraft_type", "groundspeed_range_bucket"),
    _define_cross("aircraft_type", "elevation_ft_adep"),
    _define_cross("aircraft_type", "country_code_adep"),
    _define_cross("aircraft_type", "country_code_ades"),
    _define_cross("aircraft_type", "airline"),
    _define_cross("aircraft_type", "adep"),
    _define_cross("aircraft_type", "ades"),
    _define_cross("aircraft_type", "aircraft_family"),
    _define_cross("aircraft_type", "taxiout_time_bucket"),
    _define_cross("aircraft_type", "month_of_year"),
    _define_cross("aircraft_type", "offblock_time_of_day"),
    _define_cross("aircraft_type", "offblock_is_peak"),
    _define_cross("aircraft_type", "total_time_ascent_bucket"),
    _define_cross("aircraft_type", "total_time_descent_bucket"),
    _define_cross("aircraft_type", "departure_traffic_bucket"),
    _define_cross("aircraft_type", "distance_category"),
    _define_cross("aircraft_type", "product_departure_traffic_arrival_traffic"),
    _define_cross(
        "aircraft_type", "lm_predicted_tow", name="aircraft_type_predicted_tow"
    ),
    _define_cross("airline", "aircraft_type"),
    _define_cross("distance_bucket", "airline", name="airline_distance_bucket"),
    _define_cross("distance_category", "airline", name="airline_distance_category"),
    _define_cross(
        "flight_minus_taxiout_duration_bucket",
        "airline",
        name="airline_flight_minus_taxiout_duration_bucket",
    ),
    _define_cross(
        "distance_bucket", "offblock_time_of_day", name="airline_offblock_time_of_day"
    ),
    _define_cross("airline", "product_departure_traffic_arrival_traffic"),
    _define_cross("adep", "airline"),
    _define_cross("adep", "aircraft_type"),
    _define_cross("adep", "month_of_year"),
    _define_cross("adep", "ades"),
    _define_cross("adep", "ades", "airline"),
    _define_cross("adep", "distance_bucket"),
    _define_cross("adep", "flown_distance_squared"),
    _define_cross("ades", "airline"),
    _define_cross("ades", "aircraft_type"),
    _define_cross("ades", "month_of_year"),
    _define_cross("country_code_ades", "country_code_adep"),
    _define_cross(
        "country_code_ades",
        "distance_bucket",
        name="country_code_ades_flown_distance_bucket",
    ),
    _define_cross("country_code_ades", "flown_distance_squared"),
    _define_cross("day_of_week", "departure_traffic"),
    _define_cross(
        "month_of_year",
        "aircraft_type_cluster",
        "distance_bucket",
        name="month_of_year_aircraft_type_cluster_flown_distance_bucket",
    ),
    _define_cross("distance_bucket", "offblock_time_of_day"),
    _define_cross("great_circle_distance_bucket", "aircraft_type_cluster"),
    _define_cross("great_circle_distance_bucket", "aircraft_type"),
    _define_cross("great_circle_distance_bucket", "flown_velocity_bucket"),
    _define_cross("great_circle_distance_bucket", "country_code_ades"),
    _define_cross("great_circle_distance_bucket", "median_altitude"),
    _define_cross("log_great_circle_distance_adep_ades", "log_median_altitude"),
    _define_cross("distance_category", "median_groundspeed"),
    _define_cross("total_time_ascent", "aircraft_type"),
    _define_cross("total_time_descent", "aircraft_type"),
    _define_cross("altitude_range_bucket", "distance_bucket"),
    _define_cross(
        "groundspeed_range_bucket",
        "distance_bucket",
        name="groundspeed_range_distance_bucket",
    ),
    _define_cross("taxiout_time", "flown_distance"),
    _define_cross("taxiout_time", "great_circle_distance_adep_ades"),
    _define_cross("log_flown_distance", "offblock_time_of_day"),
    _define_cross("total_time_ascent", "offblock_is_peak"),
    _define_cross("month_of_year", "log_flown_distance"),
    _define_cross("headwind_tailwind_bucket", "altitude_range_bucket"),
    _define_cross("avg_humidity_bucket", "total_time_ascent_bucket"),
    _define_cross("oew", "flown_distance"),
    _define_cross(
        "mtow_oew_diff", "distance_bucket", name="mtw_oew_diff_distance_bucket"
    ),
    _define_cross("country_code_adep", "elevation_ft_adep"),
    _define_cross("country_code_ades", "elevation_ft_ades"),
    _define_cross("departure_traffic", "distance_category"),
    _define_cross("log_flown_distance_bucket", "altitude_range_bucket"),
    _define_cross("offblock_time_of_day", "log_flown_distance_bucket"),
    _define_cross("flight_duration", "day_of_week"),
    _define_cross("flight_duration", "is_weekend"),
    _define_cross("offblock_is_peak", "month_of_year"),
    _define_cross("day_of_week", "arrival_time_of_day"),
    _define_cross("week_of_year", "offblock_time_of_day"),
    _define_cross("total_time_ascent", "is_weekend"),
    _define_cross("month_of_year", "percentage_time_climb_4"),
    _define_cross("avg_humidity_bucket", "flight_duration"),
    _define_cross("departure_traffic_bucket", "arrival_traffic_bucket"),
    _define_cross(
        "aircraft_type", "lm_predicted_tow_r_squared", name="aircraft_type_r_squared"
    ),
    _define_cross("r_squared_category", "predicted_tow_category"),
)
CROSSES = dict(_CROSS_DEFINITIONS)

# Input columns of each product feature.
PRODUCTS = {
    "interaction_flight_duration_predicted_tow": (
        "flight_duration",
        "lm_predicted_tow",
    ),
    "interaction_flown_distance_predicted_tow": ("flown_distance", "lm_predicted_tow"),
    "interaction_flown_distance_r_squared": (
        "flown_distance",
        "lm_predicted_tow_r_squared",
    ),
    "interaction_taxiout_time_r_squared": (
        "taxiout_time",
        "lm_predicted_tow_r_squared",
    ),
}

INTERACTIONS = {**CROSSES, **PRODUCTS}


def with_interactions(
    features: DataFrame, names: Iterable[str] = INTERACTIONS
) -> DataFrame:
    """Add the named interaction features. Crosses are formatted as 'a.b' and are null if any operand is null."""
    return with_columns(
        features,
        {
            name: (
                cross_label(*CROSSES[name])
                if name in CROSSES
                else product(*PRODUCTS[name])
            )
            for name in names
        },
    )
