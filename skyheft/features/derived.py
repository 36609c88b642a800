"""The 70 features derived from a prepared flight. Undefined values are null, never NaN or infinite."""

from __future__ import annotations

import math

from skyheft.features.feature_set import FeatureSet, GroupStatistic
from skyheft.functions import calendar
from skyheft.functions.binning import fixed_bin, step_bin
from skyheft.functions.numeric import (
    cube,
    difference,
    non_negative_difference,
    log1p,
    ratio,
    square_root,
    square,
)
from skyheft.operators.binning import CappedBins, EqualWidthBins, QuantileBins

# Bins for haul category (flown distance in nautical miles) and linear regression fit quality (R-squared).
DISTANCE_EDGES = (0, 1000, 2700, math.inf)
DISTANCE_LABELS = ("short", "medium", "long")
FIT_EDGES = (-math.inf, 0, 0.5, 0.7, 0.9, math.inf)
FIT_LABELS = ("Very Poor", "Poor", "Average", "Good", "Excellent")

# Bin widths in nautical miles, minutes, and nautical miles per minute.
DISTANCE_BIN_WIDTH = 500
DURATION_BIN_WIDTH = 30
VELOCITY_BIN_WIDTH = 0.5

# Assumed total climb and descent time per flight, in minutes.
CLIMB_AND_DESCENT_MINUTES = "30"

VELOCITY = ratio("flown_distance", "flight_duration")
MINUTES_AFTER_TAXI = non_negative_difference("flight_duration", "taxiout_time")
DETOUR_RATIO = ratio("flown_distance", "great_circle_distance_adep_ades")
_TAXI_SHARE = ratio("taxiout_time", "flight_duration")
_ALTITUDE_RANGE = difference("p75_altitude", "p25_altitude")
_SPEED_RANGE = difference("p75_groundspeed", "p25_groundspeed")

CALENDAR_FEATURES = FeatureSet(
    {
        "offblock_time_of_day": calendar.time_of_day("actual_offblock_time"),
        "offblock_is_peak": calendar.peak_flag("actual_offblock_time"),
        "arrival_time_of_day": calendar.time_of_day("arrival_time"),
        "arrival_is_peak": calendar.peak_flag("arrival_time"),
        "day_of_week": calendar.day_of_week("flight_date"),
        "is_weekend": calendar.is_weekend("flight_date"),
        "week_of_year": calendar.week_of_year("flight_date"),
        "month_of_year": calendar.month_of_year("flight_date"),
    }
)

# Expects rare codes to be collapsed already, so two rare countries compare equal and rare types share a family.
CODE_FEATURES = FeatureSet(
    {
        "is_domestic": "country_code_adep = country_code_ades",
        "aircraft_family": "left(aircraft_type, 3)",
    }
)

NUMERIC_FEATURES = FeatureSet(
    {
        "flown_velocity": VELOCITY,
        "cruise_duration": non_negative_difference(
            "flight_duration", CLIMB_AND_DESCENT_MINUTES
        ),
        "log_flight_duration": log1p("flight_duration"),
        "log_flown_distance": log1p("flown_distance"),
        "log_flown_velocity": log1p(VELOCITY),
        "flown_distance_squared": square("flown_distance"),
        "flown_distance_sqrt": square_root("flown_distance"),
        "flown_velocity_squared": square(VELOCITY),
        "flown_velocity_sqrt": square_root(VELOCITY),
        "taxiout_time_squared": square("taxiout_time"),
        "taxiout_to_flight_duration_ratio": _TAXI_SHARE,
        "taxiout_to_flight_duration_sqrt": square_root(_TAXI_SHARE),
    }
)

HAUL_FEATURES = FeatureSet(
    {"distance_category": fixed_bin("flown_distance", DISTANCE_EDGES, DISTANCE_LABELS)}
)

LENGTH_BUCKETS = HAUL_FEATURES | FeatureSet(
    {
        "distance_bucket": CappedBins("flown_distance", DISTANCE_BIN_WIDTH),
        "flight_minus_taxiout_duration_bucket": CappedBins(
            MINUTES_AFTER_TAXI, DURATION_BIN_WIDTH
        ),
        "flown_velocity_bucket": step_bin(VELOCITY, VELOCITY_BIN_WIDTH),
    }
)

RELATIVE_DISTANCE_FEATURES = FeatureSet(
    {
        "relative_distance_aircraft_type": ratio("flown_distance", "type_distance"),
        "relative_distance_airline": ratio("flown_distance", "airline_distance"),
        "relative_distance_aircraft_type_airline": ratio(
            "flown_distance", "fleet_distance"
        ),
        "relative_flown_velocity_aircraft_type": ratio(VELOCITY, "type_velocity"),
    },
    {
        "type_distance": GroupStatistic("avg(flown_distance)", ["aircraft_type"]),
        "airline_distance": GroupStatistic("avg(flown_distance)", ["airline"]),
        "fleet_distance": GroupStatistic(
            "avg(flown_distance)", ["aircraft_type", "airline"]
        ),
        "type_velocity": GroupStatistic(f"avg({VELOCITY})", ["aircraft_type"]),
    },
)

EQUAL_WIDTH_BUCKETS = FeatureSet(
    {
        "taxiout_time_bucket": EqualWidthBins("taxiout_time"),
        "log_flown_distance_bucket": EqualWidthBins(log1p("flown_distance")),
        "relative_distance_adep_ades": EqualWidthBins(
            ratio("flown_distance", "route_distance")
        ),
        "relative_distance_adep_ades_aircraft_type": EqualWidthBins(
            ratio("flown_distance", "route_type_distance")
        ),
        "pct_max_flown_distance_by_aircraft_type": EqualWidthBins(
            ratio("flown_distance", "longest_type_distance")
        ),
    },
    {
        "route_distance": GroupStatistic("avg(flown_distance)", ["adep", "ades"]),
        "route_type_distance": GroupStatistic(
            "avg(flown_distance)", ["adep", "ades", "aircraft_type"]
        ),
        "longest_type_distance": GroupStatistic(
            "max(flown_distance)", ["aircraft_type"]
        ),
    },
)

AIRPORT_TRAFFIC_FEATURES = FeatureSet(
    {
        "departure_traffic": "departures",
        "arrival_traffic": "arrivals",
        "departure_traffic_squared": "try_multiply(departures, departures)",
        "arrival_traffic_squared": "try_multiply(arrivals, arrivals)",
        "product_departure_traffic_arrival_traffic": "try_multiply(departures, arrivals)",
        "departure_traffic_bucket": EqualWidthBins("departures"),
        "arrival_traffic_bucket": EqualWidthBins("arrivals"),
    },
    {
        "departures": GroupStatistic("count(*)", ["adep", "flight_date"]),
        "arrivals": GroupStatistic("count(*)", ["ades", "flight_date"]),
    },
)

ROUTE_FEATURES = FeatureSet(
    {
        "flown_distance_over_great_circle": DETOUR_RATIO,
        "log_great_circle_distance_adep_ades": log1p("great_circle_distance_adep_ades"),
        "great_circle_distance_squared": square("great_circle_distance_adep_ades"),
        "great_circle_distance_sqrt": square_root("great_circle_distance_adep_ades"),
        "great_circle_distance_bucket": CappedBins(
            "great_circle_distance_adep_ades", DISTANCE_BIN_WIDTH
        ),
    }
)

# The two pct_total_time ratios divide seconds by minutes. A random forest is invariant to the constant factor.
TRAJECTORY_FEATURES = FeatureSet(
    {
        "log_median_altitude": log1p("median_altitude"),
        "median_altitude_squared": square("median_altitude"),
        "log_median_groundspeed": log1p("median_groundspeed"),
        "altitude_range": _ALTITUDE_RANGE,
        "groundspeed_range": _SPEED_RANGE,
        "total_time_ascent_squared": square("total_time_ascent"),
        "total_time_descent_squared": square("total_time_descent"),
        "pct_total_time_ascent": ratio("total_time_ascent", "flight_duration"),
        "pct_total_time_descent": ratio("total_time_descent", "flight_duration"),
        "avg_humidity_sqrt": square_root("avg_humidity"),
        "altitude_range_bucket": EqualWidthBins(_ALTITUDE_RANGE),
        "groundspeed_range_bucket": EqualWidthBins(_SPEED_RANGE),
        "total_time_ascent_bucket": EqualWidthBins("total_time_ascent"),
        "total_time_descent_bucket": EqualWidthBins("total_time_descent"),
        "headwind_tailwind_bucket": EqualWidthBins("avg_headwind_tailwind"),
        "avg_humidity_bucket": EqualWidthBins(square_root("avg_humidity")),
    }
)

AIRCRAFT_FEATURES = FeatureSet(
    {
        "mtow_oew_diff": difference("mtow", "oew"),
        "flown_distance_pct_range": ratio("flown_distance", "range_nm"),
    }
)

REGRESSION_FEATURES = FeatureSet(
    {
        "lm_predicted_tow_squared": square("lm_predicted_tow"),
        "lm_predicted_tow_cubed": cube("lm_predicted_tow"),
        "log_lm_predicted_tow": log1p("lm_predicted_tow"),
        "r_squared_category": fixed_bin(
            "lm_predicted_tow_r_squared", FIT_EDGES, FIT_LABELS
        ),
    }
)

REGRESSION_DECILE_FEATURES = FeatureSet(
    {"predicted_tow_category": QuantileBins("lm_predicted_tow")}
)

DERIVED_FEATURES = (
    CALENDAR_FEATURES
    | CODE_FEATURES
    | NUMERIC_FEATURES
    | LENGTH_BUCKETS
    | RELATIVE_DISTANCE_FEATURES
    | EQUAL_WIDTH_BUCKETS
    | AIRPORT_TRAFFIC_FEATURES
    | ROUTE_FEATURES
    | TRAJECTORY_FEATURES
    | AIRCRAFT_FEATURES
    | REGRESSION_FEATURES
    | REGRESSION_DECILE_FEATURES
)
