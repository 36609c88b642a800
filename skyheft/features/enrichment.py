"""Enrich flights with aircraft and airport data. Every join keeps exactly one row per flight.

Join keys must match exactly, and null keys never match. The lookup tables are read directly from
files, so Spark knows their size and broadcasts them only if they are small.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from skyheft.functions.geo import haversine_km, km_to_nautical_miles
from skyheft.functions.numeric import difference
from skyheft.operators.cleaning import replace_below
from skyheft.operators.columns import aggregate, with_columns, project

AIRPORT_ROLES = ("adep", "ades")
SPEC_COLUMNS = ("oew", "mtow", "range_nm")
COORDINATES = ("latitude_adep", "longitude_adep", "latitude_ades", "longitude_ades")

AIRPORT_KM = haversine_km(*COORDINATES)

# A track whose endpoints are less than this many kilometres apart is considered incomplete.
MIN_PLAUSIBLE_TRACK_DISTANCE = 30


def with_aircraft_specs(flights: DataFrame, specs: DataFrame) -> DataFrame:
    """Add the aircraft type's empty weight, maximum take-off weight and range."""
    return flights.join(
        specs.select("aircraft_type", *SPEC_COLUMNS), "aircraft_type", "left"
    )


def with_aircraft_cluster(flights: DataFrame, clusters: DataFrame) -> DataFrame:
    """Add the aircraft type's cluster."""
    return flights.join(
        clusters.select("aircraft_type", "aircraft_type_cluster"),
        "aircraft_type",
        "left",
    )


def airports_by_code(airports: DataFrame) -> DataFrame:
    """Build a lookup table of coordinates and elevation, keyed by airport code.

    Each field comes from the airport whose ident matches the code, falling back to the airport whose
    gps_code matches. If several airports share a gps_code, the one with the lowest ident is used.
    """
    fields = ("latitude_deg", "longitude_deg", "elevation_ft")
    unpivoted_df = airports.selectExpr(
        "stack(2, ident, true, gps_code, false) AS (code, is_main)", "ident", *fields
    )
    agg_exprs = {
        name: f"coalesce(max({name}) FILTER (WHERE is_main), min_by({name}, ident) FILTER (WHERE NOT is_main))"
        for name in fields
    }
    return aggregate(unpivoted_df.filter("code IS NOT NULL"), ["code"], agg_exprs)


def with_airports(flights: DataFrame, airports: DataFrame) -> DataFrame:
    """Add coordinates and elevation for the departure and destination airports. Missing elevations default to 0."""
    airport_lookup = airports_by_code(airports)
    for role in AIRPORT_ROLES:
        fields = {
            "latitude": "latitude_deg",
            "longitude": "longitude_deg",
            "elevation_ft": "elevation_ft",
        }
        role_lookup = project(
            airport_lookup,
            [],
            {
                role: "code",
                **{f"{name}_{role}": field for name, field in fields.items()},
            },
        )
        flights = flights.join(role_lookup, role, "left")
    return flights.fillna(0.0, [f"elevation_ft_{role}" for role in AIRPORT_ROLES])


def repair_track_distance(flights: DataFrame) -> DataFrame:
    """Replace an implausibly short great_circle_distance with flown_distance, without converting units."""
    return replace_below(
        flights, "great_circle_distance", MIN_PLAUSIBLE_TRACK_DISTANCE, "flown_distance"
    )


def with_route_geometry(flights: DataFrame) -> DataFrame:
    """Add the great-circle route distance in nautical miles and the departure minus destination elevation.

    Falls back to the track's great_circle_distance when either airport has no coordinates.
    """
    return with_columns(
        flights,
        {
            "great_circle_distance_adep_ades": km_to_nautical_miles(
                f"coalesce({AIRPORT_KM}, great_circle_distance)"
            ),
            "adep_ades_elevation_ft_diff": difference(
                "elevation_ft_adep", "elevation_ft_ades"
            ),
        },
    )
