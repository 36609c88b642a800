"""Direct route distances and detour ratios for raw flights."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc

from skyheft.features.derived import DETOUR_RATIO
from skyheft.features.enrichment import (
    AIRPORT_KM,
    repair_track_distance,
    with_airports,
    with_route_geometry,
)
from skyheft.functions.geo import km_to_nautical_miles
from skyheft.operators.columns import with_columns, project
from skyheft.operators.ranking import top_n_per_group
from skyheft.trajectories.measures import endpoint_distance
from skyheft.trajectories.summary import aggregate_flight_measures


def with_direct_routes(
    flights: DataFrame, airports: DataFrame, points: DataFrame
) -> DataFrame:
    """Add the great-circle distance and elevation difference between airports. The distance falls back on the track."""
    enriched = with_airports(flights, airports).join(
        aggregate_flight_measures(points, endpoint_distance()), "flight_id", "left"
    )
    routes = with_route_geometry(repair_track_distance(enriched))
    return routes.select(
        *flights.columns,
        "great_circle_distance_adep_ades",
        "adep_ades_elevation_ft_diff",
    )


def compute_detours(flights: DataFrame, airports: DataFrame) -> DataFrame:
    """Compute the great-circle distance and detour ratio for flights between distinct, known airport positions."""
    distances = project(
        with_airports(flights, airports),
        ["flight_id", "adep", "ades", "flown_distance"],
        {"great_circle_distance_adep_ades": km_to_nautical_miles(AIRPORT_KM)},
    )
    ratios = with_columns(distances, {"flown_distance_over_great_circle": DETOUR_RATIO})
    return ratios.filter("flown_distance_over_great_circle IS NOT NULL")


def get_top_detours(
    flights: DataFrame, airports: DataFrame, limit: int = 10
) -> DataFrame:
    """Return the top ``limit`` flights ranked by detour ratio, breaking ties by lowest flight ID."""
    detours = compute_detours(flights, airports)
    ranked = top_n_per_group(
        detours,
        [desc("flown_distance_over_great_circle"), "flight_id"],
        limit,
        "detour_rank",
    )
    return ranked.select("detour_rank", *detours.columns)
