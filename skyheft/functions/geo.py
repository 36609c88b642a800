"""Geospatial distance expressions."""

from __future__ import annotations

EARTH_RADIUS_KM = 6371
NAUTICAL_MILES_PER_KM = 0.539957


def haversine_km(
    latitude_a: str, longitude_a: str, latitude_b: str, longitude_b: str
) -> str:
    """Return the great-circle distance in kilometres between two positions in degrees. The result is symmetric."""
    latitude_term = f"pow(sin(radians(({latitude_b}) - ({latitude_a})) / 2), 2)"
    longitude_term = f"pow(sin(radians(({longitude_b}) - ({longitude_a})) / 2), 2)"
    haversine = f"({latitude_term} + cos(radians({latitude_a})) * cos(radians({latitude_b})) * {longitude_term})"
    # Floating-point error can push the haversine just outside [0, 1]; abs keeps the square roots real.
    return f"({2 * EARTH_RADIUS_KM} * atan2(sqrt(abs({haversine})), sqrt(abs(1 - {haversine}))))"


def km_to_nautical_miles(kilometres: str) -> str:
    """Convert kilometres to nautical miles."""
    return f"(({kilometres}) * {NAUTICAL_MILES_PER_KM}D)"
