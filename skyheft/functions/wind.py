"""Wind relative to an aircraft. ``u`` and ``v`` are the eastward and northward components; angles are in degrees."""

from __future__ import annotations


def wind_speed(u: str, v: str) -> str:
    """Return the magnitude of the wind vector."""
    return f"hypot({u}, {v})"


def wind_direction(u: str, v: str) -> str:
    """Return the angle of the wind vector, counter-clockwise from east, in [0, 360)."""
    return f"pmod(degrees(atan2({v}, {u})), 360)"


def wind_bearing(u: str, v: str) -> str:
    """Return 270 minus the compass direction that the wind blows towards, normalized to [0, 360)."""
    return f"pmod(270 - degrees(atan2({u}, {v})), 360)"


def relative_wind_angle(u: str, v: str, track: str) -> str:
    """Return the track minus ``wind_direction``, normalized to [-180, 180)."""
    return f"(pmod(({track}) - {wind_direction(u, v)} + 180, 360) - 180)"


def headwind(u: str, v: str, track: str) -> str:
    """Return the wind speed times the cosine of ``relative_wind_angle``.

    That angle compares a compass track with a direction measured from east, so this is a model
    feature and not the physical headwind. Archived summaries use the same definition. See
    ``tailwind`` for the physical along-track component.
    """
    return f"(({u}) * cos(radians({track})) + ({v}) * sin(radians({track})))"


def crosswind(u: str, v: str, track: str) -> str:
    """Return the wind speed times the sine of ``relative_wind_angle``, using the same convention as ``headwind``."""
    return f"(({u}) * sin(radians({track})) - ({v}) * cos(radians({track})))"


def tailwind(u: str, v: str, track: str) -> str:
    """Return the physical wind component along a compass track, positive for a tailwind."""
    return f"(({u}) * sin(radians({track})) + ({v}) * cos(radians({track})))"
