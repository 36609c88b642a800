"""Time-of-day and calendar labels, independent of the session time zone and locale."""

from __future__ import annotations

from skyheft.functions.sql import array_of

# Labels for the four six-hour periods of a UTC day, and the peak traffic hours.
PARTS_OF_DAY = ("Night", "Morning", "Afternoon", "Evening")
PEAK_HOURS = (7, 8, 17, 18)
PEAK_LABELS = ("Off Peak", "Peak")

WEEKDAYS = ("Mon", "Tue", "Wed", "Thu", "Fri", "Sat", "Sun")
MONTHS = (
    "Jan",
    "Feb",
    "Mar",
    "Apr",
    "May",
    "Jun",
    "Jul",
    "Aug",
    "Sep",
    "Oct",
    "Nov",
    "Dec",
)

MICROS_PER_SECOND = 1_000_000
MICROS_PER_DAY = 86_400 * MICROS_PER_SECOND


def micros_to_seconds(micros: str) -> str:
    """Convert microseconds to fractional seconds."""
    return f"(({micros}) / {MICROS_PER_SECOND}D)"


def utc_hour(timestamp: str) -> str:
    """Return the UTC hour of the day, 0 to 23."""
    return f"int(pmod(unix_seconds({timestamp}), 86400) DIV 3600)"


def time_of_day(timestamp: str) -> str:
    """Return the UTC time-of-day label, or 'Unknown' for a null timestamp."""
    return f"coalesce(get({array_of(PARTS_OF_DAY)}, int({utc_hour(timestamp)} DIV 6)), 'Unknown')"


def peak_flag(timestamp: str) -> str:
    """Return 'Peak' during peak hours, and 'Off Peak' for other hours or a null timestamp."""
    off_peak, peak = PEAK_LABELS
    return f"if({utc_hour(timestamp)} IN {PEAK_HOURS}, '{peak}', '{off_peak}')"


def day_of_week(date: str) -> str:
    """Return the abbreviated weekday name, 'Mon' to 'Sun'."""
    return f"get({array_of(WEEKDAYS)}, weekday({date}))"


def is_weekend(date: str) -> str:
    """Check whether the date is a Saturday or Sunday. Null dates return false."""
    return f"coalesce(weekday({date}) >= 5, false)"


def week_of_year(date: str) -> str:
    """Return the ISO 8601 week number."""
    return f"weekofyear({date})"


def month_of_year(date: str) -> str:
    """Return the abbreviated month name, 'Jan' to 'Dec'."""
    return f"get({array_of(MONTHS)}, month({date}) - 1)"
