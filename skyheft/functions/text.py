"""Strict parsers for CSV fields. Values that do not exactly match the expected format become null.

A plain cast is too lenient for source data: it accepts '1d' as a number and '2022' as a date.
"""

from __future__ import annotations

from skyheft.functions.numeric import INFINITY, finite_or_null
from skyheft.functions.sql import case, literal, only_if

_INTEGER = "[+-]?[0-9]+"
_DECIMAL = "[+-]?(?:[0-9]++[.]?+[0-9]*+|[.][0-9]++)(?:[eE][+-]?[0-9]++)?"
_DATE = "[0-9]{4}-[0-9]{2}-[0-9]{2}"
_INSTANT = _DATE + "T(?:[01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]Z"


def _cast_if_matches(text: str, pattern: str, data_type: str) -> str:
    anchored_pattern = literal(rf"\A{pattern}\z")
    return only_if(
        f"({text}) RLIKE {anchored_pattern}", f"try_cast({text} AS {data_type})"
    )


def parse_integer(text: str) -> str:
    """Parse a 64-bit integer with an optional sign."""
    return _cast_if_matches(text, _INTEGER, "bigint")


def parse_decimal(text: str) -> str:
    """Parse a finite decimal number with an optional sign and exponent as a double."""
    return finite_or_null(_cast_if_matches(text, _DECIMAL, "double"))


def parse_measure(text: str) -> str:
    """Parse a decimal number, 'Inf' or '-Inf' as a double."""
    infinity_expr = case(
        {f"({text}) = 'Inf'": INFINITY, f"({text}) = '-Inf'": f"-{INFINITY}"}
    )
    return f"coalesce({_cast_if_matches(text, _DECIMAL, 'double')}, {infinity_expr})"


def parse_date(text: str) -> str:
    """Parse a valid date in YYYY-MM-DD format."""
    return _cast_if_matches(text, _DATE, "date")


def parse_instant(text: str) -> str:
    """Parse a valid UTC timestamp in YYYY-MM-DDThh:mm:ssZ format."""
    return _cast_if_matches(text, _INSTANT, "timestamp")
