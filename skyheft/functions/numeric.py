"""Safe arithmetic expressions that return null for undefined results instead of NaN, infinity or an error."""

from __future__ import annotations

INFINITY = "double('inf')"


def is_finite(value: str) -> str:
    """Check whether the value is finite. Spark orders NaN above infinity, so one comparison excludes both."""
    return f"(abs({value}) < {INFINITY})"


def is_infinite(value: str) -> str:
    """Check whether the value is positive or negative infinity."""
    return f"(abs({value}) = {INFINITY})"


def finite_or_null(value: str) -> str:
    """Replace NaN and infinite values with null."""
    return f"if({is_finite(value)}, {value}, NULL)"


def ratio(numerator: str, denominator: str) -> str:
    """Return ``numerator / denominator``, or null if the denominator is zero."""
    return finite_or_null(f"try_divide({numerator}, {denominator})")


def product(left: str, right: str) -> str:
    """Return ``left * right``, or null on overflow."""
    return finite_or_null(f"({left}) * ({right})")


def difference(left: str, right: str) -> str:
    """Return ``left - right``, or null on overflow."""
    return finite_or_null(f"({left}) - ({right})")


def non_negative_difference(left: str, right: str) -> str:
    """Return ``left - right`` clamped to a minimum of 0. Unlike ``greatest``, this propagates nulls."""
    return f"if(({left}) < ({right}), 0D, {difference(left, right)})"


def square(value: str) -> str:
    """Return the value squared."""
    return finite_or_null(f"pow({value}, 2)")


def cube(value: str) -> str:
    """Return the value cubed."""
    return finite_or_null(f"pow({value}, 3)")


def square_root(value: str) -> str:
    """Return the square root, or null for negative values."""
    return f"nanvl(sqrt({value}), NULL)"


def log1p(value: str) -> str:
    """Return ln(1 + value), or null for values <= -1."""
    return f"log1p({value})"
