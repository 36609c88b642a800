"""Binning expressions for known bin edges. Bin indices are 1-based.

Use ``operators.binning`` to fit the edges from a table.
"""

from __future__ import annotations

from collections.abc import Sequence

from skyheft.functions.sql import case, literal, only_if


def fixed_bin(
    value: str,
    edges: Sequence[float],
    labels: Sequence[str] | None = None,
    include_lowest: bool = False,
) -> str:
    """Return the index or label of the (lower, upper] bin containing the value, or null if out of range."""
    branches = {
        f"({value}) {'<' if include_lowest else '<='} {literal(edges[0])}": "NULL"
    }
    for edge, label in zip(edges[1:], labels or range(1, len(edges)), strict=True):
        branches[f"({value}) <= {literal(edge)}"] = literal(label)
    return case(branches)


def equal_width_bin(value: str, low: str, high: str, num_bins: int) -> str:
    """Assign the value to one of ``num_bins`` equal-width bins between ``low`` and ``high``.

    Values on an edge fall in the lower bin, and out-of-range values are clamped to the nearest bin.
    A zero-width range has only bin 1.
    """
    bin_index = (
        f"ceil(try_divide({num_bins} * (({value}) - ({low})), ({high}) - ({low})))"
    )
    return only_if(
        f"({value}) IS NOT NULL", f"int(least(greatest({bin_index}, 1), {num_bins}))"
    )


def step_bin(value: str, width: float) -> str:
    """Bin the value into [0, width), [width, 2 * width), ... with no upper bound. Negative values return null."""
    return only_if(
        f"({value}) >= 0", f"try_add(floor(({value}) / {literal(float(width))}), 1)"
    )


def capped_bin(value: str, width: float, cap: str) -> str:
    """Apply ``step_bin`` up to the bin containing ``cap``, including its upper edge. All other values return 0."""
    last_bin = step_bin(cap, width)
    in_range = f"({value}) BETWEEN 0 AND {last_bin} * {literal(float(width))}"
    return f"if({in_range}, least({step_bin(value, width)}, {last_bin}), 0L)"


def clamped_bin(value: str, edges: Sequence[float]) -> str:
    """Bin the value using strictly increasing edges, clamping out-of-range values to the nearest bin."""
    edge_indicators = [f"int(({value}) > {literal(edge)})" for edge in edges[1:-1]]
    return only_if(f"({value}) IS NOT NULL", " + ".join(["1", *edge_indicators]))
