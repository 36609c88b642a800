"""Labelling and encoding expressions for categorical features and feature crosses."""

from __future__ import annotations

from collections.abc import Sequence

from skyheft.functions.sql import array_of


def cross_label(*operands: str) -> str:
    """Concatenate the operands into a dot-separated string, or return null if any operand is null."""
    return (
        "concat(" + ", '.', ".join(f"string({operand})" for operand in operands) + ")"
    )


def ordinal_encode(value: str, levels: Sequence[str]) -> str:
    """Return the 1-based index of the value in ``levels``, or 0 if it is null or not found."""
    return f"coalesce(array_position({array_of(levels)}, {value}), 0L)"


def cross_code(
    ranks: Sequence[str], cardinalities: Sequence[int], code_type: str = "bigint"
) -> str:
    """Encode a combination of ranks as a single number without enumerating all combinations.

    The ranks are the digits of a mixed-radix number, least significant first. The code is 1-based,
    or 0 if any rank is 0.
    """
    terms, stride = ["1"], 1
    for rank, cardinality in zip(ranks, cardinalities, strict=True):
        terms.append(f"CAST({stride} AS {code_type}) * (({rank}) - 1)")
        stride *= cardinality
    all_known = " AND ".join(f"({rank}) > 0" for rank in ranks)
    return f"if({all_known}, {' + '.join(terms)}, 0)"
