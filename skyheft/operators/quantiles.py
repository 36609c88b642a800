"""Exact quantiles for groups of any size.

Quantile q of n values is interpolated linearly at sorted position 1 + q(n - 1), which is type 7 of
Hyndman and Fan (1996). Nulls are ignored. Spark's ``percentile`` gives the same results, but collects
all distinct values of a group in one task, so it does not scale to a hot key or a whole table.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass, replace
from fractions import Fraction
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType, DoubleType, LongType, StructType

from skyheft.functions.numeric import finite_or_null
from skyheft.functions.sql import array_of, column_list, literal
from skyheft.operators.columns import (
    aggregate,
    with_columns,
    unpivot_by_index,
    project,
    union_by_name,
)
from skyheft.operators.joins import broadcast_if_small, join_null_safe
from skyheft.operators.skew import GroupedTable
from skyheft.session import max_group_rows
from skyheft.sources.scratch import checkpoint

# The first histogram pass buckets values by this many leading bits. Each later pass narrows the
# range containing a target rank by a factor of about _PARTS_PER_PASS.
_LEADING_BITS = 7
_PARTS_PER_PASS = 4096

_RANGE_STATISTICS = {
    "_size": "count(_value)",
    "_low": "min(_value)",
    "_high": "max(_value)",
    "_finite_low": f"min({finite_or_null('_value')})",
    "_finite_high": f"max({finite_or_null('_value')})",
}


@dataclass(frozen=True)
class Quantile:
    """A quantile of a SQL expression, which must never be NaN.

    If ``minus`` is set, the quantile at that probability is subtracted from the result.
    """

    value: str
    probability: float
    minus: float | None = None

    @property
    def probabilities(self) -> tuple[float, ...]:
        """The probabilities needed to compute this measure."""
        return (
            (self.probability,)
            if self.minus is None
            else (self.probability, self.minus)
        )


def median(expr: str) -> Quantile:
    """Define the median of an expression: the middle value, or the mean of the two middle values."""
    return Quantile(expr, 0.5)


def interquartile_range(expr: str) -> Quantile:
    """Define the interquartile range (Q3 - Q1) of an expression."""
    return Quantile(expr, 0.75, minus=0.25)


@dataclass(frozen=True)
class _QuantileDigest:
    """SQL templates for aggregating values into a bounded array and reading quantiles from it."""

    aggregate: str
    count: str
    value_at: str

    def quantile(self, digest: str, numerator: str, denominator: str) -> str:
        """Build the quantile expression. The probability is a fraction so that integer positions are exact."""
        position = (
            f"({numerator} * ({self.count.format(digest=digest)} - 1D) / {denominator})"
        )
        lower, upper = (
            self.value_at.format(digest=digest, rank=f"{func}({position})")
            for func in ("floor", "ceil")
        )
        # Interpolating next to an infinite value can give NaN. The sum is the correct result in that case.
        return f"nanvl({lower} + ({position} - floor({position})) * ({upper} - {lower}), {lower} + {upper})"


def _binary_search_expr(condition: str, max_length: int = 2**30) -> str:
    """Build a SQL binary search that counts the indices, starting at 0, that satisfy ``condition``.

    The condition refers to the index as ``{place}`` and must be monotonic: once false, it stays false.
    """
    strides = ", ".join(
        str(1 << bit) for bit in reversed(range(max_length.bit_length()))
    )
    predicate = condition.replace("{place}", "passed + stride - 1")
    return f"aggregate(array({strides}), 0, (passed, stride) -> if({predicate}, passed + stride, passed))"


# Digests holding every value of a group that fits in one task.
_SORTED_VALUES = _QuantileDigest(
    "sort_array(collect_list({value}))", "size({digest})", "get({digest}, int({rank}))"
)
_SORTED_LISTS = replace(
    _SORTED_VALUES, aggregate="sort_array(flatten(collect_list(_values)))"
)

# Digest of the few ranges left by histogram refinement. A rank falls in the last range starting at or before it.
_RANGES = _QuantileDigest(
    "sort_array(collect_list(struct(_below, _low, _total)){only})",
    "{digest}[0]._total",
    "get({digest}, "
    + _binary_search_expr("get({digest}, {place})._below <= {rank}")
    + " - 1)._low",
)


def compute_group_quantiles(
    groups: GroupedTable, quantiles: Mapping[str, Quantile]
) -> DataFrame:
    """Return one row of quantiles per group, with null where the group has no non-null values.

    Groups that fit in one task are sorted in a single pass. Oversized groups take a few histogram passes.
    """
    (regular_df, oversized_df), keys = groups.by_size, groups.keys
    value_exprs = list(dict.fromkeys(quantile.value for quantile in quantiles.values()))

    def aggregate_quantiles(
        df: DataFrame, digest: _QuantileDigest, agg_exprs: Sequence[str]
    ) -> DataFrame:
        exprs = {}
        for name, quantile in quantiles.items():
            digest_col = f"_digest_{value_exprs.index(quantile.value)}"
            exprs[name] = " - ".join(
                digest.quantile(digest_col, *_to_fraction_literals(p))
                for p in quantile.probabilities
            )
        digests = {f"_digest_{index}": expr for index, expr in enumerate(agg_exprs)}
        return project(aggregate(df, keys, digests), keys, exprs)

    digest_exprs = [
        _SORTED_VALUES.aggregate.format(value=f"double({expr})") for expr in value_exprs
    ]
    quantiles_df = aggregate_quantiles(regular_df, _SORTED_VALUES, digest_exprs)
    if oversized_df is None:
        return quantiles_df
    probabilities = sorted(
        {p for quantile in quantiles.values() for p in quantile.probabilities}
    )
    ranges_df = _find_values_at_ranks(
        unpivot_by_index(oversized_df, keys, value_exprs),
        [*keys, "_series"],
        probabilities,
    )
    digest_exprs = [
        _RANGES.aggregate.format(only=f" FILTER (WHERE _series = {index})")
        for index in range(len(value_exprs))
    ]
    return quantiles_df.unionByName(
        aggregate_quantiles(ranges_df, _RANGES, digest_exprs)
    )


def compute_table_quantiles(
    df: DataFrame, exprs: Mapping[str, str], probabilities: Sequence[float]
) -> dict[str, list[float | None]]:
    """Return each expression's quantiles over the whole table, or all ``None`` if it has no non-null values."""
    if not exprs:
        return {}
    if df.count() <= max_group_rows(df.sparkSession):
        digest_input_df = _collect_batch_values(df, exprs.values())
        digest = _SORTED_LISTS
    else:
        values_df = unpivot_by_index(df, [], exprs.values())
        digest_input_df = _find_values_at_ranks(values_df, ["_series"], probabilities)
        digest = _RANGES
    digests_df = aggregate(
        digest_input_df, ["_series"], {"_digest": digest.aggregate.format(only="")}
    )
    fractions_sql = ", ".join(
        f"array({', '.join(_to_fraction_literals(p))})" for p in probabilities
    )
    quantiles_expr = f"transform(array({fractions_sql}), share -> {digest.quantile('_digest', 'share[0]', 'share[1]')})"
    quantiles_by_index = dict(
        digests_df.selectExpr("_series", f"{quantiles_expr} AS quantiles").collect()
    )
    return {
        name: quantiles_by_index.get(index, [None] * len(probabilities))
        for index, name in enumerate(exprs)
    }


def _collect_batch_values(df: DataFrame, exprs: Iterable[str]) -> DataFrame:
    """Collect each expression's non-null values into one ``_values`` array per Arrow batch.

    This avoids shuffling one row per value.
    """

    def pack_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        list_type = pa.list_(pa.field("element", pa.float64(), nullable=False))
        for batch in batches:
            values = [column.drop_null() for column in batch.columns]
            lists = pa.ListArray.from_arrays(
                [0, *accumulate(map(len, values))], pa.concat_arrays(values), list_type
            )
            yield pa.record_batch({"_series": range(len(values)), "_values": lists})

    # Spark only uses a primitive sort when the array's elements are non-nullable.
    schema = (
        StructType()
        .add("_series", LongType())
        .add("_values", ArrayType(DoubleType(), containsNull=False))
    )
    double_exprs = {
        f"_value_{index}": f"double({expr})" for index, expr in enumerate(exprs)
    }
    return project(df, [], double_exprs).mapInArrow(pack_batches, schema)


def _to_fraction_literals(probability: float) -> tuple[str, str]:
    numerator, denominator = (
        Fraction(probability).limit_denominator().as_integer_ratio()
    )
    return f"{numerator}D", f"{denominator}D"


def _find_values_at_ranks(
    values_df: DataFrame, keys: Sequence[str], probabilities: Sequence[float]
) -> DataFrame:
    """Find the values adjacent to each quantile position by histogram refinement, without sorting a group.

    Each range holds ``_size`` values from ``_low`` to ``_high`` and is preceded by ``_below`` of the
    group's ``_total`` values. Each pass splits the ranges into buckets, counts their values and keeps
    the buckets that contain a target rank. A range that fits in one task is split into its distinct
    values, which ends the search.
    """
    partition_clause = f"PARTITION BY {column_list(keys)}"
    rank_offset = (
        f"_below + sum(_size) OVER ({partition_clause}, _below ORDER BY _low) - _size"
    )
    probs_sql = array_of(sorted(map(float, probabilities)))
    target_index = _binary_search_expr(
        f"get({probs_sql}, {{place}}) * (_total - 1D) < _below - 1D", len(probabilities)
    )
    has_target_rank = (
        f"get({probs_sql}, {target_index}) * (_total - 1) <= _below + _size"
    )
    # Halve before subtracting to avoid overflow. Infinite values get their own buckets.
    scaled_value = (
        "try_divide(_value / 2 - _finite_low / 2, _finite_high / 2 - _finite_low / 2)"
    )
    is_oversized = f"_size > {max_group_rows(values_df.sparkSession)}"
    bucket_expr = f"coalesce(if({is_oversized}, rint({scaled_value} * {_PARTS_PER_PASS}), NULL), _value)"

    values_df = with_columns(values_df, {"_part": _round_to_leading_bits("_value")})
    buckets_df = aggregate(values_df, [*keys, "_part"], _RANGE_STATISTICS)
    buckets_df = with_columns(
        buckets_df, {"_total": f"sum(_size) OVER ({partition_clause})", "_below": "0L"}
    )
    resolved_dfs = []
    while True:
        ranges_df = checkpoint(
            with_columns(buckets_df, {"_below": rank_offset})
            .filter(has_target_rank)
            .drop("_part")
        )
        resolved_dfs.append(ranges_df.filter("_low <=> _high"))
        unresolved_df = ranges_df.filter("_low < _high")
        if unresolved_df.isEmpty():
            return union_by_name(resolved_dfs)
        # Each range lies within one first-pass bucket, so using that bucket as a join key limits the range join.
        lookup_df = broadcast_if_small(
            with_columns(unresolved_df, {"_part": _round_to_leading_bits("_low")})
        )
        matched_df = join_null_safe(
            values_df,
            lookup_df,
            [*keys, "_part"],
            "inner",
            "_value BETWEEN _low AND _high",
        )
        buckets_df = aggregate(
            with_columns(matched_df, {"_part": bucket_expr}),
            [*keys, "_total", "_below", "_part"],
            _RANGE_STATISTICS,
        )


def _round_to_leading_bits(expr: str) -> str:
    """Build an expression that rounds to ``_LEADING_BITS`` significant bits using Veltkamp splitting.

    The resulting buckets scale with magnitude, so the first pass needs no min/max and is robust to outliers.
    """
    clamped = f"if(abs({expr}) > 1e290D, signum({expr}) * 1e290D, {expr})"
    scaled = f"({clamped} * {2 ** (53 - _LEADING_BITS) + 1}D)"
    return f"({scaled} - ({scaled} - {clamped}))"


def approximate_quantiles(
    df: DataFrame,
    exprs: Mapping[str, str],
    per_mille: Sequence[int],
    accuracy: int = 10_000,
) -> DataFrame:
    """Approximate ``compute_table_quantiles`` in a single pass, with a rank error of about 1 / ``accuracy``.

    Output columns: measure_name, per_mille, value_count, quantile_value.
    """
    probs_sql = array_of(level / 1000 for level in per_mille)
    sketches_sql = ", ".join(
        f"struct({literal(name)} AS measure_name, count({expr}) AS value_count,"
        f" percentile_approx(double({expr}), {probs_sql}, {accuracy}) AS found)"
        for name, expr in exprs.items()
    )
    measures_df = aggregate(df, [], {"sketches": f"array({sketches_sql})"}).selectExpr(
        "inline(sketches)"
    )
    exploded_df = measures_df.selectExpr(
        "*", f"posexplode({array_of(per_mille)}) AS (place, per_mille)"
    )
    return exploded_df.selectExpr(
        "measure_name",
        "per_mille",
        "value_count",
        "get(found, place) AS quantile_value",
    )
