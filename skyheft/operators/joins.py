"""Joins with lookup tables whose size is not known in advance."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col
from pyspark.sql.types import ArrayType, BinaryType, DataType, StringType, StructType

from skyheft.functions.sql import column_list, literal, quoted
from skyheft.operators.columns import project
from skyheft.session import max_broadcast_bytes
from skyheft.sources.scratch import materialize

_BYTES_PER_FIELD = 8
_BYTES_PER_ENTRY = 32

# Spark uses whole-stage codegen only for rows of up to this many fields.
_MAX_CODEGEN_FIELDS = 100


def row_size_expr(df: DataFrame) -> str:
    """Return a SQL expression that estimates a row's size in bytes as a hash table entry."""
    field_sizes = [
        _value_size_expr(quoted(field.name), field.dataType) for field in df.schema
    ]
    return " + ".join([f"{_BYTES_PER_ENTRY}L", *field_sizes])


def _value_size_expr(expr: str, data_type: DataType) -> str:
    terms = [f"{_BYTES_PER_FIELD}L"]
    if isinstance(data_type, StringType | BinaryType):
        terms.append(f"coalesce(octet_length({expr}), 0)")
    elif isinstance(data_type, StructType):
        terms += [
            _value_size_expr(f"{expr}.{quoted(field.name)}", field.dataType)
            for field in data_type
        ]
    elif isinstance(data_type, ArrayType):
        element_size = _value_size_expr("element", data_type.elementType)
        terms.append(
            f"coalesce(aggregate({expr}, 0L, (total, element) -> total + {element_size}), 0)"
        )
    return " + ".join(terms)


def can_broadcast(df: DataFrame) -> bool:
    """Check whether a materialized DataFrame is within the broadcast threshold."""
    return (
        df.selectExpr(f"sum({row_size_expr(df)})").first()[0] or 0
    ) <= max_broadcast_bytes(df.sparkSession)


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Measure a materialized DataFrame and add a broadcast hint if it is within the threshold.

    A larger DataFrame is returned without a hint. Spark then uses a shuffle join, and adaptive query
    execution splits skewed partitions.
    """
    return broadcast(df) if can_broadcast(df) else df


def broadcast_within_limit(df: DataFrame, size_bytes: int) -> DataFrame:
    """Add a broadcast hint to a DataFrame of known size if it is within the threshold."""
    return broadcast(df) if size_bytes <= max_broadcast_bytes(df.sparkSession) else df


def _materialize_and_measure(
    df: DataFrame, conditions: Sequence[str]
) -> tuple[DataFrame, list[int]]:
    """Materialize a DataFrame and, in the same pass, measure the size of the rows matching each condition."""
    size_exprs = [
        f"sum(if({condition}, {row_size_expr(df)}, 0))" for condition in conditions
    ]
    observation = Observation()
    materialized_df = materialize(
        df.observe(observation, F.expr(f"array({', '.join(size_exprs)}) AS sizes")),
        "lookup",
    )
    return materialized_df, [size or 0 for size in observation.get["sizes"]]


def materialize_lookup(df: DataFrame) -> DataFrame:
    """Materialize a lookup table so that later passes read identical values, adding a broadcast hint if it is small."""
    materialized_df, [size] = _materialize_and_measure(df, ["true"])
    return broadcast_within_limit(materialized_df, size)


@dataclass(frozen=True)
class Lookups:
    """Several lookup tables computed in one pass, with ``label`` as the discriminator column.

    Each is measured separately, so small lookups can be broadcast even when another is too large.
    """

    table: DataFrame
    label: str
    sizes: Mapping[str, int]

    @classmethod
    def compute(cls, df: DataFrame, label: str, names: Sequence[str]) -> Lookups:
        """Materialize the DataFrame and measure the size of each named lookup."""
        materialized_df, sizes = _materialize_and_measure(
            df, [f"{quoted(label)} = {literal(name)}" for name in names]
        )
        return cls(materialized_df, label, dict(zip(names, sizes, strict=True)))

    @classmethod
    def measure(cls, df: DataFrame, label: str) -> Lookups:
        """Build lookups from an already materialized DataFrame, measuring the size of each."""
        return cls(
            df,
            label,
            dict(df.groupBy(label).agg(F.expr(f"sum({row_size_expr(df)})")).collect()),
        )

    def is_small(self, name: str) -> bool:
        """Check whether the named lookup is within the broadcast threshold."""
        return self.sizes.get(name, 0) <= max_broadcast_bytes(self.table.sparkSession)

    def __getitem__(self, name: str) -> DataFrame:
        return broadcast_within_limit(
            self.table.filter(col(self.label) == name), self.sizes.get(name, 0)
        )


def join_null_safe(
    left_df: DataFrame,
    right_df: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    condition: str = "true",
) -> DataFrame:
    """Join on ``keys`` with null-safe equality, so null matches null as it does in ``groupBy``."""
    right_keys = {key: f"_other_{key}" for key in keys}
    key_conditions = [
        f"{quoted(key)} <=> {quoted(right_key)}"
        for key, right_key in right_keys.items()
    ]
    join_condition = F.expr(" AND ".join([*key_conditions, f"({condition})"]))
    return left_df.join(
        right_df.withColumnsRenamed(right_keys), join_condition, how
    ).drop(*right_keys.values())


def join_with_packed_columns(
    df: DataFrame, keys: Sequence[str], apply_joins: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply a chain of joins that read only ``keys`` and add columns.

    Without whole-stage codegen, every join copies each row twice, field by field. To reduce that cost, the
    non-key columns of a wide DataFrame are packed into one array per type and unpacked after the joins.
    """
    if len(df.columns) <= _MAX_CODEGEN_FIELDS or not keys:
        return apply_joins(df)
    columns_by_type: dict[str, list[str]] = {}
    for name, data_type in df.dtypes:
        if name not in keys:
            columns_by_type.setdefault(data_type, []).append(name)
    arrays = {
        f"_packed_{index}": names
        for index, names in enumerate(columns_by_type.values())
    }
    joined_df = apply_joins(
        project(
            df,
            keys,
            {array: f"array({column_list(names)})" for array, names in arrays.items()},
        )
    )
    added_columns = [name for name in joined_df.columns if name not in {*keys, *arrays}]
    unpack_exprs = {
        name: f"get({array}, {index})"
        for array, names in arrays.items()
        for index, name in enumerate(names)
    }
    return project(joined_df, [*df.columns, *added_columns], unpack_exprs)
