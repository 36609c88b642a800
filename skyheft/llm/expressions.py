"""Column expressions shared across operators."""

from __future__ import annotations

import string
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    length,
    lit,
    lower,
    make_valid_utf8,
    octet_length,
    sha2,
    struct,
    substring,
    transform,
    translate,
    unhex,
    when,
)

_KEY_BYTES = 16


def sanitized_text(col_name: str = "text") -> Column:
    """Cast a column to string, replacing null with the empty string and invalid UTF-8 with U+FFFD."""
    return coalesce(make_valid_utf8(col(col_name).cast("string")), lit(""))


def ascii_lower(text: Column) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    # translate() is slow, so use it only for texts with both ASCII uppercase and non-ASCII characters.
    translated = translate(text, string.ascii_uppercase, string.ascii_lowercase)
    is_ascii = octet_length(text) == length(text)
    return (
        when(is_ascii, lower(text))
        .when(text.rlike("[A-Z]"), translated)
        .otherwise(text)
    )


def content_hash(content: Column) -> Column:
    """Return a 128-bit digest, used to identify texts because ids may be null or duplicated."""
    return substring(unhex(sha2(content, 256)), 1, _KEY_BYTES)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once per row.

    Spark otherwise re-evaluates an expression inside an array function for each element.
    """
    return transform(array(value), lambda bound: body(bound))[0]


def unique_column_name(df: DataFrame, base_name: str) -> str:
    """Return a temporary column name that does not collide with any column of ``df``."""
    existing_names = {name.lower() for name in df.columns}
    while base_name in existing_names:
        base_name += "_"
    return base_name


def with_struct_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Add each field of a struct as a column, replacing any column of the same name."""
    name = unique_column_name(df, "_result")
    packed = df.withColumn(name, struct_col)
    return packed.withColumns(
        {field: col(name)[field] for field in packed.schema[name].dataType.names}
    ).drop(name)


def with_lookup(
    df: DataFrame,
    key: Column,
    lookup: DataFrame,
    lookup_key: str,
    value_cols: Sequence[str],
) -> DataFrame:
    """Left join ``value_cols`` from a lookup table with one row per key, avoiding column name collisions."""
    key_name = unique_column_name(df, "_key")
    struct_name = unique_column_name(df, "_found")
    packed = lookup.select(
        col(lookup_key).alias(key_name), struct(*value_cols).alias(struct_name)
    )
    joined = df.withColumn(key_name, key).join(packed, key_name, "left")
    return joined.withColumns(
        {name: col(struct_name)[name] for name in value_cols}
    ).drop(key_name, struct_name)


def filter_by_key(df: DataFrame, key: Column, keys: DataFrame, how: str) -> DataFrame:
    """Keep rows whose key is (``left_semi``) or is not (``left_anti``) in the single-column DataFrame ``keys``."""
    key_name = unique_column_name(df, "_key")
    return (
        df.withColumn(key_name, key)
        .join(keys.toDF(key_name), key_name, how)
        .drop(key_name)
    )
