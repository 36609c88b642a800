"""CSV flight list ingestion. Invalid lines are flagged and retained, and never fail the load."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc

from skyheft.functions import text
from skyheft.functions.sql import case, literal, only_if
from skyheft.operators.columns import with_columns, project
from skyheft.operators.ranking import top_n_per_group
from skyheft.sources.schemas import FLIGHTS

# Match one field and its trailing comma. A field is quoted only if its first character is a quote.
_QUOTED_FIELD_PATTERN = '"((?:[^"]++|"")*+)"'
_FIELD_PATTERN = literal(rf'\G({_QUOTED_FIELD_PATTERN}[^,]*+|(?!")[^,]*+),')

_PARSERS = {
    "bigint": text.parse_integer,
    "date": text.parse_date,
    "timestamp": text.parse_instant,
    "double": text.parse_decimal,
}


def read_flight_lines(spark: SparkSession, *paths: str) -> DataFrame:
    """Read raw CSV lines as (line_id, file_name, line_text). Line IDs are unique but not consecutive."""
    lines_df = spark.read.text(list(paths))
    return lines_df.selectExpr(
        "monotonically_increasing_id() AS line_id",
        "_metadata.file_name",
        "value AS line_text",
    )


def parse_flight_lines(lines_df: DataFrame) -> DataFrame:
    """Parse each CSV line into a typed row, skipping empty lines and headers.

    ``status`` is 'bad_shape' (wrong number of fields or an unclosed quote), 'no_id', 'bad_value' (a
    value failed to parse and became null) or 'ok'. ``labelled`` is true if the flight has a take-off weight.
    Spark's built-in CSV parser is not used because it cannot distinguish these cases.
    """
    lineage_columns = ["line_id", "file_name"]
    data_lines_df = lines_df.filter(
        "line_text != '' AND NOT startswith(line_text, 'flight_id,')"
    )
    tokenized_df = with_columns(
        data_lines_df,
        {"fields": f"regexp_extract_all(concat(line_text, ','), {_FIELD_PATTERN}, 1)"},
    )

    is_well_formed = (
        f"size(fields) = {len(FLIGHTS)} AND concat_ws(',', fields) = line_text"
    )
    quoted_text, trailing_text = (
        f"regexp_extract(field, {literal(f'(?s){_QUOTED_FIELD_PATTERN}(.*)')}, {group})"
        for group in (1, 2)
    )
    unquoted_expr = f"""if(startswith(field, '"'), concat(replace({quoted_text}, '""', '"'), {trailing_text}), field)"""
    cells_expr = f"transform(transform(fields, field -> trim({unquoted_expr})), cell -> if(cell IN ('', 'NA'), NULL, cell))"
    cells_df = project(
        tokenized_df, lineage_columns, {"cells": only_if(is_well_formed, cells_expr)}
    )

    column_exprs, parse_error_conditions = {}, []
    for index, (name, data_type) in enumerate(FLIGHTS.items()):
        column_exprs[name] = cell = f"cells[{index}]"
        if data_type in _PARSERS:
            column_exprs[name] = _PARSERS[data_type](cell)
            parse_error_conditions.append(f"({cell} IS NOT NULL AND {name} IS NULL)")
    status_rules = {
        "cells IS NULL": "'bad_shape'",
        "flight_id IS NULL": "'no_id'",
        " OR ".join(parse_error_conditions): "'bad_value'",
    }
    parsed_df = with_columns(
        with_columns(cells_df, column_exprs),
        {"status": case(status_rules, "'ok'"), "labelled": "tow IS NOT NULL"},
    )
    return parsed_df.select(*lineage_columns, "status", "labelled", *FLIGHTS)


def deduplicate_flights(parsed_df: DataFrame) -> DataFrame:
    """Return one row per non-null ``flight_id``, preferring labelled rows, then the lowest ``line_id``."""
    non_null_id_df = parsed_df.filter("flight_id IS NOT NULL")
    return top_n_per_group(
        non_null_id_df, [desc("labelled"), "line_id"], 1, "choice", ["flight_id"]
    ).select(*FLIGHTS)
