"""Read archived daily summary CSV files whose schema varies from day to day.

Spark's CSV reader matches columns across files by position, which would misalign the measures.
Instead, the files are read as text, each line is joined to its file's header, and columns are resolved by name.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from skyheft.functions.sql import array_of
from skyheft.functions.text import parse_measure
from skyheft.operators.columns import aggregate, with_columns, project
from skyheft.operators.joins import materialize_lookup
from skyheft.sources.files import DAY_GLOB, Folder

KEYS = ("source_date", "flight_id")

_DAILY_FILE_GLOB = f"{DAY_GLOB}.csv"
_HEADER_NAMES_EXPR = "split(header_text, ',')"

# Legacy files use uppercase NA for the missing stage and duplicate the phase wind columns with .x and .y suffixes.
_NORMALIZED_HEADER_EXPR = (
    "regexp_replace(replace(line_text, '_climb_NA', '_climb_na'), '[.][xy](?=,|$)', '')"
)


def list_archived_days(folder: Folder) -> list[date]:
    """List the days that have a summary file in the folder."""
    return [
        date.fromisoformat(name.removesuffix(".csv"))
        for name in folder.find(_DAILY_FILE_GLOB)
    ]


def read_summary_lines(folder: Folder) -> DataFrame:
    """Read a folder's ``YYYY-MM-DD.csv`` files as (flight_id, source_date, header_text, line_text).

    Each file starts with a header whose first column is flight_id. Both text columns exclude that field.
    """
    lines = folder.spark.read.text(folder.path, pathGlobFilter=_DAILY_FILE_GLOB)
    parsed_df = project(
        lines.filter("value != ''"),
        [],
        {
            "source_date": "date(left(_metadata.file_name, 10))",
            "first_cell": "btrim(substring_index(value, ',', 1), ' \"\ufeff')",
            "line_text": "coalesce(get(split(value, ',', 2), 1), '')",
        },
    )
    is_header = col("first_cell") == "flight_id"
    headers = aggregate(
        parsed_df.filter(is_header),
        ["source_date"],
        {"header_text": f"min({_NORMALIZED_HEADER_EXPR})"},
    )
    records = parsed_df.filter(~is_header).join(
        materialize_lookup(headers), "source_date", "left"
    )
    # Cast via decimal to also parse IDs written in scientific notation.
    flight_id_expr = (
        "try_cast(try_cast(first_cell AS decimal(19, 0)) AS bigint) AS flight_id"
    )
    return records.selectExpr(
        flight_id_expr,
        "source_date",
        "coalesce(header_text, '') AS header_text",
        "line_text",
    )


class SummaryArchive:
    """Summary CSV lines and their distinct headers (at most one per file)."""

    def __init__(self, lines: DataFrame) -> None:
        self.lines = lines
        self.headers = materialize_lookup(lines.select("header_text").distinct())

    def names(self, in_every_file: bool = False) -> list[str]:
        """Return the measure names found in any header (every header if ``in_every_file``), sorted by code point."""
        names = self.headers.selectExpr(
            f"explode(array_distinct({_HEADER_NAMES_EXPR})) AS name"
        )
        min_count = self.headers.count() if in_every_file else 1
        return sorted(
            name
            for name, count in names.groupBy("name").count().collect()
            if count >= min_count
        )

    def values(self, names: Sequence[str]) -> DataFrame:
        """Return one row per line with its keys and a ``measures`` array in the order of ``names``.

        If a header repeats a name, the first occurrence is used. 'Inf' and '-Inf' parse as infinities;
        any other non-numeric or missing field becomes null.
        """
        names_expr = f"CAST({array_of(names)} AS array<string>)"
        indices_expr = f"transform({names_expr}, name -> int(array_position({_HEADER_NAMES_EXPR}, name)) - 1)"
        indexed_df = self.lines.join(
            with_columns(self.headers, {"places": indices_expr}), "header_text", "left"
        )
        fields_df = project(
            indexed_df, [*KEYS, "places"], {"cells": "split(line_text, ',')"}
        )
        # Reference `cells` twice to stop the optimizer from inlining the split into the transform lambda.
        values_expr = "transform(places, place -> if(place < size(cells), trim(get(cells, place)), NULL))"
        return project(
            fields_df,
            KEYS,
            {"measures": f"transform({values_expr}, cell -> {parse_measure('cell')})"},
        )

    def table(self, names: Sequence[str]) -> DataFrame:
        """Return the result of ``values`` with one column per measure."""
        columns = {
            column: f"measures[{index}]"
            for index, column in enumerate(_deduplicate_column_names(names))
        }
        return project(self.values(names), KEYS, columns)


def _deduplicate_column_names(names: Sequence[str]) -> list[str]:
    """Make column names unique by appending underscores to empty names and case-insensitive duplicates."""
    seen, columns = {"", *KEYS}, []
    for name in names:
        while name.lower() in seen:
            name += "_"
        seen.add(name.lower())
        columns.append(name)
    return columns
