"""Fit and apply encodings for categorical columns.

Fitted levels are stored in a DataFrame with one row per column and value, since cardinality is
unbounded. All columns are counted in one pre-aggregated pass.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from skyheft.functions.categories import cross_code
from skyheft.functions.sql import case, literal, quoted
from skyheft.operators.columns import aggregate, unpivot, project
from skyheft.operators.joins import Lookups
from skyheft.operators.ranking import with_row_number
from skyheft.sources.files import Folder
from skyheft.sources.outputs import read_parquet, write_parquet


@dataclass(frozen=True)
class RarityThreshold:
    """A value is rare if it has at most this count, or at most this share of the non-null values."""

    count: int = 0
    share: float = 0.0


def fit_common_values(
    df: DataFrame, thresholds: Mapping[str, RarityThreshold]
) -> Lookups:
    """Build a lookup for each string column with every ``value`` above its rarity threshold."""
    long_df = unpivot(
        df, [], {name: quoted(name) for name in thresholds}, "column_name", "value"
    )
    counts_df = aggregate(long_df, ["column_name", "value"], {"rows": "count(*)"})
    totals_df = aggregate(counts_df, ["column_name"], {"total": "sum(rows)"})
    is_common = {
        f"column_name = {literal(name)}": f"rows > {threshold.count} AND rows / total > {literal(threshold.share)}"
        for name, threshold in thresholds.items()
    }
    # The totals have one row per column, so they are safe to broadcast.
    common_df = (
        counts_df.join(broadcast(totals_df), "column_name")
        .filter(case(is_common))
        .select("column_name", "value")
    )
    return Lookups.compute(common_df, "column_name", list(thresholds))


def collapse_rare(
    df: DataFrame, common_values: Lookups, columns: Iterable[str], label: str = "Other"
) -> DataFrame:
    """Replace values that are not in ``common_values`` with ``label``, preserving nulls."""
    joined_df, exprs = df, {}
    for name in columns:
        joined_df = _join_lookup(
            joined_df, common_values, name, "value", {f"_common_{name}": "true"}
        )
        keep_condition = f"{quoted(name)} IS NULL OR {quoted(f'_common_{name}')}"
        exprs[name] = f"if({keep_condition}, {quoted(name)}, {literal(label)})"
    return project(joined_df, df.columns, exprs)


@dataclass(frozen=True)
class CategoryLevels:
    """The distinct values of categorical columns, ranked from 1: strings by code point and numbers by value.

    Attributes:
        ranks: For each column, a lookup with one row (text, number, rank) per level.
        counts: The number of levels of each column.
    """

    ranks: Lookups
    counts: Mapping[str, int]

    @classmethod
    def fit(cls, df: DataFrame, columns: Iterable[str]) -> CategoryLevels:
        """Fit the levels from each column's non-null values."""
        names = sorted(columns)
        string_columns = _get_string_columns(df)
        stack_args = ", ".join(
            (
                f"{literal(name)}, {quoted(name)}, double(NULL)"
                if name in string_columns
                else f"{literal(name)}, string(NULL), double({quoted(name)})"
            )
            for name in names
        )
        long_df = df.selectExpr(
            f"stack({len(names)}, {stack_args}) AS (column_name, text, number)"
        )
        distinct_df = long_df.filter(
            "text IS NOT NULL OR number IS NOT NULL"
        ).distinct()
        ranked_df = with_row_number(
            distinct_df, ["text", "number"], "rank", ["column_name"]
        )
        ranks = Lookups.compute(ranked_df, "column_name", names)
        counts = dict(ranks.table.groupBy("column_name").count().collect())
        return cls(ranks, {name: counts.get(name, 0) for name in names})

    def with_codes(self, df: DataFrame) -> DataFrame:
        """Add ``<column>_code``: the value's rank, or 0 for null and unseen values."""
        joined_df = df
        string_columns = _get_string_columns(df)
        for name in self.counts:
            joined_df = _join_lookup(
                joined_df,
                self.ranks,
                name,
                "text" if name in string_columns else "number",
                {f"{name}_code": "rank"},
            )
        code_exprs = {
            f"{name}_code": f"coalesce({quoted(f'{name}_code')}, 0)"
            for name in self.counts
        }
        return project(joined_df, df.columns, code_exprs)

    def cross_code(self, columns: Sequence[str]) -> str:
        """Return a SQL expression that encodes the columns' feature cross from the output of ``with_codes``."""
        return cross_code(
            [quoted(f"{name}_code") for name in columns],
            [self.counts[name] for name in columns],
        )

    def save(self, folder: Folder) -> None:
        """Save the levels to a folder."""
        write_parquet(self.ranks.table, folder / "levels")
        folder.write_json("level_counts.json", self.counts)

    @classmethod
    def load(cls, folder: Folder) -> CategoryLevels:
        """Load the levels written by ``save``."""
        ranks = Lookups.measure(read_parquet(folder / "levels"), "column_name")
        return cls(ranks, folder.read_json("level_counts.json"))


def _get_string_columns(df: DataFrame) -> set[str]:
    return {name for name, data_type in df.dtypes if data_type == "string"}


def _join_lookup(
    df: DataFrame,
    lookups: Lookups,
    column: str,
    lookup_key: str,
    exprs: Mapping[str, str],
) -> DataFrame:
    """Left join a column's lookup to add ``exprs``, which are null for unmatched values."""
    return df.join(
        project(lookups[column], [], {column: lookup_key, **exprs}), column, "left"
    )
