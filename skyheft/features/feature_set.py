"""Features declared as SQL expressions, some of which depend on fitted group statistics or bin edges."""

from __future__ import annotations

import re
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field, replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from skyheft.functions.sql import alias_expressions, literal
from skyheft.operators.binning import Bins, BinEdges, fit_bin_edges
from skyheft.operators.columns import with_columns, project, union_by_name
from skyheft.operators.joins import Lookups, join_null_safe, join_with_packed_columns
from skyheft.session import run_concurrently
from skyheft.sources.files import Folder
from skyheft.sources.outputs import read_parquet, write_parquet


@dataclass(frozen=True)
class GroupStatistic:
    """An aggregate expression and its grouping keys. Null is treated as a regular key value."""

    aggregate: str
    keys: Sequence[str]

    @property
    def grouping(self) -> str:
        """The grouping set label that identifies this statistic's rows in the group statistics table."""
        return ",".join(sorted(self.keys))


@dataclass(frozen=True)
class FeatureSet:
    """Named SQL expressions and bins over input columns and named group statistics. Combine sets with ``|``."""

    features: Mapping[str, str | Bins]
    statistics: Mapping[str, GroupStatistic] = field(default_factory=dict)

    def __or__(self, other: FeatureSet) -> FeatureSet:
        return FeatureSet(
            {**self.features, **other.features}, {**self.statistics, **other.statistics}
        )

    def fit(self, df: DataFrame) -> FittedFeatures:
        """Fit group statistics and bin edges concurrently. Only edges that depend on a statistic are fitted after it."""
        binnings = {
            name: bins
            for name, bins in self.features.items()
            if not isinstance(bins, str)
        }
        binned_stats = {
            name: stat
            for name, stat in self.statistics.items()
            if _get_dependent_binnings(name, binnings)
        }
        stat_binnings = {
            name: bins
            for stat_name in binned_stats
            for name, bins in _get_dependent_binnings(stat_name, binnings).items()
        }
        column_binnings = {
            name: bins for name, bins in binnings.items() if name not in stat_binnings
        }

        def fit_groups() -> tuple[Lookups | None, dict[str, BinEdges]]:
            lookups = (
                _build_lookups(
                    _compute_group_statistics(df, self.statistics), self.statistics
                )
                if self.statistics
                else None
            )
            return lookups, fit_bin_edges(
                _join_statistics(df, lookups, binned_stats), stat_binnings
            )

        (groups, stat_edges), column_edges = run_concurrently(
            df.sparkSession, fit_groups, lambda: fit_bin_edges(df, column_binnings)
        )
        return FittedFeatures(self, groups, column_edges | stat_edges)

    def add_to(self, df: DataFrame) -> DataFrame:
        """Fit the feature set on ``df`` and add the resulting feature columns to it."""
        return self.fit(df).add_to(df)


@dataclass(frozen=True)
class FittedFeatures:
    """A feature set with its fitted group statistics and bin edges."""

    feature_set: FeatureSet
    groups: Lookups | None
    edges: Mapping[str, BinEdges]

    def add_to(self, df: DataFrame) -> DataFrame:
        """Add the feature columns to ``df``, which must have one row per flight. Unseen groups get null statistics."""
        statistics = self.feature_set.statistics
        feature_exprs = {
            name: (
                feature
                if isinstance(feature, str)
                else feature.formula(self.edges[name])
            )
            for name, feature in self.feature_set.features.items()
        }
        return with_columns(
            _with_statistics(df, self.groups, statistics), feature_exprs
        ).drop(*statistics)

    def extended(
        self, df: DataFrame, statistics: Mapping[str, GroupStatistic]
    ) -> FittedFeatures:
        """Return a copy with ``statistics`` added for unseen groups in ``df``. Known groups and all edges are unchanged."""
        lookups = _build_lookups(_compute_group_statistics(df, statistics), statistics)
        unseen_groups = [
            join_null_safe(
                lookups[grouping],
                self.groups[grouping].select(*keys),
                keys,
                "left_anti",
            )
            for grouping, keys in _get_grouping_keys(statistics).items()
        ]
        return replace(
            self,
            groups=_build_lookups(
                union_by_name([self.groups.table, *unseen_groups]),
                self.feature_set.statistics,
            ),
        )

    def save(self, folder: Folder) -> None:
        """Save the group statistics and bin edges."""
        if self.groups is not None:
            write_parquet(self.groups.table, folder / "group_statistics")
        folder.write_json("bin_edges.json", self.edges)

    @classmethod
    def load(cls, feature_set: FeatureSet, folder: Folder) -> FittedFeatures:
        """Load the fitted state written by ``save`` for the given feature set."""
        stats_dir = folder / "group_statistics"
        groups = (
            Lookups.measure(read_parquet(stats_dir), "grouped_by")
            if feature_set.statistics
            else None
        )
        return cls(feature_set, groups, folder.read_json("bin_edges.json"))


def _compute_group_statistics(
    df: DataFrame, statistics: Mapping[str, GroupStatistic]
) -> DataFrame:
    """Compute all statistics in one pass with partial aggregation; a window would send a hot key's rows to one task."""
    grouping_sets = sorted({tuple(sorted(stat.keys)) for stat in statistics.values()})
    keys = sorted({key for grouping in grouping_sets for key in grouping})
    label_args = ", ".join(
        f"if(grouping({key}) = 0, {literal(key)}, NULL)" for key in keys
    )
    agg_exprs = {"grouped_by": f"concat_ws(',', {label_args})"} | {
        name: stat.aggregate for name, stat in statistics.items()
    }
    return df.groupingSets(grouping_sets, *keys).agg(
        *map(expr, alias_expressions(agg_exprs))
    )


def _get_grouping_keys(
    statistics: Mapping[str, GroupStatistic],
) -> dict[str, Sequence[str]]:
    return {stat.grouping: stat.keys for stat in statistics.values()}


def _build_lookups(
    stats_df: DataFrame, statistics: Mapping[str, GroupStatistic]
) -> Lookups:
    return Lookups.compute(stats_df, "grouped_by", list(_get_grouping_keys(statistics)))


def _get_dependent_binnings(
    stat_name: str, binnings: Mapping[str, Bins]
) -> dict[str, Bins]:
    """Return the binnings whose value expression references the given statistic."""
    return {
        name: bins
        for name, bins in binnings.items()
        if stat_name in re.findall(r"\w+", bins.value)
    }


def _with_statistics(
    df: DataFrame, groups: Lookups | None, statistics: Mapping[str, GroupStatistic]
) -> DataFrame:
    """Broadcast small lookups and join large ones to the key columns only, so wide rows are shuffled at most once."""
    large_stats = {
        name: stat
        for name, stat in statistics.items()
        if not groups.is_small(stat.grouping)
    }
    if large_stats:
        keys = sorted({key for stat in large_stats.values() for key in stat.keys})
        df = df.join(
            _join_statistics(df.select("flight_id", *keys), groups, large_stats).drop(
                *keys
            ),
            "flight_id",
        )
    small_stats = {
        name: stat for name, stat in statistics.items() if name not in large_stats
    }
    keys = sorted({key for stat in small_stats.values() for key in stat.keys})
    return join_with_packed_columns(
        df, keys, lambda packed_df: _join_statistics(packed_df, groups, small_stats)
    )


def _join_statistics(
    df: DataFrame, groups: Lookups | None, statistics: Mapping[str, GroupStatistic]
) -> DataFrame:
    for grouping, keys in _get_grouping_keys(statistics).items():
        stat_cols = {
            name: name for name, stat in statistics.items() if stat.grouping == grouping
        }
        df = join_null_safe(df, project(groups[grouping], keys, stat_cols), keys)
    return df
