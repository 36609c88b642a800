"""Clean daily flight summaries and deduplicate them to one per flight."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, desc_nulls_last, lit

from skyheft.operators.cleaning import (
    Replacements,
    compute_medians,
    replace_infinite,
    replace_negative,
)
from skyheft.operators.columns import union_by_name
from skyheft.operators.ranking import top_n_per_group
from skyheft.trajectories.summary import MEASURE_NAMES

# The observation count is only used to rank summaries, and a non-circular median of a bearing is meaningless.
FEATURE_MEASURES = tuple(
    name
    for name in MEASURE_NAMES
    if name not in ("count_trajectory_observations", "median_track")
)
ALTITUDE_LEVELS = ("median_altitude", "p25_altitude", "p75_altitude", "max_altitude")


def union_summaries(computed: DataFrame, archived: DataFrame) -> DataFrame:
    """Union newly computed and archived daily summaries, adding an ``archived`` flag."""
    return union_by_name(
        [
            computed.withColumn("archived", lit(False)),
            archived.withColumn("archived", lit(True)),
        ]
    )


@dataclass(frozen=True)
class SummaryFillValues:
    """Medians used to replace infinite measures and then negative altitudes."""

    infinite: Replacements
    negative: Replacements

    @classmethod
    def fit(cls, summaries: DataFrame) -> SummaryFillValues:
        """Compute the medians. Each median includes the invalid values that it will replace."""
        medians = compute_medians(summaries, FEATURE_MEASURES)
        cleaned = replace_infinite(
            summaries, {name: medians[name] for name in ALTITUDE_LEVELS}
        )
        return cls(medians, compute_medians(cleaned, ALTITUDE_LEVELS))

    def apply(self, summaries: DataFrame) -> DataFrame:
        """Replace infinite measures and negative altitudes, preserving nulls."""
        return replace_negative(
            replace_infinite(summaries, self.infinite), self.negative
        )


def select_best_summaries(summaries: DataFrame) -> DataFrame:
    """Keep one summary per flight, preferring most observations, then earliest date, then computed over archived."""
    order_by = [desc_nulls_last("count_trajectory_observations"), "source_date"]
    if "archived" in summaries.columns:
        order_by.append("archived")
    return top_n_per_group(summaries, order_by, 1, "_choice", ["flight_id"]).drop(
        "_choice"
    )


def attach_summaries(flights: DataFrame, summaries: DataFrame) -> DataFrame:
    """Left join each flight's best summary and add ``summary_count``, the count before deduplication."""
    counts = summaries.groupBy("flight_id").agg(count("*").alias("summary_count"))
    best_summaries = counts.join(select_best_summaries(summaries), "flight_id")
    return flights.join(best_summaries, "flight_id", "left").fillna(
        0, ["summary_count"]
    )
