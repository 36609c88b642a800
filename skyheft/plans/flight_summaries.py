"""A table of whole-flight summaries, updated incrementally as new daily files arrive.

A flight-to-file index in ``sightings`` holds each flight's report count per daily file. Incremental
runs use it to find the earlier files they need without scanning the full history.
"""

from __future__ import annotations

from collections.abc import Collection
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from skyheft.operators.joins import materialize_lookup
from skyheft.sources.files import Folder
from skyheft.sources.keyed_table import FLIGHT_PARTITION_EXPR, KeyedTable
from skyheft.sources.points import distinct_days
from skyheft.trajectories.summary import (
    DAILY_FLIGHT_KEYS,
    MIN_POINTS,
    FLIGHT_KEYS,
    summarize_trajectories,
)


def summary_table(folder: Folder) -> KeyedTable:
    """Return the table of whole-flight summaries in ``folder``."""
    return KeyedTable(folder, FLIGHT_KEYS, FLIGHT_PARTITION_EXPR)


def _flight_file_index(folder: Folder) -> KeyedTable:
    return KeyedTable(folder / "sightings", DAILY_FLIGHT_KEYS, FLIGHT_PARTITION_EXPR)


def write_flight_summaries(points_df: DataFrame, output: Folder) -> None:
    """Rebuild every flight's summary from all its daily files. Flights that no longer have reports are removed."""
    counts_df = _flight_file_index(output).replace(
        points_df.groupBy(*DAILY_FLIGHT_KEYS).count()
    )
    summary_table(output).replace(summarize_trajectories(points_df, counts=counts_df))


def refresh_flight_summaries(
    points_df: DataFrame, output: Folder, new_days: Collection[date]
) -> DataFrame:
    """Recompute and upsert the summaries of flights that have reports in the files for ``new_days``.

    ``points_df`` holds the full report history. Partial quantiles cannot be merged, so each affected flight
    is recomputed from all of its reports. Returns the changed flights with ``change_kind``: 'updated'
    if the earlier files alone had enough reports for a summary, and 'inserted' otherwise.
    """
    is_new = col("source_date").isin(list(new_days))
    file_index = _flight_file_index(output)
    new_points_df = points_df.filter(is_new)
    new_counts_df = file_index.upsert(
        (new_points_df if file_index.exists() else points_df)
        .groupBy(*DAILY_FLIGHT_KEYS)
        .count()
    )
    new_counts_df = new_counts_df.filter(is_new)

    # Few flights in a new batch have earlier reports, so semi-join on a small lookup to avoid shuffling the history.
    prior_counts_df = materialize_lookup(
        file_index.read(new_counts_df.select("flight_id")).filter(~is_new)
    )
    history_df = points_df.filter(
        col("source_date").isin(distinct_days(prior_counts_df))
    )
    affected_points_df = new_points_df.unionByName(
        history_df.join(prior_counts_df, list(DAILY_FLIGHT_KEYS), "left_semi")
    )

    upserted_df = summary_table(output).upsert(
        summarize_trajectories(
            affected_points_df, counts=new_counts_df.unionByName(prior_counts_df)
        )
    )
    prior_totals_df = prior_counts_df.groupBy("flight_id").agg(
        F.sum("count").alias("reports")
    )
    change_kind_expr = (
        f"if(reports >= {MIN_POINTS}, 'updated', 'inserted') AS change_kind"
    )
    return upserted_df.join(prior_totals_df, "flight_id", "left").selectExpr(
        "flight_id", change_kind_expr
    )
