"""Jobs that write one summary partition per daily file of position reports."""

from __future__ import annotations

from collections.abc import Collection, Sequence
from datetime import date
from itertools import batched

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, expr, lit, when

from skyheft.functions.sql import literal
from skyheft.functions.text import parse_date
from skyheft.operators.columns import aggregate, union_by_name
from skyheft.sources.files import Folder
from skyheft.sources.outputs import DailyOutput, Output
from skyheft.sources.points import (
    compute_day_fingerprints,
    distinct_days,
    list_days,
    read_points,
)
from skyheft.sources.summary_files import SummaryArchive
from skyheft.trajectories.summary import (
    DAILY_FLIGHT_KEYS,
    MEASURE_NAMES,
    MEASURE_TYPES,
    summarize_trajectories,
)

# Days are processed in batches, so an interrupted run loses at most the batch in progress.
DAYS_PER_BATCH = 32


def daily_output(folder: Folder) -> DailyOutput:
    """Return the date-partitioned summary output in ``folder``."""
    return DailyOutput(
        folder, {"source_date": "date", "flight_id": "bigint", **MEASURE_TYPES}
    )


def summarize_days(
    points: Folder, output: Folder, days: Collection[date] | None = None
) -> None:
    """Summarise the given days (all by default), overwriting only their partitions."""
    days = list_days(points) if days is None else days
    if days:
        daily_output(output).replace_days(
            summarize_trajectories(read_points(points, days), DAILY_FLIGHT_KEYS), days
        )


def summarize_pending_days(
    points: Folder,
    output: Folder,
    skip_days: Collection[date] = (),
    days_per_batch: int = DAYS_PER_BATCH,
) -> list[date]:
    """Summarise and return the days that have input but no complete output, excluding ``skip_days``."""
    completed_days = {*skip_days, *daily_output(output).finished_days()}
    pending_days = [day for day in list_days(points) if day not in completed_days]
    for days in batched(pending_days, days_per_batch):
        summarize_days(points, output, days)
    return pending_days


def summarize_changed_days(
    points: Folder, output: Folder, days_per_batch: int = DAYS_PER_BATCH
) -> dict[date, str]:
    """Summarise the days whose files are new or have changed, and return the fingerprint of every input day."""
    summary_output = daily_output(output)
    fingerprints = compute_day_fingerprints(points)
    stale_days = sorted(
        day for day, _ in fingerprints.items() - summary_output.origins().items()
    )
    for days in batched(stale_days, days_per_batch):
        summary_output.replace_days(
            summarize_trajectories(read_points(points, days), DAILY_FLIGHT_KEYS),
            days,
            fingerprints,
        )
    return fingerprints


def get_listed_days(
    listing_df: DataFrame, folder_name: str = "summaries"
) -> list[date]:
    """Return the days whose path in a file listing exactly matches ``<folder_name>/YYYY-MM-DD.csv``."""
    prefix = f"{folder_name}/"
    parsed_df = listing_df.withColumn(
        "source_date", expr(parse_date(f"substring(file_path, {len(prefix) + 1}, 10)"))
    )
    return distinct_days(
        parsed_df.filter(
            f"file_path = concat({literal(prefix)}, string(source_date), '.csv')"
        )
    )


def build_backfill_report(
    points: Folder, output: Folder, processed_days: Sequence[date]
) -> DataFrame:
    """Report each input day as 'skipped', or as 'processed' with counts of points read and summaries written."""
    report_df = points.spark.createDataFrame(
        pa.table({"source_date": pa.array(list_days(points), pa.date32())})
    )
    is_processed = col("source_date").isin(list(processed_days))
    report_df = report_df.withColumn(
        "status", when(is_processed, "processed").otherwise("skipped")
    )
    count_sources = {
        "points_read": read_points(points, processed_days),
        "flights_written": daily_output(output).read(processed_days),
    }
    for name, df in count_sources.items():
        report_df = report_df.join(
            aggregate(df, ["source_date"], {name: "count(*)"}), "source_date", "left"
        )
        report_df = report_df.withColumn(
            name, when(is_processed, coalesce(name, lit(0)))
        )
    return report_df


def combine_summaries(
    lines_df: DataFrame, output: Folder, computed_df: DataFrame | None = None
) -> DataFrame:
    """Write the archived summary lines and any computed daily summaries as one numeric CSV table.

    The standard measure columns come first, followed by any extra measures found in the archived files.
    """
    archive = SummaryArchive(lines_df)
    extra_measures = [name for name in archive.names() if name not in MEASURE_NAMES]
    archived_df = archive.table([*MEASURE_NAMES, *extra_measures])
    return Output(output).replace_with_csv(
        archived_df
        if computed_df is None
        else union_by_name([archived_df, computed_df])
    )
