"""Run streaming queries with an available-now or processing-time trigger."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from skyheft.sources.files import Folder
from skyheft.sources.keyed_table import KeyedTable
from skyheft.sources.points import distinct_days, stream_points


@dataclass(frozen=True)
class Pace:
    """Micro-batch size and trigger interval for a file stream.

    Attributes:
        files_per_batch: Maximum number of files per micro-batch.
        interval: Processing-time trigger interval, such as '5 minutes'. If unset, the query stops
            after processing all files that were available when it started.
    """

    files_per_batch: int = 32
    interval: str | None = None


AVAILABLE_NOW = Pace()


def run_stream(writer: DataStreamWriter, output: Folder, settings: Pace) -> None:
    """Run the streaming query until it terminates, checkpointing under the output folder."""
    trigger = (
        {"processingTime": settings.interval}
        if settings.interval
        else {"availableNow": True}
    )
    query = (
        writer.option("checkpointLocation", (output / "_progress").path)
        .trigger(**trigger)
        .start()
    )
    try:
        query.awaitTermination()
    finally:
        query.stop()


def upsert_changes(
    aggregated: DataFrame, table: KeyedTable, settings: Pace
) -> DataFrame:
    """Keep the table in sync with a streaming aggregation by upserting each micro-batch's updated rows."""
    writer = aggregated.writeStream.outputMode("update").foreachBatch(
        lambda changes, _: table.upsert(changes)
    )
    run_stream(writer, table.folder, settings)
    return table.read_or_empty(aggregated.schema)


def foreach_batch_days(
    points: Folder,
    output: Folder,
    settings: Pace,
    handler: Callable[[list[date]], None],
) -> None:
    """Call ``handler`` with the distinct source dates in each non-empty micro-batch.

    The handler is expected to read those days in full, so a day may arrive in several files and
    each of the handler's scans benefits from column pruning.
    """

    def process_batch(batch_df: DataFrame, _batch_id: int) -> None:
        if days := distinct_days(batch_df):
            handler(days)

    source_dates = stream_points(points, settings.files_per_batch).select("source_date")
    run_stream(source_dates.writeStream.foreachBatch(process_batch), output, settings)
