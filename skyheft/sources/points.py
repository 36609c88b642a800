"""Read and write position reports stored as a table or as a folder of daily files.

Two input layouts are supported. A table has a ``source_date`` column, ideally as its partition column.
Raw input is a folder of files named ``YYYY-MM-DD.parquet``: the date comes from the file name, the time
column may be called ``timestamp``, and a missing ``point_seq`` is derived from the row order in the file.
"""

from __future__ import annotations

from collections.abc import Collection
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from skyheft.operators.columns import nullify_non_finite, project
from skyheft.sources.files import DAY_GLOB, Folder
from skyheft.sources.schemas import SOURCE_COLUMN_NAMES, TRAJECTORY_POINTS, to_ddl
from skyheft.sources.tables import read_file_stream, stream_table

_DAILY_FILE_GLOB = f"{DAY_GLOB}.parquet"
_DAILY_FILE_COLUMNS = {
    **TRAJECTORY_POINTS,
    SOURCE_COLUMN_NAMES["point_time"]: "timestamp",
}

# Parse the date from the file name, or from the parent folder name if the day was written as part files.
_DATE_FROM_PATH_EXPR = (
    "coalesce(try_cast(left(_metadata.file_name, 10) AS date),"
    " date(left(substring_index(_metadata.file_path, '/', -2), 10)))"
)


def read_points(folder: Folder, days: Collection[date] | None = None) -> DataFrame:
    """Read position reports for the given days (all by default), replacing NaN and infinity with null."""
    if files := folder.find(_DAILY_FILE_GLOB):
        paths = [
            (folder / name).path
            for name in files
            if days is None or _parse_day(name) in days
        ]
        return _normalize_daily_rows(
            folder.spark.read.schema(to_ddl(_DAILY_FILE_COLUMNS)).parquet(*paths)
        )
    points = folder.spark.read.schema(to_ddl(TRAJECTORY_POINTS)).parquet(folder.path)
    return nullify_non_finite(
        points if days is None else points.filter(col("source_date").isin(list(days)))
    )


def stream_points(folder: Folder, files_per_batch: int) -> DataFrame:
    """Read position reports as a file stream. An empty folder is assumed to use the daily file layout."""
    if folder.find(_DAILY_FILE_GLOB) or folder.is_empty():
        raw_df = read_file_stream(
            folder.spark,
            f"{folder.glob}/{_DAILY_FILE_GLOB}",
            _DAILY_FILE_COLUMNS,
            files_per_batch,
        )
        return _normalize_daily_rows(raw_df)
    return stream_table(folder, TRAJECTORY_POINTS, files_per_batch)


def list_days(folder: Folder) -> list[date]:
    """List the days that have input, using file and folder names where the layout allows."""
    return _list_days_from_paths(folder) or distinct_days(read_points(folder))


def compute_day_fingerprints(folder: Folder) -> dict[date, str]:
    """Return a fingerprint for each input day that changes whenever one of its source files changes."""
    if not is_partitioned_by_day(folder):
        return dict.fromkeys(list_days(folder), folder.fingerprints().get("", ""))
    fingerprints = folder.fingerprints(
        rf".*/((?:source_date={DAY_GLOB})|(?:{DAY_GLOB}\.parquet))(?:/|$)"
    )
    return dict.fromkeys(list_days(folder), "") | {
        _parse_day(name): digest for name, digest in fingerprints.items() if name
    }


def is_partitioned_by_day(folder: Folder) -> bool:
    """Return whether the input is stored as daily files or date partitions."""
    return bool(_list_days_from_paths(folder))


def distinct_days(points: DataFrame) -> list[date]:
    """Return the sorted distinct ``source_date`` values. Only one row per day is collected to the driver."""
    return sorted(
        row.source_date for row in points.select("source_date").distinct().collect()
    )


def write_daily_points(points: DataFrame, folder: Folder) -> Folder:
    """Write position reports to a new folder, partitioned by day. Large partitions are split across tasks."""
    points.hint("rebalance", "source_date").write.partitionBy("source_date").parquet(
        folder.path
    )
    return folder


def _list_days_from_paths(folder: Folder) -> list[date]:
    return [
        _parse_day(name)
        for name in folder.find(_DAILY_FILE_GLOB) or folder.find("source_date=*")
    ]


def _parse_day(name: str) -> date:
    return date.fromisoformat(
        name.removeprefix("source_date=").removesuffix(".parquet")
    )


def _normalize_daily_rows(raw_df: DataFrame) -> DataFrame:
    file_order_expr = f"shiftleft(bigint(unix_date({_DATE_FROM_PATH_EXPR})), 40) + _metadata.row_index"
    derived_columns = {
        "source_date": _DATE_FROM_PATH_EXPR,
        "point_seq": f"coalesce(point_seq, {file_order_expr})",
        "point_time": f"coalesce(point_time, `{SOURCE_COLUMN_NAMES['point_time']}`)",
    }
    return nullify_non_finite(project(raw_df, list(TRAJECTORY_POINTS), derived_columns))
