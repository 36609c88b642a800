"""Export job outputs as plain CSV or Parquet for tools that cannot read the versioned layout."""

from __future__ import annotations

from pyspark.sql import DataFrame

from skyheft.plans.daily_summaries import daily_output
from skyheft.sources.files import Folder
from skyheft.sources.keyed_table import open_keyed_table
from skyheft.sources.outputs import (
    CSV_OPTIONS,
    Output,
    read_parquet,
    write_csv,
    write_parquet,
)


def read_output(folder: Folder, table_name: str | None = None) -> DataFrame:
    """Read the current revision of any job's output. ``table_name`` selects one table of a multi-table output."""
    if folder.find("source_date=*"):
        return daily_output(folder).read()
    if keyed_table := open_keyed_table(folder):
        return keyed_table.read()
    table_dir = (
        Output(folder).current() / table_name
        if table_name
        else Output(folder).current()
    )
    if table_dir.find("*.csv"):
        return folder.spark.read.options(**CSV_OPTIONS).csv(
            table_dir.path, multiLine=True
        )
    if not table_dir.find("*.parquet"):
        raise ValueError(
            f"{table_dir.path} is not a table. It holds: {', '.join(table_dir.find('[^_.]*'))}"
        )
    return read_parquet(table_dir)


def export_output(
    folder: Folder, target: Folder, table_name: str | None = None
) -> DataFrame:
    """Export the current revision to a new folder, as CSV if its name ends in ``.csv`` and as Parquet otherwise."""
    write_fn = write_csv if target.name.endswith(".csv") else write_parquet
    return write_fn(read_output(folder, table_name), target)
