"""Versioned job outputs with atomic overwrites.

An output is a folder of numbered revisions. A run writes a new revision and commits it by writing a
completion marker last; readers use the latest committed revision. A rerun therefore replaces the
output atomically, an interrupted run leaves the previous output intact, and no job ever deletes a file.
Each output supports one writer at a time. Superseded revisions are left to the storage retention policy.
"""

from __future__ import annotations

import logging
import re
from collections.abc import Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from skyheft.sources.files import Folder
from skyheft.sources.schemas import to_ddl

logger = logging.getLogger(__name__)

COMPLETION_MARKER = "_COMPLETE"

# Shared CSV read and write options: a header row, NA for null, and embedded quotes escaped by doubling.
CSV_OPTIONS = {
    "header": "true",
    "nullValue": "NA",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

_MARKER_THREADS = 16


def read_parquet(folder: Folder) -> DataFrame:
    """Read a table written by ``write_parquet``."""
    return folder.spark.read.parquet(folder.path)


def write_parquet(table: DataFrame, folder: Folder) -> DataFrame:
    """Write the table as Parquet to a new folder and read it back."""
    table.write.parquet(folder.path)
    return folder.spark.read.schema(table.schema).parquet(folder.path)


def write_csv(table: DataFrame, folder: Folder) -> DataFrame:
    """Write the table as CSV to a new folder and read it back."""
    table.write.options(**CSV_OPTIONS).csv(folder.path)
    has_string_columns = any(data_type == "string" for _, data_type in table.dtypes)
    return (
        folder.spark.read.schema(table.schema)
        .options(**CSV_OPTIONS)
        .csv(folder.path, multiLine=has_string_columns)
    )


def _parse_revision_number(path: str) -> int:
    return int(re.search(r"revision=(\d+)", path).group(1))


def _next_revision(paths: Iterable[str]) -> int:
    return max(map(_parse_revision_number, paths), default=0) + 1


class Output:
    """A versioned output that is fully replaced on each write."""

    def __init__(self, folder: Folder) -> None:
        self.folder = folder

    def revisions(self) -> list[Folder]:
        """List the committed revisions, oldest first."""
        numbers = sorted(
            map(
                _parse_revision_number,
                self.folder.find(f"revision=*/{COMPLETION_MARKER}"),
            )
        )
        return [self.folder / f"revision={number}" for number in numbers]

    def current(self) -> Folder:
        """Return the latest committed revision."""
        revisions = self.revisions()
        if not revisions:
            raise FileNotFoundError(f"No complete output in {self.folder.path}")
        return revisions[-1]

    @contextmanager
    def new_revision(self) -> Iterator[Folder]:
        """Yield a new revision folder and commit it if the ``with`` block exits without error."""
        revision = (
            self.folder / f"revision={_next_revision(self.folder.find('revision=*'))}"
        )
        yield revision
        revision.write_text(COMPLETION_MARKER, "")
        logger.info("Wrote %s", revision.path)

    def replace(self, table: DataFrame) -> DataFrame:
        """Write the table as a new Parquet revision and read it back."""
        with self.new_revision() as revision:
            return write_parquet(table, revision)

    def replace_with_csv(self, table: DataFrame) -> DataFrame:
        """Write the table as a new CSV revision and read it back."""
        with self.new_revision() as revision:
            return write_csv(table, revision)

    def read(self) -> DataFrame:
        """Read the latest table written by ``replace``."""
        return read_parquet(self.current())


class DailyOutput:
    """An output that is replaced day by day, in folders ``source_date=YYYY-MM-DD/revision=N``."""

    def __init__(self, folder: Folder, columns: Mapping[str, str]) -> None:
        self.folder = folder
        self.columns = columns

    def _day_folder(self, day: date, revision: int) -> Folder:
        return self.folder / f"source_date={day}/revision={revision}"

    def finished_days(self) -> dict[date, int]:
        """Return the latest committed revision number for each day that has one."""
        markers = sorted(
            self.folder.find(f"source_date=*/revision=*/{COMPLETION_MARKER}"),
            key=_parse_revision_number,
        )
        return {
            date.fromisoformat(re.split("[=/]", path)[1]): _parse_revision_number(path)
            for path in markers
        }

    def origins(self) -> dict[date, str]:
        """Return the lineage that ``replace_days`` recorded for each committed day (empty if none was given)."""
        committed = self.finished_days()
        with ThreadPoolExecutor(_MARKER_THREADS) as pool:
            lineage = pool.map(
                lambda day: self._day_folder(day, committed[day]).read_text(
                    COMPLETION_MARKER
                ),
                committed,
            )
            return dict(zip(committed, lineage, strict=True))

    def replace_days(
        self,
        table: DataFrame,
        days: Iterable[date],
        lineage: Mapping[date, str] | None = None,
    ) -> None:
        """Overwrite the given date partitions with the table's rows. A day without rows becomes empty."""
        marker_texts = {day: lineage[day] if lineage else "" for day in days}
        # Reserve the revision number first. Spark may commit orphaned files from a killed run along
        # with this run's files, so the two runs must not share a revision.
        revision = _next_revision(self.folder.find("_claimed/revision=*"))
        self.folder.write_text(f"_claimed/revision={revision}", "")
        (
            table.hint("rebalance", "source_date")
            .withColumn("revision", lit(revision))
            .write.partitionBy("source_date", "revision")
            .parquet(self.folder.path, mode="append")
        )
        with ThreadPoolExecutor(_MARKER_THREADS) as pool:
            list(
                pool.map(
                    lambda day: self._day_folder(day, revision).write_text(
                        COMPLETION_MARKER, marker_texts[day]
                    ),
                    marker_texts,
                )
            )
        logger.info(
            "Wrote %d days to %s/source_date=*/revision=%d",
            len(marker_texts),
            self.folder.path,
            revision,
        )

    def read(self, days: Iterable[date] | None = None) -> DataFrame:
        """Read the latest revision of the given committed days, or of all committed days by default."""
        committed = self.finished_days()
        paths = [
            self._day_folder(day, committed[day]).path
            for day in set(committed if days is None else days)
        ]
        options = {"basePath": self.folder.path} if paths else {}
        reader = self.folder.spark.read.schema(to_ddl(self.columns)).options(**options)
        return reader.parquet(*paths).selectExpr(*self.columns)
