"""A Parquet table that supports upserts."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc, expr
from pyspark.sql.types import StructType

from skyheft.operators.joins import join_null_safe
from skyheft.operators.ranking import top_n_per_group
from skyheft.sources.files import Folder
from skyheft.sources.outputs import Output
from skyheft.sources.scratch import materialize

# Flight IDs are assigned chronologically, so each batch affects only a few partitions.
FLIGHT_PARTITION_EXPR = "int(pmod(flight_id DIV 65536, 1024))"

_PARTITION_COLUMN = "key_block"
_MANIFEST_FILE = "_CONTENTS"

Revisions = Mapping[str, list[str]]


class KeyedTable:
    """A merge-on-read table with one row per key, partitioned by ``block``, a SQL expression over the keys.

    An upsert writes only the changed rows as a new revision, and reads return the latest row for each
    key. Upserts are therefore idempotent, which makes the table a safe sink for a stream that replays
    a batch. Once a partition reaches ``max_revisions``, the next upsert to that partition compacts it.
    Partitions unaffected by an upsert are neither read nor written.
    """

    def __init__(
        self,
        folder: Folder,
        keys: Sequence[str],
        block: str | None = None,
        max_revisions: int = 32,
    ) -> None:
        self.folder = folder
        self.keys = keys
        self.block = block
        self.max_revisions = max_revisions

    def exists(self) -> bool:
        """Return whether the table has a committed revision."""
        return bool(Output(self.folder).revisions())

    def read(self, keys_df: DataFrame | None = None) -> DataFrame:
        """Read the current rows, optionally filtered by a semi join on the columns of ``keys_df``.

        Those columns must be key columns and include all that the partition expression uses.
        Only the matching partitions are read.
        """
        manifest = Output(self.folder).current().read_json(_MANIFEST_FILE)
        partitions = (
            manifest["blocks"]
            if keys_df is None
            else self._touched(manifest["blocks"], keys_df)
        )
        return self._read_blocks(
            partitions, StructType.fromJson(manifest["schema"]), keys_df
        )

    def read_or_empty(self, schema: StructType | str) -> DataFrame:
        """Read the current rows, or return an empty DataFrame if the table does not exist yet."""
        return (
            self.read()
            if self.exists()
            else self.folder.spark.createDataFrame([], schema)
        )

    def replace(self, rows: DataFrame) -> DataFrame:
        """Overwrite the table with ``rows``, which must have unique keys, and return the persisted rows."""
        return self._write(rows, kept={})

    def upsert(self, changes: DataFrame) -> DataFrame:
        """Upsert ``changes``, which must have unique keys, and return the persisted changes."""
        partitions = (
            Output(self.folder).current().read_json(_MANIFEST_FILE)["blocks"]
            if self.exists()
            else {}
        )
        at_limit = {
            name: revisions
            for name, revisions in partitions.items()
            if len(revisions) >= self.max_revisions
        }
        if not at_limit:
            return self._write(changes, partitions)
        changes = materialize(changes, "changes")
        to_compact = self._touched(at_limit, changes)
        unchanged = join_null_safe(
            self._read_blocks(to_compact, changes.schema),
            changes.select(*self.keys),
            self.keys,
            "anti",
        )
        self._write(
            unchanged.unionByName(changes),
            {name: partitions[name] for name in partitions.keys() - to_compact.keys()},
        )
        return changes

    def _touched(self, partitions: Revisions, rows: DataFrame) -> Revisions:
        affected = {
            f"{_PARTITION_COLUMN}={value}"
            for (value,) in rows.selectExpr(self.block or "0").distinct().collect()
        }
        return {
            name: revisions
            for name, revisions in partitions.items()
            if name in affected
        }

    def _read_blocks(
        self,
        partitions: Revisions,
        schema: StructType,
        keys_df: DataFrame | None = None,
    ) -> DataFrame:
        paths = [
            (self.folder / revision / name).path
            for name, revisions in partitions.items()
            for revision in revisions
        ]
        if not paths:
            return self.folder.spark.createDataFrame([], schema)
        rows = (
            self.folder.spark.read.schema(schema)
            .option("basePath", self.folder.path)
            .parquet(*paths)
        )
        if keys_df is not None:
            rows = join_null_safe(rows, keys_df, keys_df.columns, "left_semi")
        if max(map(len, partitions.values())) > 1:
            rows = top_n_per_group(rows, [desc("revision")], 1, "_age", self.keys)
        return rows.drop("revision", _PARTITION_COLUMN, "_age")

    def _write(self, rows: DataFrame, kept: Revisions) -> DataFrame:
        """Write a new revision with a manifest that lists the active revisions of each partition."""
        partitioned_df = rows.withColumn(_PARTITION_COLUMN, expr(self.block or "0"))
        with Output(self.folder).new_revision() as revision:
            (
                partitioned_df.hint("rebalance", _PARTITION_COLUMN)
                if self.block
                else partitioned_df
            ).write.partitionBy(_PARTITION_COLUMN).parquet(revision.path)
            written = {
                name: [revision.name]
                for name in revision.find(f"{_PARTITION_COLUMN}=*")
            }
            partitions = {
                name: kept.get(name, []) + written.get(name, [])
                for name in sorted({*kept, *written})
            }
            metadata = {
                "keys": self.keys,
                "block": self.block,
                "schema": rows.schema.jsonValue(),
            }
            revision.write_json(_MANIFEST_FILE, metadata | {"blocks": partitions})
        return self._read_blocks(written, rows.schema)


def open_keyed_table(folder: Folder) -> KeyedTable | None:
    """Open a keyed table from its manifest, or return None if the folder does not contain one."""
    revisions = Output(folder).revisions()
    if not revisions or not revisions[-1].holds(_MANIFEST_FILE):
        return None
    manifest = revisions[-1].read_json(_MANIFEST_FILE)
    return KeyedTable(folder, manifest["keys"], manifest["block"])
