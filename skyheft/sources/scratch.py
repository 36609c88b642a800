"""Persist intermediate results to shared storage so that they survive executor loss."""

from __future__ import annotations

import atexit
import shutil
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from skyheft.sources.files import Folder

CHECKPOINT_SETTING = "spark.checkpoint.dir"


def shared_folder(spark: SparkSession) -> Folder:
    """The folder named by ``spark.checkpoint.dir``.

    Only a session that runs on one machine may leave it unset; it then gets a temporary folder,
    which is removed when the program ends.
    """
    sc = spark.sparkContext
    path = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if not path:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                f"Set {CHECKPOINT_SETTING} to a folder that every executor can reach."
            )
        path = tempfile.mkdtemp(prefix="skyheft-")
        atexit.register(shutil.rmtree, path, ignore_errors=True)
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(path)
    return Folder(spark, path)


def scratch_folder(spark: SparkSession, purpose: str) -> Folder:
    """Return a uniquely named scratch folder under the shared folder."""
    return shared_folder(spark) / f"skyheft-{purpose}-{uuid.uuid4().hex}"


def checkpoint(table: DataFrame) -> DataFrame:
    """Eagerly checkpoint the table to the shared folder, truncating its lineage."""
    shared_folder(table.sparkSession)
    return table.checkpoint()


def materialize(
    table: DataFrame, purpose: str = "table", dictionary: bool = True
) -> DataFrame:
    """Materialize the table as Parquet in the shared folder so that later scans read only the data they need.

    Set ``dictionary=False`` to disable dictionary encoding for high-cardinality data such as measurements.
    """
    return _write_and_read(
        table, scratch_folder(table.sparkSession, purpose).path, dictionary
    )


@contextmanager
def store_temporarily(table: DataFrame, purpose: str) -> Iterator[DataFrame]:
    """Materialize the table for use inside a ``with`` block, deleting its scratch folder on exit."""
    folder = scratch_folder(table.sparkSession, purpose)
    fs, hadoop_path = folder._locate(folder.path)
    try:
        yield _write_and_read(table, folder.path, dictionary=True)
    finally:
        fs.delete(hadoop_path, True)


def _write_and_read(table: DataFrame, path: str, dictionary: bool) -> DataFrame:
    options = {} if dictionary else {"parquet.enable.dictionary": "false"}
    table.write.options(compression="zstd", **options).parquet(path)
    return table.sparkSession.read.schema(table.schema).parquet(path)
