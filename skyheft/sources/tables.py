"""Batch and streaming readers for the input tables in a data folder."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from skyheft.functions.sql import alias_expressions, quoted
from skyheft.operators.columns import nullify_non_finite
from skyheft.sources import schemas
from skyheft.sources.files import Folder
from skyheft.sources.outputs import CSV_OPTIONS, Output


def read_csv_table(
    spark: SparkSession, path: str, columns: Mapping[str, str]
) -> DataFrame:
    """Read the declared columns of a CSV table by header name. NA and unparseable values become null."""
    raw_df = spark.read.options(**CSV_OPTIONS).csv(path, enforceSchema=False)
    cast_exprs = {}
    for name, data_type in columns.items():
        source_name = (
            name
            if name in raw_df.columns
            else schemas.SOURCE_COLUMN_NAMES.get(name, name)
        )
        cast_exprs[name] = f"try_cast({quoted(source_name)} AS {data_type})"
    return raw_df.selectExpr(*alias_expressions(cast_exprs))


def read_raw_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<name>.parquet`` from a data folder with its declared schema, falling back to ``<name>.csv``.

    Either path may be a file, a folder of files, or a versioned job output.
    """
    folder = Folder(spark, data_dir)
    columns = schemas.TABLES[name]
    if not folder.holds(f"{name}.parquet") and folder.holds(f"{name}.csv"):
        return read_csv_table(
            spark, _resolve_latest_path(folder / f"{name}.csv"), columns
        )
    return spark.read.schema(schemas.to_ddl(columns)).parquet(
        _resolve_latest_path(folder / f"{name}.parquet")
    )


def _resolve_latest_path(source: Folder) -> str:
    return [source, *Output(source).revisions()][-1].path


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table, replacing NaN and infinity with null as the jobs expect."""
    return nullify_non_finite(read_raw_table(spark, data_dir, name))


def read_file_stream(
    spark: SparkSession, pattern: str, columns: Mapping[str, str], files_per_batch: int
) -> DataFrame:
    """Stream Parquet files from a folder or glob pattern, regardless of file age."""
    options = {"maxFilesPerTrigger": str(files_per_batch), "maxFileAge": "36500d"}
    return (
        spark.readStream.schema(schemas.to_ddl(columns))
        .options(**options)
        .parquet(pattern)
    )


def stream_table(
    source: Folder, columns: Mapping[str, str], files_per_batch: int
) -> DataFrame:
    """Read a Parquet table as a file stream, replacing NaN and infinity with null."""
    path = source.path
    if source.is_file():
        # Spark can stream a single file only if its path is a glob pattern.
        parent, separator, name = source.glob.rpartition("/")
        path = f"{parent}{separator}{{{name}}}"
    return nullify_non_finite(
        read_file_stream(source.spark, path, columns, files_per_batch)
    )
