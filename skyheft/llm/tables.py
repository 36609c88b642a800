"""Readers for the corpus tables in a data directory."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from skyheft.sources.files import Folder

RANK_FILE = "byte_bpe_multi_50k.tiktoken"


def _read_table(
    spark: SparkSession, data_dir: str, table_name: str, spread_by: str | None = None
) -> DataFrame:
    source = Folder(spark, data_dir) / f"{table_name}.parquet"
    df = spark.read.parquet(source.path)
    if spread_by and source.is_file():
        # A single file may have only one row group, so repartition to avoid processing all text in one task.
        return df.repartition(spark.sparkContext.defaultParallelism, spread_by)
    return df


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the documents table (``doc_id``, ``text``, ``lang``, ``source``, ``n_chars``)."""
    return _read_table(spark, data_dir, "documents", spread_by="doc_id")


def pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the crawled pages (``page_id``, ``url``, ``html``)."""
    return _read_table(spark, data_dir, "pages")


def read_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the evaluation items (``item_id``, ``text``) that must be excluded from the training data."""
    return _read_table(spark, data_dir, "benchmark")


def labels(spark: SparkSession, data_dir: str, label_col: str) -> DataFrame:
    """Read ``doc_id`` and ``label`` from the labels table, using ``label_col`` (``quality`` or ``toxic``) as the label."""
    return _read_table(spark, data_dir, "labels").select(
        "doc_id", col(label_col).alias("label")
    )


def get_rank_file_path(folder: str | None = None) -> str:
    """Return the path of the multilingual BPE rank file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    folder = folder or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise RuntimeError(f"Set TOKENIZER_DIR to the folder that holds {RANK_FILE}.")
    return os.path.join(folder, RANK_FILE)
