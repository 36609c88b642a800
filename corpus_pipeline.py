"""Convert raw documents to token IDs for training: filter, deduplicate, decontaminate and tokenize.

Each stage is a function of ``(spark, docs, sf_dir)``, where ``sf_dir`` is the data directory containing the labels
and the benchmark. Each stage processes the full output of the previous one. All but the last preserve the columns
of ``docs``, regardless of their names, and every stage accepts an empty DataFrame.

    spark-submit --conf spark.checkpoint.dir=SHARED corpus_pipeline.py DATA OUTPUT
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession

from skyheft.llm import (
    byte_pairs,
    decontamination,
    repeated_text,
    simhash,
    subword_classifier,
    tables,
)
from skyheft.llm.queries import QUALITY_HOLDOUT, QUALITY_THRESHOLD
from skyheft.session import create_session
from skyheft.sources.scratch import materialize


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter by quality classifier score. Null text is scored as empty; all rows are kept if there are no labels."""
    model = subword_classifier.train(
        docs, QUALITY_HOLDOUT.remove_from(tables.labels(spark, sf_dir, "quality"))
    )
    return docs.filter(
        subword_classifier.probability(spark, model) >= QUALITY_THRESHOLD
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the lowest ID in each near-duplicate cluster. Documents with no words form one cluster."""
    return simhash.drop_near_duplicates(
        docs, simhash.SimHashSettings(shingle_words=4, max_distance=4)
    )


def strip_repeated_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove duplicated 200-byte substrings, drop rows made up entirely of them, and recompute ``n_chars``."""
    return repeated_text.strip_repeats(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents where at least 5% of the words overlap the benchmark. Documents with no words are kept."""
    return decontamination.drop_contaminated(docs, tables.read_benchmark(spark, sf_dir))


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add ``token_ids``, ``n_tokens`` and ``round_trips`` (whether the IDs decode to the text; null counts as empty)."""
    return byte_pairs.encode_and_verify(
        docs, byte_pairs.Tokenizer(tables.get_rank_file_path())
    )


STAGES = [
    ("quality_classifier", keep_good_quality),
    ("simhash_near_dedup", drop_near_duplicates),
    ("suffix_array_dedup", strip_repeated_text),
    ("benchmark_decontamination", drop_contaminated),
    ("byte_level_bpe", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each stage's output as Parquet for the next."""
    docs = tables.read_documents(spark, sf_dir)
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Turn the documents of a data folder into token ids for training."
    )
    parser.add_argument(
        "data",
        help="folder with documents.parquet, labels.parquet and benchmark.parquet",
    )
    parser.add_argument("output", help="new folder for the encoded documents")
    arguments = parser.parse_args()
    run(create_session("corpus-pipeline"), arguments.data).write.parquet(
        arguments.output
    )
