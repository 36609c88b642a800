"""Queries that run each corpus operator on the full tables in a data directory and return compact results."""

from __future__ import annotations

import hashlib
from importlib.resources import files

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    arrow_udf,
    col,
    length,
    lit,
    sha2,
    size,
    to_json,
)

from skyheft.llm import (
    byte_pairs,
    capture_index,
    decontamination,
    host_reputation,
    language_model,
    quality_rules,
    repeated_text,
    simhash,
    subword_classifier,
    tables,
    toxicity,
    warc,
)
from skyheft.llm.host_reputation import UrlRule
from skyheft.llm.labels import Holdout
from skyheft.sources.scratch import scratch_folder, materialize

QUALITY_HOLDOUT = Holdout(folds=5, fold=0)
QUALITY_THRESHOLD = 0.3
TOXICITY_HOLDOUT = Holdout(folds=3, fold=1)
TOXICITY_THRESHOLD = 0.7
LANGUAGE_HOLDOUT = Holdout(folds=7, fold=2)
URL_RULES = (
    UrlRule("allow", "org", "/"),
    UrlRule("block", "example.org", "/es/"),
    UrlRule("block", "example.org", "/en/1"),
    UrlRule("allow", "com", "/fr/"),
    UrlRule("block", "com", "/de/"),
)

# The DuckDB SQL equivalent of benchmark_contamination.
BENCHMARK_CONTAMINATION_SQL = (
    files(__package__) / "sql" / "benchmark_contamination.sql"
).read_text(encoding="utf-8")


def byte_pair_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and the SHA-256 digests of its 32-bit token ids and decoded bytes."""

    @arrow_udf("string")
    def hash_token_ids(token_ids: pa.Array) -> pa.Array:
        digests = [
            hashlib.sha256(ids.values.to_numpy().astype("<u4")).hexdigest()
            for ids in token_ids
        ]
        return pa.array(digests, pa.string())

    tokenizer = byte_pairs.Tokenizer(tables.get_rank_file_path())
    encoded = byte_pairs.encode(tables.read_documents(spark, data_dir), tokenizer)
    return byte_pairs.decode(encoded, tokenizer).select(
        "doc_id",
        "n_tokens",
        hash_token_ids("token_ids").alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page by URL rule, falling back to host reputation.

    A page's outcome is the quality label with the same id.
    """
    outcomes = tables.labels(spark, data_dir, "quality").withColumnRenamed(
        "doc_id", "page_id"
    )
    verdicts = host_reputation.filter_urls(
        tables.pages(spark, data_dir), outcomes, URL_RULES
    )
    return verdicts.select(
        "page_id", "host", "path", "rule", "verdict", "bad_share", "bad_share_bound"
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's word, symbol and repetition counts, and whether it passes its language's cutoffs."""
    docs = tables.read_documents(spark, data_dir).select("doc_id", "lang", "text")
    metrics = materialize(quality_rules.measure(docs).drop("text"), "text-counts")
    cutoffs = quality_rules.calibrate(
        metrics, tables.labels(spark, data_dir, "quality")
    )
    count_cols = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    verdicts = quality_rules.apply_cutoffs(metrics, cutoffs)
    return verdicts.select(
        "doc_id",
        *count_cols,
        "base_failed",
        "kept",
        array_join("failed_rules", ",").alias("reasons"),
    )


def archive_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round-trip pages through WARC and return each indexed record with its position in the URL's capture history."""
    folder = scratch_folder(spark, "archives")
    warc.write_archives(tables.pages(spark, data_dir), folder)
    index = capture_index.merge_runs(
        capture_index.write_sorted_runs(warc.read_archives(folder))
    )
    return capture_index.build_capture_histories(index).select(
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "refers_to",
        "url_key",
        "rank",
        "capture_number",
    )


def _predictions(holdout: Holdout, threshold: float) -> list[Column | str]:
    predicted = (col("score") >= threshold).cast("int")
    return [
        "doc_id",
        holdout.contains_row().alias("held_out"),
        "score",
        predicted.alias("predicted"),
    ]


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the subword classifier's probability that each document is good. A fifth of the labels is held out."""
    docs = tables.read_documents(spark, data_dir)
    model = subword_classifier.train(
        docs, QUALITY_HOLDOUT.remove_from(tables.labels(spark, data_dir, "quality"))
    )
    return subword_classifier.score(docs, model).select(
        *_predictions(QUALITY_HOLDOUT, QUALITY_THRESHOLD)
    )


def repeated_text_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's bytes covered by repeated 200-byte substrings, and hash the remaining bytes."""
    spans = col("removed_spans")
    n_removed = aggregate(
        spans,
        lit(0).cast("long"),
        lambda total, span: total + span["end"] - span["start"],
    )
    return repeated_text.mark_repeats(tables.read_documents(spark, data_dir)).select(
        "doc_id",
        (length("kept_bytes") + n_removed).alias("n_bytes"),
        n_removed.alias("n_removed"),
        size(spans).cast("long").alias("n_spans"),
        sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the smallest id in its near-duplicate component."""
    return simhash.find_near_duplicates(tables.read_documents(spark, data_dir))


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's unigram and context-mixing log10 probabilities. A seventh is held out from training."""
    docs = tables.read_documents(spark, data_dir).select("doc_id", "text")
    model = language_model.fit(LANGUAGE_HOLDOUT.remove_from(docs))
    return language_model.score(docs, model).select(
        "doc_id",
        LANGUAGE_HOLDOUT.contains_row().alias("held_out"),
        "n_tokens",
        "n_known",
        lit(model.n_tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
        "bits_per_byte",
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity probability and three nearest examples. A third of the labels is held out."""
    docs = tables.read_documents(spark, data_dir)
    model = toxicity.fit(
        docs, TOXICITY_HOLDOUT.remove_from(tables.labels(spark, data_dir, "toxic"))
    )
    evidence = to_json(F.slice("evidence", 1, 3)).alias("evidence")
    return toxicity.score(docs, model).select(
        *_predictions(TOXICITY_HOLDOUT, TOXICITY_THRESHOLD), evidence
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words covered by benchmark 13-grams, and summarize the matching benchmark items."""
    flagged = decontamination.flag_contamination(
        tables.read_documents(spark, data_dir), tables.read_benchmark(spark, data_dir)
    )
    return flagged.select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )
