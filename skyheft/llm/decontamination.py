"""Detect benchmark contamination in training documents with the positional index, using only DataFrame functions."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    collect_set,
    explode,
    greatest,
    lit,
    sequence,
    size,
    sort_array,
    transform,
)

from skyheft.llm.expressions import (
    content_hash,
    filter_by_key,
    let,
    sanitized_text,
    with_lookup,
)
from skyheft.llm.positional_index import (
    build_index,
    find_phrases,
    extract_terms,
    count_words_per_text,
)
from skyheft.operators.joins import materialize_lookup, broadcast_if_small
from skyheft.sources.scratch import materialize


@dataclass(frozen=True)
class OverlapRule:
    """A text is contaminated if benchmark n-gram matches cover at least ``min_percent`` of its words.

    An n-gram is ``window_words`` consecutive words of an item, or the whole item if it is shorter. A match may
    contain up to ``slop`` intervening words, which also count as covered.
    """

    window_words: int = 13
    min_percent: int = 5
    slop: int = 0


def build_benchmark_ngrams(benchmark: DataFrame, window_words: int) -> DataFrame:
    """Return each item's distinct n-grams as ``item_id`` (cast to string), ``terms`` and the hash key ``phrase``."""
    ngrams = let(
        extract_terms(sanitized_text()),
        lambda terms: transform(
            sequence(lit(1), greatest(size(terms) - window_words + 1, lit(1))),
            lambda start: F.slice(terms, start, window_words),
        ),
    )
    exploded = benchmark.select(
        col("item_id").cast("string"), explode(ngrams).alias("terms")
    )
    return (
        exploded.filter(size("terms") > 0)
        .distinct()
        .withColumn("phrase", content_hash(array_join("terms", " ")))
    )


def _overlap_by_text(
    docs: DataFrame, benchmark: DataFrame, rule: OverlapRule
) -> DataFrame:
    index = build_index(docs)
    ngrams = materialize(
        build_benchmark_ngrams(benchmark, rule.window_words), "windows"
    )
    matches = materialize(
        find_phrases(index, ngrams.select("phrase", "terms").distinct(), rule.slop),
        "matches",
    )

    preceding_rows = (
        Window.partitionBy("text_key")
        .orderBy("start", "end")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    n_new_hits = greatest(
        col("end") - greatest("start", F.max("end").over(preceding_rows)), lit(0)
    )
    hit_counts = (
        matches.withColumn("n_hit", n_new_hits)
        .groupBy("text_key")
        .agg(F.sum("n_hit").alias("n_hit"))
    )
    phrase_items = broadcast_if_small(ngrams.select("phrase", "item_id"))
    matched_items = (
        matches.select("text_key", "phrase").distinct().join(phrase_items, "phrase")
    )
    item_ids = matched_items.groupBy("text_key").agg(
        sort_array(collect_set("item_id")).alias("item_ids")
    )
    overlap = (
        count_words_per_text(index)
        .join(hit_counts, "text_key", "left")
        .join(item_ids, "text_key", "left")
    )
    return overlap.withColumn(
        "contaminated",
        100 * col("n_hit") >= rule.min_percent * col("n_words").cast("long"),
    )


def flag_contamination(
    docs: DataFrame, benchmark: DataFrame, rule: OverlapRule = OverlapRule()
) -> DataFrame:
    """Add ``n_words``, ``n_hit``, ``item_ids`` (matched items, sorted as strings) and ``contaminated``.

    ``benchmark`` has ``item_id`` and ``text``. Null and empty texts in either input have no words and never
    match, and an empty benchmark flags no rows. Items with a null id count towards ``n_hit`` but are omitted
    from ``item_ids``. Duplicate items count once, and duplicate documents each get the same result.
    """
    defaults = {
        "n_words": lit(0).cast("long"),
        "n_hit": lit(0).cast("long"),
        "item_ids": array().cast("array<string>"),
        "contaminated": lit(False),
    }
    overlap = materialize_lookup(_overlap_by_text(docs, benchmark, rule))
    joined = with_lookup(
        docs, content_hash(sanitized_text()), overlap, "text_key", list(defaults)
    )
    return joined.withColumns(
        {name: coalesce(name, default) for name, default in defaults.items()}
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, rule: OverlapRule = OverlapRule()
) -> DataFrame:
    """Drop contaminated rows and return the rest unchanged."""
    keys = materialize_lookup(
        _overlap_by_text(docs, benchmark, rule)
        .filter("contaminated")
        .select("text_key")
    )
    return filter_by_key(docs, content_hash(sanitized_text()), keys, "left_anti")
