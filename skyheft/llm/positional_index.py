"""A positional inverted index with phrase and proximity search, using only DataFrame functions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    asc_nulls_first,
    bit_or,
    bit_xor,
    col,
    collect_list,
    explode,
    expr,
    first,
    lit,
    posexplode,
    regexp_extract_all,
    row_number,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from skyheft.llm.expressions import ascii_lower, content_hash, sanitized_text
from skyheft.operators.joins import materialize_lookup, can_broadcast
from skyheft.sources.scratch import materialize

# A word is a run of ASCII alphanumerics and non-ASCII characters. A term is an ASCII-lowercased word.
WORD = r"[\p{Alnum}\P{ASCII}]+"


def _extract_words(text: Column) -> Column:
    return regexp_extract_all(text, lit(WORD), 0)


def extract_terms(text: Column) -> Column:
    """Tokenize text into an ordered array of terms."""
    return transform(_extract_words(text), ascii_lower)


def build_index(docs: DataFrame) -> DataFrame:
    """Materialize one posting (``text_key``, ``position``, ``term``) per word occurrence, without a shuffle.

    The index is partitioned by document, so frequent terms do not cause skew. Identical texts share the key
    ``content_hash(text)`` and appear once in search results. Null and empty texts have no postings.
    """
    keyed = docs.select(sanitized_text().alias("text")).withColumn(
        "text_key", content_hash(col("text"))
    )
    words = keyed.select(
        "text_key", posexplode(_extract_words(col("text"))).alias("position", "word")
    )
    return materialize(
        words.select("text_key", "position", ascii_lower(col("word")).alias("term")),
        "postings",
    )


def count_words_per_text(index: DataFrame) -> DataFrame:
    """Return ``text_key`` and ``n_words`` for each text with at least one word."""
    return index.groupBy("text_key").agg((F.max("position") + 1).alias("n_words"))


def find_phrases(index: DataFrame, phrases: DataFrame, slop: int = 0) -> DataFrame:
    """Return all phrase matches as (``text_key``, ``phrase``, ``start``, ``end``), with ``end`` exclusive.

    ``phrases`` has one row per ``phrase`` id, with its ``terms``. Terms must occur in order, with at most
    ``slop`` intervening words in total. Only the tightest match is returned for each occurrence of the
    phrase's rarest term. The shifted posting lists of the two rarest terms are intersected first, so the
    longer lists of the other terms only need to be checked within the few candidate texts.
    """
    terms = phrases.select(
        "phrase",
        size("terms").alias("length"),
        posexplode("terms").alias("offset", "term"),
    )
    vocabulary = materialize_lookup(terms.select("term").distinct())
    # If the vocabulary is too large to broadcast, aggregate first to avoid a skewed join on frequent terms.
    postings_to_count = (
        index.join(vocabulary, "term", "left_semi")
        if can_broadcast(vocabulary)
        else index
    )
    frequencies = materialize_lookup(postings_to_count.groupBy("term").count())
    ranked_terms = materialize_lookup(_rank_terms_by_rarity(terms, frequencies))
    seeds = materialize(_intersect_rarest_postings(index, ranked_terms, slop), "seeds")
    candidate_keys = materialize_lookup(seeds.select("text_key").distinct())
    postings = (
        index.join(candidate_keys, "text_key", "left_semi")
        .join(vocabulary, "term", "left_semi")
        .distinct()
    )

    expected = _explode_gaps(seeds.join(ranked_terms, "seed"), slop).withColumn(
        "position", col("anchor") + col("shift")
    )
    matched_terms = expected.join(
        postings, ["text_key", "position", "term"], "left_semi"
    )
    sorted_hits = sort_array(
        collect_list(struct(F.abs("distance").alias("steps"), "gap", "distance"))
    )
    matches = matched_terms.groupBy(
        "text_key", "phrase", "anchor", "before", "after"
    ).agg(sorted_hits.alias("found"))
    with_gaps = matches.withColumns(
        {"left": _min_gap(-1, col("before")), "right": _min_gap(1, col("after"))}
    )
    return with_gaps.filter(col("left") + col("right") <= slop).selectExpr(
        "text_key",
        "phrase",
        "anchor - before - left AS start",
        "anchor + after + right + 1 AS end",
    )


def _rank_terms_by_rarity(terms: DataFrame, frequencies: DataFrame) -> DataFrame:
    """Compute each term's ``rarity`` rank and ``distance`` from the anchor, the rarest term in its phrase.

    Phrases with a term missing from the index are dropped. Overlapping phrases usually have the same two
    rarest terms, in which case they share a ``seed`` that is searched only once.
    """
    rarest_first = Window.partitionBy("phrase").orderBy(
        asc_nulls_first("count"), "offset"
    )
    anchor = first("offset").over(rarest_first)
    ranked = terms.join(frequencies, "term", "left").select(
        "phrase",
        "term",
        row_number().over(rarest_first).alias("rarity"),
        first("count").over(rarest_first).isNotNull().alias("can_occur"),
        (col("offset") - anchor).alias("distance"),
        anchor.alias("before"),
        (col("length") - 1 - anchor).alias("after"),
    )
    seed = bit_xor(when(col("rarity") <= 2, xxhash64("term", "distance"))).over(
        Window.partitionBy("phrase")
    )
    return ranked.filter("can_occur").drop("can_occur").withColumn("seed", seed)


def _explode_gaps(terms: DataFrame, slop: int) -> DataFrame:
    """Return one row per allowed ``gap`` (extra words between a term and the anchor), with the resulting ``shift``."""
    gaps = sequence(lit(0), when(col("distance") == 0, 0).otherwise(slop))
    with_gaps = terms.withColumn("gap", explode(gaps) if slop else lit(0))
    return with_gaps.withColumn("shift", expr("distance + if(distance < 0, -gap, gap)"))


def _intersect_rarest_postings(
    index: DataFrame, ranked_terms: DataFrame, slop: int
) -> DataFrame:
    """Intersect each seed's shifted posting lists to get candidate positions (``text_key``, ``seed``, ``anchor``)."""
    seed_terms = (
        ranked_terms.filter("rarity <= 2")
        .selectExpr("seed", "term", "distance", "before + after = 0 AS alone")
        .distinct()
    )
    with_bitmask = seed_terms.withColumn(
        "sides", expr("CASE WHEN alone THEN 3 WHEN distance = 0 THEN 1 ELSE 2 END")
    )
    shifted = index.join(materialize_lookup(_explode_gaps(with_bitmask, slop)), "term")
    by_anchor = shifted.groupBy(
        "text_key", "seed", (col("position") - col("shift")).alias("anchor")
    )
    return (
        by_anchor.agg(bit_or("sides").alias("sides")).filter("sides = 3").drop("sides")
    )


def _min_gap(direction: int, n_terms: Column) -> Column:
    """Return the minimum slop needed to match all terms on one side of the anchor in order, or null if impossible.

    Terms are matched greedily outwards from the anchor, each at the nearest position beyond the previous term.
    """

    def match_next_term(state: Column, hit: Column) -> Column:
        is_match = (hit["distance"] == state["steps"] * direction) & (
            hit["gap"] >= state["gap"]
        )
        return when(
            is_match,
            struct((state["steps"] + 1).alias("steps"), hit["gap"].alias("gap")),
        ).otherwise(state)

    initial = struct(lit(0).alias("steps"), lit(0).alias("gap"))
    return aggregate(
        "found",
        initial,
        match_next_term,
        lambda state: when(state["steps"] > n_terms, state["gap"]),
    )
