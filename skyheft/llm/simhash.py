"""Near-duplicate detection using SimHash fingerprints (Charikar, 2002) and a binary trie self-join."""

from __future__ import annotations

from dataclasses import dataclass
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    concat,
    count,
    isnull,
    lit,
    lower,
    lpad,
    struct,
)

from skyheft.llm.components import connected_components
from skyheft.llm.expressions import (
    content_hash,
    filter_by_key,
    unique_column_name,
    sanitized_text,
)
from skyheft.llm.tasks import limit_batch_bytes, to_utf8_bytes, iter_word_blocks
from skyheft.llm.trie_join import FINGERPRINT_BITS, find_spanning_edges
from skyheft.operators.joins import broadcast_if_small
from skyheft.sources.scratch import materialize

HASH_SEED = 42


@dataclass(frozen=True)
class SimHashSettings:
    """Settings for SimHash near-duplicate detection.

    Two texts are near duplicates if the Hamming distance between their fingerprints is at most ``max_distance``.
    ``max_bucket`` caps the size of the trie joined by one task. It affects only the execution plan, not the result.
    """

    shingle_words: int = 4
    max_distance: int = 4
    max_bucket: int = 10_000


def fingerprint(text: bytes, shingle_words: int) -> int:
    """Compute the SimHash of ASCII-lowercased text: the bits set in more than half of its XXH64 shingle hashes.

    A text shorter than ``shingle_words`` is treated as a single shingle. A text with no words has fingerprint zero.
    """
    bit_counts, n_shingles, words = np.zeros(FINGERPRINT_BITS, np.int64), 0, []
    for block in iter_word_blocks(text.lower()):
        words = words[max(len(words) - shingle_words + 1, 0) :] + block
        shingles = map(
            b" ".join, zip(*(words[offset:] for offset in range(shingle_words)))
        )
        hashes = np.fromiter(
            map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED)), "<u8"
        )
        bit_counts += (
            np.unpackbits(hashes.view(np.uint8))
            .reshape(-1, FINGERPRINT_BITS)
            .sum(axis=0, dtype=np.uint32)
        )
        n_shingles += len(hashes)
    if words and not n_shingles:
        return xxhash.xxh64_intdigest(b" ".join(words), HASH_SEED)
    return int.from_bytes(np.packbits(2 * bit_counts > n_shingles).tobytes(), "little")


def _fingerprint_column(docs: DataFrame, shingle_words: int) -> Column:
    limit_batch_bytes(docs.sparkSession)

    @arrow_udf("long")
    def compute_fingerprints(texts: pa.Array) -> pa.Array:
        unsigned = np.array(
            [fingerprint(text, shingle_words) for text in to_utf8_bytes(texts)],
            np.uint64,
        )
        return pa.array(unsigned.view(np.int64))

    return compute_fingerprints(sanitized_text()).alias("fingerprint")


def with_component_labels(
    df: DataFrame, settings: SimHashSettings = SimHashSettings()
) -> DataFrame:
    """Add ``group``, the smallest ``fingerprint`` in the row's connected component, to a materialized DataFrame."""
    fingerprints = materialize(df.select("fingerprint").distinct(), "fingerprints")
    roots = connected_components(
        find_spanning_edges(fingerprints, settings.max_distance, settings.max_bucket)
    )
    joined = df.join(
        broadcast_if_small(roots), col("fingerprint") == col("node"), "left"
    )
    return joined.select(*df.columns, coalesce("root", "fingerprint").alias("group"))


def find_near_duplicates(
    docs: DataFrame, settings: SimHashSettings = SimHashSettings()
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` (16 hex digits), ``component_id`` and ``component_size`` for each row.

    ``component_id`` is the smallest ``doc_id`` in the connected component, or null if all its ids are null. Null
    and empty texts have fingerprint zero, which is matched like any other. Duplicate rows are counted separately.
    """
    fingerprints = materialize(
        docs.select("doc_id", _fingerprint_column(docs, settings.shingle_words)),
        "fingerprints",
    )
    labelled = with_component_labels(fingerprints, settings)
    groups = labelled.groupBy("group").agg(
        F.min("doc_id").alias("first_id"), count("*").alias("size")
    )
    duplicate_groups = broadcast_if_small(
        materialize(groups.filter("size > 1"), "groups")
    )
    return labelled.join(duplicate_groups, "group", "left").select(
        "doc_id",
        lpad(lower(F.hex("fingerprint")), FINGERPRINT_BITS // 4, "0").alias(
            "fingerprint"
        ),
        coalesce("first_id", "doc_id").alias("component_id"),
        coalesce("size", lit(1)).alias("component_size"),
    )


def drop_near_duplicates(
    docs: DataFrame, settings: SimHashSettings = SimHashSettings()
) -> DataFrame:
    """Keep exactly one row per component, the one with the smallest ``doc_id``, preserving all columns.

    Null ids sort last, and ties are broken by content hash.
    """
    key = content_hash(concat(sanitized_text("doc_id"), lit(" "), sanitized_text()))
    fingerprints = docs.select(
        "doc_id", key.alias("key"), _fingerprint_column(docs, settings.shingle_words)
    )
    labelled = with_component_labels(
        materialize(fingerprints, "fingerprints"), settings
    )
    canonical_key = F.min(struct(isnull("doc_id"), "doc_id", "key"))["key"]
    groups = labelled.groupBy("group").agg(
        canonical_key.alias("first_key"), count("*").alias("size")
    )
    members = labelled.join(
        broadcast_if_small(materialize(groups.filter("size > 1"), "groups")), "group"
    )
    key_counts = members.groupBy(
        "key", (col("key") == col("first_key")).alias("stays")
    ).count()
    duplicate_keys = broadcast_if_small(
        materialize(
            key_counts.filter("NOT stays OR count > 1").drop("count"), "surplus"
        )
    )

    # If the canonical row has exact duplicates, the anti join removes every copy, so add one back.
    key_col = unique_column_name(docs, "_row")
    canonical_copies = filter_by_key(
        docs, key, duplicate_keys.filter("stays").select("key"), "left_semi"
    )
    deduplicated = (
        canonical_copies.withColumn(key_col, key)
        .dropDuplicates([key_col])
        .drop(key_col)
    )
    return filter_by_key(docs, key, duplicate_keys.select("key"), "left_anti").union(
        deduplicated
    )
