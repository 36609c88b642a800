"""Hamming-distance self-join of 64-bit fingerprints using binary tries.

When split into more than d bit blocks, two fingerprints within distance d match exactly on at least one block.
Fingerprints are therefore bucketed by block values, and oversized buckets are split further on blocks of
their remaining bits. Each bucket is then self-joined as a trie within a single task.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial, reduce
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, broadcast, col, explode, lit

from skyheft.llm.components import merge_labels
from skyheft.operators.joins import broadcast_if_small
from skyheft.session import shuffle_partitions
from skyheft.sources.scratch import materialize

FINGERPRINT_BITS = 64
_BUCKET_KEYS = ["mask", "bits"]
_PAIR_BATCH_SIZE = 1 << 16


def find_spanning_edges(
    fingerprints: DataFrame, max_distance: int, max_bucket_size: int
) -> DataFrame:
    """Return edges spanning the connected components formed by distinct ``fingerprint`` pairs within ``max_distance``.

    Buckets are capped at ``max(max_bucket_size, 2**max_distance)`` fingerprints. Each bucket emits fewer edges
    than it has members, regardless of how many of its pairs match.
    """
    spark = fingerprints.sparkSession
    masks = array(
        *(lit(mask).cast("long") for mask in refine_mask(0, max_distance, matching=2))
    )
    members = _with_masked_bits(
        fingerprints.select("fingerprint", explode(masks).alias("mask"))
    )
    finalized_members = []
    while True:
        bucket_sizes = members.groupBy(*_BUCKET_KEYS).count()
        oversized = materialize(
            bucket_sizes.filter(
                col("count") > max(max_bucket_size, 2**max_distance)
            ).drop("count"),
            "buckets",
        )
        # Safe to collect: the number of possible masks depends only on max_distance, not on the data size.
        oversized_masks = [
            row.mask for row in oversized.select("mask").distinct().collect()
        ]
        if not oversized_masks:
            break
        oversized = broadcast_if_small(oversized)
        finalized_members.append(members.join(oversized, _BUCKET_KEYS, "left_anti"))
        refinements = [
            (mask, refined)
            for mask in oversized_masks
            for refined in refine_mask(mask, max_distance, matching=1)
        ]
        oversized_members = members.join(oversized, _BUCKET_KEYS, "left_semi")
        refined_members = oversized_members.join(
            broadcast(spark.createDataFrame(refinements, "mask long, finer long")),
            "mask",
        )
        members = _with_masked_bits(
            materialize(
                refined_members.select(
                    "fingerprint", col("finer").alias("mask")
                ).distinct(),
                "members",
            )
        )

    buckets = reduce(DataFrame.unionByName, finalized_members, members).repartition(
        shuffle_partitions(spark), *_BUCKET_KEYS
    )
    sorted_buckets = buckets.sortWithinPartitions("bits", "mask")
    return sorted_buckets.mapInArrow(
        partial(_find_bucket_edges, max_distance=max_distance),
        "fingerprint long, other long",
    )


def _with_masked_bits(members: DataFrame) -> DataFrame:
    return members.withColumn("bits", col("fingerprint").bitwiseAND(col("mask")))


def refine_mask(mask: int, max_distance: int, matching: int) -> list[int]:
    """Return the masks that extend ``mask`` by ``matching`` more bit blocks.

    Any two fingerprints within ``max_distance`` that match on ``mask`` also match on at least one returned mask.
    """
    unmasked_bits = [bit for bit in range(FINGERPRINT_BITS) if not mask >> bit & 1]
    n_blocks = max_distance + matching
    blocks = [
        sum(1 << bit for bit in unmasked_bits[offset::n_blocks])
        for offset in range(n_blocks)
    ]
    sign_bit = 1 << FINGERPRINT_BITS - 1
    return [
        ((mask | sum(subset)) + sign_bit) % (2 * sign_bit) - sign_bit
        for subset in combinations(blocks, matching)
    ]


def _find_bucket_edges(
    batches: Iterator[pa.RecordBatch], max_distance: int
) -> Iterator[pa.RecordBatch]:
    for members in _iter_complete_buckets(batches):
        bucket_ids = np.cumsum(
            np.r_[0, (members[:2, 1:] != members[:2, :-1]).any(axis=0)]
        )
        non_singleton = np.bincount(bucket_ids)[bucket_ids] > 1
        bucket_ids = bucket_ids[non_singleton]
        fingerprints = members[2, non_singleton].view(np.uint64)
        fingerprints = fingerprints[np.lexsort((fingerprints, bucket_ids))]
        roots = fingerprints[
            self_join_tries(
                fingerprints,
                np.flatnonzero(np.diff(bucket_ids, prepend=-1, append=-1)),
                max_distance,
            )
        ]
        non_root = roots != fingerprints
        yield pa.record_batch(
            {
                "fingerprint": fingerprints[non_root].view(np.int64),
                "other": roots[non_root].view(np.int64),
            }
        )


def _iter_complete_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
    """Rebatch sorted input into (3, n) arrays of masks, bits and fingerprints so that no bucket spans two arrays."""
    remainder = np.empty((3, 0), np.int64)
    for batch in batches:
        members = np.hstack(
            [
                remainder,
                [batch[name].to_numpy() for name in (*_BUCKET_KEYS, "fingerprint")],
            ]
        )
        in_last_bucket = (members[:2] == members[:2, -1:]).all(axis=0)
        remainder = members[:, in_last_bucket]
        if not in_last_bucket.all():
            yield members[:, ~in_last_bucket]
    if remainder.size:
        yield remainder


def self_join_tries(
    fingerprints: np.ndarray, bounds: np.ndarray, max_distance: int
) -> np.ndarray:
    """Self-join each trie and return, for every fingerprint, the lowest index in its connected component.

    Each sorted slice ``fingerprints[bounds[i]:bounds[i + 1]]`` is one trie, so a node is an index range. Node
    pairs are traversed one bit at a time, tracking the Hamming distance between their prefixes. A pair is
    pruned once it exceeds ``max_distance`` or all fingerprints in its subtrees are already connected.
    """
    labels = np.arange(len(fingerprints))
    run_ids = labels.copy()
    zero_prefix_counts = np.zeros((FINGERPRINT_BITS, len(fingerprints) + 1), np.int32)
    for bit in range(FINGERPRINT_BITS):
        np.cumsum(
            fingerprints & np.uint64(1 << bit) == 0, out=zero_prefix_counts[bit, 1:]
        )

    starts, ends = bounds[:-1], bounds[1:]
    stack = [
        (
            FINGERPRINT_BITS - 1,
            np.array([starts, ends, starts, ends, np.zeros_like(starts)], np.int32),
        )
    ]
    while stack:
        bit, pairs = stack.pop()
        left, left_end, right, right_end, _ = pairs
        is_leaf_pair = (left_end - left == 1) & (right_end - right == 1)
        is_match = is_leaf_pair & (
            np.bitwise_count(fingerprints[left] ^ fingerprints[right]) <= max_distance
        )
        if (labels[left[is_match]] != labels[right[is_match]]).any():
            merge_labels(labels, left[is_match], right[is_match])
            run_ids = np.cumsum(np.diff(labels, prepend=0) != 0)
        has_uniform_labels = (run_ids[left] == run_ids[left_end - 1]) & (
            run_ids[right] == run_ids[right_end - 1]
        )
        should_expand = ~is_leaf_pair & ~(
            has_uniform_labels & (labels[left] == labels[right])
        )
        children = _expand_child_pairs(
            pairs[:, should_expand], zero_prefix_counts[bit], max_distance
        )
        for offset in range(0, children.shape[1], _PAIR_BATCH_SIZE):
            stack.append((bit - 1, children[:, offset : offset + _PAIR_BATCH_SIZE]))
    return labels


def _expand_child_pairs(
    pairs: np.ndarray, zero_prefix_counts: np.ndarray, max_distance: int
) -> np.ndarray:
    """Return the distinct unordered pairs of non-empty child nodes whose prefixes are within ``max_distance``."""
    left, left_end, right, right_end, distances = pairs
    left_split = left + zero_prefix_counts[left_end] - zero_prefix_counts[left]
    right_split = right + zero_prefix_counts[right_end] - zero_prefix_counts[right]
    children = np.hstack(
        [
            [left, left_split, right, right_split, distances],
            [left_split, left_end, right_split, right_end, distances],
            [left, left_split, right_split, right_end, distances + 1],
            [left_split, left_end, right, right_split, distances + 1],
        ]
    )
    left, left_end, right, right_end, distances = children
    return children[
        :,
        (left < left_end)
        & (right < right_end)
        & (left <= right)
        & (distances <= max_distance),
    ]
