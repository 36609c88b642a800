"""Exact substring deduplication (Lee et al., 2022) using suffix arrays built column by column.

A corpus-wide suffix array is too large for one task, so the corpus is partitioned by content into small collections.
Each window of ``min_bytes`` has an anchor, its minimizer (the substring with the smallest hash). Consecutive windows
with the same anchor form a fragment. Identical windows have the same anchor, so they go to the same collection.
Only fragments with a repeated anchor are shuffled, and identical ones are deduplicated into a variant with a count.
Suffix array construction is quadratic in string length, so each fragment is split into bands of a few windows.
A short placeholder replaces each band's core, the bytes common to all of its windows.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import partial
from itertools import groupby
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    arrow_udf,
    broadcast,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    expr,
    get,
    inline,
    lit,
    nvl,
    octet_length,
    sort_array,
    struct,
    when,
    zip_with,
)

from skyheft.llm.collection_bwt import StringCollection
from skyheft.llm.expressions import (
    content_hash,
    let,
    unique_column_name,
    sanitized_text,
    with_lookup,
)
from skyheft.llm.tasks import limit_batch_bytes
from skyheft.operators.joins import materialize_lookup, can_broadcast
from skyheft.session import shuffle_partitions
from skyheft.sources.scratch import scratch_folder, materialize

_FRAGMENTS_SCHEMA = (
    "key binary, start long, length long, lead long, anchor long, variant long"
)
_RANGES_SCHEMA = "key binary, start long, end long"
_VARIANT_KEYS = ["anchor", "variant"]
_BLOCK_WINDOWS = 1 << 16
_BAND_WINDOWS = 13
_HASH_BASE = 0x9E3779B97F4A7C15


@dataclass(frozen=True)
class RepeatSettings:
    """Settings for exact substring deduplication.

    A byte is removed if it is covered by a substring of ``min_bytes`` that also occurs at another position.
    The other settings affect only the execution plan, not the result. A task sorts about ``collection_bytes`` at
    a time. An anchor with more than ``max_variants`` distinct fragments is split further. Intermediate suffix
    array files are written under ``work_dir``, which defaults to the shared scratch folder.
    """

    min_bytes: int = 200
    collection_bytes: int = 512 * 1024
    max_variants: int = 300
    work_dir: str | None = None


def find_repeated_spans(
    docs: DataFrame, settings: RepeatSettings = RepeatSettings()
) -> DataFrame:
    """Return ``key`` (``content_hash(text)``) and the maximal repeated byte ``spans`` for each text with repeats."""
    spark = docs.sparkSession
    limit_batch_bytes(spark)
    settings = replace(
        settings, work_dir=settings.work_dir or scratch_folder(spark, "suffixes").path
    )
    texts = docs.select(sanitized_text().cast("binary").alias("content")).withColumn(
        "key", content_hash(col("content"))
    )
    # A long run of one pattern produces a range per byte, so merge ranges within each block first.
    block_spans = _merge_ranges(
        _find_repeated_ranges(texts, settings), expr(f"start DIV {_BLOCK_WINDOWS}")
    )
    return materialize_lookup(_merge_ranges(block_spans.select("key", inline("spans"))))


def _merge_ranges(ranges: DataFrame, *group_cols: Column) -> DataFrame:
    """Merge overlapping or adjacent ranges.

    Starts and ends are sorted independently. There is a gap wherever a start exceeds the previous end.
    """

    def build_spans(bounds: Column) -> Column:
        starts, ends = bounds["starts"], bounds["ends"]
        span_starts = F.filter(
            starts, lambda start, i: coalesce(start > get(ends, i - 1), lit(True))
        )
        span_ends = F.filter(
            ends, lambda end, i: coalesce(get(starts, i + 1) > end, lit(True))
        )
        return zip_with(
            span_starts,
            span_ends,
            lambda start, end: struct(start.alias("start"), end.alias("end")),
        )

    grouped = ranges.groupBy("key", *group_cols).agg(
        collect_set(struct("start", "end")).alias("ranges")
    )
    bounds = struct(
        sort_array("ranges.start").alias("starts"),
        sort_array("ranges.end").alias("ends"),
    )
    return grouped.select("key", let(bounds, build_spans).alias("spans"))


def _find_repeated_ranges(texts: DataFrame, settings: RepeatSettings) -> DataFrame:
    """Find runs of repeated windows (``key``, ``start``, ``end``) in a DataFrame of ``key`` and ``content``."""
    anchor_bytes = max(settings.min_bytes // 2, 1)
    fragments = _build_fragments(
        texts.withColumn("start", lit(0)), settings.min_bytes, anchor_bytes
    )
    repeated_anchors = materialize_lookup(
        fragments.groupBy("anchor").count().filter("count > 1").select("anchor")
    )
    candidates = materialize(
        fragments.join(repeated_anchors, "anchor", "left_semi"), "places"
    )

    example = F.min(struct("key", "start", "length", "lead")).alias("example")
    variants = materialize(
        candidates.groupBy(*_VARIANT_KEYS).agg(count("*").alias("copies"), example),
        "variants",
    )
    candidate_variants = materialize(_with_content(variants, texts), "rivals")

    is_skewed = col("n_variants") > settings.max_variants
    partitioned = candidate_variants.filter(~is_skewed).repartition(
        shuffle_partitions(texts.sparkSession), "anchor"
    )
    search = partial(_search_collections, settings=settings)
    partial_repeats = materialize(
        partitioned.sortWithinPartitions("anchor").mapInArrow(search, _RANGES_SCHEMA),
        "repeats",
    )
    ranges = partial_repeats.union(_find_duplicate_fragments(candidates, variants))
    if candidate_variants.filter(is_skewed).isEmpty():
        return ranges

    # Boilerplate causes skew: one anchor in many contexts. Anchor on whole windows to group only exact duplicates.
    windows = _build_fragments(
        candidate_variants.filter(is_skewed), settings.min_bytes, settings.min_bytes
    )
    return ranges.union(
        _find_duplicate_fragments(
            windows,
            materialize(
                windows.groupBy(*_VARIANT_KEYS).agg(count("*").alias("copies"))
            ),
        )
    )


def _build_fragments(strings: DataFrame, window: int, anchor_bytes: int) -> DataFrame:
    """Materialize the fragments of each ``content``, located at offset ``start`` in the text identified by ``key``."""
    split_fragments = partial(
        _split_into_fragments, window=window, anchor_bytes=anchor_bytes
    )
    return materialize(
        strings.select("key", "start", "content").mapInArrow(
            split_fragments, _FRAGMENTS_SCHEMA
        ),
        "fragments",
    )


def _find_duplicate_fragments(fragments: DataFrame, variants: DataFrame) -> DataFrame:
    """Return the full byte range of each fragment that occurs more than once."""
    duplicates = fragments.join(
        variants.filter("copies > 1"), _VARIANT_KEYS, "left_semi"
    )
    return duplicates.selectExpr("key", "start", "start + length AS end")


def _with_content(variants: DataFrame, texts: DataFrame) -> DataFrame:
    """Return the variants that share an anchor, with their ``content`` bytes and the anchor's ``n_variants``."""
    variant_counts = variants.groupBy("anchor").agg(count("*").alias("n_variants"))
    candidates = variants.join(
        materialize_lookup(variant_counts.filter("n_variants > 1")), "anchor"
    )
    request = struct(
        "anchor",
        "copies",
        "n_variants",
        "example.lead",
        "example.start",
        "example.length",
    )
    requests = materialize(
        candidates.groupBy("example.key").agg(collect_list(request).alias("requests")),
        "requests",
    )
    if can_broadcast(keys := requests.select("key")):
        # Without this filter all texts are shuffled, though only after map-side deduplication.
        texts = texts.join(broadcast(keys), "key", "left_semi")

    @arrow_udf("array<binary>")
    def extract_slices(
        contents: pa.Array, starts: pa.Array, lengths: pa.Array
    ) -> pa.Array:
        rows = zip(
            contents.to_pylist(), starts.to_pylist(), lengths.to_pylist(), strict=True
        )
        slices = [
            [
                text[start : start + length]
                for start, length in zip(*extents, strict=True)
            ]
            for text, *extents in rows
        ]
        return pa.array(slices, pa.list_(pa.binary()))

    joined = texts.dropDuplicates(["key"]).join(requests, "key")
    sliced = joined.withColumn(
        "content", extract_slices("content", "requests.start", "requests.length")
    )
    return sliced.select("key", inline(arrays_zip("requests", "content"))).select(
        "key", "requests.*", "content"
    )


def _split_into_fragments(
    batches: Iterator[pa.RecordBatch], window: int, anchor_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Yield each fragment's location, anchor offset (``lead``), ``anchor`` hash and content hash (``variant``)."""
    powers, inverse_powers = (
        np.cumprod(np.full(_BLOCK_WINDOWS + window, base, np.uint64))
        for base in (_HASH_BASE, pow(_HASH_BASE, -1, 1 << 64))
    )
    symbol_hashes = np.array(
        [xxhash.xxh64_intdigest(bytes([byte])) for byte in range(256)], np.uint64
    )
    for batch in batches:
        fragments = []
        for row, content in enumerate(batch["content"].to_pylist()):
            for offset in range(0, len(content) - window + 1, _BLOCK_WINDOWS):
                block = content[offset : offset + _BLOCK_WINDOWS + window - 1]
                sums = np.zeros(len(block) + 1, np.uint64)
                np.cumsum(
                    symbol_hashes.take(np.frombuffer(block, np.uint8))
                    * powers[: len(block)],
                    out=sums[1:],
                )
                hashes = (sums[anchor_bytes:] - sums[:-anchor_bytes]) * inverse_powers[
                    : len(sums) - anchor_bytes
                ]
                anchors = _sliding_argmin(hashes, window - anchor_bytes + 1)
                boundaries = np.concatenate(
                    [
                        [0],
                        np.flatnonzero(anchors[1:] != anchors[:-1]) + 1,
                        [len(anchors)],
                    ]
                )
                starts = boundaries[:-1]
                ends = boundaries[1:] + (window - 1)
                fragment_bytes = map(
                    block.__getitem__, map(slice, starts.tolist(), ends.tolist())
                )
                variants = np.fromiter(
                    map(xxhash.xxh3_64_intdigest, fragment_bytes),
                    np.uint64,
                    len(starts),
                )
                keys = hashes[anchors[starts]].view(np.int64), variants.view(np.int64)
                anchor_offsets = anchors[starts] - starts
                fragments.append(
                    np.array(
                        [
                            np.full(len(starts), row),
                            offset + starts,
                            ends - starts,
                            anchor_offsets,
                            *keys,
                        ]
                    )
                )
        if fragments:
            rows, starts, *other_cols = np.hstack(fragments)
            location_cols = (
                batch["key"].take(rows),
                batch["start"].to_numpy()[rows] + starts,
            )
            yield pa.record_batch(
                [*location_cols, *other_cols],
                ["key", "start", "length", "lead", *_VARIANT_KEYS],
            )


def _sliding_argmin(hashes: np.ndarray, width: int) -> np.ndarray:
    """Return the index of the minimum in each sliding window of ``width`` hashes, comparing the upper 32 bits."""
    index_mask = np.uint64(0xFFFFFFFF)
    minima = hashes & ~index_mask | np.arange(len(hashes), dtype=np.uint64)
    current_width = 1
    while current_width < width:
        shift = min(current_width, width - current_width)
        minima = np.minimum(minima[:-shift], minima[shift:])
        current_width = current_width + shift
    return (minima & index_mask).view(np.int64)


class _CollectionMember(NamedTuple):
    """One band of a variant, encoded as a collection string, with its location in the source text."""

    key: bytes
    start: int
    copies: int
    string: bytes


def _search_collections(
    batches: Iterator[pa.RecordBatch], settings: RepeatSettings
) -> Iterator[pa.RecordBatch]:
    """Yield the repeated ranges within variants that occur only once."""
    band_size = min(_BAND_WINDOWS, settings.min_bytes // 2 + 1)
    bytes_saved = settings.min_bytes - band_size + 1 - len(_core_placeholder(0))
    for members in _iter_collections(batches, band_size, settings):
        keys, starts, counts, strings = zip(*members, strict=True)
        indices, rel_starts, rel_ends = StringCollection(
            strings, settings.min_bytes - bytes_saved
        ).repeated_ranges(settings.work_dir)
        starts = np.take(starts, indices)
        ranges = {
            "key": pa.array(keys).take(indices),
            "start": starts + rel_starts,
            "end": starts + rel_ends + bytes_saved,
        }
        yield pa.record_batch(ranges).filter(np.take(counts, indices) == 1)


def _core_placeholder(core_id: int) -> bytes:
    """Encode a placeholder for a core. Its first byte never occurs in UTF-8, so it cannot collide with text."""
    return bytes([0xFE, *(core_id >> shift & 0x7F for shift in (21, 14, 7, 0))])


def _iter_collections(
    batches: Iterator[pa.RecordBatch], band_size: int, settings: RepeatSettings
) -> Iterator[list[_CollectionMember]]:
    """Batch rows sorted by anchor into string collections, keeping bands with the same core together.

    Bands with a unique core are skipped because they cannot contain a repeat.
    """
    members, n_bytes = [], 0
    for _, rows in groupby(
        (row for batch in batches for row in batch.to_pylist()), itemgetter("anchor")
    ):
        by_core = defaultdict(list)
        for row in rows:
            for offset, prefix, core, suffix in _iter_bands(
                row["content"], row["lead"], band_size, settings.min_bytes
            ):
                by_core[core].append((row, offset, prefix, suffix))
        for candidate_bands in (bands for bands in by_core.values() if len(bands) > 1):
            placeholder = _core_placeholder(len(members))
            for row, offset, prefix, suffix in candidate_bands:
                members.append(
                    _CollectionMember(
                        row["key"],
                        row["start"] + offset,
                        row["copies"],
                        prefix + placeholder + suffix,
                    )
                )
                n_bytes += len(members[-1].string)
        if n_bytes >= settings.collection_bytes:
            yield members
            members, n_bytes = [], 0
    if members:
        yield members


def _iter_bands(
    content: bytes, anchor_offset: int, band_size: int, window: int
) -> Iterator[tuple[int, bytes, bytes, bytes]]:
    """Yield ``(offset, prefix, core, suffix)`` for each band of a variant.

    Bands are aligned to the anchor, so identical windows have their cores at the same offset.
    """
    last_window = len(content) - window
    for core_start in range(
        anchor_offset % band_size, last_window + band_size, band_size
    ):
        start = max(core_start - band_size + 1, 0)
        core_end = core_start - band_size + 1 + window
        end = min(core_start, last_window) + window
        yield start, content[start:core_start], content[core_start:core_end], content[
            core_end:end
        ]


def _remove_spans(spans: Column, whole_characters: bool) -> Column:
    """Return the bytes of ``text`` outside the spans. Texts with null spans are not sent to the Python worker."""

    def strip_spans(content: bytes, spans: list[dict]) -> bytes:
        starts = [0, *(span["end"] for span in spans)]
        ends = [*(span["start"] for span in spans), len(content)]
        chunks = (content[start:end] for start, end in zip(starts, ends, strict=True))
        return b"".join(
            chunk.decode(errors="ignore").encode() if whole_characters else chunk
            for chunk in chunks
        )

    @arrow_udf("binary")
    def strip_spans_udf(contents: pa.Array, spans: pa.Array) -> pa.Array:
        rows = zip(contents.to_pylist(), spans.to_pylist(), strict=True)
        return pa.array(
            [strip_spans(content, spans) if spans else None for content, spans in rows],
            pa.binary(),
        )

    content = sanitized_text().cast("binary")
    return coalesce(strip_spans_udf(when(spans.isNotNull(), content), spans), content)


def _with_spans(docs: DataFrame, spans_col: str, settings: RepeatSettings) -> DataFrame:
    spans = find_repeated_spans(docs, settings).withColumnRenamed("spans", spans_col)
    return with_lookup(docs, content_hash(sanitized_text()), spans, "key", [spans_col])


def mark_repeats(
    docs: DataFrame, settings: RepeatSettings = RepeatSettings()
) -> DataFrame:
    """Add ``removed_spans`` (``start`` and ``end`` of each maximal repeated span) and the remaining ``kept_bytes``.

    All occurrences are removed, including the first. They may overlap or fall within the same text, but never
    cross text boundaries. Duplicate rows therefore have their entire text removed, unless it is null, empty or
    otherwise shorter than ``min_bytes``. A span boundary may split a multi-byte character.
    """
    spans = col("removed_spans")
    output_cols = {
        "kept_bytes": _remove_spans(spans, whole_characters=False),
        "removed_spans": nvl(spans, array()),
    }
    return _with_spans(docs, "removed_spans", settings).withColumns(output_cols)


def strip_repeats(
    docs: DataFrame,
    settings: RepeatSettings = RepeatSettings(),
    length_col: str = "n_chars",
) -> DataFrame:
    """Remove repeated bytes from ``text``, along with any partial characters left at span boundaries.

    If ``length_col`` names an integer column, it is recomputed. Rows whose entire text is repeated are dropped.
    Rows without repeats, including those with null or empty text, are unchanged.
    """
    spans_col = unique_column_name(docs, "_spans")
    spans = col(spans_col)
    is_fully_repeated = get(spans, 0)["end"] - get(spans, 0)["start"] == octet_length(
        sanitized_text()
    )
    updates = {"text": _remove_spans(spans, whole_characters=True).cast("string")}
    if dict(docs.dtypes).get(length_col) in ("int", "bigint"):
        updates[length_col] = F.length("text")
    result = _with_spans(docs, spans_col, settings).filter(
        spans.isNull() | ~is_fully_repeated
    )
    for column, new_value in updates.items():
        result = result.withColumn(
            column, when(spans.isNull(), col(column)).otherwise(new_value)
        )
    return result.drop(spans_col)
