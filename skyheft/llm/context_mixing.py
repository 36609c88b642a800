"""A byte-level language model using online logistic context mixing (Mahoney, 2005).

Four predictors estimate each bit from corpus counts for a hashed context: the previous one, two and four
bytes, and the current word prefix. A gate selects the mixer weights that combine their log-odds, and an adaptive
probability map (APM) refines the result. Both mixer and APM are updated online, always after predicting.

Counts are additive, so Spark aggregates them over the whole corpus. Online state is local to each text, so
a score is independent of the partitioning and of the other texts being scored.

The model has one row per observed (context, byte) pair, keyed by a 56-bit context hash. It therefore grows
with the corpus, and unrelated contexts do not share counts. It is stored in the shared folder.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import spark_partition_id

from skyheft.llm.expressions import sanitized_text
from skyheft.llm.tasks import (
    concatenated_ranges,
    read_file_bytes,
    limit_batch_bytes,
    open_output_file,
    to_utf8_bytes,
)
from skyheft.session import shuffle_partitions
from skyheft.sources.scratch import scratch_folder, materialize

ORDERS = (1, 2, 4)
# Predictors are indexed by their position in ``ORDERS``, with the word predictor last.
_LONGEST, _WORD = len(ORDERS) - 1, len(ORDERS)

# This byte never occurs in UTF-8. It terminates every text, and eight copies pad the history of the first byte.
_END_MARKER = b"\xff"
_HISTORY_BYTES = 8
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_BLOCK_BITS = 8
_COUNTS_SCHEMA = "block long, keys binary, counts binary"
_ROWS_SCHEMA = "block long, n_rows long, rows binary, magnitudes binary"
_COUNT_BYTES = 1 << 14
_SORT_KEYS = 1 << 22
_COUNTER_LIMIT = 1 << 22
_LOG_ODDS_UNIT = 0.1
_PSEUDO_COUNT = 0.4
_START_WEIGHTS = (0.05, 0.15, 0.45, 0.4)
# The gate selects weights by bit position within the byte and by the previous step's cost in bits per byte.
_GATE_COSTS = (3.5, 6.0)
_MAP_KNOTS = (1.0, 3.0)
_LANES = 384
# Shift that reduces a history to the word prefix and its leading space, indexed by the history's whitespace bitmask.
_WORD_SHIFTS = np.array(
    [8 * max(space_mask.bit_length() - 1, 0) for space_mask in range(256)], np.uint64
)
_ORDER_SHIFTS = np.array([64 - 8 * order for order in ORDERS], np.uint64)
_SALTS = np.arange(1, len(ORDERS) + 2, dtype=np.uint64) << np.uint64(40)
_CONTEXT_MASK = ~np.uint64(0xFF)
# Distributes the bytes of one context across the hash slots of its block.
_SCATTER = np.arange(256, dtype=np.uint64) * _HASH_MULTIPLIER >> np.uint64(_BLOCK_BITS)
# Signs that derive an unseen byte's log-odds from a seen byte's, indexed by their XOR: 1 for the common prefix,
# -1 at the first differing bit, and 0 after it. The last row is for keys from different contexts.
_SIGNS = np.array(
    [[{0: 1, 1: -1}.get(xor >> 7 - bit, 0) for bit in range(8)] for xor in range(257)],
    np.int8,
)


@dataclass(frozen=True)
class MixingSettings:
    """Hash index and online learning settings.

    The index has at least two slots per row and at least ``2 ** slot_bits`` in total. Its size never affects scores.

    The mixer weights and APM are updated every ``step_bytes`` and reset every ``segment_bytes``, so that
    the segments of a long text can be scored in parallel. Contexts carry over across segment boundaries.
    """

    slot_bits: int = 19
    step_bytes: int = 32
    segment_bytes: int = 4096
    mixer_rate: float = 0.005
    map_rate: float = 0.01


class TextBuffer:
    """Texts concatenated into one buffer, each followed by the end marker."""

    def __init__(self, texts: list[bytes]) -> None:
        padding = _END_MARKER * _HISTORY_BYTES
        buffer = padding.join([b"", *texts, b""])
        self.values = np.frombuffer(buffer, np.uint8, offset=_HISTORY_BYTES)
        self.histories = np.ndarray(len(self.values), "<u8", buffer, strides=(1,))
        self.lengths = np.array([len(text) + 1 for text in texts], np.int64)
        strides = self.lengths + _HISTORY_BYTES - 1
        self.starts = np.cumsum(strides) - strides

    def segments(self, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the text index, start offset and length of each segment of at most ``size`` bytes."""
        counts = -(-self.lengths // size)
        text_indices = np.repeat(np.arange(len(counts)), counts)
        offsets = size * concatenated_ranges(np.zeros_like(counts), counts)
        return (
            text_indices,
            self.starts[text_indices] + offsets,
            np.minimum(self.lengths[text_indices] - offsets, size),
        )

    def stretches(self, size: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the history and value of every byte and end marker, in chunks of at most ``size``."""
        is_text = np.ones(len(self.values), bool)
        is_text[
            (self.starts + self.lengths)[:, None] + np.arange(_HISTORY_BYTES - 1)
        ] = False
        for start in range(0, len(is_text), size):
            chunk = slice(start, start + size)
            yield self.histories[chunk][is_text[chunk]], self.values[chunk][
                is_text[chunk]
            ].astype(np.uint64)


@dataclass(frozen=True)
class MixingModel:
    """A fitted context-mixing model whose log-odds table and hash index are stored in the shared ``folder``."""

    settings: MixingSettings
    folder: str

    @cached_property
    def table(self) -> np.ndarray:
        """Rows of (key, packed log-odds), sorted by key, with one int8 in favour of each bit of the key's byte."""
        return np.frombuffer(
            read_file_bytes(f"{self.folder}/table"), np.uint64
        ).reshape(-1, 2)

    @cached_property
    def slots(self) -> np.ndarray:
        """Hash index mapping each slot to the table row of its most frequent key."""
        return np.frombuffer(
            read_file_bytes(f"{self.folder}/slots"), np.min_scalar_type(len(self.table))
        )

    @cached_property
    def short_contexts(self) -> list[tuple[np.ndarray, np.ndarray]]:
        """Dense lookup tables for each low order: an offset per context, and the log-odds of all 256 next bytes.

        Low-order contexts are few enough to skip hashing during scoring. Unseen contexts share one all-zero entry.
        """
        lookup_tables = []
        table_keys = self.table[:, 0]
        values = np.arange(256, dtype=np.uint64)
        for predictor, order in enumerate(ORDERS[:_LONGEST]):
            base_keys = _build_keys(
                predictor, np.arange(256**order, dtype=np.uint64), 0
            )
            is_seen = table_keys.searchsorted(base_keys) < table_keys.searchsorted(
                base_keys | values[-1], "right"
            )
            chunks = np.split(base_keys[is_seen], range(256, is_seen.sum(), 256))
            log_odds = [
                np.zeros_like(values),
                *(self.look_up((chunk[:, None] | values).ravel()) for chunk in chunks),
            ]
            lookup_tables.append(
                (256 * is_seen * is_seen.cumsum(), np.concatenate(log_odds))
            )
        return lookup_tables

    def __getstate__(self) -> dict:
        return {"settings": self.settings, "folder": self.folder}

    def look_up(self, keys: np.ndarray) -> np.ndarray:
        """Return each key's packed log-odds, or zeros for an unseen context. Index misses use binary search."""
        table = self.table
        if not len(table):
            return np.zeros_like(keys)
        rows = table.take(
            self.slots.take(_keys_to_slots(keys, len(self.slots).bit_length() - 1)),
            axis=0,
        )
        packed = rows[:, 1].copy()
        misses = np.flatnonzero(rows[:, 0] != keys)
        misses = misses[keys[misses].argsort()]
        search_keys = keys[misses]
        # The key sharing the longest bit prefix with a search key is one of its two neighbours in sort order.
        positions = table[:, 0].searchsorted(search_keys)
        lower, upper = (
            table.take(indices, axis=0, mode="clip")
            for indices in (positions - 1, positions)
        )
        lower_xor = lower[:, 0] ^ search_keys
        upper_xor = upper[:, 0] ^ search_keys
        signs = _SIGNS.take(
            np.minimum(np.minimum(lower_xor, upper_xor), 256).view(np.int64), axis=0
        ).ravel()
        packed[misses] = (
            np.where(lower_xor < upper_xor, lower[:, 1], upper[:, 1]).view(np.int8)
            * signs
        ).view(np.uint64)
        return packed

    def code_lengths(self, texts: list[bytes]) -> np.ndarray:
        """Return the code length in bits of each ASCII-lowercased text, including its end marker."""
        buffer = TextBuffer([text.lower() for text in texts])
        text_indices, starts, lengths = buffer.segments(self.settings.segment_bytes)
        bits = np.zeros(len(text_indices))
        longest_first = np.argsort(-lengths)
        for offset in range(0, len(text_indices), _LANES):
            lanes = longest_first[offset : offset + _LANES]
            bits[lanes] = self.mix(buffer, starts[lanes], lengths[lanes])
        return np.bincount(text_indices, bits, len(texts))

    def mix(
        self, buffer: TextBuffer, starts: np.ndarray, lengths: np.ndarray
    ) -> np.ndarray:
        """Return the code length in bits of each segment. Segments must be sorted by descending length.

        Scoring is vectorized: each segment is a lane of eight columns, one per bit position.

        All log-odds are in favour of the observed bit. The mixer and APM are odd functions of them, so the
        opposite bit gets exactly the complementary probability and the target does not leak into the prediction.
        """
        settings = self.settings
        n_lanes = len(starts)
        n_predictors = len(_START_WEIGHTS)
        weight_sets = np.empty(
            (n_lanes, len(_GATE_COSTS) + 1, n_predictors, 8), np.float32
        )
        weight_sets[:] = _LOG_ODDS_UNIT * np.array(_START_WEIGHTS)[:, None]
        slopes = np.zeros((len(_MAP_KNOTS), 8 * n_lanes), np.float32)
        gates = np.zeros(n_lanes, np.intp)
        bits = np.zeros(n_lanes)

        for offset in range(0, lengths[0], settings.step_bytes):
            lanes = np.flatnonzero(lengths > offset)
            inputs, n_padding = self._log_odds(
                buffer, starts[lanes] + offset, lengths[lanes] - offset
            )
            weights = (
                weight_sets[lanes, gates[lanes]]
                .transpose(1, 0, 2)
                .reshape(n_predictors, -1)
            )
            logits = np.einsum("psc,pc->sc", inputs, weights)

            # The APM is piecewise linear: each knot adds a clipped ramp with a learned slope.
            ramps = [
                (logits.clip(-knot, knot), slope[: logits.shape[1]])
                for knot, slope in zip(_MAP_KNOTS, slopes)
            ]
            for ramp, slope in ramps:
                logits += ramp * slope
            odds = np.exp(logits.clip(-20, 20, out=logits), out=logits)
            errors = np.reciprocal(odds + 1)
            probs = np.multiply(odds, errors, out=odds)
            cost = (
                -np.log2(probs, out=probs)
                .sum(axis=0)
                .reshape(-1, 8)
                .sum(axis=1, dtype=float)
                - 8 * n_padding
            )
            bits[lanes] += cost

            gradient = (
                np.einsum("psc,sc->pc", inputs, errors)
                .reshape(n_predictors, -1, 8)
                .transpose(1, 0, 2)
            )
            weight_sets[lanes, gates[lanes]] += (
                _LOG_ODDS_UNIT**2 * settings.mixer_rate * gradient
            )
            for ramp, slope in ramps:
                slope += settings.map_rate * np.einsum("sc,sc->c", ramp, errors)
            gates[lanes] = np.searchsorted(_GATE_COSTS, cost / settings.step_bytes)
        return bits

    def _log_odds(
        self, buffer: TextBuffer, starts: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return one step's mixer inputs, shaped (predictor, byte, column), and each lane's zero-padding length."""
        offsets = np.arange(self.settings.step_bytes)[:, None]
        positions = starts + np.minimum(offsets, lengths - 1)
        histories = buffer.histories[positions]
        values = buffer.values.take(positions).astype(np.uint64)
        packed = np.empty((len(_SALTS), *positions.shape), np.uint64)
        for predictor, (context_offsets, log_odds) in enumerate(self.short_contexts):
            indices = context_offsets.take(
                _extract_contexts(predictor, histories).view(np.int64)
            )
            indices += values.view(np.int64)
            log_odds.take(indices, out=packed[predictor], mode="clip")
        for predictor in (_LONGEST, _WORD):
            packed[predictor] = _build_keys(
                predictor, _extract_contexts(predictor, histories), values
            )
        packed[_LONGEST:] = self.look_up(packed[_LONGEST:].ravel()).reshape(
            -1, *positions.shape
        )
        n_full_lanes = np.count_nonzero(lengths >= len(offsets))
        packed[:, :, n_full_lanes:] *= offsets < lengths[n_full_lanes:]
        inputs = packed.view(np.int8).reshape(*packed.shape[:2], -1).astype(np.float32)
        return inputs, np.maximum(len(offsets) - lengths, 0)


def fit_mixing_model(
    docs: DataFrame, settings: MixingSettings = MixingSettings()
) -> MixingModel:
    """Fit the model by counting (context, byte) pairs. With an empty corpus, every bit has probability 0.5.

    Each task computes partial counts, which are then summed by block. When shuffle partitions outnumber blocks,
    the aggregation runs in two stages, so that no task receives a block from every other task.
    """
    spark = docs.sparkSession
    limit_batch_bytes(spark)
    counts = docs.select(sanitized_text().alias("text")).mapInArrow(
        _count_keys, _COUNTS_SCHEMA
    )
    n_salts = shuffle_partitions(spark) >> _BLOCK_BITS
    if n_salts > 1:
        salted = counts.withColumn("share", spark_partition_id() % n_salts)
        counts = salted.groupBy("block", "share").applyInArrow(
            _sum_block_counts, _COUNTS_SCHEMA
        )
    blocks = materialize(
        counts.groupBy("block").applyInArrow(_compute_block_log_odds, _ROWS_SCHEMA),
        "context-blocks",
    )
    model = MixingModel(settings, scratch_folder(spark, "contexts").path)
    _write_model(blocks, model)
    return model


def _write_model(blocks: DataFrame, model: MixingModel) -> None:
    """Stream the blocks to the model files a few at a time, sizing the hash index to the row count."""
    n_rows = blocks.agg(F.sum("n_rows")).first()[0] or 0
    slot_bits = max((2 * n_rows).bit_length(), model.settings.slot_bits, _BLOCK_BITS)
    n_slots = 1 << slot_bits - _BLOCK_BITS
    block_iter = (
        blocks.repartitionByRange(1 + (n_rows >> 20), "block")
        .sortWithinPartitions("block")
        .toLocalIterator()
    )
    current, row_offset = next(block_iter, None), 0
    with open_output_file(f"{model.folder}/table") as table_file, open_output_file(
        f"{model.folder}/slots"
    ) as slots_file:
        for block in range(1 << _BLOCK_BITS):
            slots = np.zeros(n_slots, np.min_scalar_type(n_rows))
            if current and current.block == block:
                rarest_first = np.frombuffer(current.magnitudes, np.uint8).argsort(
                    kind="stable"
                )
                keys = np.frombuffer(current.rows, np.uint64)[::2][rarest_first]
                slots[_keys_to_slots(keys, slot_bits) - block * n_slots] = (
                    row_offset + rarest_first
                )
                table_file.write(current.rows)
                current, row_offset = (
                    next(block_iter, None),
                    row_offset + current.n_rows,
                )
            slots_file.write(slots.tobytes())


def _extract_contexts(predictor: int, histories: np.ndarray) -> np.ndarray:
    """Extract the predictor's context from each history."""
    if predictor != _WORD:
        return histories >> _ORDER_SHIFTS[predictor]
    space_masks = np.packbits(histories.view(np.uint8) <= ord(" "), bitorder="little")
    return histories >> _WORD_SHIFTS.take(space_masks).reshape(histories.shape)


def _build_keys(
    predictor: int, contexts: np.ndarray, values: np.ndarray | int
) -> np.ndarray:
    """Build keys with the context hash in the upper 56 bits and the next byte in the lower 8."""
    keys = contexts ^ _SALTS[predictor]
    keys *= _HASH_MULTIPLIER
    keys &= _CONTEXT_MASK
    keys |= values
    return keys


def _keys_to_slots(keys: np.ndarray, slot_bits: int) -> np.ndarray:
    slots = _SCATTER.take(keys.view(np.int64) & 0xFF)
    slots ^= keys
    slots >>= np.uint64(64 - slot_bits)
    return slots.view(np.int64)


def _count_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield a task's partial key counts, flushing at ``_COUNTER_LIMIT`` to bound memory use."""
    ngrams, words = [], []
    for new_ngrams, new_words in _iter_ngram_batches(batches):
        ngrams = [_merge_counts([*ngrams, _count_unique_keys(new_ngrams)])]
        words = [_merge_counts([*words, _count_unique_keys(new_words)])]
        if len(ngrams[0][0]) + len(words[0][0]) >= _COUNTER_LIMIT:
            yield from _partition_into_blocks(
                *_merge_counts([*_counts_by_order(*ngrams.pop()), words.pop()])
            )
    if ngrams:
        yield from _partition_into_blocks(
            *_merge_counts([*_counts_by_order(*ngrams.pop()), words.pop()])
        )


def _iter_ngram_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[list[np.ndarray], list[np.ndarray]]]:
    """Yield batches of per-byte n-grams (longest context in the high bits, byte in the low bits) and word keys."""
    ngrams, word_keys, n_buffered = [], [], 0
    for batch in batches:
        buffer = TextBuffer([text.lower() for text in to_utf8_bytes(batch["text"])])
        for histories, values in buffer.stretches(_COUNT_BYTES):
            ngrams.append(
                _extract_contexts(_LONGEST, histories) << _ORDER_SHIFTS[_LONGEST]
                | values
            )
            word_keys.append(
                _build_keys(_WORD, _extract_contexts(_WORD, histories), values)
            )
            n_buffered += 2 * len(values)
            if n_buffered >= min(_SORT_KEYS, _COUNTER_LIMIT):
                yield ngrams, word_keys
                ngrams, word_keys, n_buffered = [], [], 0
    if n_buffered:
        yield ngrams, word_keys


def _counts_by_order(
    ngrams: np.ndarray, counts: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield keys and counts for each order, summing over the longer contexts that share each suffix."""
    for predictor in range(len(ORDERS)):
        keys = _build_keys(
            predictor, _extract_contexts(predictor, ngrams), ngrams & ~_CONTEXT_MASK
        )
        yield _merge_counts([(keys, counts)], "quicksort")


def _count_unique_keys(chunks: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    keys = np.concatenate(chunks)
    keys.sort()
    starts = _run_starts(keys)
    return keys[starts], np.diff(starts, append=len(keys))


def _run_starts(values: np.ndarray) -> np.ndarray:
    return np.flatnonzero(np.append(True, values[1:] != values[:-1]))


def _merge_counts(
    partials: list[tuple[np.ndarray, np.ndarray]], kind: str = "stable"
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct keys and their summed counts. A stable sort is fastest on presorted inputs."""
    keys, counts = map(np.concatenate, zip(*partials, strict=True))
    order = keys.argsort(kind=kind)
    starts = _run_starts(keys := keys[order])
    return keys[starts], np.add.reduceat(counts[order], starts)


def _partition_into_blocks(
    keys: np.ndarray, counts: np.ndarray
) -> Iterator[pa.RecordBatch]:
    blocks = (keys >> np.uint64(64 - _BLOCK_BITS)).view(np.int64)
    starts = _run_starts(blocks)
    packed = (
        [chunk.tobytes() for chunk in np.split(values, starts[1:])]
        for values in (keys, counts)
    )
    yield pa.record_batch([blocks[starts], *packed], ["block", "keys", "counts"])


def _sum_counts(batches: Iterator[pa.RecordBatch]) -> tuple[np.ndarray, np.ndarray]:
    total = np.empty(0, np.uint64), np.empty(0, np.int64)
    for batch in batches:
        rows = batch.to_pylist()
        partials = [
            (
                np.frombuffer(row["keys"], np.uint64),
                np.frombuffer(row["counts"], np.int64),
            )
            for row in rows
        ]
        total = _merge_counts([total, *partials])
    return total


def _sum_block_counts(
    _: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    yield from _partition_into_blocks(*_sum_counts(batches))


def _compute_block_log_odds(
    key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Sum one block's counts incrementally and compute each bit's log-odds given the preceding bits of its byte."""
    keys, counts = _sum_counts(batches)

    def sum_by_prefix(n_bits: int) -> np.ndarray:
        starts = _run_starts(keys >> np.uint64(8 - n_bits))
        return np.add.reduceat(counts, starts).repeat(np.diff(starts, append=len(keys)))

    log_odds = np.empty((len(keys), 8), np.int8)
    n_total = sum_by_prefix(0)
    for bit in range(8):
        n_match = sum_by_prefix(bit + 1)
        quantized = np.rint(
            np.log((n_match + _PSEUDO_COUNT) / (n_total - n_match + _PSEUDO_COUNT))
            / _LOG_ODDS_UNIT
        )
        log_odds[:, bit], n_total = np.clip(quantized, -127, 127), n_match
    rows = np.column_stack([keys, log_odds.view(np.uint64)])
    magnitudes = np.log2(counts).astype(np.uint8)
    packed = {"rows": [rows.tobytes()], "magnitudes": [magnitudes.tobytes()]}
    yield pa.record_batch({"block": [key[0].as_py()], "n_rows": [len(keys)], **packed})
