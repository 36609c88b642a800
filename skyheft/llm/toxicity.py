"""Toxicity scoring by k-nearest-neighbour voting, with the nearest labelled examples returned as evidence.

Texts are compared by the exact cosine similarity of their TF-IDF vectors. A few abusive words can make a long
text toxic, so TF-IDF alone would find neighbours that only share its language and topic. Each term is therefore
also weighted by how far the toxic rate of its examples exceeds the base rate (supervised term weighting; Debole
and Sebastiani, 2003). This weight is never zero, so every term of every example contributes to the search.
"""

from __future__ import annotations

import heapq
import re
import uuid
from collections import Counter
from collections.abc import Iterator
from contextlib import ExitStack
from dataclasses import dataclass, replace
from functools import cached_property, partial
from itertools import chain, islice, pairwise, tee

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    explode,
    expr,
    greatest,
    lit,
    median,
    size,
)

from skyheft.llm.block_max import BlockMaxIndex, search_shards
from skyheft.llm.expressions import sanitized_text, with_struct_fields
from skyheft.llm.labels import sample_labelled_documents
from skyheft.llm.tasks import (
    dictionary_encode_words,
    concatenated_ranges,
    read_file_bytes,
    limit_batch_bytes,
    to_list_array,
    open_output_file,
    share,
    iter_word_blocks,
)
from skyheft.operators.joins import broadcast_if_small
from skyheft.sources.scratch import scratch_folder, materialize, store_temporarily

_ASCII_SEPARATOR_TABLE = re.sub(rb"[^\w\x80-\xff]", b" ", bytes(range(256)))
_NON_ASCII_SEPARATOR_PATTERN = re.compile(r"[^\x00-\x7f\w]")
_DISTANCE_OFFSET = 0.1
_SKETCH_SIZE = 9
_PRIOR_EXAMPLES = 4.0
_RARITY_WEIGHT = 0.1
_TEXTS_PER_SEARCH = 24
_TERMS_PER_RUN = 4096
_EVIDENCE_TYPE = pa.list_(
    pa.struct({"doc_id": pa.int64(), "label": pa.int32(), "similarity": pa.float64()})
)


@dataclass(frozen=True)
class NeighbourSettings:
    """k-NN settings: the number of voting ``neighbours`` and the maximum number of labelled training documents.

    Every term of every example is indexed, in shards of about ``shard_postings`` postings, each built by one task.
    Shard size affects the execution plan but not the result.
    """

    neighbours: int = 15
    max_examples: int = 100_000
    shard_postings: int = 6_000_000


@dataclass(frozen=True)
class _VocabularyFile:
    """A vocabulary stored once on shared storage and reused across passes and executors."""

    path: str

    @cached_property
    def vocabulary(self) -> pa.Array:
        return _read_arrays(self.path)["word"]

    @cached_property
    def keys(self) -> np.ndarray:
        """Sorted lookup keys, with the word hash in the upper 32 bits and the term id in the lower 32."""
        return _read_arrays(self.path)["key"].to_numpy()

    @classmethod
    def write(cls, vocabulary: pa.Array, folder: str) -> _VocabularyFile:
        keys = np.sort(
            _hash_words(vocabulary) | np.arange(len(vocabulary), dtype=np.uint64)
        )
        return cls(
            _write_arrays(pa.record_batch({"word": vocabulary, "key": keys}), folder)
        )

    def numbers_of(self, words: pa.Array) -> np.ndarray:
        """Return each word's term id, or -1 if out of vocabulary. Hash collisions are resolved by string comparison."""
        hashes = _hash_words(words)
        order = hashes.argsort()
        starts = self.keys.searchsorted(hashes[order])
        n_candidates = (
            self.keys.searchsorted(hashes[order] | np.uint64(0xFFFFFFFF), "right")
            - starts
        )
        word_indices = order.repeat(n_candidates)
        candidates = self.keys[concatenated_ranges(starts, n_candidates)].astype(
            np.uint32
        )
        is_equal = pc.equal(
            words.take(word_indices), self.vocabulary.take(candidates)
        ).to_numpy(zero_copy_only=False)
        term_ids = np.full(len(words), -1, np.int32)
        term_ids[word_indices[is_equal]] = candidates[is_equal]
        return term_ids


@dataclass(frozen=True)
class _WeightFile:
    """Term weights on shared storage. Broadcasting them would leave one copy per pass on every executor's disk."""

    path: str

    @cached_property
    def values(self) -> np.ndarray:
        return _read_arrays(self.path)["weight"].to_numpy()

    @classmethod
    def write(cls, weights: np.ndarray, folder: str) -> _WeightFile:
        return cls(_write_arrays(pa.record_batch({"weight": weights}), folder))


@dataclass(frozen=True)
class NeighbourModel:
    """A fitted k-NN model: vocabulary, term weights, examples sorted by id, and calibration coefficients.

    The vocabulary, weights and index are kept on shared storage. Each entry of ``shards`` holds the offset of
    the shard's first example and its file path.
    """

    words: _VocabularyFile
    weights: _WeightFile
    shards: list[tuple[int, str]]
    doc_ids: np.ndarray
    labels: np.ndarray
    neighbours: int
    slope: float = 0.0
    intercept: float = 0.0

    @property
    def vocabulary(self) -> pa.Array:
        """The vocabulary words, indexed by term id."""
        return self.words.vocabulary

    @property
    def term_weights(self) -> np.ndarray:
        """The term weights, indexed by term id."""
        return self.weights.values

    @cached_property
    def indexes(self) -> list[tuple[int, BlockMaxIndex]]:
        """The index shards with their offsets, loaded once per process."""
        return [(offset, _read_shard(path)) for offset, path in self.shards]

    def nearest(
        self,
        term_vectors: list[tuple[np.ndarray, np.ndarray]],
        excluded_indices: np.ndarray,
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield neighbour indices and cosine similarities per (term ids, counts) vector, skipping its excluded example."""
        for start in range(0, len(term_vectors), _TEXTS_PER_SEARCH):
            batch_slice = slice(start, start + _TEXTS_PER_SEARCH)
            queries = []
            for term_ids, counts in term_vectors[batch_slice]:
                weights = (1 + np.log(counts)) * self.term_weights[term_ids]
                queries.append((term_ids, weights / np.linalg.norm(weights)))
            for examples, similarities in search_shards(
                self.indexes, queries, self.neighbours, excluded_indices[batch_slice]
            ):
                yield examples, np.minimum(similarities, 1)

    def vote(self, examples: np.ndarray, similarities: np.ndarray) -> float:
        """Return the distance-weighted fraction of toxic votes, smoothed with one non-toxic pseudo-count."""
        weights = similarities / (1 - similarities + _DISTANCE_OFFSET)
        return float(weights @ self.labels[examples] / (weights.sum() + 1))

    def judge(self, examples: np.ndarray, similarities: np.ndarray) -> dict:
        """Return the calibrated score and supporting evidence for a text, given its neighbours."""
        evidence = zip(
            self.doc_ids[examples].tolist(),
            self.labels[examples].tolist(),
            similarities.tolist(),
            strict=True,
        )
        log_odds = self.slope * self.vote(examples, similarities) + self.intercept
        return {"score": _logistic(log_odds), "evidence": list(evidence)}


def _logistic(log_odds: np.ndarray | float) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(log_odds / 2)


def _normalize_text(text: str) -> bytes:
    """Lowercase the text and replace every character other than a letter, digit or underscore with a space."""
    lowered = text.lower()
    return (
        (
            lowered
            if lowered.isascii()
            else _NON_ASCII_SEPARATOR_PATTERN.sub(" ", lowered)
        )
        .encode()
        .translate(_ASCII_SEPARATOR_TABLE)
    )


def _tokenize(text: str) -> Iterator[bytes]:
    """Split text into lowercase word tokens. Long texts are split one block at a time."""
    return chain.from_iterable(iter_word_blocks(_normalize_text(text)))


def _hash_words(words: pa.Array) -> np.ndarray:
    encoded = words.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(
        map(xxhash.xxh32_intdigest, encoded), np.uint64, len(words)
    ) << np.uint64(32)


def _count_terms(
    texts: pa.Array, vocab_file: _VocabularyFile
) -> list[tuple[np.ndarray, np.ndarray]]:
    """Return each text's sorted term ids and their counts, ignoring out-of-vocabulary words."""
    row_indices, codes, words = dictionary_encode_words(
        pa.array(map(_normalize_text, texts.to_pylist()), vocab_file.vocabulary.type)
    )
    term_ids = vocab_file.numbers_of(words).take(codes)
    row_term_keys, counts = np.unique(
        (row_indices << 32 | term_ids)[term_ids >= 0], return_counts=True
    )
    term_ids, counts = row_term_keys.astype(np.int32), counts.astype(np.int32)
    row_bounds = pairwise(
        row_term_keys.searchsorted(np.arange(len(texts) + 1) << 32).tolist()
    )
    return [(term_ids[start:end], counts[start:end]) for start, end in row_bounds]


def fit(
    docs: DataFrame,
    labels: DataFrame,
    settings: NeighbourSettings = NeighbourSettings(),
) -> NeighbourModel:
    """Index the documents labelled in ``labels`` (``doc_id``, ``label``; 1 is toxic) and calibrate their votes.

    Document frequencies are computed over all of ``docs``. Null and conflicting labels are ignored, and
    examples are deduplicated by id. If there are no examples, every score is 0.5.
    """
    spark = docs.sparkSession
    limit_batch_bytes(spark)
    sample = sample_labelled_documents(docs, labels, settings.max_examples)
    folder = scratch_folder(spark, "words").path
    with ExitStack() as stack:
        # To save disk space, delete the temporary texts before indexing and the vectors after calibration.
        with store_temporarily(
            sample.withColumn("sketch", _minhash_sketch("text")), "examples"
        ) as sketched_docs:
            examples = _with_duplicate_weights(sketched_docs)
            vocabulary, supervised_weights = _compute_word_weights(examples)
            vocab_file = _VocabularyFile.write(vocabulary, folder)
            vector_col = _vector_column(spark, vocab_file)
            vectorized = with_struct_fields(examples, vector_col).select(
                "doc_id", "label", "weight", "terms", "counts"
            )
            vectors = stack.enter_context(store_temporarily(vectorized, "vectors"))

        idf = _inverse_document_frequencies(docs, vocab_file, len(vocabulary))
        weight_file = _WeightFile.write(idf * supervised_weights, folder)
        example_metadata = (
            vectors.select("doc_id", "label", size("terms").alias("size"))
            .toArrow()
            .sort_by("doc_id")
        )
        model = NeighbourModel(
            vocab_file,
            weight_file,
            _write_shards(
                vectors, example_metadata, weight_file, settings.shard_postings
            ),
            example_metadata["doc_id"].to_numpy(),
            example_metadata["label"].to_numpy(),
            settings.neighbours,
        )
        slope, intercept = _platt_scaling(_leave_one_out_votes(vectors, model))
    return replace(model, slope=slope, intercept=intercept)


def score(docs: DataFrame, model: NeighbourModel) -> DataFrame:
    """Add ``score``, the probability that the full text is toxic, and ``evidence``, its nearest examples.

    Similarity ties are broken by id. A text that shares no term with any example, including null or empty
    text, has empty evidence and gets the calibrated score of an example with no neighbours.
    """
    limit_batch_bytes(docs.sparkSession)
    broadcast_model = share(docs.sparkSession, model)

    @arrow_udf(
        "score double, evidence array<struct<doc_id: long, label: int, similarity: double>>"
    )
    def score_texts(texts: pa.Array) -> pa.Array:
        model = broadcast_model.value
        encoded = texts.dictionary_encode()
        term_vectors = _count_terms(encoded.dictionary, model.words)
        predictions = [
            model.judge(*neighbours)
            for neighbours in model.nearest(
                term_vectors, np.full(len(term_vectors), -1)
            )
        ]
        return pa.array(
            predictions, pa.struct({"score": pa.float64(), "evidence": _EVIDENCE_TYPE})
        ).take(encoded.indices)

    return with_struct_fields(docs, score_texts(sanitized_text()))


def _minhash_sketch(column: str) -> Column:
    """Compute a bottom-k MinHash sketch of word trigrams. Duplicates and near-duplicates share most of their hashes."""

    def bottom_k_hashes(text: str) -> list[int]:
        padded = chain([b"^", b"^"], _tokenize(text), [b"$"])
        shifted = (
            islice(words, shift, None) for shift, words in enumerate(tee(padded, 3))
        )
        hashes = map(xxhash.xxh3_64_intdigest, map(b" ".join, zip(*shifted)))
        return list({value >> 1 for value in heapq.nsmallest(_SKETCH_SIZE, hashes)})

    @arrow_udf("array<long>")
    def compute_sketches(texts: pa.Array) -> pa.Array:
        return pa.array(map(bottom_k_hashes, texts.to_pylist()), pa.list_(pa.int64()))

    return compute_sketches(column)


def _with_duplicate_weights(examples: DataFrame) -> DataFrame:
    """Add ``weight`` = 1 / duplicate count, so rare words in a heavily duplicated toxic text do not look abusive.

    The duplicate count is estimated as the median document frequency of the hashes in the example's sketch.
    """
    hashes = examples.select("doc_id", explode("sketch").alias("hash"))
    hash_counts = hashes.join(hashes.groupBy("hash").count(), "hash")
    weights = materialize(
        hash_counts.groupBy("doc_id").agg((1 / median("count")).alias("weight")),
        "weights",
    )
    return examples.join(broadcast_if_small(weights), "doc_id")


def _compute_word_weights(examples: DataFrame) -> tuple[pa.Array, np.ndarray]:
    """Return the vocabulary and each word's weight, based on its smoothed toxic rate in excess of the base rate.

    The excess rate is cubed so that noise from many benign words does not outweigh a few abusive ones.
    A small inverse-frequency term is added so that non-toxic texts still match similar examples.
    """

    @arrow_udf("array<string>")
    def distinct_words(texts: pa.Array) -> pa.Array:
        return pa.array(
            [list(set(_tokenize(text))) for text in texts.to_pylist()],
            pa.list_(pa.string()),
        )

    agg_exprs = [
        expr("round(sum(weight * label), 6) AS toxic"),
        expr("round(sum(weight), 6) AS total"),
    ]
    toxic_weight, total_weight = examples.agg(*agg_exprs).fillna(0).first()
    words = examples.select(
        "label", "weight", explode(distinct_words("text")).alias("word")
    )
    excess_toxic = greatest(
        col("toxic") - col("total") * (toxic_weight / (total_weight or 1)), lit(0.0)
    )
    smoothed_total = col("total") + _PRIOR_EXAMPLES
    weight = (excess_toxic / smoothed_total) ** 3 + _RARITY_WEIGHT / smoothed_total
    word_weights = (
        words.groupBy("word")
        .agg(*agg_exprs)
        .select("word", weight.alias("weight"))
        .toArrow()
        .sort_by("word")
    )
    return (
        word_weights["word"].cast(pa.large_string()).combine_chunks(),
        word_weights["weight"].to_numpy(),
    )


def _vector_column(spark: SparkSession, words: _VocabularyFile) -> Column:
    broadcast_vocab = share(spark, words)

    @arrow_udf("terms array<int>, counts array<int>")
    def term_counts(texts: pa.Array) -> pa.Array:
        term_vectors = _count_terms(texts, broadcast_vocab.value)
        fields = [
            to_list_array([vector[field] for vector in term_vectors], np.int32)
            for field in range(2)
        ]
        return pa.StructArray.from_arrays(fields, ["terms", "counts"])

    return term_counts(sanitized_text())


def _inverse_document_frequencies(
    docs: DataFrame, words: _VocabularyFile, n_terms: int
) -> np.ndarray:
    broadcast_vocab = share(docs.sparkSession, words)

    def count_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # The extra last element holds the total document count, which avoids a second pass.
        counts = np.zeros(n_terms + 1, np.int64)
        for batch in batches:
            counts[-1] += batch.num_rows
            for term_ids, _ in _count_terms(batch["text"], broadcast_vocab.value):
                counts[term_ids] += 1
        chunks = np.split(counts, range(_TERMS_PER_RUN, len(counts), _TERMS_PER_RUN))
        yield pa.record_batch(
            {"run": range(len(chunks)), "counts": to_list_array(chunks, np.int32)}
        )

    def sum_counts(group: pa.Table) -> pa.Table:
        counts = (
            group["counts"]
            .combine_chunks()
            .flatten()
            .to_numpy()
            .reshape(len(group), -1)
        )
        return pa.table(
            {"run": group["run"][:1], "counts": [counts.sum(axis=0, dtype=np.int64)]}
        )

    partial_counts = docs.select(sanitized_text().alias("text")).mapInArrow(
        count_documents, "run long, counts array<int>"
    )
    totals = (
        partial_counts.groupBy("run")
        .applyInArrow(sum_counts, "run long, counts array<long>")
        .toArrow()
        .sort_by("run")
    )
    frequencies = (
        totals["counts"].combine_chunks().flatten().to_numpy()
        if len(totals)
        else np.zeros(n_terms + 1)
    )
    return 1 + np.log((1 + frequencies[-1]) / (1 + frequencies[:-1]))


def _write_shards(
    vectors: DataFrame, listed: pa.Table, weights: _WeightFile, shard_postings: int
) -> list[tuple[int, str]]:
    """Range-partition the ``listed`` examples into shards with similar posting counts, and index each in one task."""
    spark = vectors.sparkSession
    sizes = listed["size"].to_numpy().astype(np.int64)
    if not sizes.any():
        return []
    n_shards = -(-int(sizes.sum()) // shard_postings)
    shard_ids = (np.cumsum(sizes) - sizes) * n_shards // (sizes.sum() + 1)
    folder = scratch_folder(spark, "neighbours").path

    def write_shard(
        batches: Iterator[pa.RecordBatch], offset: int
    ) -> Iterator[pa.RecordBatch]:
        index = _build_unit_vector_index(
            pa.Table.from_batches(batches).sort_by("doc_id"), weights.values
        )
        index_batch = pa.record_batch(
            {
                name: to_list_array([array], array.dtype)
                for name, array in vars(index).items()
            }
        )
        yield pa.record_batch(
            {"first": [offset], "path": [_write_arrays(index_batch, folder)]}
        )

    doc_ids = listed["doc_id"].to_pylist()
    shard_outputs = []
    for start, end in pairwise(
        [*np.unique(shard_ids, return_index=True)[1].tolist(), len(shard_ids)]
    ):
        shard_vectors = vectors.filter(
            col("doc_id").between(doc_ids[start], doc_ids[end - 1])
        ).coalesce(1)
        shard_outputs.append(
            shard_vectors.mapInArrow(
                partial(write_shard, offset=start), "first long, path string"
            )
        )
    return sorted(
        map(tuple, spark.sparkContext.union([df.rdd for df in shard_outputs]).collect())
    )


def _write_arrays(batch: pa.RecordBatch, folder: str) -> str:
    # Use a unique file name per attempt so a retried task cannot corrupt a completed file.
    path = f"{folder}/{uuid.uuid4().hex}.arrow"
    with open_output_file(path) as file, pa.ipc.new_file(file, batch.schema) as writer:
        writer.write(batch)
    return path


def _read_arrays(path: str) -> pa.RecordBatch:
    return pa.ipc.open_file(read_file_bytes(path)).get_batch(0)


def _read_shard(path: str) -> BlockMaxIndex:
    batch = _read_arrays(path)
    return BlockMaxIndex.from_arrays(
        {name: batch[name].values.to_numpy() for name in batch.column_names}
    )


def _build_unit_vector_index(
    examples: pa.Table, term_weights: np.ndarray
) -> BlockMaxIndex:
    term_lists = examples["terms"].combine_chunks()
    row_indices = pc.list_parent_indices(term_lists).to_numpy().astype(np.int32)
    term_ids = term_lists.flatten().to_numpy()
    weights = (
        1 + np.log(examples["counts"].combine_chunks().flatten().to_numpy())
    ) * term_weights[term_ids]
    weights = (
        weights / np.sqrt(np.bincount(row_indices, weights**2))[row_indices]
    ).astype(np.float32)
    return BlockMaxIndex(row_indices, term_ids, weights, len(term_weights))


def _leave_one_out_votes(vectors: DataFrame, model: NeighbourModel) -> pa.Table:
    """Compute each example's leave-one-out ``vote``, then sum ``weight`` by ``vote`` and ``label``."""
    broadcast_model = share(vectors.sparkSession, model)

    @arrow_udf("double")
    def compute_votes(
        doc_ids: pa.Array, term_ids: pa.Array, counts: pa.Array
    ) -> pa.Array:
        model = broadcast_model.value
        excluded_indices = (
            pc.index_in(doc_ids, pa.array(model.doc_ids)).fill_null(-1).to_numpy()
        )
        term_vectors = list(
            zip(
                term_ids.to_numpy(zero_copy_only=False),
                counts.to_numpy(zero_copy_only=False),
                strict=True,
            )
        )
        return pa.array(
            [
                model.vote(*neighbours)
                for neighbours in model.nearest(term_vectors, excluded_indices)
            ],
            pa.float64(),
        )

    votes = vectors.withColumn(
        "vote", F.round(compute_votes("doc_id", "terms", "counts"), 3)
    )
    weights = votes.groupBy("vote", "label").agg(
        F.round(F.sum("weight"), 6).alias("weight")
    )
    return weights.toArrow().sort_by([("vote", "ascending"), ("label", "ascending")])


def _platt_scaling(votes: pa.Table) -> tuple[float, float]:
    """Fit a logistic calibration curve with smoothed targets (Platt, 1999) and return its slope and intercept."""
    labels = votes["label"].to_numpy()
    weights = votes["weight"].to_numpy()
    features = np.column_stack([votes["vote"].to_numpy(), np.ones(len(labels))])
    n_toxic = weights @ labels
    n_non_toxic = weights @ (1 - labels)
    targets = np.where(
        labels == 1, (n_toxic + 1) / (n_toxic + 2), 1 / (n_non_toxic + 2)
    )
    coefficients, ridge = np.zeros(2), 1e-3
    for _ in range(50):
        probs = _logistic(features @ coefficients)
        gradient = features.T @ (weights * (probs - targets)) + ridge * coefficients
        step = np.linalg.solve(
            features.T * (weights * probs * (1 - probs)) @ features + ridge * np.eye(2),
            gradient,
        )
        coefficients -= step / max(1.0, np.abs(step).max())
    return float(coefficients[0]), float(coefficients[1])
