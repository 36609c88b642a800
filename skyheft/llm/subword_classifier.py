"""A linear text classifier on averaged subword embeddings (Joulin et al., 2017).

Words, word bigrams and character n-grams are hashed to rows of an embedding table. Each text is represented
by its mean embedding, which a softmax layer maps to class probabilities. Each task trains a model replica on
one shard of the examples with stochastic gradient descent, and the replicas are averaged after every pass.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, lit, pmod

from skyheft.llm.expressions import sanitized_text
from skyheft.llm.labels import sample_labelled_documents
from skyheft.llm.tasks import limit_batch_bytes, share, to_utf8_bytes, iter_word_blocks
from skyheft.sources.scratch import materialize

_NUM_CLASSES = 2
_NUM_BLOCKS = 64
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class SubwordSettings:
    """Model and training hyperparameters. Training uses at most ``max_examples`` labelled documents, untruncated."""

    max_examples: int = 10_000
    bucket_bits: int = 18
    dimensions: int = 8
    longest_ngram: int = 4
    shards: int = 4
    passes: int = 2
    epochs_per_pass: int = 5
    learning_rate: float = 0.3
    seed: int = 1


@dataclass
class SubwordModel:
    """Subword classifier. Rows of ``parameters`` hold the embeddings, one output vector per class, then the biases."""

    settings: SubwordSettings
    parameters: np.ndarray

    @classmethod
    def untrained(cls, settings: SubwordSettings) -> SubwordModel:
        """Create a model that scores every text 0.5. Only the output weights are randomly initialized."""
        model = cls(
            settings,
            np.zeros(
                (2**settings.bucket_bits + _NUM_CLASSES + 1, settings.dimensions),
                np.float32,
            ),
        )
        _, output_weights, _ = model.layers()
        output_weights[:] = np.random.default_rng(settings.seed).normal(
            0, settings.dimensions**-0.5, output_weights.shape
        )
        return model

    def layers(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return views of the embeddings, output weights and biases."""
        return (
            self.parameters[: -_NUM_CLASSES - 1],
            self.parameters[-_NUM_CLASSES - 1 : -1],
            self.parameters[-1, :_NUM_CLASSES],
        )

    def buckets(self, text: bytes) -> Iterator[np.ndarray]:
        """Yield the embedding indices of all words, word bigrams and character n-grams, one text block at a time."""
        prev_word_hash = np.empty(0, np.uint64)
        for block in iter_word_blocks(text):
            word_hashes = np.fromiter(
                map(xxhash.xxh3_64_intdigest, block), np.uint64, len(block)
            )
            # A bigram hash is the difference of its word hashes, so all doubled words share a bucket, even unseen ones.
            hashes = [
                word_hashes,
                np.diff(np.concatenate([prev_word_hash, word_hashes])),
            ]
            prev_word_hash = word_hashes[-1:]

            code_points = np.frombuffer(
                b" ".join([b"", *block, b""]).decode().encode("utf-32-le"), "<u4"
            )
            ngrams = code_points.astype(np.uint64)
            within_word = np.ones(len(code_points), bool)
            for offset in range(1, self.settings.longest_ngram):
                ngrams = ngrams[:-1] * _HASH_MULTIPLIER + code_points[offset:]
                hashes.append(ngrams[within_word[:-1]])
                within_word = within_word[:-1] & (code_points[offset:] != ord(" "))
            yield (
                np.concatenate(hashes) * _HASH_MULTIPLIER
                >> np.uint64(64 - self.settings.bucket_bits)
            ).view(np.int64)

    def scores(self, texts: list[bytes]) -> np.ndarray:
        """Return each text's probability of label 1. The output layer is linear, so it is applied before averaging."""
        embeddings, output_weights, bias = self.layers()
        bucket_logits = output_weights @ embeddings.T
        logit_sums = np.zeros((len(texts), _NUM_CLASSES))
        counts = np.zeros((len(texts), 1))
        for row, text in enumerate(texts):
            for buckets in self.buckets(text):
                logit_sums[row] += bucket_logits.take(buckets, axis=1).sum(axis=1)
                counts[row] += len(buckets)
        return _softmax(logit_sums / np.maximum(counts, 1) + bias)[:, 1]

    def descend(
        self, texts: list[bytes], labels: list[int], learning_rates: np.ndarray
    ) -> None:
        """Train in place with per-example SGD on the cross-entropy loss, one shuffled epoch per learning rate."""
        embeddings, output_weights, bias = self.layers()
        examples = [self._shares(text) for text in texts]
        rng = np.random.default_rng(self.settings.seed)
        for learning_rate in learning_rates.tolist():
            for index in rng.permutation(len(examples)):
                buckets, weights = examples[index]
                vectors = embeddings.take(buckets, axis=0)
                hidden = weights @ vectors
                step = -learning_rate * _softmax(output_weights @ hidden + bias)
                step[labels[index]] += learning_rate
                if len(buckets):
                    # Scale the update so the mean embedding moves the same distance regardless of text length.
                    embeddings[buckets] = vectors + np.outer(
                        weights / (weights @ weights), step @ output_weights
                    )
                output_weights += np.outer(step, hidden)
                bias += step

    def _shares(self, text: bytes) -> tuple[np.ndarray, np.ndarray]:
        """Return the text's distinct embedding indices and their relative frequencies."""
        buckets = np.empty(0, np.int64)
        counts = np.empty(0)
        for block in self.buckets(text):
            block_buckets, block_counts = np.unique(block, return_counts=True)
            buckets, inverse = np.unique(
                np.concatenate([buckets, block_buckets]), return_inverse=True
            )
            counts = np.bincount(inverse, np.concatenate([counts, block_counts]))
        return buckets.astype(np.int32), (counts / counts.sum()).astype(np.float32)


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=-1, keepdims=True)


def train(
    docs: DataFrame, labels: DataFrame, settings: SubwordSettings = SubwordSettings()
) -> SubwordModel:
    """Train a model on the documents labelled 0 or 1 in ``labels`` (``doc_id``, ``label``).

    Null and conflicting labels are ignored, and examples are deduplicated by id. If there are no examples,
    the model is returned untrained. The result is independent of input partitioning.
    """
    spark = docs.sparkSession
    limit_batch_bytes(spark)
    shard_id = pmod(F.hash("doc_id"), lit(settings.shards))
    examples = materialize(
        sample_labelled_documents(docs, labels, settings.max_examples).withColumn(
            "shard", shard_id
        ),
        "examples",
    )
    model = SubwordModel.untrained(settings)
    lr_schedule = np.linspace(
        settings.learning_rate,
        0,
        settings.passes * settings.epochs_per_pass,
        endpoint=False,
    )
    for learning_rates in np.split(lr_schedule, settings.passes):
        _train_and_average_shards(examples, model, learning_rates)
    return model


def _train_and_average_shards(
    examples: DataFrame, model: SubwordModel, learning_rates: np.ndarray
) -> None:
    """Train one replica per shard, average their parameters by block, and update ``model`` in place."""
    broadcast_model = share(examples.sparkSession, model)

    def train_shard(shard: pa.Table) -> pa.Table:
        shard = shard.sort_by("doc_id")
        replica = SubwordModel(
            broadcast_model.value.settings, broadcast_model.value.parameters.copy()
        )
        replica.descend(
            to_utf8_bytes(shard["text"]), shard["label"].to_pylist(), learning_rates
        )
        blocks = enumerate(np.array_split(replica.parameters, _NUM_BLOCKS))
        metadata = {"shard": shard["shard"][0].as_py(), "examples": shard.num_rows}
        return pa.Table.from_pylist(
            [
                metadata | {"block": block_id, "values": values.tobytes()}
                for block_id, values in blocks
            ]
        )

    def average_block(replica_blocks: pa.Table) -> pa.Table:
        replica_blocks = replica_blocks.sort_by("shard")
        values = [
            np.frombuffer(buffer, np.float32)
            for buffer in replica_blocks["values"].to_pylist()
        ]
        mean = np.average(
            values, axis=0, weights=replica_blocks["examples"].to_numpy()
        ).astype(np.float32)
        return pa.table(
            {"block": replica_blocks["block"][:1], "values": [mean.tobytes()]}
        )

    shards = examples.repartitionByRange(model.settings.shards, "shard").groupBy(
        "shard"
    )
    replica_blocks = shards.applyInArrow(
        train_shard, "shard long, examples long, block long, values binary"
    )
    averaged_blocks = (
        replica_blocks.groupBy("block")
        .applyInArrow(average_block, "block long, values binary")
        .collect()
    )
    broadcast_model.destroy()
    blocks = np.array_split(model.parameters, _NUM_BLOCKS)
    for block_id, values in averaged_blocks:
        blocks[block_id].flat = np.frombuffer(values, np.float32)


def probability(spark: SparkSession, model: SubwordModel) -> Column:
    """Return a column with the probability of label 1 for the full ``text``. Null or empty text uses only the biases."""
    limit_batch_bytes(spark)
    broadcast_model = share(spark, model)

    @arrow_udf("double")
    def subword_score(texts: pa.Array) -> pa.Array:
        return pa.array(broadcast_model.value.scores(to_utf8_bytes(texts)))

    return subword_score(sanitized_text())


def score(docs: DataFrame, model: SubwordModel) -> DataFrame:
    """Add a ``score`` column with the probability of label 1. Each row's score depends only on its text."""
    return docs.withColumn("score", probability(docs.sparkSession, model))
