"""Score texts with a context-mixing model and an add-one smoothed unigram baseline."""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    count,
    explode,
    floor,
    lit,
    log10,
    log2,
    monotonically_increasing_id,
    octet_length,
    struct,
)

from skyheft.llm.context_mixing import MixingModel, MixingSettings, fit_mixing_model
from skyheft.llm.expressions import unique_column_name, sanitized_text
from skyheft.llm.tasks import (
    dictionary_encode_words,
    limit_batch_bytes,
    share,
    to_utf8_bytes,
)
from skyheft.sources.scratch import materialize

# End-of-text token. Words are never empty, so it cannot collide with one.
END_TOKEN = ""

_MAX_COMMON_BYTES = 64
_PARTIAL_SCORES_SCHEMA = "bits double, n_bytes long, n_tokens long, n_common long, common_logs double, rare array<string>"


@dataclass(frozen=True)
class LanguageModel:
    """The mixing model and the baseline's (``token``, ``count``) table, with the most common tokens held in memory."""

    mixing: MixingModel
    token_counts: DataFrame
    common_tokens: pa.Table
    n_tokens: int
    n_distinct: int


def fit(
    docs: DataFrame,
    settings: MixingSettings = MixingSettings(),
    max_common: int = 300_000,
) -> LanguageModel:
    """Fit both models on the full ASCII-lowercased texts, counting duplicate rows and treating null texts as empty.

    At most ``max_common`` tokens are broadcast for scoring. The rest stay in a DataFrame, so no counts are lost.
    """
    limit_batch_bytes(docs.sparkSession)
    partial_counts = docs.select(sanitized_text().alias("text")).mapInArrow(
        _count_tokens, "token string, count long"
    )
    counts = materialize(
        partial_counts.groupBy("token").agg(F.sum("count").alias("count")),
        "token-counts",
    )

    frequency_bucket = floor(4 * log2("count"))
    histogram = (
        counts.groupBy(frequency_bucket).agg(count("*"), F.sum("count")).collect()
    )
    n_tokens = 0
    n_distinct = 0
    min_common_bucket = math.inf
    for bucket, bucket_distinct, bucket_total in sorted(histogram, reverse=True):
        n_tokens = n_tokens + bucket_total
        n_distinct = n_distinct + bucket_distinct
        if n_distinct <= max_common:
            min_common_bucket = bucket
    is_common = (frequency_bucket >= min_common_bucket) & (
        octet_length("token") <= _MAX_COMMON_BYTES
    )
    common = counts.filter(is_common | (col("token") == END_TOKEN)).toArrow()
    return LanguageModel(
        fit_mixing_model(docs, settings),
        counts,
        common.combine_chunks(),
        n_tokens,
        n_distinct,
    )


def _count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        _, codes, words = dictionary_encode_words(pc.ascii_lower(batch["text"]))
        yield pa.record_batch(
            {"token": words, "count": np.bincount(codes, minlength=len(words))}
        )
        yield pa.record_batch(
            {"token": pa.array([END_TOKEN], words.type), "count": [batch.num_rows]}
        )


def score(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Score each row's full text, replacing the ``text`` column with the score columns.

    ``score`` is the mixing model's log10 probability of the text and its end marker, and ``bits_per_byte`` is the
    corresponding code length per byte. ``n_tokens`` counts the words plus the end token, and ``n_known`` those seen
    in training. ``base_score`` is the baseline's log10 probability. A null or empty text has only the end token.
    """
    spark = docs.sparkSession
    limit_batch_bytes(spark)
    shared_model = share(spark, model.mixing)
    shared_tokens = share(spark, model.common_tokens)

    @arrow_udf(_PARTIAL_SCORES_SCHEMA)
    def score_batch(texts: pa.Array) -> pa.Array:
        partial_scores = {
            "bits": shared_model.value.code_lengths(to_utf8_bytes(texts)),
            "n_bytes": pc.binary_length(texts).cast(pa.int64()),
            **_look_up_common_tokens(texts, shared_tokens.value),
        }
        return pa.record_batch(partial_scores).to_struct_array()

    # Materialize the row ids together with their rows, so that a task retry cannot mismatch them.
    id_col, partial_col, rare_col = (
        unique_column_name(docs, base_name) for base_name in ("_row", "_parts", "_rare")
    )
    with_ids = docs.withColumn(partial_col, score_batch(sanitized_text())).withColumn(
        id_col, monotonically_increasing_id()
    )
    scored = materialize(with_ids.drop("text"), "text-scores")
    rare_counts = scored.select(
        id_col, explode(col(partial_col)["rare"]).alias("token")
    ).join(model.token_counts, "token")
    rare_stats = struct(
        count("*").alias("n"), F.sum(log10(col("count") + 1)).alias("logs")
    )
    joined = scored.join(
        rare_counts.groupBy(id_col).agg(rare_stats.alias(rare_col)), id_col, "left"
    )

    partials = col(partial_col)
    denominator = model.n_tokens + model.n_distinct + 1
    log_count_sum = partials["common_logs"] + coalesce(col(rare_col)["logs"], lit(0.0))
    score_columns = {
        "n_tokens": partials["n_tokens"],
        "n_known": partials["n_common"] + coalesce(col(rare_col)["n"], lit(0)),
        "base_score": log_count_sum - partials["n_tokens"] * math.log10(denominator),
        "score": -partials["bits"] * math.log10(2),
        "bits_per_byte": partials["bits"] / (partials["n_bytes"] + 1),
    }
    return joined.withColumns(score_columns).drop(id_col, partial_col, rare_col)


def _look_up_common_tokens(texts: pa.Array, common: pa.Table) -> dict:
    """Return each text's token count, the count and summed log10(count + 1) of its common tokens, and its rare tokens."""
    rows, codes, words = dictionary_encode_words(pc.ascii_lower(texts))
    tokens = pa.concat_arrays([words, pa.array([END_TOKEN], words.type)])
    counts = (
        common["count"]
        .take(pc.index_in(tokens, common["token"].combine_chunks()))
        .fill_null(0)
        .to_numpy()
    )
    log_counts = np.log10(counts + 1)
    is_rare = counts[codes] == 0
    n_words, n_rare = (
        np.bincount(indices, minlength=len(texts)) for indices in (rows, rows[is_rare])
    )
    return {
        "n_tokens": n_words + 1,
        "n_common": n_words - n_rare + (counts[-1] > 0),
        "common_logs": np.bincount(rows, log_counts[codes], len(texts))
        + log_counts[-1],
        "rare": pa.ListArray.from_arrays(
            pa.array(np.r_[0, np.cumsum(n_rare)], pa.int32()),
            words.take(codes[is_rare]),
        ),
    }
