"""Tests that the unigram baseline is exact and the context-mixing model is normalised and adaptive."""

from __future__ import annotations

import math
import random
from collections import Counter
from dataclasses import replace

import numpy as np
import pytest

from skyheft.llm import context_mixing, language_model
from skyheft.llm.context_mixing import MixingSettings, TextBuffer, fit_mixing_model
from tests.llm import brute_force, corpus

SETTINGS = MixingSettings(slot_bits=15)


@pytest.fixture(scope="module")
def training(spark):
    return corpus.create_documents_df(
        spark, [(doc_id, corpus.generate_text(doc_id, 200)) for doc_id in range(150)]
    )


@pytest.fixture(scope="module")
def mixing(training):
    return fit_mixing_model(training, SETTINGS)


def tokenize(text):
    return [*brute_force.words(brute_force.lower(text)), None]


@pytest.mark.parametrize("max_common", [0, 20, 10**6])
def test_baseline_is_exact_for_any_broadcast_vocabulary_size(spark, max_common):
    rows = corpus.make_edge_case_documents()
    counts = Counter(token for _, text in rows[:-3] for token in tokenize(text))
    model = language_model.fit(
        corpus.create_documents_df(spark, rows[:-3]), SETTINGS, max_common
    )
    assert (model.n_tokens, model.n_distinct) == (counts.total(), len(counts))

    scored_rows = language_model.score(
        corpus.with_conflicting_columns(corpus.create_documents_df(spark, rows)), model
    ).collect()
    expected = Counter()
    for doc_id, text in rows:
        token_counts = [counts[token] for token in tokenize(text)]
        base_score = math.fsum(
            math.log10((count + 1) / (counts.total() + len(counts) + 1))
            for count in token_counts
        )
        expected[
            doc_id,
            len(token_counts),
            np.count_nonzero(token_counts),
            round(base_score, 4),
        ] += 1
    assert (
        Counter(
            (row.doc_id, row.n_tokens, row.n_known, round(row.base_score, 4))
            for row in scored_rows
        )
        == expected
    )
    assert all(-math.inf < row.score < 0 < row.bits_per_byte for row in scored_rows)
    corpus.assert_columns_pass_through(scored_rows)


def test_unseen_text_has_lower_bits_per_byte_than_shuffled_text(mixing):
    text = corpus.generate_text(999, 400)
    shuffled = "".join(random.Random(0).sample(text, len(text)))
    original_bpb, shuffled_bpb = mixing.code_lengths(
        [text.encode(), shuffled.encode()]
    ) / len(text.encode())
    assert original_bpb < 1.8 and shuffled_bpb > 2 * original_bpb


@pytest.mark.parametrize("n_bytes", [0, 5, 64, 141, 200])
def test_next_byte_probabilities_sum_to_one(mixing, n_bytes):
    prefix = corpus.generate_text(7, 50).encode()[:n_bytes]
    buffer = TextBuffer([prefix + bytes([value]) for value in range(256)])
    extended_bits, prefix_bits = (
        mixing.mix(buffer, buffer.starts, np.full(256, n_bytes + n_extra))
        for n_extra in (1, 0)
    )
    assert np.sum(2.0 ** (prefix_bits - extended_bits)) == pytest.approx(1, abs=1e-3)


def test_context_counts_are_exact_when_contexts_exceed_minimum_slots(spark):
    # Synthetic random text has far more contexts than the minimum number of slots.
    *texts, unseen_text = (
        "".join(random.Random(seed).choices("abcdefghijklmnop ", k=400))
        for seed in range(21)
    )
    model = fit_mixing_model(
        corpus.create_documents_df(spark, list(enumerate(texts))),
        MixingSettings(slot_bits=10),
    )

    def iter_branches(text):
        padded = b"\xff" * 8 + text.encode() + b"\xff"
        for offset, byte in enumerate(padded[8:]):
            history = padded[offset : offset + 8]
            contexts = (
                history[-1:],
                history[-2:],
                history[-4:],
                history[max(history.rfind(b" "), 0) :],
            )
            yield from (
                (context, bit, byte >> 7 - bit)
                for context in enumerate(contexts)
                for bit in range(8)
            )

    counts = Counter(branch for text in texts for branch in iter_branches(text))
    for text in (texts[0], unseen_text, "wholly new: xyz"):
        odds = [
            (counts[*key, bit_prefix] + 0.4) / (counts[*key, bit_prefix ^ 1] + 0.4)
            for *key, bit_prefix in iter_branches(text)
        ]
        buffer = TextBuffer([text.encode()])
        single_step_model = replace(
            model, settings=replace(model.settings, step_bytes=len(text) + 1)
        )
        log_odds, _ = single_step_model._log_odds(buffer, buffer.starts, buffer.lengths)
        np.testing.assert_array_equal(
            log_odds.transpose(1, 0, 2).ravel(), np.rint(np.log(odds) / 0.1)
        )


def test_online_mixer_and_map_updates_each_reduce_code_length(mixing):
    texts = [b"quite unlike the training words " * 100]

    def compute_code_length(**rates):
        return replace(mixing, settings=replace(SETTINGS, **rates)).code_lengths(texts)[
            0
        ]

    frozen_bits = compute_code_length(mixer_rate=0, map_rate=0)
    assert compute_code_length() < compute_code_length(mixer_rate=0) < frozen_bits
    assert compute_code_length() < compute_code_length(map_rate=0) < 0.8 * frozen_bits


def test_scores_are_independent_of_partitioning_and_batching(
    training, mixing, configure, monkeypatch
):
    monkeypatch.setattr(context_mixing, "_COUNTER_LIMIT", 1000)
    for n_partitions in (100, 800):
        configure("spark.sql.shuffle.partitions", n_partitions)
        assert np.array_equal(
            fit_mixing_model(training.repartition(5), SETTINGS).table, mixing.table
        )
    texts = [corpus.generate_text(seed, seed**2 % 1500).encode() for seed in range(300)]
    unbatched_bits = [mixing.code_lengths([text.upper()])[0] for text in texts[::30]]
    np.testing.assert_allclose(
        mixing.code_lengths(texts)[::30], unbatched_bits, rtol=1e-5
    )


def test_model_fitted_on_empty_input_scores_eight_bits_per_byte(spark):
    model = language_model.fit(corpus.create_documents_df(spark, []), SETTINGS)
    (row,) = language_model.score(
        corpus.create_documents_df(spark, [(1, "two words" * 1000)]), model
    ).collect()
    assert (row.n_known, row.base_score, row.bits_per_byte) == (0, 0, pytest.approx(8))
    assert (
        language_model.score(corpus.create_documents_df(spark, []), model).collect()
        == []
    )


def test_short_contexts_skip_table_search(mixing, monkeypatch):
    text = corpus.generate_text(5, 400).encode()[:639]
    original_look_up = context_mixing.MixingModel.look_up
    lookup_sizes = []
    expected = mixing.code_lengths([text])

    def spy_look_up(model, keys):
        lookup_sizes.append(len(keys))
        return original_look_up(model, keys)

    monkeypatch.setattr(context_mixing.MixingModel, "look_up", spy_look_up)
    assert mixing.code_lengths([text]) == expected and sum(lookup_sizes) == 2 * 640
