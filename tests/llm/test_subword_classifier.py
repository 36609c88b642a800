"""Tests that the subword classifier generalises to unseen text and handles edge cases."""

from __future__ import annotations

import numpy as np
import pytest

from skyheft.llm.labels import Holdout, sample_labelled_documents
from skyheft.llm.subword_classifier import SubwordModel, SubwordSettings, score, train
from tests.llm import corpus

LABELS_SCHEMA = "doc_id long, label int"
SETTINGS = SubwordSettings(bucket_bits=14, shards=2)


def example(doc_id: int) -> tuple[int, str, int]:
    """Return a synthetic (doc_id, text, label) row. Three in five are corrupted by symbols, uppercasing or repeated words."""
    words = corpus.generate_text(doc_id, 20 + doc_id % 90).split()
    corrupted_variants = {
        0: [f"{word}###" for word in words],
        1: [word.upper() for word in words],
        2: sorted(words[:9] * 8),
    }
    return (
        doc_id,
        " ".join(corrupted_variants.get(doc_id % 5, words)),
        int(doc_id % 5 > 2),
    )


@pytest.fixture(scope="module")
def examples(spark):
    return spark.createDataFrame(
        [example(doc_id) for doc_id in range(500)],
        "doc_id long, text string, label int",
    )


@pytest.fixture(scope="module")
def model(examples):
    return train(examples, Holdout(3, 0).remove_from(examples), SETTINGS)


def test_classifier_is_accurate_on_held_out_texts(examples, model):
    rows = score(examples.filter(Holdout(3, 0).contains_row()), model).collect()
    assert len(rows) > 100
    assert np.mean([(row.score >= 0.5) == row.label for row in rows]) >= 0.98


def test_training_is_independent_of_partitioning(examples, model):
    retrained_model = train(
        examples.repartition(7), Holdout(3, 0).remove_from(examples), SETTINGS
    )
    np.testing.assert_allclose(retrained_model.parameters, model.parameters, atol=1e-6)


def test_score_is_softmax_of_logits_from_full_text_mean_embedding(model):
    text = (corpus.generate_text(1, 60_000) + " LOUD###" * 2000).encode()
    embeddings, output_weights, bias = model.layers()
    logits = (
        output_weights
        @ embeddings[np.concatenate(list(model.buckets(text)))].mean(
            axis=0, dtype=float
        )
        + bias
    )
    assert model.scores([text])[0] == pytest.approx(
        np.exp(logits[1]) / np.exp(logits).sum(), rel=1e-3
    )
    assert (
        model.scores([text])[0] < model.scores([text[:300_000].rpartition(b" ")[0]])[0]
    )


def test_ngrams_are_character_level_and_respect_word_boundaries():
    # Two unigrams and one bigram; " éa " has six n-grams of two to four characters, and " b " has three.
    assert (
        len(next(SubwordModel.untrained(SETTINGS).buckets("éa\n b".encode())))
        == 2 + 1 + 6 + 3
    )


def test_train_and_score_handle_edge_case_rows_and_labels(spark):
    docs = corpus.with_conflicting_columns(
        corpus.create_documents_df(spark, corpus.make_edge_case_documents())
    )
    label_rows = [
        (9001, 0),
        (9005, 1),
        (9005, 1),
        (9006, 1),
        (9009, 0),
        (9009, 1),
        (9003, None),
        (None, 0),
        (2**62, 1),
    ]
    labels = spark.createDataFrame([*label_rows, (5, 1)], LABELS_SCHEMA)
    assert sorted(
        row.doc_id for row in sample_labelled_documents(docs, labels, 99).collect()
    ) == [9001, 9005, 9006, 2**62]
    assert sample_labelled_documents(docs, labels, 3).count() == 3

    rows = score(docs, train(docs, labels, SETTINGS)).collect()
    assert len(rows) == len(corpus.make_edge_case_documents()) and all(
        0 <= row.score <= 1 for row in rows
    )
    assert len({row.score for row in rows if not (row.text or "").strip()}) == 1
    corpus.assert_columns_pass_through(rows)


def test_model_trained_on_empty_input_scores_one_half(spark, examples):
    empty_df = corpus.create_documents_df(spark, [])
    untrained_model = train(
        empty_df, spark.createDataFrame([], LABELS_SCHEMA), SETTINGS
    )
    assert {row.score for row in score(examples, untrained_model).collect()} == {0.5}
    assert score(empty_df, untrained_model).collect() == []
