"""Tests for exact block-max search and k-nearest-neighbour toxicity scoring."""

from __future__ import annotations

import pickle
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from skyheft.llm import toxicity
from skyheft.llm.block_max import BlockMaxIndex
from skyheft.llm.labels import Holdout
from skyheft.llm.toxicity import NeighbourSettings
from tests.llm import corpus

LABELS_SCHEMA = "doc_id long, label int"
# Synthetic placeholders for abusive words.
TOXIC_WORDS = ["blorp", "snarfle", "gribble", "zonk", "fribble"]


@pytest.mark.parametrize("seed", range(6))
def test_block_max_search_matches_brute_force(seed):
    rng = np.random.default_rng(seed)
    dense = (
        rng.integers(1, 4, (900, 40))
        * (rng.random((900, 40)) < np.linspace(0, 0.3, 40))
        / 3
    )
    rows, terms = np.nonzero(dense)
    index = BlockMaxIndex(rows, terms, dense[rows, terms], 40, block_size=8)
    for excluded_row, query in enumerate([*dense[:30], np.eye(40)[0]]):
        dot_products = (dense @ query).round(9)
        expected = [
            row
            for row in np.argsort(-dot_products, kind="stable")
            if dot_products[row] > 0 and row != excluded_row
        ][:7]
        neighbours, scores = index.search(
            np.flatnonzero(query), query[query > 0], 7, excluded_row
        )
        assert (
            neighbours.tolist() == expected
            and scores.tolist() == dot_products[expected].tolist()
        )


@pytest.mark.parametrize("seed", range(3))
def test_search_is_exact_with_skewed_term_weights(seed):
    rng = np.random.default_rng(seed)
    frequencies = np.geomspace(0.001, 0.6, 300)
    dense = rng.integers(1, 4, (1500, 300)) * (
        rng.random((1500, 300)) < frequencies * rng.random((1500, 1))
    )
    dense = dense / frequencies
    dense /= np.maximum(np.linalg.norm(dense, axis=1, keepdims=True), 1)
    rows, terms = np.nonzero(dense)
    index = BlockMaxIndex(rows, terms, dense[rows, terms], 300, block_size=8)
    for excluded_row, query in enumerate(dense[:100]):
        dot_products = (dense @ query).round(9)
        expected = [
            row
            for row in np.argsort(-dot_products, kind="stable")
            if dot_products[row] > 0 and row != excluded_row
        ][:15]
        assert (
            index.search(np.flatnonzero(query), query[query > 0], 15, excluded_row)[
                0
            ].tolist()
            == expected
        )


def test_common_low_weight_term_does_not_prevent_candidate_pruning(monkeypatch):
    dense = np.eye(500, 502, 2)
    dense[:, 0], dense[:20, 1] = 0.001, 0.02 - 0.0003 * np.arange(20)
    rows, terms = np.nonzero(dense)
    index = BlockMaxIndex(rows, terms, dense[rows, terms], 502)
    scored_candidates = []

    def spy_products_of(pairs, *query):
        scored_candidates.extend(pairs.columns.tolist())
        return BlockMaxIndex.products_of(index, pairs, *query)

    monkeypatch.setattr(index, "products_of", spy_products_of)
    neighbours, _ = index.search(np.array([0, 1]), np.array([0.005, 1]), 3)
    assert neighbours.tolist() == sorted(scored_candidates) == [0, 1, 2]


def test_vocabulary_lookup_handles_hash_collisions(tmp_path, monkeypatch):
    monkeypatch.setattr(toxicity.xxhash, "xxh32_intdigest", len)
    vocabulary = toxicity._VocabularyFile.write(
        pa.array(["a", "cat", "dog", "eel"], pa.large_string()), str(tmp_path)
    )
    words = pa.array(["eel", "cow", "a", "cat", "horse"], pa.large_string())
    assert vocabulary.numbers_of(words).tolist() == [3, -1, 0, 1, -1]


def example(number: int) -> tuple[int, str, int]:
    rng = random.Random(number)
    words = corpus.generate_text(number, 40 + number % 200).split()
    for toxic_word in (
        rng.sample(TOXIC_WORDS, rng.randint(1, 3)) if number % 6 == 0 else []
    ):
        words.insert(rng.randrange(len(words)), f"{toxic_word.title()}!")
    return number, " ".join(words), int(number % 6 == 0)


def test_holdout_scores_are_robust_to_toxic_near_duplicates(spark):
    near_duplicates = [
        (1000 + number, f"{example(6)[1]} {number}", 1) for number in range(300)
    ]
    docs = spark.createDataFrame(
        [*map(example, range(600)), *near_duplicates],
        "doc_id long, text string, label int",
    )
    model = toxicity.fit(docs, Holdout(3, 1).remove_from(docs))
    ranked_terms = np.argsort(-model.term_weights)
    assert set(model.vocabulary.take(ranked_terms[:5]).to_pylist()) == set(TOXIC_WORDS)
    rows = toxicity.score(docs.filter(Holdout(3, 1).contains_row()), model).collect()
    holdout_ids = {row.doc_id for row in rows}
    for row in rows:
        assert abs(row.score - row.label) < 0.1
        assert row.evidence and not holdout_ids & {
            neighbour.doc_id for neighbour in row.evidence
        }
        assert (
            any(
                neighbour.label and neighbour.similarity > 0.5
                for neighbour in row.evidence
            )
            == row.label
        )


def test_detects_toxic_texts_in_low_resource_language(spark):
    # A synthetic second language with three abusive words, each appearing in only four toxic training examples.
    def make_low_resource_example(number: int, is_toxic: bool) -> tuple[int, str, int]:
        words = [f"{word}ix" for word in corpus.generate_text(number, 60).split()]
        return (
            number,
            " ".join(words + ["vraxt", "plonth", "skeev"] * is_toxic),
            int(is_toxic),
        )

    schema = "doc_id long, text string, label int"
    train_rows = [
        *map(example, range(300)),
        *(
            make_low_resource_example(number, number < 1004)
            for number in range(1000, 1030)
        ),
    ]
    test_rows = [
        *map(example, range(300, 330)),
        *(
            make_low_resource_example(number, number < 2004)
            for number in range(2000, 2012)
        ),
    ]
    docs = spark.createDataFrame(train_rows, schema)
    for row in toxicity.score(
        spark.createDataFrame(test_rows, schema), toxicity.fit(docs, docs)
    ).collect():
        assert (row.score > 0.7) == row.label and len(row.evidence) == 15


def test_evidence_matches_exact_tf_idf_neighbours_over_full_vocabulary(spark):
    examples = [example(number) for number in range(40)]
    rows = [row[:2] for row in examples] + corpus.make_edge_case_documents()
    docs = corpus.with_conflicting_columns(corpus.create_documents_df(spark, rows))
    label_rows = [(doc_id, label) for doc_id, _, label in examples] + [
        (3, 0),
        (9001, 0),
        (9009, None),
        (None, 1),
    ]
    settings = NeighbourSettings(neighbours=3)
    scored = toxicity.score(
        docs,
        toxicity.fit(docs, spark.createDataFrame(label_rows, LABELS_SCHEMA), settings),
    ).collect()
    assert len(scored) == len(rows)
    corpus.assert_columns_pass_through(scored)

    term_counts = {
        text: Counter(re.findall(r"\w+", (text or "").lower())) for _, text in rows
    }
    words = sorted({word for _, text, _ in examples for word in term_counts[text]})
    idf = np.array(
        [
            1
            + np.log(
                (1 + len(rows))
                / (1 + sum(word in term_counts[text] for _, text in rows))
            )
            for word in words
        ]
    )
    labels_by_term = [
        [label for _, text, label in examples if word in term_counts[text]]
        for word in words
    ]
    toxic_counts, total_counts = np.array(
        [(sum(labels), len(labels)) for labels in labels_by_term]
    ).T
    # Document 9001 has null text and counts as one more non-toxic example.
    excess_toxic = np.maximum(
        toxic_counts - total_counts * np.mean([label for *_, label in examples] + [0]),
        0,
    )
    toxicity_weights = (excess_toxic / (total_counts + 4)) ** 3 + 0.1 / (
        total_counts + 4
    )

    def vectorize(text):
        weights = (
            toxicity_weights
            * idf
            * [
                1 + np.log(term_counts[text][word]) if word in term_counts[text] else 0
                for word in words
            ]
        )
        return weights / (np.linalg.norm(weights) or 1)

    example_vectors = np.array([vectorize(text) for _, text, _ in examples])
    for row in scored:
        similarities = example_vectors @ vectorize(row.text)
        nearest_ids = [
            doc_id
            for doc_id in np.argsort(-similarities)[:3]
            if similarities[doc_id] > 0
        ]
        assert [
            neighbour.doc_id for neighbour in row.evidence
        ] == nearest_ids and 0 <= row.score <= 1
        assert [neighbour.similarity for neighbour in row.evidence] == pytest.approx(
            similarities[nearest_ids]
        )


def test_sharded_index_covers_all_terms_and_examples(spark):
    def append_unique_words(number: int, text: str, label: int) -> tuple[int, str, int]:
        return number, text + "".join(f" w{number}x{i}" for i in range(1000)), label

    rows = [append_unique_words(*example(number)) for number in range(60)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, label int")
    unsharded = toxicity.fit(docs, docs)
    sharded = toxicity.fit(docs, docs, NeighbourSettings(shard_postings=20_000))
    term_sets = [set(re.findall(r"\w+", text.lower())) for _, text, _ in rows]
    assert (
        len(sharded.vocabulary) == len(set().union(*term_sets)) > 60_000
        and len(sharded.shards) == 4
    )
    assert sum(len(index.weights) for _, index in sharded.indexes) == sum(
        map(len, term_sets)
    )
    scored = toxicity.score(docs, sharded).collect()
    assert all(row.evidence[0].doc_id == row.doc_id for row in scored)
    assert scored == toxicity.score(docs, unsharded).collect()


def test_score_defaults_to_half_without_training_examples(spark):
    empty_df = corpus.create_documents_df(spark, [])
    model = toxicity.fit(empty_df, spark.createDataFrame([], LABELS_SCHEMA))
    assert toxicity.score(
        corpus.create_documents_df(spark, [(1, "blorp")]), model
    ).first()[2:] == (0.5, [])
    assert toxicity.score(empty_df, model).collect() == []


def test_block_maxima_are_two_byte_upper_bounds():
    weights = np.float32(10) ** np.linspace(-12, 3, 500, dtype=np.float32)
    index = BlockMaxIndex(
        np.arange(500), np.zeros(500, np.int32), weights, 1, block_size=1
    )
    assert index.maxima.itemsize == 2 and (index.maxima * index.unit >= weights).all()


def test_unicode_vocabulary_is_indexed_but_not_serialized_with_model(spark):
    text = " ".join(
        f"Before{chr(code_point)}after{code_point}"
        for code_point in [*range(0x2100), 0x3000, 0x4E2D, 0x1F600]
    )
    docs = spark.createDataFrame(
        [(1, text, 1), (2, "before", 0)], "doc_id long, text string, label int"
    )
    model = toxicity.fit(docs, docs)
    assert len(pickle.dumps(model)) < model.term_weights.nbytes + 2000
    assert model.vocabulary.to_pylist() == sorted(set(re.findall(r"\w+", text.lower())))


def test_fit_deletes_temporary_texts_before_indexing_and_vectors_before_scoring(
    spark, shared, monkeypatch
):
    write_shards = toxicity._write_shards
    tables_at_index_write = set()

    def list_scratch_tables() -> set[str]:
        return {name.split("-")[1] for name in shared.find("skyheft-*")}

    def spy_write_shards(*args):
        tables_at_index_write.update(list_scratch_tables())
        return write_shards(*args)

    monkeypatch.setattr(toxicity, "_write_shards", spy_write_shards)
    docs = spark.createDataFrame(
        map(example, range(12)), "doc_id long, text string, label int"
    )
    model = toxicity.fit(docs, docs)
    assert (
        "vectors" in tables_at_index_write and "examples" not in tables_at_index_write
    )
    assert not list_scratch_tables() & {"examples", "vectors"}
    assert [
        row.evidence[0].doc_id for row in toxicity.score(docs, model).collect()
    ] == list(range(12))


def test_serialized_model_size_does_not_grow_with_vocabulary(spark):
    text = " ".join(f"word{number}" for number in range(5000))
    docs = spark.createDataFrame(
        [(1, text, 1), (2, "word0", 0)], "doc_id long, text string, label int"
    )
    model = toxicity.fit(docs, docs)
    assert len(pickle.dumps(model)) < 2000
    assert len(model.term_weights) == 5000 and (model.term_weights > 0).all()
