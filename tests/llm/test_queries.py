"""Tests for the predefined corpus queries, run against the sample tables."""

from __future__ import annotations

import hashlib
import struct
import zlib

import duckdb
import pandas as pd
import pytest

from skyheft.llm import byte_pairs, queries, tables
from tests.comparison import assert_same_rows
from tests.llm import brute_force


@pytest.fixture(scope="module")
def docs(sample_dir) -> pd.DataFrame:
    texts, labels = (
        pd.read_parquet(f"{sample_dir}/{name}.parquet")
        for name in ("documents", "labels")
    )
    return texts.merge(labels, how="left", on="doc_id")


@pytest.fixture
def run(spark, sample_dir, docs):
    """Return a query runner that asserts one row per document and joins the result to the documents and labels."""

    def run_and_join(query) -> pd.DataFrame:
        result_df = query(spark, sample_dir).toArrow().to_pandas()
        assert sorted(result_df.doc_id) == sorted(docs.doc_id)
        return docs.merge(result_df, on="doc_id")

    return run_and_join


def assign_folds(df: pd.DataFrame, n_folds: int) -> pd.Series:
    return df.doc_id.map(lambda doc_id: zlib.crc32(str(doc_id).encode()) % n_folds)


def test_byte_pair_round_trip(run):
    tokenizer = byte_pairs.Tokenizer(tables.get_rank_file_path())
    for row in run(queries.byte_pair_round_trip).itertuples():
        packed_ids = struct.pack(f"<{row.n_tokens}I", *tokenizer.encode(row.text))
        assert row.ids_sha256 == hashlib.sha256(packed_ids).hexdigest()
        assert row.decoded_sha256 == hashlib.sha256(row.text.encode()).hexdigest()


def test_page_queries_return_every_page(spark, sample_dir):
    pages = pd.read_parquet(f"{sample_dir}/pages.parquet")
    verdicts = queries.url_verdicts(spark, sample_dir).collect()
    assert sorted(row.page_id for row in verdicts) == sorted(pages.page_id)
    assert {row.verdict for row in verdicts} == {"allow", "block"}
    payload_sizes = sorted(
        (row.page_id, row.payload_bytes)
        for row in queries.archive_round_trip(spark, sample_dir).collect()
    )
    assert payload_sizes == sorted(
        (page.page_id, len(page.html.encode())) for page in pages.itertuples()
    )


def test_quality_verdicts(run):
    for row in run(queries.quality_verdicts).itertuples():
        counts = (
            row.n_words,
            row.word_chars,
            row.n_symbols,
            row.n_dup_lines,
            row.n_repeat_words,
            row.base_failed,
        )
        assert counts == brute_force.compute_text_counts(row.text) and not (
            row.base_failed and row.kept
        )


@pytest.mark.parametrize(
    ("query", "label", "folds", "fold"),
    [
        (queries.quality_scores, "quality", 5, 0),
        (queries.toxicity_scores, "toxic", 3, 1),
    ],
)
def test_classifiers_are_accurate_on_held_out_documents(run, query, label, folds, fold):
    result_df = run(query)
    assert (
        result_df.held_out.equals(assign_folds(result_df, folds) == fold)
        and result_df.score.between(0, 1).all()
    )
    eval_df = result_df[result_df.held_out & result_df[label].notna()]
    assert (eval_df.predicted == eval_df[label]).mean() >= 0.95


def test_repeated_text_removal(run):
    result_df = run(queries.repeated_text_removal)
    for row, spans in zip(
        result_df.itertuples(),
        brute_force.find_repeated_spans(list(result_df.text), 200),
    ):
        expected_bytes = brute_force.remove_spans(row.text, spans)
        assert row.n_bytes == len(row.text.encode()) == len(
            expected_bytes
        ) + row.n_removed and row.n_spans == len(spans)
        assert row.kept_sha256 == hashlib.sha256(expected_bytes).hexdigest()


def test_near_duplicate_components(run):
    result_df = run(queries.near_duplicate_components)
    fingerprints = [int(hex_digits, 16) for hex_digits in result_df.fingerprint]
    components = brute_force.find_connected_components(fingerprints, 4)
    assert result_df.component_id.equals(
        result_df.doc_id.groupby(
            [str(min(components[fingerprint])) for fingerprint in fingerprints]
        ).transform("min")
    )


def test_language_model_scores(run):
    result_df = run(queries.language_model_scores)
    assert result_df.held_out.equals(assign_folds(result_df, 7) == 2)
    train_df = result_df[~result_df.held_out]
    assert (
        result_df.train_tokens == train_df.n_tokens.sum()
    ).all() and train_df.n_known.equals(train_df.n_tokens)
    assert result_df[result_df.held_out].bits_per_byte.median() < 3


def test_benchmark_contamination_matches_reference_sql(spark, sample_dir):
    with duckdb.connect() as connection:
        for name in ("documents", "benchmark"):
            connection.read_parquet(f"{sample_dir}/{name}.parquet").create_view(name)
        expected = connection.sql(queries.BENCHMARK_CONTAMINATION_SQL).to_arrow_table()
    assert any(expected["contaminated"].to_pylist())
    assert_same_rows(
        queries.benchmark_contamination(spark, sample_dir).toArrow(), expected
    )
