"""Tests for the corpus pipeline: injected defects end to end, and edge-case or empty input per stage."""

from __future__ import annotations

import pytest
from pyspark.sql.functions import length, lit

import corpus_pipeline
from skyheft.sources.scratch import materialize
from tests.llm import corpus

PASSAGE = corpus.generate_text(5001, 70)
QUESTION = corpus.generate_text(5002, 25)
CLEAN_DOCS = [(doc_id, corpus.generate_text(doc_id, 80)) for doc_id in range(60)]
# Synthetic text, deliberately corrupted with uppercasing and symbols.
LOW_QUALITY_DOCS = [
    (doc_id, corpus.generate_text(doc_id, 80).upper().replace(" ", "$$$ "))
    for doc_id in range(100, 140)
]
INJECTED_DOCS = [
    (200, CLEAN_DOCS[0][1]),
    (201, corpus.generate_text(201, 3000)),
    (202, corpus.generate_text(201, 3000) + " more"),
    (203, f"{corpus.generate_text(203, 60)}<{PASSAGE}>"),
    (204, f"[{PASSAGE}]{corpus.generate_text(204, 60)}"),
    (205, f"{corpus.generate_text(205, 60)} {QUESTION}"),
]


@pytest.fixture(scope="module")
def data_dir(spark, tmp_path_factory) -> str:
    corpus_dir = tmp_path_factory.mktemp("corpus")
    label_rows = [(doc_id, 1) for doc_id, _ in CLEAN_DOCS[:40]] + [
        (doc_id, 0) for doc_id, _ in LOW_QUALITY_DOCS[:25]
    ]
    docs = corpus.create_documents_df(
        spark, CLEAN_DOCS + LOW_QUALITY_DOCS + INJECTED_DOCS
    ).withColumn("n_chars", length("text").cast("long"))
    docs.write.parquet(f"{corpus_dir}/documents.parquet")
    spark.createDataFrame(label_rows, "doc_id long, quality int").write.parquet(
        f"{corpus_dir}/labels.parquet"
    )
    spark.createDataFrame([(1, QUESTION)], "item_id long, text string").write.parquet(
        f"{corpus_dir}/benchmark.parquet"
    )
    return str(corpus_dir)


def test_removes_injected_defects_and_keeps_clean_documents(spark, data_dir):
    rows = corpus_pipeline.run(spark, data_dir).collect()
    stripped_docs = [
        (doc_id, text.replace(PASSAGE, "")) for doc_id, text in INJECTED_DOCS[3:5]
    ]
    assert sorted((row.doc_id, row.text) for row in rows) == [
        *CLEAN_DOCS,
        INJECTED_DOCS[1],
        *stripped_docs,
    ]
    assert all(
        row.n_chars == len(row.text) and row.round_trips and row.n_tokens > 0
        for row in rows
    )


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_each_stage_handles_edge_cases_and_empty_input(spark, data_dir, name, stage):
    rows = CLEAN_DOCS + LOW_QUALITY_DOCS + corpus.make_edge_case_documents()
    docs = materialize(
        corpus.with_conflicting_columns(
            corpus.create_documents_df(spark, rows)
        ).withColumn("score", lit("mine"))
    )
    result_df = materialize(stage(spark, docs, data_dir))
    added_columns = (
        ["token_ids", "n_tokens", "round_trips"] if name == "byte_level_bpe" else []
    )
    assert result_df.columns == docs.columns + added_columns
    result_rows = result_df.collect()
    corpus.assert_columns_pass_through(result_rows)
    assert {
        *CLEAN_DOCS,
        corpus.make_edge_case_documents()[3],
        corpus.make_edge_case_documents()[-1],
    } <= {(row.doc_id, row.text) for row in result_rows}
    assert stage(spark, docs.limit(0), data_dir).collect() == []
