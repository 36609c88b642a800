"""Tests that phrase and proximity search on the positional index match a brute-force scan."""

from __future__ import annotations

import random
import re

import pytest
from pyspark.sql.functions import col

from skyheft.llm.decontamination import (
    OverlapRule,
    flag_contamination,
    drop_contaminated,
)
from skyheft.llm.expressions import content_hash
from skyheft.llm.positional_index import build_index, find_phrases
from tests.llm import brute_force, corpus

ITEMS_SCHEMA = "item_id long, text string"
QUESTION = corpus.generate_text(1, 30)
BENCHMARK = [
    (9, QUESTION),
    (9, QUESTION),
    (10, f"{corpus.generate_text(2, 9)} {QUESTION}"),
    (11, "Short, ÉXACT item"),
    (12, "WORD"),
    (13, "no " * 20),
    (None, corpus.generate_text(3, 13)),
    (14, None),
    (15, "?!"),
    (16, "never seen anywhere"),
]


@pytest.fixture(scope="module")
def rows():
    words = QUESTION.split()
    texts = [
        QUESTION.title().replace(" ", "_"),
        " ".join(words[:12]),
        " ".join([*words[:13], "x", *words[13:]]),
        " ".join(words[5:18]) + " " + corpus.generate_text(4, 247),
        " ".join(words[5:18]) + " " + corpus.generate_text(5, 248),
        "short Éxact item; short éxact item",
        "no " * 15 + "yes " + "no " * 12,
        corpus.generate_text(3, 40),
        " ".join(reversed(words)),
    ]
    return [
        *enumerate(texts),
        (0, texts[0]),
        (None, texts[0]),
        *corpus.make_edge_case_documents(),
    ]


@pytest.mark.parametrize("joins", ["broadcast", "no_broadcast"])
def test_contamination_matches_brute_force(spark, request, rows, joins):
    if joins == "no_broadcast":
        request.getfixturevalue(joins)
    docs = corpus.with_conflicting_columns(corpus.create_documents_df(spark, rows))
    result_rows = flag_contamination(
        docs,
        corpus.with_conflicting_columns(spark.createDataFrame(BENCHMARK, ITEMS_SCHEMA)),
    ).collect()
    assert len(result_rows) == len(rows)
    corpus.assert_columns_pass_through(result_rows)
    for row in result_rows:
        expected = brute_force.compute_contamination(row.text, BENCHMARK)
        assert (
            row.n_words,
            row.n_hit,
            tuple(row.item_ids),
            row.contaminated,
        ) == expected
    assert {row.doc_id for row in result_rows if row.contaminated} == {
        None,
        0,
        2,
        3,
        5,
        6,
        7,
        9009,
    }


def test_drop_contaminated_matches_passages_with_insertions_within_slop(spark):
    words = QUESTION.split()[:13]
    texts = [
        " ".join([*words[:6], *["um"] * n_inserted, *words[6:]])
        for n_inserted in range(4)
    ]
    docs = corpus.with_conflicting_columns(
        corpus.create_documents_df(spark, [*enumerate(texts), (4, None)])
    )
    clean_df = drop_contaminated(
        docs, spark.createDataFrame(BENCHMARK, ITEMS_SCHEMA), OverlapRule(slop=2)
    )
    assert clean_df.columns == docs.columns
    assert sorted(row.doc_id for row in clean_df.collect()) == [3, 4]


@pytest.mark.parametrize("slop", [0, 2])
def test_find_phrases_matches_regex_scan_within_slop(spark, slop):
    rng = random.Random(slop)
    texts = {
        "".join(rng.choices("abcd", [6, 4, 2, 1], k=rng.randint(1, 25)))
        for _ in range(60)
    }
    phrases = {"".join(rng.choices("abcd", k=rng.randint(1, 5))) for _ in range(40)}
    docs = corpus.create_documents_df(spark, [(0, " ".join(text)) for text in texts])
    queries = spark.createDataFrame(
        [(phrase, list(phrase)) for phrase in phrases], ["phrase", "terms"]
    )
    keyed_df = docs.withColumn("text_key", content_hash(col("text")))
    result_rows = (
        find_phrases(build_index(docs), queries, slop)
        .join(keyed_df, "text_key")
        .collect()
    )

    matches = {
        (row.text.replace(" ", ""), row.phrase, row.start, row.end)
        for row in result_rows
    }
    valid_matches = {
        (text, phrase, start, end)
        for text in texts
        for phrase in phrases
        for start in range(len(text))
        for end in range(
            start + len(phrase), min(start + len(phrase) + slop, len(text)) + 1
        )
        if re.fullmatch(".*".join(phrase), text[start:end])
    }
    assert matches <= valid_matches if slop else matches == valid_matches
    assert {match[:2] for match in matches} == {match[:2] for match in valid_matches}


def test_handles_empty_documents_or_benchmark(spark):
    benchmark = spark.createDataFrame(BENCHMARK, ITEMS_SCHEMA)
    docs = corpus.create_documents_df(spark, [(1, QUESTION)])
    assert flag_contamination(docs.limit(0), benchmark).collect() == []
    assert flag_contamination(docs, benchmark.limit(0)).first()[2:] == (
        30,
        0,
        [],
        False,
    )
