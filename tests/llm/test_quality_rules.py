"""Tests for text quality counts and the false rejection bound of calibrated cutoffs."""

from __future__ import annotations

import math
import random
from fractions import Fraction

import pytest
from pyspark.sql.functions import col, lit

from skyheft.llm.quality_rules import (
    RULES,
    RiskLimit,
    allowed_failures,
    apply_cutoffs,
    calibrate,
    measure,
)
from tests.llm import brute_force, corpus

COUNT_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)
LABELS_SCHEMA = "doc_id long, label int"


def create_text_counts_df(spark, rows):
    """Create a DataFrame of synthetic text counts in which only the symbol count varies."""
    df = spark.createDataFrame(
        rows, "doc_id long, lang string, n_symbols long, label int"
    )
    constants = {
        "word_chars": 1000,
        "n_capitals": 0,
        "n_letters": 1000,
        "n_dup_lines": 0,
        "n_lines": 1,
        "n_words": 200,
    }
    return df.withColumns(
        {
            name: lit(value)
            for name, value in (constants | {"base_failed": False}).items()
        }
    )


def test_counts_match_brute_force_and_only_base_rule_applies_without_labels(spark):
    rng = random.Random(3)
    fragments = ["a ", "a ", "b ", "b\n", " \n", "#c\r\n"]
    texts = [
        "".join(rng.choices(fragments, k=rng.randint(0, 60))) for _ in range(150)
    ] + ["go " * 50_000]
    docs = corpus.create_documents_df(
        spark, corpus.make_edge_case_documents() + list(enumerate(texts))
    )
    counts_df = measure(
        corpus.with_conflicting_columns(
            docs.withColumn("lang", lit(None).cast("string"))
        )
    )
    rows = apply_cutoffs(
        counts_df, calibrate(counts_df, spark.createDataFrame([], LABELS_SCHEMA))
    ).collect()
    assert len(rows) == docs.count()
    corpus.assert_columns_pass_through(rows)
    for row in rows:
        assert tuple(
            row[name] for name in COUNT_COLUMNS
        ) == brute_force.compute_text_counts(row.text)
        assert row.kept == (not row.base_failed)


@pytest.mark.parametrize(("rate", "level"), [(0.01, 0.0025), (0.2, 0.05)])
def test_allowed_failures_match_exact_binomial_distribution(spark, rate, level):
    trials = spark.createDataFrame(
        [(n,) for n in (0, 1, 13, 14, 596, 597, 2500)], "n long"
    )
    p = Fraction(str(rate))
    for n, max_failures in trials.select(
        "n", allowed_failures(col("n"), rate, level)
    ).collect():
        pmf = [
            math.comb(n, k) * p**k * (1 - p) ** (n - k) for k in range(max_failures + 2)
        ]
        assert sum(pmf[:-1]) <= level < sum(pmf)


def test_cutoffs_bound_false_rejection_rate_per_stratum(spark):
    rng, rows = random.Random(1), []
    max_good_symbols = {"plain": 100, None: 400, "rare": 100}
    for lang, n_good in (("plain", 3000), (None, 3000), ("rare", 20)):
        rows += [
            (lang, rng.randint(1, max_good_symbols[lang]), 1) for _ in range(n_good)
        ]
        rows += [
            (
                lang,
                rng.randint(max_good_symbols[lang] // 2, max_good_symbols[lang] + 50),
                0,
            )
            for _ in range(2 * n_good)
        ]
    counts_df = create_text_counts_df(
        spark, [(doc_id, *row) for doc_id, row in enumerate(rows)]
    )
    limit = RiskLimit(false_rejection=0.25)
    cutoffs = calibrate(
        counts_df.union(counts_df), counts_df.select("doc_id", "label"), limit=limit
    )

    cutoffs_by_stratum = {row.stratum: row for row in cutoffs.collect()}
    assert set(
        corpus.to_multiset(cutoffs_by_stratum.values(), "stratum", "rule", "n_good")
    ) == {
        ("plain", "symbols", 3000),
        (None, "symbols", 3000),
    }
    for lang, row in cutoffs_by_stratum.items():
        true_rate = 1 - math.floor(1000 * row.cutoff) / max_good_symbols[lang]
        assert 0.01 < true_rate <= limit.false_rejection / len(RULES)
    for row in apply_cutoffs(counts_df, cutoffs).collect():
        assert row.kept == (
            row.lang == "rare"
            or row.n_symbols <= 1000 * cutoffs_by_stratum[row.lang].cutoff
        )
        assert row.failed_rules == ([] if row.kept else ["symbols"])


def test_empty_input_returns_no_rows(spark):
    counts_df = measure(
        corpus.create_documents_df(spark, []).withColumn("lang", lit("en"))
    )
    assert (
        apply_cutoffs(
            counts_df,
            calibrate(counts_df, spark.createDataFrame([(1, 1)], LABELS_SCHEMA)),
        ).collect()
        == []
    )
