"""Tests for the ranking, categorical encoding, regression, broadcast and correlation operators."""

from __future__ import annotations

from hashlib import sha256
from math import inf

import numpy as np
import pytest
from pyspark.sql.functions import desc

from skyheft.operators.categories import (
    CategoryLevels,
    RarityThreshold,
    collapse_rare,
    fit_common_values,
)
from skyheft.operators.correlation import CorrelationMatrix, compute_correlation_matrix
from skyheft.operators.joins import broadcast_if_small
from skyheft.operators.ranking import with_row_number
from skyheft.operators.regression import fit_linear_regressions
from skyheft.session import MAX_BROADCAST_BYTES


def test_rows_are_numbered_across_partitions(spark, configure):
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)
    df = spark.range(900).selectExpr("id", "if(id < 800, NULL, id % 2) AS key")
    row_numbers = {
        row.id: row.place
        for row in with_row_number(df, [desc("id")], "place", ["key"]).collect()
    }
    assert row_numbers == {
        value: 800 - value if value < 800 else (901 - value) // 2
        for value in range(900)
    }


def test_collapse_rare_includes_values_at_threshold_and_unseen_values(spark):
    values = ["common"] * 13 + ["four"] * 4 + ["three"] * 3 + [None] * 30
    train_df = spark.createDataFrame(
        [(value, value) for value in values], "by_count string, by_share string"
    )
    common_values = fit_common_values(
        train_df,
        {"by_count": RarityThreshold(count=3), "by_share": RarityThreshold(share=0.2)},
    )
    test_df = spark.createDataFrame(
        [(value,) * 3 for value in {*values, "new"}], ["was", *train_df.columns]
    )
    assert {
        original: tuple(collapsed)
        for original, *collapsed in collapse_rare(
            test_df, common_values, train_df.columns
        ).collect()
    } == {
        "common": ("common", "common"),
        "four": ("four", "Other"),
        "three": ("Other", "Other"),
        "new": ("Other", "Other"),
        None: (None, None),
    }


def test_category_codes_use_code_point_order_and_zero_for_unseen_values(spark):
    categories = ["", "B", "a", "\uffee", "\U0001f6eb"]
    train_df = spark.createDataFrame(
        [(value,) for value in [*categories[::-1], None, "a"]], "name string"
    )
    test_df = spark.createDataFrame(
        [(value,) for value in [*categories, "new", None]], "name string"
    )
    codes = dict(CategoryLevels.fit(train_df, ["name"]).with_codes(test_df).collect())
    assert codes == {
        **{value: rank for rank, value in enumerate(categories, start=1)},
        "new": 0,
        None: 0,
    }


def test_linear_regression_handles_regular_and_degenerate_groups(spark):
    rows = [
        ("sloped", 1, 2),
        ("sloped", 2, 4),
        ("sloped", 3, 5),
        ("one x", 4, 1),
        ("one x", 4, 3),
        ("no y", 1, None),
    ]
    regressions_df = fit_linear_regressions(
        spark.createDataFrame(rows, "key string, x int, y int"), ["key"], "x", "y"
    )
    assert {key: values for key, *values in regressions_df.collect()} == {
        "sloped": pytest.approx([3, 1.5, 2 / 3, 27 / 28]),
        "one x": [2, 0, 2, 0],
        "no y": [0, None, None, None],
    }


def test_broadcast_hint_applies_only_within_byte_limit(spark, configure):
    configure(MAX_BROADCAST_BYTES, 1000)
    small_df, large_df = (
        spark.range(3).selectExpr(f"repeat('x', {length}) AS text")
        for length in (10, 1000)
    )
    assert broadcast_if_small(small_df) is not small_df
    assert broadcast_if_small(large_df) is large_df


def test_correlations_use_complete_rows_and_are_numerically_stable(spark):
    rng = np.random.default_rng(6)
    base, noise_b, noise_c = rng.normal(size=(3, 50))
    values = np.column_stack(
        [base, 1e-9 * (base + noise_b), 1e9 - base + noise_c, np.full(50, 0.1)]
    )
    rows = [*values.tolist(), [1.0, None, 1.0, 5.0], [inf, 1.0, 1.0, 5.0]]
    df = spark.createDataFrame([(row,) for row in rows], "row array<double>")
    matrix = compute_correlation_matrix(df, "row", list("abcd"))
    assert matrix.row_count == 50
    np.testing.assert_allclose(
        matrix.values[:3, :3], np.corrcoef(values[:, :3].T), atol=1e-10
    )
    assert np.isnan(matrix.values[3]).all()


def test_pruning_drops_measure_with_higher_overall_correlation():
    values = np.array(
        [
            [1.0, -0.99, 0.95, 0.1, np.nan],
            [-0.99, 1.0, 0.5, 0.1, np.nan],
            [0.95, 0.5, 1.0, 0.9, np.nan],
            [0.1, 0.1, 0.9, 1.0, np.nan],
            [np.nan] * 5,
        ]
    )
    assert CorrelationMatrix(list("abcde"), values, 10).redundant(0.9) == {"a": "b"}
    assert list(
        CorrelationMatrix(list("abc"), np.ones((3, 3)), 10).redundant().items()
    ) == [("b", "a"), ("c", "a")]
