"""Tests comparing exact quantiles with NumPy for both the sort-based and range-narrowing strategies."""

from __future__ import annotations

from math import inf
from time import perf_counter

import numpy as np
import pytest

from skyheft.operators.cleaning import compute_medians
from skyheft.operators.quantiles import (
    Quantile,
    compute_group_quantiles,
    interquartile_range,
    compute_table_quantiles,
)
from skyheft.operators.skew import GroupedTable

pytestmark = pytest.mark.usefixtures("either_group_size")

PROBABILITIES = [0.0, 0.1, 1 / 3, 0.5, 0.999, 1.0]


def test_group_quantiles(spark):
    rng = np.random.default_rng(4)
    samples = {
        "normal": rng.normal(size=501),
        "outliers": np.concatenate([rng.random(200), [-1e300, 1e12, 1.7e308]]),
        "few values": rng.integers(0, 3, 300).astype(float),
        "constant": np.full(100, 0.1),
        "neighbours": 1 + rng.integers(0, 2, 90) * np.finfo(float).eps,
        None: rng.exponential(size=64),
        "single": np.array([7.0]),
    }
    rows = [
        (key, value)
        for key, values in samples.items()
        for value in [*values.tolist(), None]
    ]
    df = spark.createDataFrame(
        rows + [("no values", None)] * 50, "key string, value double"
    )
    quantiles = {
        f"q{index}": Quantile("value", probability)
        for index, probability in enumerate(PROBABILITIES)
    }

    result_df = compute_group_quantiles(
        GroupedTable(df, ["key"]), {**quantiles, "spread": interquartile_range("value")}
    )
    by_key = {key: values for key, *values in result_df.collect()}

    assert by_key.pop("no values") == [None] * 7
    assert by_key.keys() == samples.keys()
    for key, values in samples.items():
        expected = [
            *np.quantile(values, PROBABILITIES),
            np.subtract(*np.quantile(values, [0.75, 0.25])),
        ]
        assert by_key[key] == pytest.approx(expected, rel=1e-11), key


def test_quantile_at_integer_rank_returns_exact_value(spark):
    deciles = [step / 10 for step in range(11)]
    actual = compute_table_quantiles(spark.range(91), {"value": "id * 0.1D"}, deciles)
    assert actual == {"value": [9 * step * 0.1 for step in range(11)]}


def test_medians_count_infinite_values(spark):
    columns = {
        "beside_infinity": [float(value) for value in range(51)] + [inf] * 50,
        "both_ends": [-inf] * 10
        + [float(value) for value in range(60)]
        + [inf] * 30
        + [None],
        "infinite": [1.0] * 50 + [inf] * 51,
        "undefined": [-inf] * 50 + [inf] * 50 + [None],
        "empty": [None] * 101,
    }
    schema = ", ".join(f"{name} double" for name in columns)
    medians = compute_medians(
        spark.createDataFrame(list(zip(*columns.values(), strict=True)), schema),
        columns,
    )
    assert medians == {
        "beside_infinity": 50.0,
        "both_ends": 39.5,
        "infinite": None,
        "undefined": None,
        "empty": None,
    }


def test_many_quantiles_are_exact_with_runtime_comparable_to_one(spark):
    df = spark.range(30_000)
    expressions = {f"root{shift}": f"sqrt(id + {shift})" for shift in range(3)}
    elapsed_seconds = []
    for probabilities in ([0.5], [step / 2000 for step in range(2000, -1, -1)]):
        start_time = perf_counter()
        actual = compute_table_quantiles(df, expressions, probabilities)
        elapsed_seconds.append(perf_counter() - start_time)
        for shift, quantiles in enumerate(actual.values()):
            np.testing.assert_allclose(
                quantiles,
                np.quantile(np.sqrt(np.arange(30_000) + shift), probabilities),
                rtol=1e-11,
            )
    assert elapsed_seconds[1] < 5 * elapsed_seconds[0] + 10
