"""Tests for ordered window functions and skewed group slicing against plain Python reference results."""

from __future__ import annotations

import random
from collections import Counter
from itertools import groupby

import pytest

from skyheft.operators import windows
from skyheft.operators.skew import GroupedTable, split_into_slices
from tests.conftest import SMALL_GROUP_ROWS

SCHEMA = "key string, time bigint, seq bigint, value double"
ORDER_COLUMNS = ["time", "seq"]


def make_skewed_rows() -> list[tuple]:
    """Generate a hot key with extreme times, ties and duplicate rows, plus a hot null key and small groups."""
    rng = random.Random(5)
    times = [
        -(2**62),
        2**62,
        *(rng.randrange(-500, 500) for _ in range(150)),
        *[77] * 120,
    ]
    rows = [
        ("hot", time, seq, float(seq) if seq % 60 == 0 else None)
        for seq, time in enumerate(times)
    ]
    rows += [("hot", 77, 5000, 1.5)] * 130
    rows += [(None, rng.randrange(10**6), seq, rng.random()) for seq in range(100)]
    rows += [
        (f"small{seq % 7}", rng.randrange(5), seq, rng.choice([None, rng.random()]))
        for seq in range(22)
    ]
    rng.shuffle(rows)
    return rows


def compute_expected_window_rows(rows: list[tuple]) -> list[tuple]:
    expected = []
    for _, group_iter in groupby(
        sorted(rows, key=lambda row: (str(row[0]), row[1], row[2])),
        key=lambda row: row[0],
    ):
        group = list(group_iter)
        values = [row[3] for row in group]
        non_null = [value for value in values if value is not None]
        for index, row in enumerate(group):
            next_value = values[index + 1] if index + 1 < len(group) else None
            last_non_null = next(
                (value for value in reversed(values[:index]) if value is not None), None
            )
            expected.append(
                (
                    *row,
                    next_value,
                    last_non_null,
                    index,
                    min(non_null, default=None),
                    max(non_null, default=None),
                )
            )
    return expected


@pytest.mark.usefixtures("either_group_size")
def test_window_values_match_python_reference(spark):
    rows = make_skewed_rows()
    window_exprs = {
        "following": windows.lead("value"),
        "latest": windows.last_non_null_before("value"),
        "before": windows.count_preceding_rows(),
        "lowest": windows.group_min("value"),
        "highest": windows.group_max("value"),
    }
    actual_df = windows.with_window_values(
        GroupedTable(spark.createDataFrame(rows, SCHEMA), ["key"]),
        ORDER_COLUMNS,
        window_exprs,
    )
    assert Counter(map(tuple, actual_df.collect())) == Counter(
        compute_expected_window_rows(rows)
    )


@pytest.mark.usefixtures("small_tasks")
def test_slices_do_not_exceed_task_row_limit(spark):
    rows = make_skewed_rows()
    sliced_df, slice_columns = split_into_slices(
        spark.createDataFrame(rows, SCHEMA), ["key"], ORDER_COLUMNS
    )
    sizes = [
        row["count"]
        for row in sliced_df.groupBy("key", *slice_columns).count().collect()
    ]
    assert max(sizes) <= SMALL_GROUP_ROWS
    assert sum(sizes) == len(rows)


@pytest.mark.usefixtures("small_tasks")
@pytest.mark.parametrize("hot_groups", [0, 2, 50])
def test_groups_are_split_by_size_without_losing_rows(spark, hot_groups):
    hot_row_count = hot_groups * (SMALL_GROUP_ROWS + 1)
    hot_df = spark.range(hot_row_count).selectExpr(
        f"nullif(id DIV {SMALL_GROUP_ROWS + 1}, 0) AS key"
    )
    at_limit_df = spark.range(SMALL_GROUP_ROWS).selectExpr("-1L AS key")
    regular_df, oversized_df = GroupedTable(hot_df.union(at_limit_df), ["key"]).by_size
    assert regular_df.count() == SMALL_GROUP_ROWS
    assert (0 if oversized_df is None else oversized_df.count()) == hot_row_count
