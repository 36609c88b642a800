"""Tests for physical plan properties that affect performance on a large cluster."""

from __future__ import annotations

import re
from functools import partial

import pytest

from skyheft.features import derived
from skyheft.plans.inputs import Inputs
from skyheft.queries import errors, features, trajectories
from skyheft.session import MAX_BROADCAST_BYTES, MAX_GROUP_ROWS
from skyheft.sources.points import read_points, write_daily_points
from skyheft.trajectories import measures
from skyheft.trajectories.summary import measure_trajectories, summarize_trajectories
from tests.comparison import assert_same_rows, with_read_counter
from tests.odd_data import DAYS


@pytest.fixture
def plan_of(capsys):
    def explain(df) -> str:
        capsys.readouterr()
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


def extract_operators(plan: str) -> list[str]:
    return re.findall(r"^\(\d+\) (\w+)", plan, re.MULTILINE)


def test_measure_prunes_unused_columns(spark, odd_dir, plan_of):
    [schema] = re.findall(
        r"ReadSchema: struct<(.*)>", plan_of(trajectories.stage_profile(spark, odd_dir))
    )
    assert set(re.findall(r"(\w+):", schema)) == {
        "flight_id",
        "point_time",
        "point_seq",
        "vertical_rate",
    }


def test_date_filter_prunes_partitions(spark, odd_dir, folder, plan_of):
    partitioned_points = write_daily_points(
        Inputs(spark, odd_dir).points(), folder / "points"
    )
    assert re.search(
        r"PartitionFilters: \[.*source_date",
        plan_of(read_points(partitioned_points, DAYS[:2])),
    )


@pytest.mark.usefixtures("no_broadcast")
def test_full_summary_uses_one_window_and_joins_add_no_shuffle(spark, odd_dir, plan_of):
    operators = extract_operators(
        plan_of(summarize_trajectories(Inputs(spark, odd_dir).points()))
    )
    assert (
        operators.count("Window"),
        operators.count("Exchange"),
        operators.count("SortMergeJoin"),
    ) == (1, 3, 2)


@pytest.mark.parametrize(
    "query",
    [
        trajectories.shape_moments,
        trajectories.endpoint_distance,
        features.relative_distance_features,
        errors.error_by_category,
    ],
)
def test_mergeable_statistics_avoid_windows_and_cross_joins(
    spark, odd_dir, plan_of, query
):
    operators = extract_operators(plan_of(query(spark, odd_dir)))
    assert {"Window", "CartesianProduct", "BroadcastNestedLoopJoin"}.isdisjoint(
        operators
    )


def extract_shuffle_keys(plan: str) -> list[set[str]]:
    return [
        set(re.findall(r"(\w+)#\d+", keys))
        for keys in re.findall(r"Arguments: hashpartitioning(.*)", plan)
    ]


@pytest.mark.usefixtures("no_broadcast")
def test_large_lookup_does_not_prevent_broadcasting_small_lookups(
    spark, odd_dir, plan_of, configure
):
    flights = Inputs(spark, odd_dir).table("flights")
    feature_set = derived.RELATIVE_DISTANCE_FEATURES | derived.AIRPORT_TRAFFIC_FEATURES
    shuffle_join_result = feature_set.add_to(flights).toArrow()
    configure(MAX_BROADCAST_BYTES, 8000)
    features_df = feature_set.add_to(flights)
    shuffle_keys = extract_shuffle_keys(plan_of(features_df))
    assert {"adep", "flight_date"} in shuffle_keys and {
        "aircraft_type",
        "airline",
    }.isdisjoint(set().union(*shuffle_keys))
    assert_same_rows(features_df.toArrow(), shuffle_join_result)

    assert set().union(
        *extract_shuffle_keys(plan_of(features.encode_categories(spark, odd_dir)))
    ) == {"flown_distance"}


def test_group_statistics_joins_use_whole_stage_codegen_on_wide_rows(
    spark, odd_dir, plan_of, configure
):
    configure("spark.sql.adaptive.enabled", "false")
    flights = Inputs(spark, odd_dir).table("flights")
    fitted = (
        derived.RELATIVE_DISTANCE_FEATURES | derived.AIRPORT_TRAFFIC_FEATURES
    ).fit(flights)
    extra_columns = [f"taxiout_time + {i} AS extra_{i}" for i in range(120)]
    wide_df = flights.selectExpr("*", *extra_columns)
    features_df = fitted.add_to(wide_df)
    assert (
        re.findall(r"(\* )?BroadcastHashJoin LeftOuter", plan_of(features_df))
        == ["* "] * 5
    )
    assert features_df.dtypes[: len(wide_df.columns)] == wide_df.dtypes
    expected = (
        fitted.add_to(flights)
        .selectExpr("*", *extra_columns)
        .select(features_df.columns)
    )
    assert_same_rows(features_df.toArrow(), expected.toArrow())


def test_wide_intermediate_table_supports_column_pruning(spark, odd_dir, plan_of):
    summaries = Inputs(spark, odd_dir).side_tables().summaries
    assert "ReadSchema: struct<max_altitude:double>" in plan_of(
        summaries.select("max_altitude")
    )


def test_top_n_limit_is_applied_before_shuffle(spark, odd_dir, plan_of):
    assert re.search(
        r"row_number\(\), 10, Partial", plan_of(errors.worst_residuals(spark, odd_dir))
    )


@pytest.mark.parametrize(
    ("job", "ordinary", "with_a_hot_flight"),
    [
        (summarize_trajectories, 2, 3),
        (partial(measure_trajectories, measure_set=measures.stage_profile()), 2, 3),
        (
            partial(measure_trajectories, measure_set=measures.distribution_profile()),
            2,
            3,
        ),
        (partial(measure_trajectories, measure_set=measures.shape_moments()), 1, 1),
    ],
)
def test_points_scan_count_with_and_without_skew(
    spark, odd_dir, configure, job, ordinary, with_a_hot_flight
):
    points = Inputs(spark, odd_dir).points()
    for max_group_rows, expected_scans in ((10**6, ordinary), (100, with_a_hot_flight)):
        configure(MAX_GROUP_ROWS, max_group_rows)
        instrumented_df, rows_read = with_read_counter(points)
        job(instrumented_df).collect()
        assert rows_read.value == expected_scans * points.count()
