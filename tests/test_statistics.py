"""Tests for queries without a SQL definition, using reference results computed from the same tables."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
import pytest

from skyheft.modelling.aircraft_types import CLUSTER_FEATURES, cluster_types
from skyheft.queries import errors, features, flights, summaries, trajectories
from tests.comparison import run_sql


@pytest.fixture(params=["odd_dir", "sample_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def assert_near_rank(
    actual: float | None, values: pd.Series, quantile: float, rank_error: float
) -> None:
    sorted_values = np.sort(values.dropna())
    count = len(sorted_values)
    if not count:
        assert actual is None
        return
    low, high = np.clip(
        [
            math.floor((quantile - rank_error) * count),
            math.ceil((quantile + rank_error) * count) + 1,
        ],
        1,
        count,
    )
    assert sorted_values[low - 1] <= actual <= sorted_values[high - 1]


def test_approximate_flight_quantiles(spark, data_dir):
    points_by_flight = (
        run_sql("clean_points", data_dir).to_pandas().groupby("flight_id")
    )
    rows = trajectories.approx_distribution_profile(spark, data_dir).collect()
    assert len(rows) == points_by_flight.ngroups
    for row in rows:
        for column in ("altitude", "groundspeed"):
            values = points_by_flight.get_group(row.flight_id)[column]
            assert row[f"{column}_count"] == values.count()
            for label, quantile in {
                "p25": 0.25,
                "median": 0.5,
                "p75": 0.75,
                "p99": 0.99,
            }.items():
                assert_near_rank(row[f"{label}_{column}"], values, quantile, 0.01)


def test_approximate_fit_statistics(spark, data_dir):
    flights_pdf = run_sql("clean_flights", data_dir).to_pandas()
    flights_pdf["flown_velocity"] = (
        flights_pdf.flown_distance / flights_pdf.flight_duration.replace(0, np.nan)
    )
    flights_pdf["flight_minus_taxiout_duration"] = (
        flights_pdf.flight_duration - flights_pdf.taxiout_time
    ).clip(lower=0)
    rows = features.approx_fit_statistics(spark, data_dir).collect()
    assert len({(row.measure_name, row.per_mille) for row in rows}) == len(rows) == 50
    for row in rows:
        assert row.value_count == flights_pdf[row.measure_name].count()
        assert_near_rank(
            row.quantile_value,
            flights_pdf[row.measure_name],
            row.per_mille / 1000,
            0.0005,
        )


def test_approximate_type_profile(spark, data_dir):
    flights_pdf = run_sql("clean_flights", data_dir).to_pandas()
    rows = flights.approx_type_profile(spark, data_dir).collect()
    assert sum(row.flight_count for row in rows) == len(flights_pdf)
    for row in rows:
        type_pdf = flights_pdf[flights_pdf.aircraft_type.isin([row.aircraft_type])]
        assert row.flight_count == len(type_pdf)
        assert row.distinct_operators == pytest.approx(
            type_pdf.airline.nunique(dropna=False), rel=0.05
        )
        assert_near_rank(row.p25_tow, type_pdf.tow, 0.25, 0.005)
        for column in ("flown_distance", "flight_duration", "tow"):
            assert_near_rank(row[f"median_{column}"], type_pdf[column], 0.5, 0.005)


def test_approximate_cross_levels(spark, data_dir):
    flights_pdf = run_sql("clean_flights", data_dir).to_pandas()
    rows = features.approx_cross_levels(spark, data_dir).collect()
    assert len(rows) == 9
    for row in rows:
        non_null_pdf = flights_pdf[row.cross_name.split(".")].dropna()
        assert row.flight_count == len(non_null_pdf)
        assert row.level_count == pytest.approx(
            len(non_null_pdf.drop_duplicates()), rel=0.05
        )


def test_residual_normal_quantiles(spark, data_dir):
    residuals = run_sql("line_residuals", data_dir)["residual"].to_numpy()
    actual = (
        errors.residual_normal_quantiles(spark, data_dir)
        .toPandas()
        .set_index("percent_point")
        .sort_index()
    )
    np.testing.assert_allclose(
        actual.residual_quantile, np.percentile(residuals, range(1, 100)), atol=1e-6
    )
    assert actual.normal_quantile[[1, 50, 99]].tolist() == pytest.approx(
        [-2.326348, 0, 2.326348]
    )


def test_pruning_processes_most_correlated_pairs_first(spark, data_dir):
    pairs_pdf = run_sql("summary_correlations", data_dir).to_pandas()
    abs_corr = {
        (a, b): abs(value)
        for a, b, _, value in pairs_pdf.dropna().itertuples(index=False)
    }
    expected = dict.fromkeys(
        {*pairs_pdf.measure_a, *pairs_pdf.measure_b}, (True, None, None)
    )
    iteration = 0
    while round(max(abs_corr.values()), 9) > 0.9:
        pair = min(abs_corr, key=lambda pair: (-round(abs_corr[pair], 9), pair))
        means = [
            round(
                np.mean([value for other, value in abs_corr.items() if name in other]),
                9,
            )
            for name in pair
        ]
        dropped, retained = pair if means[0] > means[1] else pair[::-1]
        abs_corr = {
            other: value for other, value in abs_corr.items() if dropped not in other
        }
        iteration += 1
        expected[dropped] = (False, iteration, retained)
    actual = summaries.prune_correlated_measures(spark, data_dir).collect()
    assert {name: tuple(result) for name, *result in actual} == expected


def collect_clusters_by_type(clustered_df) -> dict[str, int | None]:
    return dict(clustered_df.select("aircraft_type", "aircraft_type_cluster").collect())


def test_kmeans_clustering_converges_and_is_deterministic(spark, data_dir):
    clusters = collect_clusters_by_type(flights.cluster_aircraft_types(spark, data_dir))
    assert (
        collect_clusters_by_type(flights.cluster_aircraft_types(spark, data_dir))
        == clusters
    )
    profile_pdf = run_sql("aircraft_type_profile", data_dir).to_pandas()
    profile_pdf = profile_pdf.dropna(subset="aircraft_type").set_index("aircraft_type")
    non_null_pdf = profile_pdf[list(CLUSTER_FEATURES)].dropna().sort_index()
    assert clusters.keys() == set(profile_pdf.index)
    assert {name for name, cluster in clusters.items() if cluster} == set(
        non_null_pdf.index
    )

    z_scores = ((non_null_pdf - non_null_pdf.mean()) / non_null_pdf.std()).fillna(0)
    assignments = z_scores.index.map(clusters)
    assert list(assignments.unique()) == [1, 2, 3, 4, 5]
    centroids = z_scores.groupby(assignments).mean().to_numpy()
    nearest_clusters = (
        np.linalg.norm(z_scores.to_numpy()[:, None] - centroids, axis=2).argmin(axis=1)
        + 1
    )
    assert list(nearest_clusters) == list(assignments)


def test_cluster_count_is_capped_by_distinct_profiles(spark):
    rows = [
        (name, count, 1, 1.0, 1.0, 1.0)
        for name, count in {"a": 9, "b": 2, "c": 9, "d": None}.items()
    ]
    clustered_df = cluster_types(
        spark.createDataFrame(rows, ["aircraft_type", *CLUSTER_FEATURES])
    )
    assert collect_clusters_by_type(clustered_df) == {"a": 1, "b": 2, "c": 1, "d": None}
