"""Tests for trajectory measures against worked examples and signal features against NumPy reference results."""

from __future__ import annotations

from collections import defaultdict
from datetime import timedelta

import numpy as np
import pytest

from skyheft.operators.fourier import dominant_frequencies
from skyheft.operators.skew import GroupedTable
from skyheft.queries import trajectories as queries
from skyheft.trajectories.shape import compute_altitude_shape_metrics
from skyheft.trajectories.summary import MEASURE_TYPES, summarize_trajectories
from tests import odd_data


def create_points_df(spark, points_by_flight: dict[int, list[dict]]):
    """Create a trajectory points DataFrame, treating each point's ``seconds`` as an offset from ``START_TIME``."""
    rows = [
        {
            "flight_id": flight_id,
            "point_time": odd_data.START_TIME + timedelta(seconds=point["seconds"]),
            **point,
        }
        for flight_id, points in points_by_flight.items()
        for point in points
    ]
    numbered_rows = (
        row | {"point_seq": index, "source_date": odd_data.DAYS[0]}
        for index, row in enumerate(rows)
    )
    return spark.createDataFrame(
        odd_data.table("trajectory_points", reversed(list(numbered_rows)))
    )


def test_summarizes_flight_with_interrupted_climb(spark):
    columns = ("seconds", "altitude", "vertical_rate", "groundspeed")
    rows = [
        (0, 1000, 2000, 160),
        (10, 2000, 1000, 200),
        (30, 3000, 300, 220),
        (60, 5000, 2500, 250),
        (600, 10000, 0, 300),
        (900, 35000, 0, 400),
        (1990, 8000, -1000, 250),
        (2000, 2000, -400, 200),
    ]
    points = [dict(zip(columns, row, strict=True)) for row in rows]
    summaries_df = summarize_trajectories(
        create_points_df(spark, {1: points, 2: points[:1], 3: points[:2]})
    )
    assert dict(summaries_df.dtypes) == {"flight_id": "bigint", **MEASURE_TYPES}
    full, truncated = sorted(summaries_df.collect())

    assert [full[f"total_time_climb_{stage}"] for stage in range(1, 8)] == [
        0,
        10,
        0,
        1420,
        20,
        10,
        540,
    ]
    assert full.percentage_time_climb_4 == pytest.approx(71)
    assert (full.total_time_ascent, full.cumulative_ascent) == (60, 95_000)
    assert (
        full.min_vertical_rate,
        full.total_time_descent,
        full.cumulative_descent,
    ) == (-400, 1400, -130_000)
    assert (full.total_time_phase_climb, full.total_time_phase_other) == (60, 570)
    assert (
        full.max_acceleration,
        full.min_acceleration,
        full.total_phase_transitions,
    ) == (4, -5, 5)
    assert (full.altitude_hist_alt_bin_7, full.groundspeed_hist_speed_bin_4) == (1, 1)
    assert (full.avg_altitude_segment_departure, full.avg_altitude_segment_arrival) == (
        4200,
        5000,
    )
    assert (full.power_ratio_climb, full.power_ratio_descent) == pytest.approx(
        (27.5 / 3, -3)
    )

    assert truncated.flight_id == 3
    assert (
        truncated.avg_altitude_segment_arrival,
        truncated.avg_altitude_cruise,
        truncated.altitude_iqr_cruise,
    ) == (0, 0, 0)
    assert (
        truncated.altitude_hist_alt_bin_7,
        truncated.great_circle_distance,
        truncated.climb_distance,
    ) == (None, None, 0)


def compute_expected_peaks(values: list[float | None]) -> tuple[int, int]:
    series = np.array(values, dtype=float)
    if not np.isfinite(series).all():
        return 0, 0
    cycles = np.arange(len(series) // 2 + 1)
    magnitudes = np.abs(
        np.exp(-2j * np.pi * np.outer(cycles, np.arange(len(series))) / len(series))
        @ series
    )

    def find_first_peak(start: int) -> int:
        return next(
            k
            for k in cycles[start:]
            if magnitudes[k] >= (1 - 1e-9) * magnitudes[start:].max()
        )

    return 1 + find_first_peak(0), find_first_peak(1) if len(set(values)) > 1 else 0


@pytest.mark.usefixtures("either_group_size")
def test_dominant_frequencies_of_synthetic_series(spark):
    rng = np.random.default_rng(8)
    series = {
        "prime length": rng.normal(size=211).tolist(),
        "wave on a high level": (
            35_000 + np.sin(2 * np.pi * 17 * np.arange(128) / 128)
        ).tolist(),
        "fastest wave": [1.0, -1.0] * 25,
        "flat spectrum": [0.0] * 30 + [-4.0] + [0.0] * 29,
        "constant": [0.1] * 45,
        "zeros": [0.0] * 45,
        "with a gap": [1.0, -1.0] * 25 + [None],
        "single": [-3.0],
    }
    rows = [
        (name, index, value)
        for name, values in series.items()
        for index, value in enumerate(values)
    ]
    df = spark.createDataFrame(rows[::-1], "name string, place bigint, level double")
    actual_df = dominant_frequencies(GroupedTable(df, ["name"]), ["place"], ["level"])
    assert {name: tuple(peaks) for name, *peaks in actual_df.collect()} == {
        name: compute_expected_peaks(values) for name, values in series.items()
    }


def test_dominant_frequencies_of_edge_case_points(spark, odd_dir):
    groups = defaultdict(list)
    for point in sorted(
        odd_data.points().to_pylist(),
        key=lambda row: (row["point_time"], row["point_seq"]),
    ):
        groups[point["source_date"], point["flight_id"]].append(point)
    actual = {
        (row.source_date, row.flight_id): row
        for row in queries.dominant_frequencies(spark, odd_dir).collect()
    }
    assert actual.keys() == groups.keys()
    for key, points in groups.items():
        for column in ("altitude", "groundspeed"):
            peaks = (
                actual[key][f"dominant_freq_{column}"],
                actual[key][f"dominant_cycles_{column}"],
            )
            assert peaks == compute_expected_peaks([point[column] for point in points])


def test_smoothing_preserves_turning_points_and_removes_noise(spark):
    rng = np.random.default_rng(9)
    progress = np.sort(rng.random(2000))
    profiles = {
        1: 1000 + 30_000 * progress,
        2: 35_000 * np.sin(np.pi * progress) + rng.normal(scale=50, size=progress.size),
        3: 20_000 + 10_000 * np.sin(4 * np.pi * progress),
    }
    flights = {
        flight_id: [
            {"seconds": 7200 * t, "altitude": altitude}
            for t, altitude in zip(progress, altitudes, strict=True)
        ]
        for flight_id, altitudes in profiles.items()
    }
    flights[4] = [
        {"seconds": 0, "altitude": 100},
        {"seconds": 0, "altitude": 200},
        {"seconds": 9, "altitude": None},
    ]
    linear, half_sine, sine, zero_duration = sorted(
        compute_altitude_shape_metrics(create_points_df(spark, flights)).collect()
    )
    assert [shape.num_inflection_points for shape in (linear, half_sine, sine)] == [
        0,
        1,
        4,
    ]
    assert linear.curvature == pytest.approx(0, abs=1e-3)
    assert 1000 < half_sine.curvature < sine.curvature
    assert tuple(zero_duration) == (4, 2, None, None)


@pytest.mark.usefixtures("either_group_size")
def test_curvature_matches_penalized_least_squares_fit(spark, odd_dir):
    points_pdf = odd_data.points().to_pandas()
    actual = {
        row.flight_id: row.curvature
        for row in queries.altitude_profile_shape(spark, odd_dir).collect()
    }
    assert actual.keys() == set(points_pdf.flight_id)
    n_knots = 48
    second_diff = np.diff(np.eye(n_knots), n=2, axis=0)
    for flight_id, flight_pdf in points_pdf.groupby("flight_id"):
        valid_pdf = flight_pdf[np.isfinite(flight_pdf.altitude)]
        if valid_pdf.point_time.nunique() < 2:
            assert actual[flight_id] is None
            continue
        seconds = (
            (valid_pdf.point_time - valid_pdf.point_time.min())
            .dt.total_seconds()
            .to_numpy()
        )
        basis = np.maximum(
            0,
            1
            - np.abs(
                (n_knots - 1) * seconds[:, None] / seconds.max() - np.arange(n_knots)
            ),
        )
        penalty_weight = 16 * (basis**2).sum() / (second_diff**2).sum()
        design_matrix = np.vstack([basis, np.sqrt(penalty_weight) * second_diff])
        coefficients = np.linalg.lstsq(
            design_matrix, np.concatenate([valid_pdf.altitude, np.zeros(n_knots - 2)])
        )[0]
        assert actual[flight_id] == pytest.approx(
            np.abs(second_diff @ coefficients).sum(), rel=1e-6, abs=1e-4
        )
