"""Query tests on small synthetic inputs, with results calculated by hand independently of the SQL definitions."""

from __future__ import annotations

import math
from datetime import UTC, date, datetime, timedelta

import pytest
from pytest import approx

from skyheft.queries.catalog import all_queries
from skyheft.sources.schemas import TABLES
from tests import odd_data

KM_PER_DEGREE = 111.194927
MILES_PER_KM = 0.539957


@pytest.fixture
def run(spark, tmp_path):
    """Return a query runner that sorts result rows by the first column. Input tables not supplied are empty."""

    def run_query(query_name: str, **tables: list[dict]) -> list:
        data_dir = odd_data.write_tables(
            tmp_path,
            {name: odd_data.table(name, tables.get(name, [])) for name in TABLES},
        )
        return sorted(
            all_queries()[query_name](spark, data_dir).collect(), key=lambda row: row[0]
        )

    return run_query


def rows(columns: str, *values: tuple) -> list[dict]:
    return [dict(zip(columns.split(), row, strict=True)) for row in values]


def make_flight_rows(columns: str, *values: tuple) -> list[dict]:
    return [
        row | {"flight_id": flight_id}
        for flight_id, row in enumerate(rows(columns, *values), start=1)
    ]


def points(columns: str, *values: tuple) -> list[dict]:
    """Build trajectory points from tuples of flight ID, seconds since ``START_TIME`` and values for ``columns``."""
    return [
        row
        | {
            "point_seq": n,
            "source_date": odd_data.DAYS[0],
            "point_time": odd_data.START_TIME + timedelta(0, row["at"]),
        }
        for n, row in enumerate(rows(f"flight_id at {columns}", *values))
    ]


def test_great_circle_distance_between_endpoints(run):
    point_rows = points(
        "latitude longitude",
        *[(1, 0, 0, 0), (1, 9, 0, 1), (1, 5, 60, 60)],
        *[(2, 0, 0, 179.5), (2, 1, 0, -179.5)],
        *[(3, 0, 0, 0), (3, 1, 45, 90)],
        *[(4, 0, 90, 0), (4, 1, -90, 0)],
        *[(5, 0, 0, 0), (5, 1, 0, 1), (5, 2, None, 2)],
    )
    actual = [
        row.great_circle_distance
        for row in run("endpoint_distance", trajectory_points=point_rows)
    ]
    assert actual == approx(
        [KM_PER_DEGREE, KM_PER_DEGREE, 90 * KM_PER_DEGREE, 180 * KM_PER_DEGREE, None]
    )


def test_skewness_and_kurtosis_are_shift_invariant(run):
    values = [(1, value, value, value + 30_000) for value in (1, 2, 4, 10)] + [
        (2, 0, 5, 7),
        (2, 1, 5, None),
    ]
    varying, constant = run(
        "shape_moments", trajectory_points=points("altitude groundspeed", *values)
    )
    assert varying[1:] == approx((0.551000, -1.835192) * 2, abs=1e-6)
    assert constant[1:] == (None,) * 4


def test_wind_components(run):
    winds = (1, 0, 3, 4, 90), (1, 1, 0, -2, 90), (1, 2, 0, 0, None)
    point_rows = points("u_component_of_wind v_component_of_wind track", *winds)
    diagonal, southward, calm = run("point_wind", trajectory_points=point_rows)
    assert diagonal[2:] == approx((5, 53.130102, 233.130102, 36.869898, 4, 3))
    assert southward[2:] == approx((2, 270, 90, -180, -2, 0))
    assert calm[2:] == (0, 0, 270, None, None, None)


def test_descent_includes_level_flight_and_weights_last_rate_by_first_interval(run):
    point_rows = points("vertical_rate", (1, 0, 0), (1, 30, -1000), (1, 40, -400))
    [flight] = run("descent_profile", trajectory_points=point_rows)
    assert flight[1:] == (-400, -700, 40, -22_000)


def test_physical_profile(run):
    point_rows = points(
        "altitude vertical_rate u_component_of_wind v_component_of_wind track",
        (1, 0, 1000, 1200, 3, 4, 90),
        (1, 30, 20_000, 600, 3, 4, 180),
        (1, 90, 30_000, 0, 10, 0, 30),
        (1, 690, 9000, -1800, None, 4, 0),
        (1, 710, 500, -2400, 1, 1, None),
    )
    [flight] = run("physical_flight_profile", trajectory_points=point_rows)
    assert flight[1:] == approx(
        (30, 600, 20, 60, 600 + 600, 600, -2400, (3 - 4 + 5) / 3)
    )


def test_calendar_features(run):
    def make_timestamp(hour: int, minute: int) -> datetime:
        return datetime(2022, 1, 1, hour, minute, tzinfo=UTC)

    flights = make_flight_rows(
        "flight_date actual_offblock_time arrival_time",
        (date(2022, 1, 1), make_timestamp(5, 59), make_timestamp(7, 0)),
        (date(2024, 12, 30), make_timestamp(17, 59), make_timestamp(19, 0)),
        (None, None, make_timestamp(12, 0)),
    )
    assert [row[1:] for row in run("time_and_calendar_features", flights=flights)] == [
        ("Night", "Off Peak", "Morning", "Peak", "Sat", True, 52, "Jan"),
        ("Afternoon", "Peak", "Evening", "Off Peak", "Mon", False, 1, "Dec"),
        ("Unknown", "Off Peak", "Afternoon", "Off Peak", None, False, None, None),
    ]


def test_airport_lookup_falls_back_to_gps_code_per_column(run):
    airports = rows(
        "ident gps_code latitude_deg longitude_deg elevation_ft",
        ("MAIN", None, 1, None, math.nan),
        ("B", "MAIN", 2, 20, None),
        ("a", "MAIN", 3, 30, 300),
        ("C", "ONLY", 4, 40, -400),
    )
    flights = make_flight_rows("adep ades", ("MAIN", "ONLY"), (None, "main"))
    assert [
        row[3:] for row in run("enrich_airports", flights=flights, airports=airports)
    ] == [
        (1, 20, 0, 4, 40, -400),
        (None, None, 0, None, None, 0),
    ]


def test_route_distance_falls_back_to_trajectory_then_flown_distance(run):
    airports = rows(
        "ident latitude_deg longitude_deg elevation_ft",
        ("A", 0, 0, 100),
        ("B", 0, 10, 350),
    )
    flights = make_flight_rows(
        "adep ades flown_distance",
        ("A", "B", 660),
        ("A", "?", 130),
        ("?", "B", 200),
        ("?", "?", 50),
    )
    point_rows = points(
        "latitude longitude", (2, 0, 0, 0), (2, 1, 2, 0), (3, 0, 0, 0), (3, 1, 0.2, 0)
    )
    actual = run(
        "route_geometry",
        flights=flights,
        airports=airports,
        trajectory_points=point_rows,
    )
    expected_distances = [
        10 * KM_PER_DEGREE * MILES_PER_KM,
        2 * KM_PER_DEGREE * MILES_PER_KM,
        200 * MILES_PER_KM,
        None,
    ]
    assert [row.great_circle_distance_adep_ades for row in actual] == approx(
        expected_distances
    )
    assert [row.adep_ades_elevation_ft_diff for row in actual] == [-250, 100, -350, 0]
    assert [row.great_circle_distance_bucket for row in actual] == [2, 1, 1, 0]
    assert actual[0][3:7] == approx((1.099258, 6.399268, 360_485.9, 24.503159))


def test_fixed_bucket_boundary_values(run):
    # With 2000 typical flights, the 0.999 quantiles are 700 miles and 45 minutes, so both measures get two buckets.
    edge_cases = [
        (0, 10, 20),
        (500, 40, 10),
        (1000, 2000, 1940),
        (2700, 0, None),
        (-1, 61, 0),
        (None, 29.5, 0),
    ]
    flights = make_flight_rows(
        "flown_distance flight_duration taxiout_time",
        *edge_cases,
        *[(700, 50, 5)] * 2000,
    )
    assert [
        row[1:] for row in run("distance_and_duration_buckets", flights=flights)[:6]
    ] == [
        (None, 1, 1, 1),
        ("short", 2, 2, 26),
        ("short", 2, 2, 2),
        ("medium", 0, 0, None),
        (None, 0, 0, None),
        (None, 0, 1, None),
    ]


def test_value_on_equal_width_boundary_is_assigned_to_lower_bucket(run):
    flights = make_flight_rows(
        "taxiout_time", (5,), (7,), (7.01,), (23,), (25,), (None,)
    )
    assert [
        row.taxiout_time_bucket for row in run("equal_width_buckets", flights=flights)
    ] == [1, 1, 2, 9, 10, None]


def test_prediction_on_decile_boundary_is_assigned_to_lower_category(run):
    defaults = {
        "string": "X",
        "double": 1.0,
        "date": odd_data.DAYS[0],
        "timestamp": odd_data.START_TIME,
        "bigint": 0,
    }
    base_row = {name: defaults[dtype] for name, dtype in TABLES["flights"].items()}
    flights = [
        base_row | row
        for row in make_flight_rows(
            "flown_distance tow", *((n, 100 + 2 * n) for n in range(21))
        )
    ]
    specs = rows("aircraft_type oew mtow range_nm", ("X", 1, 2, 3))
    actual = run("predicted_weight_deciles", flights=flights, aircraft_specs=specs)
    assert [row.lm_predicted_tow for row in actual] == approx(list(range(100, 142, 2)))
    assert [row.predicted_tow_category for row in actual] == [
        1,
        *sorted([*range(1, 11)] * 2),
    ]


def test_residual_on_iqr_fence_is_whisker_not_outlier(run):
    residuals = [-41, -12, -10, -5, 0, 5, 10, 13, 40]
    flights = make_flight_rows(
        "aircraft_type flown_distance tow",
        *(("X", 300, 1000 + residual) for residual in residuals),
    )
    assert run("residual_box_stats", flights=flights) == [
        ("X", 9, -10, 0, 10, -12, 40, 1)
    ]
