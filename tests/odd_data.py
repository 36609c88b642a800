"""Small synthetic input tables covering edge cases and malformed rows."""

from __future__ import annotations

import random
from collections.abc import Iterable, Mapping
from datetime import UTC, date, datetime, timedelta
from math import inf, nan
from pathlib import Path

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq

from skyheft.sources.schemas import FLIGHTS, TABLES
from skyheft.trajectories.summary import MEASURE_NAMES

START_TIME = datetime(2021, 12, 28, tzinfo=UTC)
DAYS = [START_TIME.date() + timedelta(days=offset) for offset in range(10)]
HOT_FLIGHT_ID = 1

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "date": pa.date32(),
    "timestamp": pa.timestamp("us", "UTC"),
}


def table(name: str, rows: Iterable[Mapping]) -> pa.Table:
    """Build an Arrow table with the schema of the named input table. Missing columns are null."""
    schema = pa.schema(
        {column: _ARROW_TYPES[dtype] for column, dtype in TABLES[name].items()}
    )
    return pa.Table.from_pylist(list(rows), schema)


def write_tables(folder: Path, tables: Mapping[str, pa.Table]) -> str:
    folder.mkdir(parents=True, exist_ok=True)
    for name, arrow_table in tables.items():
        pq.write_table(arrow_table, folder / f"{name}.parquet")
    return str(folder)


def write_daily_files(folder: Path, days: Iterable[date]) -> None:
    """Write one Parquet file of trajectory points for each of the given days."""
    all_points = points()
    daily_tables = {
        str(day): all_points.filter(pc.field("source_date") == day) for day in days
    }
    write_tables(
        folder,
        {
            name: day_points.drop_columns("source_date")
            for name, day_points in daily_tables.items()
        },
    )


def _maybe_corrupt(
    rng: random.Random, value: float, probability: float = 0.06
) -> float | None:
    return rng.choice([None, nan, inf, -inf]) if rng.random() < probability else value


def _make_report(
    rng: random.Random, flight_id: int, time: datetime, spoil: float = 0.06
) -> dict:
    measurements = {
        "latitude": rng.uniform(-89, 89),
        "longitude": rng.uniform(-180, 180),
        "altitude": rng.choice(
            [
                -500.0,
                0.0,
                10000.0,
                15000.0,
                40000.0,
                rng.uniform(0, 9999),
                rng.uniform(0, 45000),
            ]
        ),
        "groundspeed": rng.choice(
            [-1.0, 0.0, 100.0, 700.0, rng.uniform(50, 900), rng.uniform(50, 900)]
        ),
        "vertical_rate": rng.choice(
            [-2000.0, -300.0, -0.0, 64.0, 300.0, 1000.0, rng.uniform(-3000, 3000)]
        ),
        "track": rng.uniform(-20, 400),
        "u_component_of_wind": rng.choice([0.0, -0.0, rng.uniform(-40, 40)]),
        "v_component_of_wind": rng.choice([0.0, rng.uniform(-40, 40)]),
        "specific_humidity": rng.uniform(-0.002, 0.02),
    }
    ingestion_delay = timedelta(days=rng.choice([0] * 12 + [1, 4]))
    key_fields = {
        "flight_id": flight_id,
        "point_time": time,
        "source_date": min((time + ingestion_delay).date(), DAYS[-1]),
    }
    return key_fields | {
        name: _maybe_corrupt(rng, value, spoil) for name, value in measurements.items()
    }


def points() -> pa.Table:
    """Build points with a third of the rows in flight 1: sparse reports, a burst at one timestamp and duplicates."""
    rng = random.Random(1)
    rows = [
        _make_report(
            rng,
            HOT_FLIGHT_ID,
            START_TIME + timedelta(seconds=rng.uniform(0, 9 * 86400)),
        )
        for _ in range(130)
    ]
    rows += [
        _make_report(rng, HOT_FLIGHT_ID, START_TIME + timedelta(hours=30))
        for _ in range(90)
    ]
    for flight_id in range(2, 45):
        time = START_TIME + timedelta(
            days=rng.randrange(9), hours=rng.choice([3, 12, 23.8])
        )
        for _ in range(rng.choice([1, 2, 3, 12, 25, 36])):
            rows.append(
                _make_report(
                    rng,
                    flight_id,
                    time,
                    spoil={2: 1.0, 3: 0.0, 4: 0.0}.get(flight_id % 10, 0.06),
                )
            )
            time += timedelta(
                seconds=(
                    0 if flight_id % 11 == 0 else rng.choice([0, 0.25, 30, 300, 600])
                )
            )
    rng.shuffle(rows)
    rows = [row | {"point_seq": 7 * index - 900} for index, row in enumerate(rows)]
    rows += (
        rng.sample(rows, 20)
        + [next(row for row in rows if row["flight_id"] == HOT_FLIGHT_ID)] * 95
    )
    rng.shuffle(rows)
    return table("trajectory_points", rows)


def make_flights_table() -> pa.Table:
    rng = random.Random(2)
    airport_codes = (
        ["AAAA"] * 9
        + ["BBBB", "CCCC", "GPS1", "GPS2", "NOPO"] * 4
        + ["aaaa", " AAAA", "", "Ωmega"]
    )
    special_types = {
        7: "ONCE",
        8: "FLAT",
        9: "FLAT",
        10: "NEVER",
        15: "NEVER",
        11: "",
        12: "t10",
    }
    rows = []
    for flight_id in range(1, 441):
        offblock = START_TIME + timedelta(minutes=rng.randrange(10 * 1440))
        aircraft_type = special_types.get(
            flight_id, rng.choice(["T10", "T10", "T20", "T30", "T40"])
        )
        distance = rng.choice(
            [
                0.0,
                -5.0,
                500.0,
                1000.0,
                2700.0,
                *(rng.uniform(50, 4000) for _ in range(9)),
            ]
        )
        weight = (
            20000 * {"T10": 2, "T20": 3, "T30": 7}.get(aircraft_type, 11)
            + 6 * distance
            + rng.uniform(-2000, 2000)
        )
        row = {
            "flight_date": offblock.date(),
            "callsign": f"TST{flight_id}",
            "adep": rng.choice(airport_codes) if flight_id % 100 else f"X{flight_id}",
            "name_adep": 'Upper "Field", North',
            "country_code_adep": rng.choice(["XA", "XB"]) if flight_id % 120 else "XR",
            "ades": rng.choice(airport_codes),
            "name_ades": "Lower Field",
            "country_code_ades": rng.choice(["XA", "XB"]) if flight_id % 120 else "XS",
            "actual_offblock_time": offblock,
            "arrival_time": offblock + timedelta(minutes=rng.randrange(600)),
            "aircraft_type": aircraft_type,
            "wtc": "M",
            "airline": (
                rng.choice(["alpha", "alpha", "beta", "Beta", "a.b", ""])
                if flight_id != 13
                else "lone"
            ),
        }
        numeric_fields = {
            "flight_duration": rng.choice(
                [0.0, 30.0, 200.0, *(rng.uniform(20, 700) for _ in range(5))]
            ),
            "taxiout_time": float(rng.randrange(-4, 47)),
            "flown_distance": 800.0 if aircraft_type == "FLAT" else distance,
            "tow": None if flight_id % 5 == 0 else 0.0 if flight_id == 14 else weight,
        }
        if flight_id not in special_types:
            row = {
                name: None if rng.random() < 0.02 else value
                for name, value in row.items()
            }
            numeric_fields = {
                name: _maybe_corrupt(rng, value, 0.04)
                for name, value in numeric_fields.items()
            }
        rows.append({"flight_id": flight_id} | row | numeric_fields)
    return table("flights", [row for row in rows if row["flight_id"] != 20])


def summary_lines() -> pa.Table:
    rng = random.Random(3)
    dirty_values = [
        "NA",
        "NaN",
        "Inf",
        "-Inf",
        "",
        "inf",
        "1d",
        "0x10",
        "7..1",
        " 12.5 ",
        "1e+03",
        ".5",
        "5.",
        "+3",
        "\t4",
    ]
    rows = []
    for offset in range(3):
        columns = [
            name for name in MEASURE_NAMES if offset or name != "total_time_climb_na"
        ]
        columns += [
            ["curvature"],
            ["max_altitude", "Max_Altitude"],
            [" avg_humidity", "odd.`name`"],
        ][offset]
        rng.shuffle(columns)
        for flight_id in [*range(38 + 9 * offset, 60 + 9 * offset), 9000 + offset]:
            fields = {name: f"{rng.uniform(-50, 400):.3f}" for name in columns}
            fields |= {"sd_altitude": "7", "iqr_altitude": fields["p75_altitude"]}
            fields["count_trajectory_observations"] = rng.choice(
                ["2", "12", "12", "NA"] if flight_id % 3 else ["25"]
            )
            values = [
                (
                    rng.choice(dirty_values)
                    if flight_id % 3 and rng.random() < 0.2
                    else fields[name]
                )
                for name in columns
            ]
            values = {1: values[:40], 2: [*values, "99"]}.get(flight_id % 10, values)
            line = {"header_text": ",".join(columns), "line_text": ",".join(values)}
            rows.append(
                {
                    "flight_id": flight_id,
                    "source_date": DAYS[offset] - timedelta(days=2),
                }
                | line
            )
    return table("summary_csv_lines", rows)


def make_csv_line(**overrides: str) -> str:
    """Build a flight CSV line from valid defaults and the given field overrides."""
    valid_line = (
        "7,2022-01-05,TST7,AAAA,Upper,XA,BBBB,Lower,XB,"
        "2022-01-05T10:00:00Z,2022-01-05T12:00:00Z,T10,M,alpha,90,8,551,72000"
    )
    return ",".join(
        (dict(zip(FLIGHTS, valid_line.split(","), strict=True)) | overrides).values()
    )


# Valid and deliberately malformed CSV lines, each with its expected parse status.
CSV_LINES = [
    (make_csv_line(), "ok"),
    (make_csv_line(tow="NA", callsign="", airline=' "NA'), "ok"),
    (
        make_csv_line(
            name_adep='"Upper ""Field"", 北"',
            name_ades='" NA " ',
            flown_distance=" 1e+03 ",
        ),
        "ok",
    ),
    (
        make_csv_line(
            flight_id='"-9223372036854775808"', name_adep='5" Strip', taxiout_time="-.5"
        ),
        "ok",
    ),
    (make_csv_line(name_adep='"' + 'long, ""name"" ' * 3000 + '"'), "ok"),
    (make_csv_line(flight_date="2022-02-30"), "bad_value"),
    (make_csv_line(flight_date="2022-1-5"), "bad_value"),
    (make_csv_line(arrival_time="2022-01-05T24:00:00Z"), "bad_value"),
    (make_csv_line(actual_offblock_time="2022-01-05 10:00:00"), "bad_value"),
    (make_csv_line(tow="Inf"), "bad_value"),
    (make_csv_line(tow="1e999"), "bad_value"),
    (make_csv_line(flight_duration="90d"), "bad_value"),
    (make_csv_line(flown_distance='"1,204"'), "bad_value"),
    (make_csv_line(flight_id="9223372036854775808", tow="heavy"), "no_id"),
    (make_csv_line(flight_id="7.0"), "no_id"),
    ("," * 17, "no_id"),
    (make_csv_line(tow='"72000'), "bad_shape"),
    (make_csv_line(tow='"72000""'), "bad_shape"),
    (make_csv_line(tow='1,"2'), "bad_shape"),
    (make_csv_line(tow="1,2"), "bad_shape"),
    ("7,2022-01-05", "bad_shape"),
    (" ", "bad_shape"),
]


def make_all_tables() -> dict[str, pa.Table]:
    def from_tuples(name: str, rows: Iterable[tuple]) -> pa.Table:
        return table(name, (dict(zip(TABLES[name], row, strict=True)) for row in rows))

    lines = [*(line for line, _ in CSV_LINES), ",".join(FLIGHTS), "", make_csv_line()]
    path_templates = [
        "summaries/{}.csv",
        "summaries/{}.CSV",
        "summaries/{}.csv.tmp",
        "old/{}.csv",
        "summaries/{}.csv",
    ]
    static_rows = {
        "flight_csv_lines": [
            (index, "labelled_001.csv", line) for index, line in enumerate(lines)
        ],
        "airports": [
            ("AAAA", "AAAA", 10.0, 179.5, -12.0),
            ("BBBB", None, -33.0, -179.5, nan),
            ("CCCC", "ELSE", None, 8.0, None),
            ("CLOSED", "CCCC", 47.0, 9.0, 1400.0),
            ("NOPO", None, inf, None, 300.0),
            ("Z1", "GPS1", 1.0, 2.0, 3.0),
            ("a1", "GPS1", 50.0, 50.0, 50.0),
            ("Y1", "GPS2", None, 4.0, None),
            ("Y2", "GPS2", 60.0, 60.0, 60.0),
        ],
        "aircraft_specs": [
            ("T10", 20000.0, 70000.0, 3000.0),
            ("T20", 30000.0, 90000.0, 0.0),
            ("T30", nan, 170000.0, 6000.0),
            *(
                (aircraft_type, 100000.0, 260000.0, 7000.0)
                for aircraft_type in ("ONCE", "FLAT", "NEVER", "IDLE")
            ),
        ],
        "aircraft_clusters": [
            ("T10", 1),
            ("T20", 1),
            ("T40", 5),
            ("FLAT", None),
            ("IDLE", 2),
        ],
        "output_listing": [
            (template.format(day),)
            for template, day in zip(path_templates, DAYS, strict=False)
        ],
    }
    generated_tables = {
        "trajectory_points": points(),
        "flights": make_flights_table(),
        "summary_csv_lines": summary_lines(),
    }
    return generated_tables | {
        name: from_tuples(name, rows) for name, rows in static_rows.items()
    }
