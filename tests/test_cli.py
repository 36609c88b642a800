"""End-to-end CLI tests using realistic file layouts."""

from __future__ import annotations

import pandas as pd
import pytest

from skyheft.cli import main
from skyheft.sources.outputs import Output
from skyheft.sources.schemas import FLIGHTS
from skyheft.sources.tables import read_table
from tests.odd_data import DAYS, make_csv_line, write_daily_files

pytestmark = pytest.mark.usefixtures("spark")


def test_catch_up_skips_days_with_an_archived_summary(tmp_path, capsys):
    write_daily_files(tmp_path / "points", DAYS[:2])
    (tmp_path / f"{DAYS[0]}.csv").write_text("flight_id\n")
    main(
        [
            "catch-up",
            str(tmp_path / "points"),
            str(tmp_path / "output"),
            "--skip-archived",
            str(tmp_path),
        ]
    )
    assert f"{DAYS[0]} |skipped" in capsys.readouterr().out
    assert [path.name for path in tmp_path.glob("output/source_date=*")] == [
        f"source_date={DAYS[1]}"
    ]


def test_summarize_days_rejects_missing_input_without_writing_output(tmp_path):
    write_daily_files(tmp_path / "points", DAYS[:1])
    with pytest.raises(SystemExit, match=str(DAYS[1])):
        main(
            [
                "summarize-days",
                str(tmp_path / "points"),
                str(tmp_path / "output"),
                "--days",
                str(DAYS[1]),
            ]
        )
    assert not (tmp_path / "output").exists()


def test_combine_merges_schemas_across_files(tmp_path):
    (tmp_path / "archive").mkdir()
    (tmp_path / f"archive/{DAYS[0]}.csv").write_text(
        "flight_id,max_altitude,curvature\n1,100,2\n"
    )
    (tmp_path / f"archive/{DAYS[1]}.csv").write_text(
        "flight_id,avg_humidity,max_altitude\n1,0.5,200\n"
    )
    main(["combine", str(tmp_path / "archive"), str(tmp_path / "combined")])
    parts = (
        pd.read_csv(part, dtype=str, keep_default_na=False)
        for part in tmp_path.glob("combined/*/*.csv")
    )
    combined = pd.concat(parts).sort_values("source_date")[
        ["max_altitude", "avg_humidity", "curvature"]
    ]
    assert combined.to_numpy().tolist() == [
        ["100.0", "NA", "2.0"],
        ["200.0", "0.5", "NA"],
    ]


def test_load_flights_writes_readable_flights_table(spark, tmp_path, capsys):
    (tmp_path / "list.csv").write_text(
        "\n".join(
            [",".join(FLIGHTS), make_csv_line(tow="NA"), make_csv_line(), "cut,short"]
        )
    )
    main(
        [
            "load-flights",
            f"{tmp_path}/list.csv",
            f"{tmp_path}/lines",
            "--usable",
            f"{tmp_path}/flights.parquet",
        ]
    )
    assert "|list.csv |bad_shape|1" in capsys.readouterr().out
    assert [
        (row.flight_id, row.tow)
        for row in read_table(spark, str(tmp_path), "flights").collect()
    ] == [(7, 72000)]


def test_query_saves_result(odd_dir, tmp_path):
    main(["query", "type_weight_lines", odd_dir, "--save", str(tmp_path)])
    assert "slope" in pd.read_parquet(tmp_path / "revision=1").columns


def test_commands_log_output_path_and_export_writes_plain_table(tmp_path, caplog):
    write_daily_files(tmp_path / "points", DAYS[:2])
    for day_args in ([], ["--days", str(DAYS[1])]):
        main(
            [
                "summarize-flights",
                f"{tmp_path}/points",
                f"{tmp_path}/flights",
                *day_args,
            ]
        )
    assert f"Wrote {tmp_path}/flights/revision=2" in caplog.text

    main(["export", f"{tmp_path}/flights", f"{tmp_path}/plain"])
    exported = pd.read_parquet(tmp_path / "plain")
    assert exported.flight_id.is_unique and len(exported.columns) == 100


def test_csv_export_preserves_values(folder, tmp_path):
    for name in ("old", 'with "quotes", and\nlines'):
        Output(folder / "names").replace_with_csv(
            folder.spark.createDataFrame([(1, name), (2, None)], ["id", "name"])
        )
    main(["export", f"{tmp_path}/names", f"{tmp_path}/plain.csv"])
    exported = (
        pd.concat(map(pd.read_csv, tmp_path.glob("plain.csv/*.csv")))
        .sort_values("id")
        .fillna("null")
    )
    assert exported.to_numpy().tolist() == [[1, name], [2, "null"]]
