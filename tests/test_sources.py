"""Tests for reading raw input files and writing outputs safely."""

from __future__ import annotations

from datetime import timedelta
from math import inf, nan
from pathlib import Path
from types import SimpleNamespace

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException

from skyheft.sources.flight_lists import parse_flight_lines, read_flight_lines
from skyheft.sources.keyed_table import KeyedTable
from skyheft.sources.outputs import DailyOutput, Output
from skyheft.sources.points import list_days, read_points
from skyheft.sources.schemas import FLIGHTS
from skyheft.sources.scratch import shared_folder
from skyheft.sources.summary_files import (
    SummaryArchive,
    list_archived_days,
    read_summary_lines,
)
from skyheft.sources.tables import read_table
from tests.odd_data import CSV_LINES, DAYS, START_TIME, make_csv_line, write_tables


def test_flight_lists_are_unioned_and_malformed_lines_flagged(spark, tmp_path):
    header = ",".join(FLIGHTS)
    (tmp_path / "labelled.csv").write_text(
        "\n".join([header, "", *(line for line, _ in CSV_LINES)]), encoding="utf-8"
    )
    (tmp_path / "unlabelled.csv").write_text(
        f"{header}\r\n{make_csv_line(tow='')}\r\n", encoding="utf-8"
    )
    rows = (
        parse_flight_lines(read_flight_lines(spark, str(tmp_path)))
        .orderBy("file_name", "line_id")
        .collect()
    )

    assert [row.status for row in rows] == [*(status for _, status in CSV_LINES), "ok"]
    assert (rows[0].labelled, rows[-1].labelled, rows[-1].file_name) == (
        True,
        False,
        "unlabelled.csv",
    )
    assert (rows[1].tow, rows[1].callsign, rows[1].airline) == (None, None, '"NA')
    assert (rows[2].name_adep, rows[2].name_ades, rows[2].flown_distance) == (
        'Upper "Field", 北',
        None,
        1000,
    )
    assert (rows[3].flight_id, rows[3].name_adep, rows[3].taxiout_time) == (
        -(2**63),
        '5" Strip',
        -0.5,
    )
    assert all(
        row[name] is None
        for row in rows
        if row.status == "bad_shape"
        for name in FLIGHTS
    )


def test_summary_columns_are_matched_by_header_name(folder, tmp_path):
    (tmp_path / f"{DAYS[0]}.csv").write_text("flight_id,a,b\n1,1.5,Inf\n2,NA\n")
    (tmp_path / f"{DAYS[1]}.csv").write_text(
        "flight_id,c,b,a.x,a.y\n1e+05, 3 ,junk,-2e1,8,9\n"
    )
    (tmp_path / f"{DAYS[2]}.csv.tmp").write_text("flight_id,a\n3,3\n")
    archive = SummaryArchive(read_summary_lines(folder))

    assert list_archived_days(folder) == DAYS[:2]
    assert (archive.names(), archive.names(in_every_file=True)) == (
        ["a", "b", "c"],
        ["a", "b"],
    )
    assert sorted(map(tuple, archive.table(["a", "b", "c"]).collect())) == [
        (DAYS[0], 1, 1.5, inf, None),
        (DAYS[0], 2, None, None, None),
        (DAYS[1], 100_000, -20.0, None, 3.0),
    ]


def test_read_points_derives_source_date_and_sequence_from_files(folder, tmp_path):
    raw = pa.table(
        {
            "flight_id": [1] * 3,
            "timestamp": [START_TIME + timedelta(hours=1)] * 3,
            "altitude": [30.0, nan, 10.0],
        }
    )
    (tmp_path / f"{DAYS[0]}.parquet").mkdir()
    for name in (f"{DAYS[0]}.parquet/part-0.parquet", f"{DAYS[1]}.parquet"):
        pq.write_table(raw, tmp_path / name)

    assert list_days(folder) == DAYS[:2]
    assert read_points(folder).select("point_seq").distinct().count() == 6
    assert read_points(folder, [DAYS[5]]).isEmpty()
    rows = (
        read_points(folder, [DAYS[1]])
        .filter("point_time IS NOT NULL")
        .orderBy("point_seq")
        .collect()
    )
    assert [(row.source_date, row.altitude) for row in rows] == [
        (DAYS[1], 30),
        (DAYS[1], None),
        (DAYS[1], 10),
    ]


def test_csv_lookup_tables_are_read_by_source_column_name(spark, tmp_path):
    (tmp_path / "aircraft_specs.csv").write_text(
        'range,note,aircraft_type,mtow,oew\n3000,"a, ""b""",T10,Inf,NA\n'
    )
    [specs] = read_table(spark, str(tmp_path), "aircraft_specs").collect()
    assert specs.asDict() == {
        "aircraft_type": "T10",
        "oew": None,
        "mtow": None,
        "range_nm": 3000,
    }


def test_interrupted_write_keeps_previous_revision_current(spark, folder):
    output = Output(folder)
    with pytest.raises(FileNotFoundError):
        output.read()
    output.replace(spark.range(1))
    with pytest.raises(InterruptedError), output.new_revision() as revision:
        spark.range(2).write.parquet(revision.path)
        raise InterruptedError
    assert output.read().count() == 1
    output.replace(spark.range(3))
    assert output.read().count() == 3


def test_csv_output_round_trip_preserves_values(spark, folder):
    rows = [
        (1, 0.1 + 0.2, ' a, "b"\\ '),
        (2, inf, ""),
        (3, -inf, None),
        (4, None, "two\nlines"),
        (5, 5e-324, "北"),
    ]
    stored_df = Output(folder).replace_with_csv(
        spark.createDataFrame(rows, "id int, number double, text string")
    )
    assert sorted(map(tuple, stored_df.collect())) == rows


def test_replace_days_overwrites_or_clears_only_target_partitions(spark, folder):
    schema = "source_date date, value int"
    output = DailyOutput(folder, {"source_date": "date", "value": "int"})
    assert output.read().isEmpty()
    output.replace_days(
        spark.createDataFrame([(day, 1) for day in DAYS[:3]], schema), DAYS[:3]
    )
    output.replace_days(spark.createDataFrame([(DAYS[1], 2)], schema), DAYS[1:3])
    assert sorted(map(tuple, output.read().collect())) == [(DAYS[0], 1), (DAYS[1], 2)]
    assert output.finished_days().keys() == set(DAYS[:3])
    assert output.read([DAYS[2]]).isEmpty()


def test_temporary_files_from_failed_daily_write_are_not_committed(
    spark, folder, tmp_path
):
    output = DailyOutput(folder, {"source_date": "date", "value": "bigint"})
    df = spark.range(1).selectExpr(f"date('{DAYS[0]}') AS source_date", "id AS value")
    with pytest.raises(PySparkException, match="stopped by the test"):
        output.replace_days(
            df.filter("raise_error('stopped by the test') IS NULL"), DAYS[:1]
        )
    stale_task_dir = (
        tmp_path / f"_temporary/0/task_1_0001_m_000000/source_date={DAYS[0]}/revision=1"
    )
    write_tables(stale_task_dir, {"part-0": pa.table({"value": [99]})})

    output.replace_days(df, DAYS[:1])
    assert [row.value for row in output.read().collect()] == [0]


def test_upsert_keeps_latest_row_per_key_across_snapshots(spark, folder):
    table = KeyedTable(folder, ["key"], max_revisions=2)
    expected = {}
    for updates in (
        {"a": 1, None: 1},
        {"b": 2, None: 2},
        {"a": None},
        {"a": None},
        {None: 5, "c": 5},
    ):
        table.upsert(
            spark.createDataFrame(list(updates.items()), "key string, value int")
        )
        expected |= updates
        rows = table.read().collect()
        assert (len(rows), dict(rows)) == (len(expected), expected)


def test_only_updated_blocks_are_compacted(spark, folder, tmp_path):
    table = KeyedTable(folder, ["key"], block="key DIV 10", max_revisions=2)
    for updates in ({1: 1, 2: 1, 11: 1}, {3: 2, 11: 2}, {1: 3}, {}):
        table.upsert(
            spark.createDataFrame(list(updates.items()), "key long, value int")
        )
    assert sorted(table.read().collect()) == [(1, 3), (2, 1), (3, 2), (11, 2)]
    assert [path.name for path in tmp_path.glob("revision=3/key_block=*")] == [
        "key_block=0"
    ]
    assert all(
        "revision=3" in path
        for path in table.read(spark.range(3).toDF("key")).inputFiles()
    )


def make_session_stub(master: str, settings: dict[str, str]) -> SimpleNamespace:
    context = SimpleNamespace(
        master=master, getCheckpointDir=lambda: None, setCheckpointDir=lambda path: None
    )
    return SimpleNamespace(sparkContext=context, conf=settings)


def test_shared_folder_requires_checkpoint_dir_outside_local_mode():
    assert (
        shared_folder(
            make_session_stub("yarn", {"spark.checkpoint.dir": "hdfs:///shared"})
        ).path
        == "hdfs:///shared"
    )
    assert Path(shared_folder(make_session_stub("local[2]", {})).path).is_dir()
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(make_session_stub("yarn", {}))
