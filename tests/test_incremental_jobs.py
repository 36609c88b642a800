"""Tests that incremental jobs match a single full run despite failures, restarts and late-arriving files."""

from __future__ import annotations

from datetime import timedelta
from pathlib import Path

import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from skyheft.plans import daily_summaries, flight_summaries
from skyheft.sources.files import Folder
from skyheft.sources.outputs import COMPLETION_MARKER
from skyheft.sources.points import list_days, read_points
from skyheft.streaming.flights import watch_airport_traffic
from skyheft.streaming.runner import Pace
from skyheft.streaming.stage_times import watch_stage_times
from tests import odd_data
from tests.comparison import assert_same_rows, run_sql
from tests.odd_data import DAYS, write_daily_files


def assert_matches_sql(df, query_name: str, odd_dir: str) -> None:
    expected = run_sql(query_name, odd_dir)
    assert_same_rows(df.select(expected.column_names).toArrow(), expected)


def list_data_files(path: Path) -> set[Path]:
    return set(path.rglob("*.parquet"))


@pytest.fixture
def crash_after_storing(monkeypatch):
    """Return a runner that fails a streaming job just after it commits an output, forcing a batch replay."""
    write_text = Folder.write_text

    def write_then_fail(self: Folder, name: str, text: str) -> None:
        write_text(self, name, text)
        if name == COMPLETION_MARKER:
            raise InterruptedError("stopped by the test")

    def run(job, *args) -> None:
        with monkeypatch.context() as patch, pytest.raises(
            StreamingQueryException, match="stopped by the test"
        ):
            patch.setattr(Folder, "write_text", write_then_fail)
            job(*args)

    return run


def test_only_days_with_changed_files_are_reprocessed(folder, tmp_path):
    points = folder / "points"
    output = folder / "summaries"
    write_daily_files(tmp_path / "points", DAYS[:3])
    daily_summaries.summarize_changed_days(points, output)
    original = pq.read_table(tmp_path / f"points/{DAYS[1]}.parquet")
    corrected = original.filter(pc.field("flight_id") == odd_data.HOT_FLIGHT_ID)
    odd_data.write_tables(tmp_path / "points", {str(DAYS[1]): corrected})

    assert sorted(daily_summaries.summarize_changed_days(points, output)) == DAYS[:3]
    assert daily_summaries.daily_output(output).finished_days() == {
        DAYS[0]: 1,
        DAYS[1]: 2,
        DAYS[2]: 1,
    }
    assert daily_summaries.daily_output(output).read(DAYS[1:2]).count() == 1


def test_full_refresh_drops_flights_missing_from_source(folder, tmp_path):
    write_daily_files(tmp_path / "points", DAYS)
    points = read_points(folder / "points")
    output = folder / "summaries"
    flight_summaries.write_flight_summaries(points, output)
    flight_summaries.write_flight_summaries(
        points.filter(points.flight_id == odd_data.HOT_FLIGHT_ID), output
    )
    assert [
        row.flight_id for row in flight_summaries.summary_table(output).read().collect()
    ] == [odd_data.HOT_FLIGHT_ID]


def refresh_summaries(points: Folder, output: Folder) -> None:
    flight_summaries.refresh_flight_summaries(
        read_points(points), output, list_days(points)[-1:]
    )


@pytest.mark.parametrize("job", [refresh_summaries, watch_stage_times])
def test_incremental_run_does_not_read_or_rewrite_unrelated_partitions(
    folder, tmp_path, job
):
    def ingest_day(day: int, *flight_ids: int) -> None:
        start = odd_data.START_TIME + timedelta(days=day)
        reports = [
            {
                "flight_id": flight_id,
                "point_time": start + timedelta(seconds=n),
                "point_seq": 100 * day + n,
            }
            for n, flight_id in enumerate(flight_ids * 2)
        ]
        odd_data.write_tables(
            tmp_path / "points",
            {str(DAYS[day]): odd_data.table("trajectory_points", reports)},
        )
        job(folder / "points", folder / "output")

    ingest_day(0, 100_000, 100_001)
    ingest_day(1, 5, 200_000)
    # These files are corrupted on purpose, so that any attempt to read them fails.
    unrelated_files = {
        tmp_path / f"points/{DAYS[0]}.parquet",
        *tmp_path.glob("output/**/key_block=1/*.parquet"),
    }
    for path in unrelated_files:
        path.write_bytes(b"not Parquet")
    ingest_day(2, 5, 200_000, 200_001)
    assert (
        len(unrelated_files) == 3
        and set(tmp_path.glob("output/**/key_block=1/*.parquet")) < unrelated_files
    )


def test_airport_traffic_counts_each_flight_exactly_once(
    folder, tmp_path, odd_dir, crash_after_storing
):
    flights = odd_data.make_flights_table()
    source = folder / "flights"
    output = folder / "traffic"
    (tmp_path / "flights").mkdir()
    assert watch_airport_traffic(source, output).isEmpty()
    for start in range(0, flights.num_rows, 150):
        pq.write_table(flights.slice(start, 150), tmp_path / f"flights/{start}.parquet")
    crash_after_storing(watch_airport_traffic, source, output, Pace(files_per_batch=1))
    assert_matches_sql(
        watch_airport_traffic(source, output, Pace(files_per_batch=1)),
        "stream_airport_traffic",
        odd_dir,
    )
