"""Shared fixtures. TEST_DATA_DIR points to the directory containing the sample datasets."""

from __future__ import annotations

import os
from pathlib import Path

import pytest

from skyheft.session import MAX_BROADCAST_BYTES, MAX_GROUP_ROWS, create_session
from skyheft.sources.files import Folder
from tests import odd_data

pytest.register_assert_rewrite("tests.comparison")

SMALL_GROUP_ROWS = 40


@pytest.fixture(scope="session")
def spark():
    settings = {
        "spark.master": "local[4]",
        "spark.driver.memory": "4g",
        "spark.sql.shuffle.partitions": "3",
        "spark.ui.showConsoleProgress": "false",
        # Use a time zone far from UTC to expose results that depend on the session time zone.
        "spark.sql.session.timeZone": "Asia/Kathmandu",
    }
    session = create_session("skyheft-tests", settings)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def samples() -> Path:
    if not os.environ.get("TEST_DATA_DIR"):
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1.",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample_dir(samples) -> str:
    """Return the path to a sample dataset of about a thousand realistic flights."""
    return str(samples / "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory) -> str:
    """Write a small edge-case dataset and return its path."""
    return odd_data.write_tables(
        tmp_path_factory.mktemp("odd"), odd_data.make_all_tables()
    )


@pytest.fixture
def folder(spark, tmp_path) -> Folder:
    return Folder(spark, str(tmp_path))


@pytest.fixture
def shared(folder, monkeypatch) -> Folder:
    """Redirect intermediate results to an empty per-test scratch folder."""
    monkeypatch.setattr("skyheft.sources.scratch.shared_folder", lambda _: folder)
    return folder


@pytest.fixture
def configure(spark):
    """Yield a function that overrides Spark session settings for the duration of a test."""
    original_conf = {}

    def set_conf(key: str, value: object) -> None:
        original_conf.setdefault(key, spark.conf.get(key, None))
        spark.conf.set(key, str(value))

    yield set_conf
    for key, value in original_conf.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture
def small_tasks(configure):
    """Lower the group size limit so that small groups trigger skew handling."""
    configure(MAX_GROUP_ROWS, SMALL_GROUP_ROWS)


@pytest.fixture(params=["whole groups", "oversized groups"])
def either_group_size(request):
    if request.param == "oversized groups":
        request.getfixturevalue("small_tasks")


@pytest.fixture
def no_broadcast(configure):
    configure(MAX_BROADCAST_BYTES, -1)
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
