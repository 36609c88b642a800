"""Tests that queries return the same rows as their reference SQL definitions."""

from __future__ import annotations

import pytest

from skyheft.features.derived import DERIVED_FEATURES
from skyheft.queries.catalog import all_queries
from skyheft.queries.definitions import has_sql
from skyheft.sources.schemas import TABLES
from tests.comparison import assert_same_rows, run_sql

QUERIES = all_queries()
QUERIES_WITH_SQL = [name for name in QUERIES if has_sql(name)]


def assert_query_matches_sql(spark, name: str, data_dir: str) -> None:
    assert_same_rows(QUERIES[name](spark, data_dir).toArrow(), run_sql(name, data_dir))


@pytest.mark.usefixtures("small_tasks")
@pytest.mark.parametrize(
    "name", ["annotate_points", "aircraft_type_profile", "clean_summary_values"]
)
def test_query_matches_sql_with_oversized_groups(spark, odd_dir, name):
    assert_query_matches_sql(spark, name, odd_dir)


@pytest.mark.usefixtures("no_broadcast")
@pytest.mark.parametrize(
    "name", ["equal_width_buckets", "collapse_rare_categories", "residual_box_stats"]
)
def test_query_matches_sql_without_broadcast_joins(spark, odd_dir, name):
    assert_query_matches_sql(spark, name, odd_dir)
