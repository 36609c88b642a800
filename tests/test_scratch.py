"""Tests that temporary table cleanup deletes only that table's directory."""

from __future__ import annotations

import pytest

from skyheft.sources.scratch import materialize, store_temporarily


def test_cleanup_after_error_removes_only_temporary_table(spark, shared):
    materialized_df = materialize(spark.range(3), "numbers")
    initial_dirs = shared.find("skyheft-*")
    with pytest.raises(LookupError), store_temporarily(
        spark.range(5), "numbers"
    ) as temp_df:
        assert (
            temp_df.count() == 5
            and len(shared.find("skyheft-*")) == len(initial_dirs) + 1
        )
        raise LookupError
    assert shared.find("skyheft-*") == initial_dirs and materialized_df.count() == 3
