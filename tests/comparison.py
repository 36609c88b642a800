"""Test helpers for running SQL definitions in DuckDB, comparing tables and counting rows read."""

from __future__ import annotations

from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
from pyspark import Accumulator
from pyspark.sql import DataFrame

from skyheft.queries.definitions import get_sql
from skyheft.sources.schemas import TABLES


def run_sql(query_name: str, data_dir: str) -> pa.Table:
    """Run the named SQL definition in DuckDB against the tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for table in TABLES:
            path = Path(data_dir, f"{table}.parquet")
            if path.exists():
                connection.read_parquet(
                    str(path / "*.parquet" if path.is_dir() else path)
                ).create_view(table)
        return connection.sql(get_sql(query_name)).to_arrow_table()


def assert_same_rows(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that columns, types and rows match, ignoring row order and allowing for floating-point error."""
    assert actual.column_names == expected.column_names
    assert actual.num_rows == expected.num_rows
    actual = _normalize_table(actual)
    expected = _normalize_table(expected)
    for name in actual.column_names:
        actual_col = actual[name]
        expected_col = expected[name]
        assert actual_col.type == expected_col.type, name
        if pa.types.is_floating(actual_col.type):
            assert actual_col.is_null().equals(
                expected_col.is_null()
            ), f"{name} is null in other rows"
            np.testing.assert_allclose(
                actual_col.to_numpy(),
                expected_col.to_numpy(),
                rtol=1e-9,
                atol=1e-8,
                err_msg=name,
            )
        else:
            pairs = zip(actual_col.to_pylist(), expected_col.to_pylist(), strict=True)
            differences = [
                (row_idx, *pair)
                for row_idx, pair in enumerate(pairs)
                if pair[0] != pair[1]
            ]
            assert (
                not differences
            ), f"{name} differs in {len(differences)} rows, first {differences[:3]}"


def _normalize_table(table: pa.Table) -> pa.Table:
    """Cast timestamps to integers and sort by all columns, using floating-point columns as the last sort keys."""
    columns = {
        field.name: (
            table[field.name].cast(pa.int64())
            if pa.types.is_timestamp(field.type)
            else table[field.name]
        )
        for field in table.schema
    }
    sort_keys = sorted(
        columns, key=lambda name: pa.types.is_floating(columns[name].type)
    )
    return pa.table(columns).sort_by([(name, "ascending") for name in sort_keys])


def with_read_counter(df: DataFrame) -> tuple[DataFrame, Accumulator]:
    """Return an instrumented DataFrame and an accumulator counting the rows read from it across all jobs."""
    rows_read = df.sparkSession.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(batch.num_rows)
            yield batch

    return df.mapInArrow(count_rows, df.schema), rows_read
