"""Helpers for comparing query results against DuckDB and against each other."""

from __future__ import annotations

import math
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from wearline.sources.tables import SCHEMAS, table_path


def run_duckdb_sql(sql: str, data_dir: str) -> pa.Table:
    """Run SQL in DuckDB, with a view registered for each input table found in `data_dir`."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            path = Path(table_path(data_dir, name))
            if path.exists():
                files = path / "*.parquet" if path.is_dir() else path
                connection.execute(f"CREATE VIEW {name} AS SELECT * FROM '{files}'")
        return pa.table(connection.sql(sql))


def _sort_key(row: tuple) -> tuple:
    """Sort by exactly comparable columns first, so floating-point noise cannot reorder rows."""
    exact_values = [value for value in row if not isinstance(value, (float, list))]
    return [(value is None, str(value)) for value in exact_values], str(row)


def _to_sorted_rows(table: pa.Table) -> list[tuple]:
    columns = [
        (
            column.cast("int64") if pa.types.is_timestamp(column.type) else column
        ).to_pylist()
        for column in table.columns
    ]
    return sorted(zip(*columns), key=_sort_key)


def _is_close(actual, expected, tolerance: float) -> bool:
    if isinstance(actual, (list, tuple)) and isinstance(expected, (list, tuple)):
        pairs = zip(actual, expected)
        return len(actual) == len(expected) and all(
            _is_close(a, e, tolerance) for a, e in pairs
        )
    if isinstance(actual, float) and isinstance(expected, float):
        both_nan = math.isnan(actual) and math.isnan(expected)
        return both_nan or math.isclose(
            actual, expected, rel_tol=1e-9, abs_tol=tolerance
        )
    return type(actual) is type(expected) and actual == expected


def assert_same_rows(
    actual: DataFrame | pa.Table,
    expected: DataFrame | pa.Table,
    tolerance: float = 1e-9,
) -> None:
    """Assert that both tables have the same columns and rows, ignoring row order."""
    actual, expected = (
        t.toArrow() if isinstance(t, DataFrame) else t for t in (actual, expected)
    )
    assert actual.column_names == expected.column_names
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} rows, not {expected.num_rows}"
    for actual_row, expected_row in zip(
        _to_sorted_rows(actual), _to_sorted_rows(expected)
    ):
        assert _is_close(
            actual_row, expected_row, tolerance
        ), f"{actual_row} differs from {expected_row}"
