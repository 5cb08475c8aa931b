"""Helpers for comparing Spark and DuckDB query results."""

import math
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from tickflow import schemas


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with one view per table in ``data_dir``."""
    connection = duckdb.connect()
    connection.sql("SET TimeZone = 'UTC'")
    for name in schemas.BY_TABLE:
        path = Path(data_dir, f"{name}.parquet")
        connection.read_parquet(
            str(path / "*.parquet" if path.is_dir() else path)
        ).to_view(name)
    return connection


def to_sorted_rows(data: DataFrame | pa.Table) -> list[tuple]:
    """Return rows as sorted tuples with UTC timestamps. Float columns are inexact, so they come last in the sort key."""
    table = data.toArrow() if isinstance(data, DataFrame) else data
    column_order = sorted(
        range(table.num_columns),
        key=lambda i: pa.types.is_floating(table.field(i).type),
    )

    def sort_key(value) -> tuple:
        return (0,) if value is None else (2,) if value != value else (1, value)

    rows = zip(*[column.to_pylist() for column in table.columns])
    return sorted(rows, key=lambda row: [sort_key(row[i]) for i in column_order])


def _values_equal(one, other) -> bool:
    if isinstance(one, float) and isinstance(other, float):
        both_nan = math.isnan(one) and math.isnan(other)
        return both_nan or math.isclose(one, other, rel_tol=1e-9, abs_tol=1e-15)
    return one == other


def assert_same_rows(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that column names, types and rows match, ignoring row order."""
    assert [(f.name, f.type) for f in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    for actual_row, expected_row in zip(
        to_sorted_rows(actual), to_sorted_rows(expected)
    ):
        assert all(
            map(_values_equal, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert actual.num_rows == expected.num_rows
