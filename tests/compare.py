"""Helpers for comparing Spark results with DuckDB queries and expected rows."""

from __future__ import annotations

import math
from collections.abc import Iterable
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from material_ledger.crosscheck import with_shared_ctes
from material_ledger.sources.schemas import COLUMNS

_SPARK_TYPES = {
    "BIGINT": "bigint",
    "BOOLEAN": "boolean",
    "DATE": "date",
    "DOUBLE": "double",
    "INTEGER": "int",
    "TIMESTAMP": "timestamp_ntz",
    "VARCHAR": "string",
}


def connect(data_dir: str | Path) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each input table in `data_dir`."""
    connection = duckdb.connect()
    for name in COLUMNS:
        path = Path(data_dir, f"{name}.parquet")
        files = path / "*.parquet" if path.is_dir() else path
        connection.read_parquet(str(files)).create_view(name)
    return connection


def query(data_dir: str | Path, sql: str) -> list[tuple]:
    """Run a DuckDB query that may reference the shared CTEs and return its rows."""
    with connect(data_dir) as connection:
        return connection.sql(with_shared_ctes(sql)).fetchall()


def assert_matches_sql(actual_df: DataFrame, data_dir: str | Path, sql: str) -> None:
    """Assert that column names, types and rows match the query result, ignoring row order."""
    with connect(data_dir) as connection:
        expected = connection.sql(sql)
        expected_types = [_SPARK_TYPES[str(dtype)] for dtype in expected.types]
        assert actual_df.dtypes == list(zip(expected.columns, expected_types))
        assert_rows(actual_df, expected.fetchall())


def assert_rows(actual_df: DataFrame, expected: Iterable[tuple]) -> None:
    """Assert that rows match in any order, allowing a small floating-point tolerance."""
    actual_rows = sorted(map(tuple, actual_df.collect()), key=_order)
    expected_rows = sorted(map(tuple, expected), key=_order)
    for row, expected_row in zip(actual_rows, expected_rows):
        assert len(row) == len(expected_row) and all(
            map(_values_match, row, expected_row)
        ), (row, expected_row)
    assert len(actual_rows) == len(expected_rows)


def _order(row: tuple) -> tuple:
    non_float_key = [repr(value) for value in row if not isinstance(value, float)]
    return non_float_key, [value for value in row if isinstance(value, float)]


def _values_match(found: object, wanted: object) -> bool:
    if isinstance(found, float) and isinstance(wanted, float):
        return math.isclose(found, wanted, rel_tol=1e-12, abs_tol=1e-12)
    return found == wanted
