"""Helpers for comparing DataFrames with DuckDB query results."""

from __future__ import annotations

from collections.abc import Iterable

import duckdb
import pytest
from pyspark.sql import DataFrame

from tests.support.exports import EXPORT_TABLES, read_table

_SPARK_TYPES = {
    "varchar": "string",
    "varchar[]": "array<string>",
    "integer": "int",
    "timestamp": "timestamp_ntz",
}


def run_sql(export_dir: str, sql: str) -> tuple[list[tuple[str, str]], list[tuple]]:
    """Query an export with DuckDB and return the (column name, Spark type) pairs and the rows."""
    with duckdb.connect() as connection:
        for table in EXPORT_TABLES:
            connection.register("files", read_table(export_dir, table.name))
            connection.sql(f"CREATE TABLE {table.name} AS FROM files")
        result = connection.sql(sql)
        types = (str(dtype).lower() for dtype in result.types)
        return [
            (name, _SPARK_TYPES.get(dtype, dtype))
            for name, dtype in zip(result.columns, types)
        ], result.fetchall()


def query_rows(export_dir: str, sql: str) -> list[tuple]:
    return run_sql(export_dir, sql)[1]


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect a DataFrame as sorted tuples, optionally selecting only the given columns."""
    return sort_rows((df.select(*columns) if columns else df).collect())


def sort_rows(rows: Iterable) -> list[tuple]:
    """Sort rows with nulls first, comparing floats last because they may differ by rounding error."""

    def sort_key(row: tuple) -> list:
        floats_last = sorted(row, key=lambda value: isinstance(value, float))
        return [(value is not None, _to_sort_key(value)) for value in floats_last]

    return sorted(map(tuple, rows), key=sort_key)


def _to_sort_key(value: object) -> object:
    return repr(value) if isinstance(value, list | tuple) else value


def assert_same_rows(actual: Iterable, expected: Iterable) -> None:
    """Assert that the rows match, including duplicates, ignoring order and floating-point rounding error."""
    actual = sort_rows(actual)
    expected = sort_rows(expected)
    for actual_row, expected_row in zip(actual, expected):
        if actual_row != expected_row:
            assert actual_row == tuple(map(_approx_if_float, expected_row))
    assert len(actual) == len(expected)


def _approx_if_float(value: object) -> object:
    return pytest.approx(value, rel=1e-9) if isinstance(value, float) else value
