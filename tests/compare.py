"""Compare Spark results with what DuckDB computes from the same files."""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterable

import duckdb
import pytest
from pyspark.sql import DataFrame

from wardbook import plain_sql
from wardbook.sources.schemas import TABLE_SCHEMAS
from wardbook.sources.tables import table_path

_SPARK_TYPES = {"VARCHAR": "string", "INTEGER": "int", "TIMESTAMP": "timestamp_ntz"}


def connect_duckdb(data_dir) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each table in a data directory."""
    connection = duckdb.connect()
    for name in TABLE_SCHEMAS:
        connection.sql(
            f"CREATE VIEW {name} AS SELECT * FROM '{table_path(data_dir, name)}'"
        )
    return connection


def run_sql(data_dir, query: str) -> list[tuple]:
    """Run a DuckDB query after expanding any references to the library's SQL statements."""
    return connect_duckdb(data_dir).sql(plain_sql.expand_references(query)).fetchall()


def collect_sorted_rows(df: DataFrame) -> list[tuple]:
    """Collect a DataFrame as tuples in ascending order, nulls last."""
    return _sort_rows(_collect_rows(df))


def assert_same_rows(actual: Iterable[tuple], expected: Iterable[tuple]) -> None:
    """Assert that the rows are equal as multisets, tolerating float differences due to summation order."""
    actual = Counter(actual)
    expected = Counter(expected)
    surplus = _sort_rows((actual - expected).elements())
    missing = _sort_rows((expected - actual).elements())
    if len(surplus) != len(missing):
        pytest.fail(
            f"{len(surplus)} surplus rows such as {surplus[:2]}, {len(missing)} missing such as {missing[:2]}"
        )
    for actual_row, expected_row in zip(surplus, missing):
        if not all(
            _is_close(*values) for values in zip(actual_row, expected_row, strict=True)
        ):
            pytest.fail(f"first difference:\n{actual_row}\n{expected_row}")


def assert_matches_sql(df: DataFrame, data_dir, query: str) -> None:
    """Assert that a DataFrame has the same column names, types and rows as a self-contained DuckDB query."""
    expected = connect_duckdb(data_dir).sql(query)
    types = [
        _SPARK_TYPES.get(str(dtype), str(dtype).lower()) for dtype in expected.types
    ]
    assert df.dtypes == list(zip(expected.columns, types))
    assert_same_rows(_collect_rows(df), expected.fetchall())


def _collect_rows(df: DataFrame) -> Iterable[tuple]:
    return zip(*(column.to_pylist() for column in df.toArrow().columns))


def _sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    def sort_key(row: tuple) -> list[tuple]:
        return [
            (value is None, round(value, 9) if isinstance(value, float) else value)
            for value in row
        ]

    return sorted(rows, key=sort_key)


def _is_close(actual, expected) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-9)
    return actual == expected
