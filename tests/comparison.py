"""Helpers for comparing a job's output with its equivalent SQL query in DuckDB."""

from __future__ import annotations

import math
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from postpulse.sources.tables import SCHEMAS


def connect(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each table in `data_dir`."""
    connection = duckdb.connect()
    connection.execute("SET TimeZone = 'UTC'")
    for name in SCHEMAS:
        path = Path(data_dir, f"{name}.parquet")
        files = path / "*.parquet" if path.is_dir() else path
        connection.read_parquet(str(files)).create_view(name)
    return connection


def assert_matches_sql(result: DataFrame, sql: str, data_dir: str) -> int:
    """Assert equal column names, types and rows, ignoring row order. Return the row count."""
    with connect(data_dir) as connection:
        expected = _normalize_table(connection.sql(sql).to_arrow_table())
    actual = _normalize_table(result.toArrow())
    assert actual.schema == expected.schema, f"{actual.schema}\n!=\n{expected.schema}"
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} != {expected.num_rows} rows"
    for actual_row, expected_row in zip(_sorted_rows(actual), _sorted_rows(expected)):
        assert all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    return actual.num_rows


def _normalize_table(table: pa.Table) -> pa.Table:
    columns = [
        (
            values.cast(pa.timestamp("us"))
            if pa.types.is_timestamp(values.type)
            else values
        )
        for values in table.columns
    ]
    return pa.table(columns, names=table.column_names)


def _sorted_rows(table: pa.Table) -> list[tuple]:
    def sort_key(row: tuple) -> tuple:
        exact = [
            (value is None, value)
            for value, is_float in zip(row, float_mask)
            if not is_float
        ]
        rounded = [
            (value is None, round(value or 0, 9))
            for value, is_float in zip(row, float_mask)
            if is_float
        ]
        return exact, rounded

    float_mask = [pa.types.is_floating(field.type) for field in table.schema]
    return sorted(zip(*(values.to_pylist() for values in table.columns)), key=sort_key)


def _values_match(a: object, b: object) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9)
    return a == b
