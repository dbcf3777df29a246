"""Helpers for comparing Spark results with DuckDB or pure-Python reference results."""

from __future__ import annotations

import math
from collections.abc import Iterable
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from stopwise.queries.catalog import build_expected_sql
from stopwise.sources.dataset import INPUT_COLUMNS


def connect_duckdb(
    data_dir: str | Path, **overrides: pa.Table
) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with a view of each dataset table, or of its override if given."""
    connection = duckdb.connect()
    connection.execute("SET TimeZone = 'UTC'")
    for name in INPUT_COLUMNS.keys() - overrides.keys():
        path = Path(data_dir) / f"{name}.parquet"
        files = path / "*.parquet" if path.is_dir() else path
        connection.execute(f"CREATE VIEW {name} AS FROM read_parquet('{files}')")
    for name, table in overrides.items():
        connection.register(name, table)
    return connection


def run_reference_sql(
    name: str, data_dir: str | Path, **overrides: pa.Table
) -> pa.Table:
    """Run the reference SQL file `name` against a dataset in DuckDB."""
    with connect_duckdb(data_dir, **overrides) as connection:
        return connection.sql(build_expected_sql(name)).to_arrow_table()


def records(rows: DataFrame | pa.Table | Iterable[dict]) -> list[dict]:
    if isinstance(rows, DataFrame):
        rows = rows.toArrow()
    return rows.to_pylist() if isinstance(rows, pa.Table) else list(rows)


def assert_same_rows(actual, expected) -> None:
    """Assert that the rows match, ignoring order and comparing floats with a tolerance."""
    actual, expected = (
        sorted(records(rows), key=_row_sort_key) for rows in (actual, expected)
    )
    for actual_row, expected_row in zip(actual, expected):
        assert (
            actual_row.keys() == expected_row.keys()
        ), f"columns {list(actual_row)} are not {list(expected_row)}"
        mismatched_columns = [
            name
            for name in expected_row
            if not _values_match(actual_row[name], expected_row[name])
        ]
        assert (
            not mismatched_columns
        ), f"{mismatched_columns} differ:\n got  {actual_row}\n want {expected_row}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def assert_same_table(actual: DataFrame | pa.Table, expected: pa.Table) -> None:
    """Assert that column names, column order, types and rows all match."""
    table = actual.toArrow() if isinstance(actual, DataFrame) else actual
    assert _get_column_types(table) == _get_column_types(expected)
    assert_same_rows(table, expected)


def _get_column_types(table: pa.Table) -> list[tuple[str, pa.DataType]]:
    return [
        (
            field.name,
            (
                pa.list_(field.type.value_type)
                if pa.types.is_list(field.type)
                else field.type
            ),
        )
        for field in table.schema
    ]


def _row_sort_key(row: dict) -> tuple[list[str], list[str]]:
    values = [row[name] for name in sorted(row)]
    non_float_key = [
        "" if isinstance(value, float) else repr(value) for value in values
    ]
    return non_float_key, [
        f"{value:.4f}" for value in values if isinstance(value, float)
    ]


def _values_match(a: object, b: object) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-6) or (
            math.isnan(a) and math.isnan(b)
        )
    return a == b
