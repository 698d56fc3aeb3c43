"""Helpers for order-independent result comparison, with a small floating-point tolerance."""

from __future__ import annotations

import math
from collections.abc import Iterable
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

TABLES = (
    "meter_trips",
    "archive_trips",
    "trip_messages",
    "stored_trips",
    "processed_trips",
    "geo_trips",
    "zones",
)

_SPARK_TYPES = {
    "VARCHAR": "string",
    "INTEGER": "int",
    "TIMESTAMP": "timestamp_ntz",
    "VARCHAR[]": "array<string>",
    "BIGINT[]": "array<bigint>",
}


def _sort_key(row: tuple) -> tuple:
    """Build a sort key with non-float values first, so floating-point noise cannot reorder distinct rows."""
    exact_values = [repr(value) for value in row if not isinstance(value, float)]
    return exact_values, [
        (i, round(value, 6)) for i, value in enumerate(row) if isinstance(value, float)
    ]


def _values_match(actual: object, expected: object) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        both_nan = math.isnan(actual) and math.isnan(expected)
        return both_nan or math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-9)
    return actual == expected


def collect_sorted_rows(rows: DataFrame | Iterable) -> list[tuple]:
    """Return the rows as tuples in a deterministic order."""
    return sorted(
        map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows),
        key=_sort_key,
    )


def assert_same_rows(
    actual: DataFrame | Iterable, expected: DataFrame | Iterable
) -> None:
    actual = collect_sorted_rows(actual)
    expected = collect_sorted_rows(expected)
    for row, expected_row in zip(actual, expected, strict=False):
        assert len(row) == len(expected_row) and all(
            map(_values_match, row, expected_row)
        ), f"got {row}, expected {expected_row}"
    assert len(actual) == len(
        expected
    ), f"got {len(actual)} rows, expected {len(expected)}"


def run_sql(statement: str, data_dir: str | Path) -> duckdb.DuckDBPyRelation:
    """Run SQL in an in-memory DuckDB database with the tables in ``data_dir`` registered as views."""
    connection = duckdb.connect()
    for table in TABLES:
        path = Path(data_dir, f"{table}.parquet")
        connection.read_parquet(
            str(path / "*.parquet" if path.is_dir() else path)
        ).create_view(table)
    return connection.sql(statement)


def assert_matches_sql(
    result_df: DataFrame, statement: str, data_dir: str | Path
) -> None:
    """Assert that the DataFrame has the same column names, types and rows as the SQL result."""
    expected = run_sql(statement, data_dir)
    spark_types = [
        _SPARK_TYPES.get(str(dtype), str(dtype).lower()) for dtype in expected.types
    ]
    expected_dtypes = list(zip(expected.columns, spark_types, strict=True))
    assert (
        result_df.dtypes == expected_dtypes
    ), f"got {result_df.dtypes}, expected {expected_dtypes}"
    assert_same_rows(result_df, expected.fetchall())


def get_executed_plan(df: DataFrame) -> str:
    """Run a query and return its final physical plan after adaptive query execution."""
    execution = df._jdf.queryExecution()
    execution.toRdd().count()
    return execution.executedPlan().toString().rsplit("== Initial Plan ==", 1)[0]
