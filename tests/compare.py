"""Helpers for comparing Spark results with equivalent DuckDB SQL queries."""

import math
from pathlib import Path

import duckdb
import numpy as np
from pyspark.sql import DataFrame

from curvecast.sources.tables import SCHEMAS


def connect(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each table in ``data_dir``."""
    connection = duckdb.connect()
    for name in SCHEMAS:
        path = Path(data_dir, f"{name}.parquet")
        connection.read_parquet(
            str(path / "*.parquet" if path.is_dir() else path)
        ).create_view(name)
    return connection


def run_duckdb_query(data_dir: str, query: str) -> list[dict]:
    with connect(data_dir) as connection:
        result = connection.sql(query)
        return [dict(zip(result.columns, row)) for row in result.fetchall()]


def rows_of(frame: DataFrame) -> list[dict]:
    return frame.toArrow().to_pylist()


def approx_equal(left, right, tolerance: float = 1e-9) -> bool:
    """Compare nested values recursively, using a tolerance for floats and treating NaNs as equal."""
    if isinstance(left, dict) and isinstance(right, dict):
        return list(left) == list(right) and approx_equal(
            list(left.values()), list(right.values()), tolerance
        )
    if isinstance(left, list) and isinstance(right, list):
        return len(left) == len(right) and all(
            approx_equal(a, b, tolerance) for a, b in zip(left, right)
        )
    if isinstance(left, float) and isinstance(right, float):
        return (
            math.isclose(left, right, rel_tol=tolerance, abs_tol=tolerance)
            or math.isnan(left)
            and math.isnan(right)
        )
    return left == right


def _exact_fields(row: dict) -> list[str]:
    return [
        repr(value)
        for value in row.values()
        if not isinstance(value, float | list | dict | None)
    ]


def assert_same_rows(
    actual: list[dict], expected: list[dict], tolerance: float = 1e-9
) -> None:
    """Assert that both results have the same rows and columns, ignoring row order."""
    pairs = zip(sorted(actual, key=_exact_fields), sorted(expected, key=_exact_fields))
    for actual_row, expected_row in pairs:
        assert approx_equal(
            actual_row, expected_row, tolerance
        ), f"got {actual_row}, expected {expected_row}"
    assert len(actual) == len(expected)


def grouped(
    rows: list[dict], key: str, order_by: str | None = None
) -> dict[object, list[dict]]:
    groups = {}
    for row in sorted(rows, key=lambda row: row[order_by]) if order_by else rows:
        groups.setdefault(row[key], []).append(row)
    return groups


def column_values(rows: list[dict], column: str) -> np.ndarray:
    return np.array([row[column] for row in rows])
