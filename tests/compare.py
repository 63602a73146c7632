"""Compare results ignoring row order, with a floating-point tolerance."""

import math
from collections.abc import Iterable
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame


def connect(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB connection with a view for each Parquet table in ``data_dir``."""
    conn = duckdb.connect()
    conn.execute("SET TimeZone = 'UTC'")
    for path in Path(data_dir).glob("*.parquet"):
        files = path / "*.parquet" if path.is_dir() else path
        conn.execute(f"CREATE VIEW {path.stem} AS FROM read_parquet('{files}')")
    return conn


def _normalize_value(value):
    """Convert nested values to tuples and parse the number in an alert line, since its notation may vary."""
    if isinstance(value, dict):
        return tuple(map(_normalize_value, value.values()))
    if isinstance(value, list | tuple):
        return tuple(map(_normalize_value, value))
    if isinstance(value, str) and ":\tBUMP " in value:
        text, _, number = value.rpartition("\t")
        return text, float(number)
    return value


def _sort_key(row: tuple) -> tuple:
    exact_values, float_values = [], []

    def visit(value):
        if isinstance(value, tuple):
            for item in value:
                visit(item)
        elif isinstance(value, float):
            exact_values.append("")
            float_values.append(value)
        else:
            exact_values.append(repr(value))

    visit(row)
    return exact_values, float_values


def _is_close(left, right, tolerance: float) -> bool:
    if isinstance(left, tuple) and isinstance(right, tuple):
        return len(left) == len(right) and all(
            _is_close(a, b, tolerance) for a, b in zip(left, right, strict=True)
        )
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=tolerance, abs_tol=tolerance)
    return left == right


def assert_rows_equal(
    actual: DataFrame | Iterable,
    expected: DataFrame | Iterable,
    tolerance: float = 1e-9,
) -> None:
    """Assert that both inputs contain the same rows, including duplicate counts, in any order."""
    actual_rows, expected_rows = (
        sorted(
            map(
                _normalize_value,
                rows.collect() if isinstance(rows, DataFrame) else rows,
            ),
            key=_sort_key,
        )
        for rows in (actual, expected)
    )
    mismatches = [
        (a, b)
        for a, b in zip(actual_rows, expected_rows, strict=False)
        if not _is_close(a, b, tolerance)
    ]
    assert (
        len(actual_rows) == len(expected_rows) and not mismatches
    ), f"{len(actual_rows)} rows against {len(expected_rows)}; first: {mismatches[:2]}"


def assert_matches_sql(actual: DataFrame, sql: str, data_dir: str) -> None:
    """The frame has the columns and rows that DuckDB computes from the tables in the folder."""
    with connect(data_dir) as conn:
        expected = conn.sql(sql)
        assert actual.columns == expected.columns
        expected_rows = expected.fetchall()
    assert expected_rows, "an empty result would prove nothing"
    assert_rows_equal(actual, expected_rows)
