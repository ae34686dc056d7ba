"""Order-insensitive row comparisons, with a tolerance for floating-point differences caused by summation order."""

import math
from collections.abc import Iterable
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame


def _sort_key(row: tuple) -> tuple:
    exact = [repr(value) for value in row if not isinstance(value, float)]
    rounded = [
        (i, float(f"{value:.7g}"))
        for i, value in enumerate(row)
        if isinstance(value, float)
    ]
    return exact, rounded


def _values_match(left: object, right: object) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-7)
    return left == right and type(left) is type(right)


def collect_rows(df: DataFrame) -> list[tuple]:
    """Collect the rows of a DataFrame as plain tuples."""
    return [tuple(row) for row in df.collect()]


def assert_rows(
    actual: DataFrame | Iterable[tuple], expected: DataFrame | Iterable[tuple]
) -> None:
    """Assert that both inputs contain the same rows, including duplicates, in any order."""
    left, right = (
        sorted(
            collect_rows(data) if isinstance(data, DataFrame) else map(tuple, data),
            key=_sort_key,
        )
        for data in (actual, expected)
    )
    for actual_row, expected_row in zip(left, right):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_match, actual_row, expected_row)
        ), f"got {actual_row}, expected {expected_row} ({len(left)} rows, expected {len(right)})"
    assert len(left) == len(right), f"{len(left)} rows, expected {len(right)}"


def connect_duckdb(data_dir: Path | str) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with each snapshot table registered as a view of the same name."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        connection.sql(
            f"CREATE VIEW {path.stem} AS SELECT * FROM read_parquet('{path}')"
        )
    return connection


def assert_matches_sql(
    result_df: DataFrame, statement: str, data_dir: Path | str
) -> None:
    """Assert that a DataFrame's columns and rows match the DuckDB query result for the same snapshot."""
    expected = connect_duckdb(data_dir).sql(statement)
    assert result_df.columns == list(expected.columns)
    assert_rows(result_df, expected.fetchall())
