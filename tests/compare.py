"""Assertion helpers for comparing results with each other and with DuckDB."""

import math
from collections.abc import Iterable
from pathlib import Path
from typing import Any

import duckdb
from pyspark.sql import DataFrame

from firnflow.schemas import TABLE_SCHEMAS

TOLERANCE = 1e-9


def connect_duckdb(folder: str | Path) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB connection and load the input tables found in the folder."""
    connection = duckdb.connect()
    for name in TABLE_SCHEMAS:
        path = Path(folder) / f"{name}.parquet"
        if path.exists():
            connection.read_parquet(str(path)).create(name)
    return connection


def collect_rows(
    result: DataFrame | duckdb.DuckDBPyRelation | Iterable[Iterable],
) -> list[tuple]:
    """Collect the rows as tuples of Python values."""
    if isinstance(result, DataFrame):
        return list(zip(*(column.to_pylist() for column in result.toArrow().columns)))
    return (
        result.fetchall()
        if isinstance(result, duckdb.DuckDBPyRelation)
        else [tuple(row) for row in result]
    )


def assert_same_rows(actual: Any, expected: Any) -> None:
    """Assert that both results have the same rows, including duplicates, ignoring order and float rounding error."""
    actual, expected = (
        sorted(collect_rows(result), key=_sort_key) for result in (actual, expected)
    )
    for got, wanted in zip(actual, expected):
        assert len(got) == len(wanted) and all(
            map(_is_close, got, wanted)
        ), f"{got} instead of {wanted}"
    assert len(actual) == len(expected)


def assert_matches_sql(df: DataFrame, sql: str, folder: str | Path) -> None:
    """Assert that the DataFrame has the same columns and rows as the DuckDB query over the folder's tables."""
    with connect_duckdb(folder) as connection:
        expected = connection.sql(sql)
        assert df.columns == expected.columns
        try:
            assert_same_rows(df, expected)
        except AssertionError as error:
            raise AssertionError(f"On the tables in {folder}: {error}") from None


def _sort_key(row: tuple) -> tuple:
    non_floats = [repr(value) for value in row if not isinstance(value, float)]
    return non_floats, [value for value in row if isinstance(value, float)]


def _is_close(got: Any, wanted: Any) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=TOLERANCE / 1000, abs_tol=TOLERANCE)
    return type(got) is type(wanted) and got == wanted
