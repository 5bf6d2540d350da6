"""Helpers for comparing Spark results with DuckDB results or inline expected rows."""

from __future__ import annotations

import math
from collections.abc import Iterable, Sequence
from functools import cache

import duckdb
from pyspark.sql import DataFrame

from reelmart.plain_sql import expand_includes
from reelmart.sources.feeds import ALL_FEEDS


@cache
def duckdb_over(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Return a cached in-memory DuckDB connection loaded with the tables in ``data_dir``."""
    connection = duckdb.connect()
    for table in (*ALL_FEEDS, "landed_files"):
        connection.execute(f"CREATE TABLE {table} AS FROM '{data_dir}/{table}.parquet'")
    return connection


def fetch_sql_rows(sql: str, data_dir: str) -> list[tuple]:
    """Run a query in DuckDB and return its rows, expanding named includes of the library's plain SQL."""
    return duckdb_over(data_dir).execute(expand_includes(sql)).fetchall()


def assert_matches_sql(df: DataFrame, sql: str, data_dir: str) -> None:
    """The DataFrame has the columns and, in any order, the rows of the statement."""
    result = duckdb_over(data_dir).execute(sql)
    assert df.columns == [column[0] for column in result.description]
    assert_rows_equal(df, result.fetchall())


def assert_rows_equal(
    actual: DataFrame | Iterable[Sequence], expected: DataFrame | Iterable[Sequence]
) -> None:
    """Assert that the rows match in any order, with a float tolerance for differences in summation order."""
    actual = _sort_rows(actual)
    expected = _sort_rows(expected)
    for got, wanted in zip(actual, expected):
        assert len(got) == len(wanted) and all(
            map(_values_equal, got, wanted)
        ), f"got {got}, wanted {wanted}"
    assert len(actual) == len(
        expected
    ), f"got {len(actual)} rows, wanted {len(expected)}"


def _sort_rows(rows: DataFrame | Iterable[Sequence]) -> list[tuple]:
    def sort_key(row: tuple) -> tuple:
        non_floats = [repr(value) for value in row if not isinstance(value, float)]
        return non_floats, [
            f"{value + 0.0:.6f}" for value in row if isinstance(value, float)
        ]

    return sorted(
        map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows),
        key=sort_key,
    )


def _values_equal(got, wanted) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-9) or (
            math.isnan(got) and math.isnan(wanted)
        )
    return type(got) is type(wanted) and got == wanted
