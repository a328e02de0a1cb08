"""Helpers for comparing Spark results with each other and with DuckDB results."""

from collections import Counter
from datetime import datetime
from decimal import Decimal
from math import isclose, isnan
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame


def connect_duckdb(folder: Path) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB database with a view for each Parquet table in ``folder``."""
    connection = duckdb.connect()
    for table_path in folder.glob("*.parquet"):
        files = f"{table_path}/**/*.parquet" if table_path.is_dir() else table_path
        connection.execute(f"CREATE VIEW {table_path.stem} AS FROM '{files}'")
    return connection


def assert_matches_sql(df: DataFrame, sql: str, folder: Path) -> None:
    with connect_duckdb(folder) as connection:
        expected = connection.sql(sql)
        assert df.columns == expected.columns
        assert_same_rows(df.collect(), expected.fetchall())


def assert_same_rows(actual, expected) -> None:
    """Assert that the rows match in any order, comparing floats within a tolerance."""
    actual = Counter(map(_strip_timezones, actual))
    expected = Counter(map(_strip_timezones, expected))
    unexpected = sorted((actual - expected).elements(), key=_row_sort_key)
    missing = sorted((expected - actual).elements(), key=_row_sort_key)
    assert len(unexpected) == len(
        missing
    ), f"surplus: {unexpected[:3]}\nmissing: {missing[:3]}"
    for got, wanted in zip(unexpected, missing, strict=True):
        assert len(got) == len(wanted) and all(
            map(_values_match, got, wanted)
        ), f"{got}\n!= {wanted}"


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()


def _strip_timezones(row) -> tuple:
    return tuple(
        value.replace(tzinfo=None) if isinstance(value, datetime) else value
        for value in row
    )


def _row_sort_key(row: tuple) -> tuple:
    strings = [
        str(float(value) if isinstance(value, Decimal) else value) for value in row
    ]
    floats = [value for value in row if isinstance(value, float)]
    return [
        text for text, value in zip(strings, row) if not isinstance(value, float)
    ], floats


def _values_match(got, wanted) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        # Areas are rounded to six decimal places, and the engines may round ties differently.
        return (
            isclose(got, wanted, rel_tol=1e-12, abs_tol=1.1e-6)
            or isnan(got)
            and isnan(wanted)
        )
    return got == wanted
