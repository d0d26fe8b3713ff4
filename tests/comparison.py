"""Helpers for comparing Spark results with DuckDB queries over the same files."""

from __future__ import annotations

import os
from collections import Counter
from collections.abc import Iterable

import duckdb
from pyspark.sql import DataFrame

from duesight.sources.schemas import ALL_TABLES

_SPARK_TYPES = {"VARCHAR": "string", "INTEGER": "int", "TIMESTAMP": "timestamp_ntz"}


def get_data_dir(name: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with a view for each table in ``data_dir``."""
    connection = duckdb.connect()
    for table in ALL_TABLES:
        path = f"{data_dir}/{table.name}.parquet"
        path_glob = f"{path}/*.parquet" if os.path.isdir(path) else path
        connection.execute(
            f"CREATE VIEW {table.name} AS FROM read_parquet('{path_glob}')"
        )
    return connection


def to_multiset(rows: Iterable[tuple]) -> Counter:
    """Convert rows to a multiset. Floats are rounded to 12 significant digits; NaN equals NaN."""
    return Counter(
        tuple(
            f"{value + 0.0:.12g}" if isinstance(value, float) else value
            for value in row
        )
        for row in rows
    )


def assert_same_rows(actual: Iterable[tuple], expected: Iterable[tuple]) -> None:
    actual, expected = to_multiset(actual), to_multiset(expected)
    unexpected, missing = (
        sorted(map(repr, diff)) for diff in (actual - expected, expected - actual)
    )
    assert not unexpected and not missing, (
        f"{len(unexpected)} surplus rows, such as {unexpected[:2]}; "
        f"{len(missing)} missing rows, such as {missing[:2]}"
    )


def assert_matches_sql(actual_df: DataFrame, sql: str, data_dir: str) -> int:
    """Assert that column names, types and rows match the DuckDB query. Return the row count."""
    with connect_duckdb(data_dir) as connection:
        expected_schema = connection.execute(f"DESCRIBE {sql}").fetchall()
        expected_rows = connection.execute(sql).fetchall()
    assert actual_df.dtypes == [
        (name, _SPARK_TYPES.get(dtype, dtype.lower()))
        for name, dtype, *_ in expected_schema
    ]
    assert_same_rows(actual_df.collect(), expected_rows)
    return len(expected_rows)
