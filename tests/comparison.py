"""Helpers for comparing query results against reference SQL run in DuckDB."""

import math
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from roadtoll.schemas import INPUT_TABLES

_SPARK_TYPES = {"INTEGER": "int", "VARCHAR": "string", "TIMESTAMP": "timestamp_ntz"}


def run_sql(data_dir: str, sql: str) -> tuple[list[tuple[str, str]], list[tuple]]:
    """Run `sql` on the input tables and return its (column name, Spark type name) pairs and its rows."""
    with duckdb.connect() as connection:
        for name in INPUT_TABLES:
            path = Path(data_dir, f"{name}.parquet")
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{files}')"
            )
        result = connection.sql(sql)
        types = [
            _SPARK_TYPES.get(str(sql_type), str(sql_type).lower())
            for sql_type in result.types
        ]
        return list(zip(result.columns, types)), result.fetchall()


def _sort_key(row: tuple) -> tuple:
    non_float_key = [repr(value) for value in row if not isinstance(value, float)]
    return non_float_key, [value for value in row if isinstance(value, float)]


def _values_match(a: object, b: object) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-12)
    return a == b


def assert_same_rows(actual: list, expected: list, ordered: bool = False) -> None:
    actual, expected = [tuple(row) for row in actual], [tuple(row) for row in expected]
    if not ordered:
        actual, expected = sorted(actual, key=_sort_key), sorted(
            expected, key=_sort_key
        )
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_match, actual_row, expected_row)
        ), f"found {actual_row}, expected {expected_row}"
    assert len(actual) == len(
        expected
    ), f"found {len(actual)} rows, expected {len(expected)}"


def assert_matches_sql(
    result_df: DataFrame, data_dir: str, sql: str, ordered: bool = False
) -> None:
    expected_dtypes, expected_rows = run_sql(data_dir, sql)
    assert (
        result_df.dtypes == expected_dtypes
    ), f"found {result_df.dtypes}, expected {expected_dtypes}"
    assert_same_rows(result_df.collect(), expected_rows, ordered)
