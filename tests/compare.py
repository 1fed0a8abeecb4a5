"""Helpers for running SQL in DuckDB and comparing results regardless of row order."""

import math
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from kerbside.schema import TABLE_SCHEMAS


def run_sql(data_dir: str, sql: str) -> pa.Table:
    with duckdb.connect() as conn:
        for name in TABLE_SCHEMAS:
            path = Path(data_dir, f"{name}.parquet")
            files = path / "*.parquet" if path.is_dir() else path
            conn.execute(f"CREATE VIEW {name} AS SELECT * FROM '{files}'")
        return pa.table(conn.sql(sql))


def sql_rows(data_dir: str, sql: str) -> list[dict]:
    return run_sql(data_dir, sql).to_pylist()


def _sort_key(value) -> str:
    if isinstance(value, dict):
        return _sort_key(list(value.values()))
    if isinstance(value, list | tuple):
        return repr([_sort_key(item) for item in value])
    return f"{value:.6g}" if isinstance(value, float) else repr(value)


def _close(actual, expected) -> bool:
    if isinstance(actual, dict) and isinstance(expected, dict):
        return _close(list(actual.items()), list(expected.items()))
    if isinstance(actual, list | tuple) and isinstance(expected, list | tuple):
        return len(actual) == len(expected) and all(map(_close, actual, expected))
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-9)
    return type(actual) is type(expected) and actual == expected


def assert_same_rows(actual: list, expected: list, source: str = "result") -> None:
    assert len(actual) == len(
        expected
    ), f"{source}: {len(actual)} rows, not {len(expected)}"
    for actual_row, expected_row in zip(
        sorted(actual, key=_sort_key), sorted(expected, key=_sort_key)
    ):
        assert _close(
            actual_row, expected_row
        ), f"{source}: {actual_row} is not {expected_row}"


def assert_matches_sql(result_df: DataFrame, data_dir: str, sql: str) -> None:
    expected = run_sql(data_dir, sql)
    assert (
        result_df.columns == expected.column_names
    ), f"{result_df.columns} are the wrong columns"
    assert_same_rows(result_df.toArrow().to_pylist(), expected.to_pylist(), data_dir)
