"""Comparing results with DuckDB's over the same archive."""

import math
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from tests.support import row_order, collect_sorted_rows


def query_archive(archive: Path, sql: str) -> duckdb.DuckDBPyRelation:
    connection = duckdb.connect()
    for table in archive.glob("*.parquet"):
        connection.execute(f"CREATE VIEW {table.stem} AS FROM '{table}'")
    return connection.sql(sql)


def _values_match(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        both_nan = math.isnan(left) and math.isnan(right)
        return both_nan or math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
    return type(left) is type(right) and left == right


def assert_matches_sql(frame: DataFrame, archive: Path, sql: str) -> None:
    expected = query_archive(archive, sql)
    assert frame.columns == expected.columns
    actual_rows = collect_sorted_rows(frame)
    expected_rows = sorted(expected.fetchall(), key=row_order)
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} != {len(expected_rows)}"
    for actual, wanted in zip(actual_rows, expected_rows):
        assert all(map(_values_match, actual, wanted)), f"{actual} != {wanted}"
