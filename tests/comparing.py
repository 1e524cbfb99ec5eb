"""Helpers for comparing Spark results with each other or with DuckDB SQL, ignoring row order."""

import math
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

_DUCKDB_TYPES = {
    "string": "VARCHAR",
    "array<string>": "VARCHAR[]",
    "int": "INTEGER",
    "timestamp_ntz": "TIMESTAMP",
}


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB connection with a view for each Parquet table in ``data_dir``."""
    conn = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        files = f"{path}/*.parquet" if path.is_dir() else str(path)
        conn.read_parquet(files).create_view(path.stem)
    return conn


def list_data_files(warehouse, *tables) -> set[Path]:
    """Return the Parquet files of the given tables. File names change on every rewrite."""
    return {
        path
        for table in tables
        for path in Path(warehouse.path(table)).rglob("*.parquet")
    }


def assert_same_rows(actual, expected) -> None:
    """Assert that the rows are equal as multisets, comparing floats with a small tolerance."""
    actual = _sorted_rows(actual)
    expected = _sorted_rows(expected)
    for got, wanted in zip(actual, expected):
        assert len(got) == len(wanted) and all(
            map(_values_match, got, wanted)
        ), f"{got} != {wanted}"
    assert len(actual) == len(expected)


def assert_matches_sql(result: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that ``result`` has the same schema and rows as ``sql`` run against ``data_dir``."""
    with connect_duckdb(data_dir) as conn:
        expected = conn.sql(sql)
        assert [
            (name, _DUCKDB_TYPES.get(dtype, dtype.upper()))
            for name, dtype in result.dtypes
        ] == [
            (name, str(dtype)) for name, dtype in zip(expected.columns, expected.types)
        ]
        assert_same_rows(result, expected.fetchall())


def _sorted_rows(rows) -> list[tuple]:
    def sort_key(row: tuple) -> list[str]:
        return [
            f"{value:.6g}" if isinstance(value, float) else repr(value) for value in row
        ]

    return sorted(
        map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows),
        key=sort_key,
    )


def _values_match(got, wanted) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-12)
    return got == wanted
