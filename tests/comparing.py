"""Helpers for comparing query results with each other and with the reference SQL."""

import math
from pathlib import Path

import duckdb

from reviewmart.plain_sql import load_statement

INPUT_TABLES = (
    "game_reviews",
    "game_catalog",
    "review_feed",
    "catalog_feed",
    "review_csv",
    "catalog_csv",
)

_SPARK_TYPES = {
    "BIGINT": "bigint",
    "INTEGER": "int",
    "DOUBLE": "double",
    "BOOLEAN": "boolean",
    "VARCHAR": "string",
    "VARCHAR[]": "array<string>",
    "DATE": "date",
    "TIMESTAMP": "timestamp_ntz",
}


def connect_duckdb(data_dir) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB connection with a view for each input table in ``data_dir``."""
    connection = duckdb.connect()
    for table in INPUT_TABLES:
        path = Path(data_dir, f"{table}.parquet")
        connection.execute(
            f"CREATE VIEW {table} AS FROM '{path / '*.parquet' if path.is_dir() else path}'"
        )
    return connection


def run_reference_sql(
    data_dir, statement_name: str, query: str = "FROM result"
) -> list[tuple]:
    """Return the rows of the named reference SQL statement, or of a query over it as the ``result`` CTE."""
    return (
        connect_duckdb(data_dir)
        .sql(f"WITH result AS ({load_statement(statement_name)}) {query}")
        .fetchall()
    )


def collect_sorted_rows(df, *columns: str) -> list[tuple]:
    """Collect a DataFrame's rows as sorted tuples."""
    return _sort_rows((df.select(*columns) if columns else df).collect())


def assert_same_rows(actual, expected, tolerance: float = 1e-9) -> None:
    """Assert that rows are equal in any order, with a tolerance on doubles because summation order varies."""
    actual = _sort_rows(actual)
    expected = _sort_rows(expected)
    for left, right in zip(actual, expected):
        assert all(
            _values_equal(a, b, tolerance) for a, b in zip(left, right, strict=True)
        ), f"{left} != {right}"
    assert len(actual) == len(expected)


def assert_matches_reference_sql(df, data_dir, statement_name: str) -> None:
    """Assert that a DataFrame has the same columns, types and rows as the named reference SQL statement."""
    connection = connect_duckdb(data_dir)
    expected = connection.sql(load_statement(statement_name))
    assert df.dtypes == [
        (name, _SPARK_TYPES[str(dtype)])
        for name, dtype in zip(expected.columns, expected.types)
    ]
    assert_same_rows(df.collect(), expected.fetchall())


def _values_equal(left, right, tolerance: float) -> bool:
    if isinstance(left, float) and isinstance(right, int | float):
        return math.isclose(left, right, rel_tol=tolerance, abs_tol=tolerance)
    return left == right


def _sort_rows(rows) -> list[tuple]:
    return sorted(
        map(tuple, rows), key=lambda row: [(value is not None, value) for value in row]
    )
