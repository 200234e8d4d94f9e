"""Helpers for comparing a Spark result with DuckDB SQL over the same folder of tables."""

from collections import Counter
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame


def connect_duckdb(folder: str | Path) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each table in the folder."""
    connection = duckdb.connect()
    for table in Path(folder).glob("*.parquet"):
        files = table / "*.parquet" if table.is_dir() else table
        connection.read_parquet(str(files)).create_view(table.stem)
    return connection


def assert_matches_sql(result: DataFrame, sql: str, folder: str | Path) -> None:
    """Assert that `result` has the query's schema and rows, including duplicates, in any order."""
    actual = result.toArrow()
    with connect_duckdb(folder) as connection:
        expected = connection.sql(sql).to_arrow_table()
    assert _column_types(actual) == _column_types(expected)
    actual_rows = _row_counts(actual)
    expected_rows = _row_counts(expected)
    assert not list(actual_rows - expected_rows)[:3], "rows that should not be there"
    assert not list(expected_rows - actual_rows)[:3], "rows that are missing"


def _column_types(table: pa.Table) -> list[tuple[str, pa.DataType]]:
    return [(field.name, field.type) for field in table.schema]


def _row_counts(table: pa.Table) -> Counter:
    return Counter(zip(*(column.to_pylist() for column in table.columns)))
