"""Helpers for comparing a Spark result with a query's reference SQL, run on DuckDB."""

import math
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from tillbook.sources.tables import TABLE_SCHEMAS


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each source table."""
    connection = duckdb.connect()
    for name in TABLE_SCHEMAS:
        path = Path(data_dir, f"{name}.parquet")
        connection.read_parquet(
            str(path / "*.parquet" if path.is_dir() else path)
        ).to_view(name)
    return connection


def assert_matches_sql(result: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that columns, types and rows match, ignoring row order. Floats use a tolerance."""
    actual = result.toArrow()
    expected = connect_duckdb(data_dir).sql(sql).to_arrow_table()
    assert _get_column_types(actual) == _get_column_types(expected)
    assert actual.num_rows == expected.num_rows
    for actual_row, expected_row in zip(_sorted_rows(actual), _sorted_rows(expected)):
        assert all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} is not {expected_row}"


def _get_column_types(table: pa.Table) -> list[tuple[str, pa.DataType]]:
    return [(column.name, column.type) for column in table.schema]


def _sorted_rows(table: pa.Table) -> list[tuple]:
    sort_columns = sorted(
        table.schema, key=lambda column: pa.types.is_floating(column.type)
    )
    table = table.sort_by([(column.name, "ascending") for column in sort_columns])
    return list(zip(*(column.to_pylist() for column in table.columns)))


def _values_match(found: object, expected: object) -> bool:
    if isinstance(found, float) and isinstance(expected, float):
        return math.isclose(found, expected, rel_tol=1e-11, abs_tol=1e-11)
    return found == expected
