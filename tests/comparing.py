"""Compare query results against DuckDB or against expected rows computed in plain Python."""

import math
from collections.abc import Iterable
from datetime import UTC, datetime

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

from tillbook.schema import TABLE_SCHEMAS
from tillbook.sources.tables import table_path


def read_table_rows(data_dir: str, table_name: str) -> list[dict]:
    """Read an input table's rows, normalizing timestamps to naive UTC."""
    rows = pq.read_table(table_path(data_dir, table_name)).to_pylist()
    return [
        {column: _normalize_value(value) for column, value in row.items()}
        for row in rows
    ]


def run_sql(data_dir: str, sql: str) -> pa.Table:
    """Run a DuckDB query against the tables in ``data_dir`` and return the result."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for table_name in TABLE_SCHEMAS:
            connection.register(
                table_name, pq.read_table(table_path(data_dir, table_name))
            )
        return connection.sql(sql).to_arrow_table()


def collect_rows(result: DataFrame | pa.Table | Iterable[tuple]) -> list[tuple]:
    """Collect a result as tuples, preserving row order and normalizing timestamps to naive UTC."""
    if isinstance(result, DataFrame):
        result = result.toArrow()
    if isinstance(result, pa.Table):
        result = zip(*(column.to_pylist() for column in result.columns))
    return [tuple(_normalize_value(value) for value in row) for row in result]


def assert_same_rows(actual, expected) -> None:
    """Assert that rows match in any order, counting duplicates and tolerating float rounding."""
    actual_rows, expected_rows = (
        sorted(collect_rows(rows), key=_sort_key) for rows in (actual, expected)
    )
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        rows_match = len(actual_row) == len(expected_row) and all(
            map(_values_match, actual_row, expected_row)
        )
        assert rows_match, f"found {actual_row}, expected {expected_row}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"surplus: {(actual_rows[len(expected_rows):] or expected_rows[len(actual_rows):])[:3]}"


def assert_matches_sql(actual_df: DataFrame, data_dir: str, sql: str) -> None:
    """Assert that column names, types and rows match the result of the DuckDB query."""
    actual_table = actual_df.toArrow()
    expected_table = run_sql(data_dir, sql)
    assert _column_types(actual_table) == _column_types(expected_table)
    assert_same_rows(actual_table, expected_table)


def _column_types(table: pa.Table) -> list[tuple[str, str]]:
    return [(field.name, str(field.type).partition("[")[0]) for field in table.schema]


def _normalize_value(value):
    if isinstance(value, datetime) and value.tzinfo:
        return value.astimezone(UTC).replace(tzinfo=None)
    return tuple(value) if isinstance(value, list) else value


def _sort_key(row: tuple) -> tuple:
    non_floats = [repr(value) for value in row if not isinstance(value, float)]
    floats = [
        (math.isnan(v), 0 if math.isnan(v) else v) for v in row if isinstance(v, float)
    ]
    return non_floats, floats


def _values_match(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        both_nan = math.isnan(left) and math.isnan(right)
        return both_nan or math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-12)
    return type(left) is type(right) and left == right
