"""Helpers for comparing job results with each other and with reference SQL."""

import math
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from spikeyard.schemas import SCHEMAS
from spikeyard.sources.tables import table_path


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run DuckDB SQL with the data directory's tables registered as views."""
    with duckdb.connect() as conn:
        for name in SCHEMAS:
            path = Path(table_path(data_dir, name))
            if path.exists():
                files = path / "*.parquet" if path.is_dir() else path
                conn.execute(f"CREATE VIEW {name} AS FROM read_parquet('{files}')")
        return conn.sql(sql).to_arrow_table()


def rows_of(result: DataFrame | pa.Table) -> list[tuple]:
    """Collect a result as plain tuples, preserving row order."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    return list(zip(*(column.to_pylist() for column in table.columns)))


def _null_safe_sort_key(value):
    if isinstance(value, list):
        return (1, [_null_safe_sort_key(item) for item in value])
    if isinstance(value, float):
        return (2, 0) if math.isnan(value) else (1, float(f"{value:.9g}"))
    return (0, 0) if value is None else (1, value)


def _row_sort_key(row: tuple):
    return [_null_safe_sort_key(value) for value in row]


def _values_match(left, right, tolerance: float) -> bool:
    if isinstance(left, (list, tuple)) and isinstance(right, (list, tuple)):
        return len(left) == len(right) and all(
            _values_match(a, b, tolerance) for a, b in zip(left, right)
        )
    if isinstance(left, float) and isinstance(right, float):
        both_nan = math.isnan(left) and math.isnan(right)
        return both_nan or math.isclose(
            left, right, rel_tol=tolerance, abs_tol=tolerance
        )
    return left == right


def assert_rows(
    actual, expected, ordered: bool = False, tolerance: float = 1e-9
) -> None:
    """Assert that two results or lists of tuples have the same rows. NaNs compare equal."""
    actual_rows, expected_rows = (
        side if isinstance(side, list) else rows_of(side) for side in (actual, expected)
    )
    if not ordered:
        actual_rows = sorted(actual_rows, key=_row_sort_key)
        expected_rows = sorted(expected_rows, key=_row_sort_key)
    for i, (left, right) in enumerate(zip(actual_rows, expected_rows)):
        assert _values_match(
            left, right, tolerance
        ), f"row {i}: got {left}, expected {right}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"got {len(actual_rows)} rows, expected {len(expected_rows)}"


def _normalize_type(data_type: pa.DataType) -> str:
    if pa.types.is_list(data_type):
        return f"list of {_normalize_type(data_type.value_type)}"
    return "timestamp" if pa.types.is_timestamp(data_type) else str(data_type)


def assert_matches_sql(
    result: DataFrame,
    sql: str,
    data_dir: str,
    ordered: bool = False,
    tolerance: float = 1e-9,
) -> None:
    """Assert that a result's column names, types and rows match the DuckDB query result."""
    actual = result.toArrow()
    expected = run_sql(sql, data_dir)
    actual_schema, expected_schema = (
        [(field.name, _normalize_type(field.type)) for field in table.schema]
        for table in (actual, expected)
    )
    assert (
        actual_schema == expected_schema
    ), f"got columns {actual_schema}, expected {expected_schema}"
    assert_rows(actual, expected, ordered, tolerance)
