"""Helpers for comparing a job's output with a reference SQL query over the same files."""

from __future__ import annotations

import math
from datetime import datetime, timezone
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame


def run_sql(source: str, query: str) -> pa.Table:
    """Run a DuckDB query against the tables in a source folder."""
    with duckdb.connect() as conn:
        conn.execute("SET TimeZone = 'UTC'")
        for path in Path(source).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            conn.read_parquet(str(files)).create_view(path.stem)
        return conn.sql(query).to_arrow_table()


def assert_matches_sql(result: pa.Table | DataFrame, source: str, query: str) -> None:
    """Assert that the result is non-empty and has the query's schema and rows, in any row order."""
    actual = _as_arrow(result)
    expected = run_sql(source, query)
    assert actual.column_names == expected.column_names
    assert list(map(_normalize_type, actual.schema.types)) == list(
        map(_normalize_type, expected.schema.types)
    )
    assert_same_rows(actual, expected)
    assert expected.num_rows > 0, "two empty results prove nothing"


def assert_same_rows(
    actual: pa.Table | DataFrame, expected: pa.Table | DataFrame
) -> None:
    """Assert that the rows match, ignoring order and allowing for floating-point error."""
    actual_rows = _sorted_rows(actual)
    expected_rows = _sorted_rows(expected)
    for got, wanted in zip(actual_rows, expected_rows):
        assert all(map(_values_match, got, wanted)), f"got {got}, expected {wanted}"
    assert len(actual_rows) == len(expected_rows)


def _as_arrow(table: pa.Table | DataFrame) -> pa.Table:
    return table.toArrow() if isinstance(table, DataFrame) else table


def _normalize_type(arrow_type: pa.DataType) -> str:
    if pa.types.is_timestamp(arrow_type):
        return "instant" if arrow_type.tz else "clock time"
    return str(arrow_type)


def _values_match(got: object, wanted: object) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-15)
    return got == wanted


def _sorted_rows(table: pa.Table | DataFrame) -> list[tuple]:
    table = _as_arrow(table)
    rows = [tuple(map(_to_utc, row.values())) for row in table.to_pylist()]
    # Sort by floating-point columns last so rounding errors cannot reorder otherwise distinct rows.
    column_order = sorted(
        range(table.num_columns), key=lambda i: pa.types.is_floating(table[i].type)
    )
    return sorted(
        rows, key=lambda row: [(row[i] is not None, row[i]) for i in column_order]
    )


def _to_utc(value: object) -> object:
    is_tz_aware = isinstance(value, datetime) and value.tzinfo is not None
    return value.astimezone(timezone.utc) if is_tz_aware else value
