"""Helpers for comparing Spark results with the reference SQL definitions."""

import math
from collections import Counter
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from jobtrail.plans import definitions


def run_reference_sql(name: str, data_dir: str | Path) -> pa.Table:
    """Run the named SQL definition in DuckDB against the tables in ``data_dir``."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for table_path in Path(data_dir).glob("*.parquet"):
            file_pattern = (
                table_path / "*.parquet" if table_path.is_dir() else table_path
            )
            connection.execute(
                f"CREATE VIEW {table_path.stem} AS FROM read_parquet('{file_pattern}')"
            )
        return connection.sql(definitions.sql_for(name)).to_arrow_table()


def as_dicts(table: DataFrame | pa.Table) -> list[dict]:
    """Collect the rows as dictionaries with timezone-aware timestamps."""
    return (table.toArrow() if isinstance(table, DataFrame) else table).to_pylist()


def as_tuples(table: DataFrame | pa.Table) -> list[tuple]:
    """Collect the rows as sorted tuples, nulls first."""
    return sorted((tuple(row.values()) for row in as_dicts(table)), key=_sort_key)


def _sort_key(row: tuple) -> list:
    return [(value is not None, value) for value in _exact_match_key(row)]


def _exact_match_key(row: tuple) -> tuple:
    """Return a hashable key for the row, with floats replaced by 0.0."""
    hashable = (
        repr(value) if isinstance(value, (list, dict)) else value for value in row
    )
    return tuple(0.0 if isinstance(value, float) else value for value in hashable)


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert equal columns and rows, ignoring row order, with a relative float tolerance of 1e-9."""
    actual, expected = (
        t.toArrow() if isinstance(t, DataFrame) else t for t in (actual, expected)
    )
    assert actual.column_names == expected.column_names
    actual_rows = as_tuples(actual)
    expected_rows = as_tuples(expected)
    actual_counts = Counter(map(_exact_match_key, actual_rows))
    expected_counts = Counter(map(_exact_match_key, expected_rows))
    extra = list(actual_counts - expected_counts)
    missing = list(expected_counts - actual_counts)
    assert not (extra or missing), f"extra: {extra[:3]}, missing: {missing[:3]}"
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        assert all(
            math.isclose(actual_value, expected_value, rel_tol=1e-9, abs_tol=1e-12)
            for actual_value, expected_value in zip(actual_row, expected_row)
            if isinstance(actual_value, float)
        ), f"{actual_row} differs from {expected_row}"
