"""Helpers for comparing Spark results against DuckDB reference results."""

from __future__ import annotations

import math
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
import pyarrow as pa
import pytest
from pyspark import Accumulator
from pyspark.sql import DataFrame

from careledger.queries import sql


def run_sql(data_dir: str, statement: str) -> pa.Table:
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for path in Path(data_dir).glob("*.parquet"):
            pattern = path / "*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM '{pattern}'")
        return connection.sql(statement).to_arrow_table()


def run_reference_query(data_dir: str, query_name: str) -> pa.Table:
    return run_sql(data_dir, sql.statement(query_name))


def _sort_rows(rows: Iterable[Sequence]) -> list[Sequence]:
    """Sort by non-float values first so that floating-point error cannot misalign the compared rows."""

    def sort_key(row: Sequence) -> tuple:
        exact_values = [
            str(value)
            for value in row
            if value is not None and not isinstance(value, float)
        ]
        return exact_values, [value for value in row if isinstance(value, float)]

    return sorted(rows, key=sort_key)


def _values_equal(left: object, right: object, tolerance: float) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-11, abs_tol=tolerance)
    return left == right and type(left) is type(right)


def assert_same_table(
    actual: DataFrame | pa.Table, expected: pa.Table, tolerance: float = 1e-9
) -> None:
    """Assert that columns and rows match, ignoring row order. Doubles may differ by `tolerance`."""
    actual = actual.toArrow() if isinstance(actual, DataFrame) else actual
    assert actual.column_names == expected.column_names
    assert actual.num_rows == expected.num_rows
    actual_rows, expected_rows = (
        _sort_rows(zip(*table.to_pydict().values())) for table in (actual, expected)
    )
    for left, right in zip(actual_rows, expected_rows):
        mismatched_columns = [
            name
            for name, a, b in zip(actual.column_names, left, right)
            if not _values_equal(a, b, tolerance)
        ]
        assert (
            not mismatched_columns
        ), f"{mismatched_columns} differ:\n  found  {left}\n  wanted {right}"


def assert_rows(actual: DataFrame, *expected: Sequence) -> None:
    """Assert that `actual`, sorted by all columns with nulls first, equals `expected`. Doubles may differ slightly."""
    actual_rows = zip(*actual.orderBy(*actual.columns).toArrow().to_pydict().values())
    assert list(actual_rows) == [
        tuple(pytest.approx(x) if isinstance(x, float) else x for x in row)
        for row in expected
    ]


def with_row_counter(df: DataFrame) -> tuple[DataFrame, Accumulator]:
    """Return a DataFrame with the same rows and an accumulator that counts the rows read from it."""
    rows_read = df.sparkSession.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(batch.num_rows)
            yield batch

    return df.mapInArrow(count_rows, df.schema), rows_read
