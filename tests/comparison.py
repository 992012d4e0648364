"""Helpers for inspecting Spark results and comparing them against reference SQL queries."""

import io
from collections import Counter
from collections.abc import Callable, Iterable
from contextlib import redirect_stdout
from pathlib import Path

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql import Column, DataFrame, SparkSession


def run_sql(data_dir: str, sql: str) -> pa.Table:
    """Run a query in DuckDB, with the Parquet tables in ``data_dir`` registered as views."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.read_parquet(str(files)).to_view(path.stem)
        return pa.table(connection.sql(sql))


def evaluate_column_function(
    spark: SparkSession, function: Callable[[Column], Column], texts: Iterable
) -> dict:
    """Apply a column function to each string and return a mapping of input to output."""
    df = spark.createDataFrame(pa.table({"text": pa.array(list(texts), pa.string())}))
    return dict(df.select("text", function(df["text"])).collect())


def get_physical_plan(result: DataFrame) -> str:
    """Return the DataFrame's physical plan as a string."""
    with redirect_stdout(io.StringIO()) as stdout:
        result.explain()
    return stdout.getvalue()


def collect_sorted(result: DataFrame | pa.Table) -> list[tuple]:
    """Collect the rows as a sorted list of tuples."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    return sort_rows(zip(*(column.to_pylist() for column in table.columns)))


def sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    """Sort rows with nulls first, ignoring floating-point values."""
    return sorted(
        rows,
        key=lambda row: [(value is not None, value) for value in _mask_floats(row)],
    )


def assert_same_result(actual: DataFrame, expected: pa.Table) -> None:
    """Assert that column names, types and rows match, using a relative tolerance for floats."""
    actual_table = actual.toArrow()
    assert actual_table.schema.names == expected.schema.names
    assert actual_table.schema.types == expected.schema.types
    actual_rows = collect_sorted(actual_table)
    expected_rows = collect_sorted(expected)
    actual_counts = Counter(map(_mask_floats, actual_rows))
    expected_counts = Counter(map(_mask_floats, expected_rows))
    extra = list(actual_counts - expected_counts)
    missing = list(expected_counts - actual_counts)
    assert not (
        extra or missing
    ), f"surplus rows: {extra[:3]}, lacking rows: {missing[:3]}"
    for row, expected_row in zip(actual_rows, expected_rows):
        assert row == expected_row or _extract_floats(row) == pytest.approx(
            _extract_floats(expected_row), rel=1e-9
        )


def _mask_floats(row: tuple) -> tuple:
    return tuple(0.0 if isinstance(value, float) else value for value in row)


def _extract_floats(row: tuple) -> list[float]:
    return [value for value in row if isinstance(value, float)]
