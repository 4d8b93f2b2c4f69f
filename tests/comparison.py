"""Helpers for comparing Spark results with DuckDB results or hand-computed rows."""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterable
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_type


def run_sql(query: str, data_dir: str | Path) -> pa.Table:
    """Run a query in DuckDB, with each Parquet table in `data_dir` registered as a view."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for path in Path(data_dir).glob("*.parquet"):
            source = path / "*.parquet" if path.is_dir() else path
            connection.read_parquet(str(source)).create_view(path.stem)
        return pa.table(connection.sql(query))


def to_tuples(table: DataFrame | pa.Table) -> list[tuple]:
    """Collect a table's rows as plain tuples."""
    table = table.toArrow() if isinstance(table, DataFrame) else table
    return list(zip(*(column.to_pylist() for column in table.columns)))


def _to_hashable(value: object) -> object:
    return tuple(map(_to_hashable, value)) if isinstance(value, list | tuple) else value


def _is_close(actual: object, expected: object) -> bool:
    if isinstance(actual, tuple) and isinstance(expected, tuple):
        return len(actual) == len(expected) and all(map(_is_close, actual, expected))
    if isinstance(actual, float) and isinstance(expected, int | float):
        return math.isclose(actual, expected, rel_tol=1e-10, abs_tol=1e-11)
    return actual == expected


def _sort_key(row: tuple) -> tuple:
    numbers = [float(f"{cell:.7g}") for cell in row if isinstance(cell, int | float)]
    return repr([0 if isinstance(cell, int | float) else cell for cell in row]), numbers


def assert_rows(actual: DataFrame | pa.Table, expected: Iterable[tuple]) -> None:
    """Assert that rows match in any order, including duplicates, with doubles equal to 10 digits."""
    actual_counts = Counter(map(_to_hashable, to_tuples(actual)))
    expected_counts = Counter(map(_to_hashable, expected))
    extra = sorted((actual_counts - expected_counts).elements(), key=_sort_key)
    missing = sorted((expected_counts - actual_counts).elements(), key=_sort_key)
    mismatches = [pair for pair in zip(extra, missing) if not _is_close(*pair)]
    assert len(extra) == len(
        missing
    ), f"unexpected: {extra[:5]}, missing: {missing[:5]}"
    assert (
        not mismatches
    ), f"{len(mismatches)} rows differ, as (actual, expected): {mismatches[:5]}"


def build_cell_diff_sql(old_query: str, new_query: str, join_key: str) -> str:
    """Build SQL that diffs the `value` column of two queries, joined on `join_key`."""
    return f"""
        SELECT {join_key}, o.value AS old_value, n.value AS new_value,
               CASE WHEN o.label IS NULL THEN 'added' WHEN n.label IS NULL THEN 'removed'
                    WHEN o.value IS DISTINCT FROM n.value THEN 'changed' ELSE 'same' END AS change
        FROM ({old_query}) o FULL JOIN ({new_query}) n USING ({join_key})
    """


def assert_matches_sql(result: DataFrame, query: str, data_dir: str | Path) -> None:
    """Assert that a DataFrame has the same columns, types and rows as a DuckDB query result."""
    expected = run_sql(query, data_dir)
    expected_dtypes = [
        (field.name, from_arrow_type(field.type).simpleString())
        for field in expected.schema
    ]
    assert result.dtypes == expected_dtypes, f"{result.dtypes} != {expected_dtypes}"
    assert_rows(result, to_tuples(expected))
