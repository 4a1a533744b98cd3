"""Compare query results as multisets of rows, ignoring order and allowing a floating-point tolerance."""

import contextlib
import io
import math
from collections.abc import Iterable, Sequence

import duckdb
from pyspark.sql import DataFrame

from flowsieve.sources.dataset import TABLE_SCHEMAS, table_path

# Reference SQL cannot reproduce wall-clock timestamps or the whitespace in a serialized payload.
UNCOMPARED_COLUMNS = {"processing_time", "payload"}


def collect_dicts(df: DataFrame) -> list[dict]:
    """Collect rows as dictionaries, with timestamps in UTC regardless of the system time zone."""
    return df.toArrow().to_pylist()


def collect_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    return [
        tuple(row.values())
        for row in collect_dicts(df.select(*columns) if columns else df)
    ]


def _sort_key(row: Sequence) -> tuple:
    exact_keys, float_keys = [], []
    for value in row:
        for item in value if isinstance(value, list) else [value]:
            if isinstance(item, float):
                float_keys.append(f"{item + 0.0:.6e}")
            else:
                exact_keys.append(
                    repr(item.timestamp() if hasattr(item, "timestamp") else item)
                )
    return exact_keys, float_keys


def _values_match(left, right) -> bool:
    if isinstance(left, list | tuple) and isinstance(right, list | tuple):
        return len(left) == len(right) and all(map(_values_match, left, right))
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-8, abs_tol=1e-9) or (
            math.isnan(left) and math.isnan(right)
        )
    return left == right and isinstance(left, float) == isinstance(right, float)


def assert_same_rows(actual: Iterable[Sequence], expected: Iterable[Sequence]) -> None:
    actual = sorted(actual, key=_sort_key)
    expected = sorted(expected, key=_sort_key)
    for left, right in zip(actual, expected, strict=False):
        assert _values_match(
            left, right
        ), f"{left} != {right} ({len(actual)} rows, {len(expected)} expected)"
    assert len(actual) == len(expected), f"{len(actual)} rows, {len(expected)} expected"


def run_sql(sql: str, data_dir: str) -> tuple[list[str], list[tuple]]:
    """Run a DuckDB query against a dataset directory and return the column names and rows."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for name in TABLE_SCHEMAS:
            connection.execute(
                f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{table_path(data_dir, name)}')"
            )
        result = connection.execute(sql)
        return [column[0] for column in result.description], result.fetchall()


def assert_matches_sql(df: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that the DataFrame and the SQL result have the same rows, columns and column order.

    The SQL may omit ``UNCOMPARED_COLUMNS``; any it omits must be non-null in the DataFrame.
    """
    sql_columns, expected = run_sql(sql, data_dir)
    omitted_columns = UNCOMPARED_COLUMNS.intersection(df.columns).difference(
        sql_columns
    )
    assert [
        name for name in df.columns if name not in omitted_columns
    ] == sql_columns, f"{df.columns} != {sql_columns}"
    actual = collect_dicts(df)
    assert all(row[name] is not None for row in actual for name in omitted_columns)
    assert_same_rows(
        [tuple(row[name] for name in sql_columns) for row in actual], expected
    )


def get_physical_plan(df: DataFrame, mode: str = "simple") -> str:
    with contextlib.redirect_stdout(io.StringIO()) as output:
        df.explain(mode)
    return output.getvalue()
