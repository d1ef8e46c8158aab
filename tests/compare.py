"""Helpers for comparing Spark results against reference SQL run in DuckDB."""

from __future__ import annotations

import datetime as dt
import math

import duckdb
from pyspark.sql import DataFrame

from claimflow.sources.dataset import TABLE_SCHEMAS, input_path
from claimflow.specs import expected_sql

SPARK_TYPES = {"VARCHAR": "string", "INTEGER": "int", "VARCHAR[]": "array<string>"}


def run_sql(sql: str, data_dir: str) -> tuple[list[tuple[str, str]], list[tuple]]:
    """Run `sql` in DuckDB over the tables in `data_dir` and return its (column, Spark type) pairs and rows."""
    with duckdb.connect() as connection:
        for table in TABLE_SCHEMAS:
            connection.execute(
                f"CREATE VIEW {table} AS SELECT * FROM '{input_path(data_dir, table)}'"
            )
        result = connection.sql(sql)
        types = (
            SPARK_TYPES.get(str(dtype), str(dtype).lower()) for dtype in result.types
        )
        return list(zip(result.columns, types, strict=True)), result.fetchall()


def expected_records(query_name: str, data_dir: str) -> list[dict]:
    columns, rows = run_sql(expected_sql(query_name), data_dir)
    return [
        dict(zip((column for column, _ in columns), row, strict=True)) for row in rows
    ]


def assert_matches_sql(result_df: DataFrame, query_name: str, data_dir: str) -> None:
    expected_dtypes, expected_rows = run_sql(expected_sql(query_name), data_dir)
    assert result_df.dtypes == expected_dtypes
    assert_same_rows(result_df, expected_rows)


def assert_same_rows(actual: DataFrame | list, expected: DataFrame | list) -> None:
    """Assert that the rows match in any order, comparing doubles with a tolerance to allow for summation order."""
    actual = collect_rows(actual)
    expected = collect_rows(expected)
    for found, wanted in zip(actual, expected, strict=False):
        assert len(found) == len(wanted) and all(
            map(_values_match, found, wanted)
        ), f"found {found}, expected {wanted}"
    assert len(actual) == len(
        expected
    ), f"found {len(actual)} rows, expected {len(expected)}"


def collect_columns(df: DataFrame, *columns: str) -> list:
    """Collect one column as sorted values, or multiple columns as sorted tuples."""
    rows = collect_rows(df.select(*columns))
    return rows if len(columns) > 1 else [value for (value,) in rows]


def collect_rows(rows: DataFrame | list) -> list[tuple]:
    """Collect rows as sorted tuples, normalizing timestamps to naive UTC."""
    if isinstance(rows, DataFrame):
        rows = zip(
            *(column.to_pylist() for column in rows.toArrow().columns), strict=True
        )
    return sorted((tuple(map(_normalize_value, row)) for row in rows), key=_sort_key)


def physical_plan(df: DataFrame) -> str:
    """Return the formatted physical plan. This is the final adaptive plan if `df` has been collected."""
    return df.sparkSession._jvm.PythonSQLUtils.explainString(
        df._jdf.queryExecution(), "formatted"
    )


def _normalize_value(value):
    if isinstance(value, dt.datetime) and value.tzinfo:
        return value.astimezone(dt.UTC).replace(tzinfo=None)
    return value


def _sort_key(row: tuple) -> tuple:
    """Sort nulls first and use doubles only as tiebreakers, so rounding cannot reorder otherwise distinct rows."""
    exact_key = [
        (value is not None, 0 if value is None or isinstance(value, float) else value)
        for value in row
    ]
    return exact_key, [value for value in row if isinstance(value, float)]


def _values_match(found, wanted) -> bool:
    if isinstance(found, float) and isinstance(wanted, float):
        return math.isclose(found, wanted, rel_tol=1e-9, abs_tol=1e-12)
    return found == wanted
