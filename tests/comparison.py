"""Helpers for comparing a DataFrame with the result of a DuckDB query over the same tables."""

import os
from collections import Counter
from math import isclose
from pathlib import Path

import duckdb
import pytest
from pyspark.sql import DataFrame

# Maps DuckDB type names to Spark type names.
_SPARK_TYPES = {
    "BOOLEAN": "boolean",
    "INTEGER": "int",
    "BIGINT": "bigint",
    "HUGEINT": "bigint",
    "DOUBLE": "double",
    "VARCHAR": "string",
    "DATE": "date",
    "TIMESTAMP": "timestamp_ntz",
}


def data_folder(name: str) -> str:
    """Return the path of the named dataset under ``TEST_DATA_DIR``."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / name)


def run_sql(sql: str, data_dir: str) -> tuple[list[tuple[str, str]], list[tuple]]:
    """Run ``sql`` in DuckDB and return its (column name, Spark type) pairs and rows."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.execute(
                f"CREATE VIEW {path.stem} AS FROM read_parquet('{path}')"
            )
        result = connection.sql(sql)
        types = [_SPARK_TYPES.get(str(dtype), str(dtype)) for dtype in result.types]
        return list(zip(result.columns, types, strict=True)), result.fetchall()


def assert_matches_sql(actual: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that ``actual`` matches the SQL result in schema and rows, ignoring row order."""
    columns, expected = run_sql(sql, data_dir)
    assert actual.dtypes == columns
    assert_same_rows(actual, expected)


def assert_same_rows(actual: DataFrame | list, expected: DataFrame | list) -> None:
    """Assert that the rows are equal as multisets. Doubles use a relative tolerance of 1e-12."""
    actual_counts = _row_counts(actual)
    expected_counts = _row_counts(expected)
    extra = sorted(
        (actual_counts - expected_counts).elements(), key=_non_float_sort_key
    )
    missing = sorted(
        (expected_counts - actual_counts).elements(), key=_non_float_sort_key
    )
    assert len(extra) == len(missing) and all(
        map(_rows_almost_equal, extra, missing)
    ), (
        f"{len(extra)} surplus rows such as {extra[:3]}; "
        f"{len(missing)} missing rows such as {missing[:3]}"
    )


def _row_counts(rows: DataFrame | list) -> Counter:
    return Counter(map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows))


def _non_float_sort_key(row: tuple) -> str:
    return repr([value for value in row if not isinstance(value, float)])


def _rows_almost_equal(left: tuple, right: tuple) -> bool:
    return all(
        a == b
        or (
            isinstance(a, float)
            and isinstance(b, float)
            and isclose(a, b, rel_tol=1e-12)
        )
        for a, b in zip(left, right, strict=True)
    )
