import math
from pathlib import Path

import duckdb

from cellwave.plain_sql import get_query_sql

_SPARK_TYPES = {"VARCHAR": "string", "INTEGER": "int", "TIMESTAMP": "timestamp_ntz"}


def connect_duckdb(data_dir):
    """Open an in-process DuckDB connection with a view for each Parquet table in ``data_dir``."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        parquet_path = path / "*.parquet" if path.is_dir() else path
        connection.read_parquet(str(parquet_path)).create_view(path.stem)
    return connection


def assert_matches_sql(df, query_name, data_dir):
    connection = connect_duckdb(data_dir)
    expected = connection.sql(get_query_sql(query_name))
    expected_types = [
        _SPARK_TYPES.get(str(dtype), str(dtype).lower()) for dtype in expected.types
    ]
    assert df.dtypes == list(zip(expected.columns, expected_types))
    assert_same_rows(df, expected.fetchall())


def assert_same_rows(actual, expected):
    """Assert that rows match in any order, with a float tolerance to allow for summation order."""
    actual, expected = (
        sorted(_to_tuples(rows), key=_row_sort_key) for rows in (actual, expected)
    )
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def _to_tuples(rows):
    return map(tuple, rows.collect() if hasattr(rows, "collect") else rows)


def _row_sort_key(row):
    non_numeric_key = [
        "" if isinstance(value, int | float) else repr(value) for value in row
    ]
    return non_numeric_key, [value for value in row if isinstance(value, int | float)]


def _values_match(a, b):
    if isinstance(a, float) and isinstance(b, int | float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-7)
    return a == b
