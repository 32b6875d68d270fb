"""Compare Spark results with expected rows or DuckDB results, ignoring row order."""

import functools
import math

import duckdb
import pyarrow as pa

from signalbox.sources.tables import SCHEMAS


def rows(result):
    """Collect a DataFrame or Arrow table as sorted tuples, with timestamps in naive UTC."""
    return _sort_rows(
        zip(*(column.to_pylist() for column in _to_normalized_arrow(result).columns))
    )


def assert_rows(result, expected, tolerance=1e-7):
    """Assert that the result has exactly the expected rows, within a floating-point tolerance."""
    actual = rows(result)
    expected = (
        _sort_rows(expected) if isinstance(expected, (list, set)) else rows(expected)
    )
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(
            expected_row
        ), f"{actual_row} is not shaped like {expected_row}"
        assert all(
            _values_match(a, b, tolerance) for a, b in zip(actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def assert_matches_sql(result, sql, data_dir):
    """Assert that column names, types and rows match a DuckDB query over the same tables."""
    actual = _to_normalized_arrow(result)
    expected = _to_normalized_arrow(run_sql(sql, data_dir))
    assert actual.schema.names == expected.schema.names
    assert (
        actual.schema.types == expected.schema.types
    ), f"{actual.schema} != {expected.schema}"
    assert_rows(actual, expected, tolerance=1e-6)


def run_sql(sql, data_dir):
    """Run a DuckDB query over the tables in ``data_dir`` and return an Arrow table."""
    return pa.table(_connect_duckdb(str(data_dir)).sql(sql).arrow())


def get_final_plan(df):
    """Execute a DataFrame and return the final physical plan after adaptive query execution."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def to_naive_utc(column):
    """Convert an Arrow timestamp column to naive UTC; return other columns unchanged."""
    return (
        column.cast(pa.timestamp("us"))
        if pa.types.is_timestamp(column.type)
        else column
    )


@functools.cache
def _connect_duckdb(data_dir):
    connection = duckdb.connect()
    for name in SCHEMAS:
        connection.sql(
            f"CREATE VIEW {name} AS FROM read_parquet('{data_dir}/{name}.parquet')"
        )
    return connection


def _to_normalized_arrow(result):
    table = result if isinstance(result, pa.Table) else result.toArrow()
    return pa.table(list(map(to_naive_utc, table.columns)), names=table.column_names)


def _sort_rows(records):
    def sort_key(row):
        non_floats = [repr(value) for value in row if not isinstance(value, float)]
        return non_floats, [
            f"{value + 0.0:.5e}" for value in row if isinstance(value, float)
        ]

    return sorted(map(tuple, records), key=sort_key)


def _values_match(a, b, tolerance):
    if isinstance(a, float) and isinstance(b, float):
        both_nan = math.isnan(a) and math.isnan(b)
        return both_nan or math.isclose(a, b, rel_tol=1e-11, abs_tol=tolerance)
    return a == b
