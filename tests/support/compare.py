"""Helpers for order-insensitive comparison of query results."""

import math
from pathlib import Path

import duckdb

from sectorscope.plans.sql import statement, with_shared_ctes


def run_duckdb_query(data_dir, sql):
    """Run a DuckDB query over the Parquet tables in `data_dir` and return an Arrow table."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(path.stem)
        return connection.sql(sql).to_arrow_table()


def query_with_shared_ctes(data_dir, query):
    """Run a query that may reference the shared CTEs (`facts`, `stakes`, etc.) and return row tuples."""
    return to_tuples(run_duckdb_query(data_dir, with_shared_ctes(query)))


def to_tuples(table):
    """Convert a DataFrame or an Arrow table to a list of row tuples."""
    return list(zip(*(column.to_pylist() for column in _to_arrow(table).columns)))


def assert_rows_equal(actual, expected):
    """Assert that the rows match, ignoring order and allowing a small floating-point tolerance."""
    actual, expected = (
        sorted(map(tuple, rows), key=_sort_key) for rows in (actual, expected)
    )
    for got, wanted in zip(actual, expected):
        assert len(got) == len(wanted) and all(
            map(_values_equal, got, wanted)
        ), f"got {got}, expected {wanted}"
    assert len(actual) == len(
        expected
    ), f"got {len(actual)} rows, expected {len(expected)}"


def assert_frame_equal(df, expected):
    assert_rows_equal(to_tuples(df), expected)


def assert_matches_reference_sql(result, job_name, data_dir):
    """Assert that the schema and rows match the job's reference SQL, ignoring surrogate ID columns."""
    expected = run_duckdb_query(data_dir, statement(job_name))
    result_table = _to_arrow(result)
    actual = result_table.select(
        [
            name
            for name in result_table.column_names
            if name not in ("id", "lowest_deleted_id")
        ]
    )
    assert (actual.schema.names, actual.schema.types) == (
        expected.schema.names,
        expected.schema.types,
    )
    assert_rows_equal(to_tuples(actual), to_tuples(expected))


def _to_arrow(table):
    return table.toArrow() if hasattr(table, "toArrow") else table


def _sort_key(row):
    non_float_values = [str(value) for value in row if not isinstance(value, float)]
    return non_float_values, [value for value in row if isinstance(value, float)]


def _values_equal(got, wanted):
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-10, abs_tol=1e-13)
    return got == wanted
