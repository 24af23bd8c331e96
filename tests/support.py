"""Test helpers for comparing results, querying inputs with DuckDB and simulating job failures."""

import json
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from importlib import import_module
from unittest.mock import patch

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from syncwatch.queries.catalog import QUERIES
from syncwatch.sources.inputs import INPUT_SCHEMAS
from syncwatch.sources.store import Table

# DuckDB reference SQL by query name, for the queries that define it.
REFERENCE_SQL = {
    name: sql
    for name, query in QUERIES.items()
    if (sql := getattr(import_module(f"{query.__module__}_sql"), name.upper(), None))
}


class SimulatedJobFailure(Exception):
    """Raised to simulate a job failing partway through."""


def fail_before_write(table_name: str):
    """Return a context manager that makes jobs fail just before writing the given table."""
    original_save = Table._save

    def save_or_fail(table, *args):
        if table.path.endswith(f"/{table_name}"):
            raise SimulatedJobFailure(table_name)
        original_save(table, *args)

    return patch.object(Table, "_save", save_or_fail)


@contextmanager
def running_queries(spark, folder, names):
    """Run the queries concurrently, since a small query leaves most cores idle.

    Yields a function that waits for the named query and returns its DataFrame and Arrow table.
    """

    def run_query(name):
        result_df = QUERIES[name](spark, str(folder))
        return result_df, result_df.toArrow()

    pool = ThreadPoolExecutor(5)
    futures = {name: pool.submit(run_query, name) for name in names}
    try:
        yield lambda name: futures[name].result()
    finally:
        pool.shutdown(cancel_futures=True)


def run_sql(folder, sql: str) -> pa.Table:
    """Run a DuckDB query against the input tables in the folder and return the result."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for name in INPUT_SCHEMAS:
            connection.execute(f"CREATE VIEW {name} AS FROM '{folder}/{name}.parquet'")
        return connection.sql(sql).to_arrow_table()


def rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as sorted tuples, with timestamps in UTC."""
    selected_df = df.select(*columns) if columns else df
    collected = [tuple(row.values()) for row in selected_df.toArrow().to_pylist()]
    return sorted(
        collected, key=lambda row: [(value is not None, value) for value in row]
    )


def get_single_row(df: DataFrame) -> dict:
    """Return the only row of the DataFrame as a dict."""
    (row,) = df.toArrow().to_pylist()
    return row


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that two results have the same columns and rows, ignoring row order.

    Floats are compared with a tolerance, and the `details` column is compared as parsed JSON.
    """
    actual, expected = (
        t.toArrow() if isinstance(t, DataFrame) else t for t in (actual, expected)
    )
    assert actual.column_names == expected.column_names
    assert len(actual) == len(expected)
    sort_keys = [
        (field.name, "ascending")
        for field in actual.schema
        if not (pa.types.is_floating(field.type) or pa.types.is_nested(field.type))
        and field.name != "details"
    ]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    for name in actual.column_names:
        actual_col = actual[name]
        expected_col = expected[name]
        if pa.types.is_floating(actual_col.type):
            assert (
                actual_col.is_null().to_pylist() == expected_col.is_null().to_pylist()
            ), name
            np.testing.assert_allclose(
                actual_col, expected_col, rtol=1e-9, atol=2e-9, err_msg=name
            )
            continue
        if not pa.types.is_nested(actual_col.type):
            assert actual_col.type == expected_col.type, name
        for index, (actual_value, expected_value) in enumerate(
            zip(actual_col.to_pylist(), expected_col.to_pylist())
        ):
            if name == "details" and actual_value != expected_value:
                actual_value = json.loads(actual_value)
                expected_value = json.loads(expected_value)
            assert actual_value == expected_value, (
                name,
                actual.slice(index, 1).to_pylist(),
            )
