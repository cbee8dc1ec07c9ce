"""Compare a job's output with the result of its SQL specification."""

from __future__ import annotations

from collections.abc import Callable
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from transitloom.model import TABLES
from transitloom.specifications import load_specification, with_views


def connect_duckdb(folder: str) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB database with a view for each table in the landing folder."""
    connection = duckdb.connect()
    for name in ("feeds", *(f"raw_{table}" for table in TABLES)):
        path = Path(folder, f"{name}.parquet")
        pattern = path / "*.parquet" if path.is_dir() else path
        connection.execute(f"CREATE VIEW {name} AS FROM read_parquet('{pattern}')")
    return connection


def run_reference_sql(job: Callable, folder: str) -> pa.Table:
    """Run the job's SQL specification on a landing folder and return the expected output."""
    with connect_duckdb(folder) as connection:
        return pa.table(connection.sql(load_specification(job)))


def query(folder: str, statement: str) -> list[tuple]:
    """Run a SQL statement with the specification views available and return its rows."""
    with connect_duckdb(folder) as connection:
        return connection.sql(with_views(statement)).fetchall()


def to_tuples(df: DataFrame) -> list[tuple]:
    """Collect a DataFrame as a list of tuples, preserving row order."""
    return [tuple(row) for row in df.collect()]


def assert_same_rows(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that schemas and rows match, ignoring row order and floating-point rounding."""
    assert _get_column_types(actual) == _get_column_types(expected)
    float_columns = [
        field.name for field in actual.schema if pa.types.is_floating(field.type)
    ]
    exact_columns = ", ".join(
        f'"{name}"' for name in actual.column_names if name not in float_columns
    )
    with duckdb.connect() as connection:
        connection.register("actual", actual)
        connection.register("expected", expected)
        extra_rows, missing_rows = (
            connection.sql(
                f"SELECT {exact_columns} FROM {left} EXCEPT ALL SELECT {exact_columns} FROM {right} LIMIT 3"
            ).fetchall()
            for left, right in (("actual", "expected"), ("expected", "actual"))
        )
        assert (
            not extra_rows and not missing_rows
        ), f"surplus: {extra_rows}, missing: {missing_rows}"
        order_by = ", ".join([exact_columns, *float_columns])
        sorted_actual, sorted_expected = (
            pa.table(connection.sql(f"FROM {view_name} ORDER BY {order_by}"))
            for view_name in ("actual", "expected")
        )
    for name in float_columns:
        assert (
            sorted_actual[name].is_null().equals(sorted_expected[name].is_null())
        ), name
        np.testing.assert_allclose(
            sorted_actual[name],
            sorted_expected[name],
            rtol=1e-9,
            atol=1e-6,
            err_msg=name,
        )


def _get_column_types(table: pa.Table) -> list[tuple[str, str]]:
    with duckdb.connect() as connection:
        relation = connection.from_arrow(table.slice(0, 0))
        return list(zip(relation.columns, map(str, relation.types)))
