"""Shared test helpers."""

import contextlib
import io
import math
from collections.abc import Iterable
from pathlib import Path

import duckdb
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame

from playa.sql_definitions import load_sql
from playa.tables import Table
from tests.builders import FEED_SCHEMAS

_SPARK_TYPES = {
    "BIGINT": "bigint",
    "BOOLEAN": "boolean",
    "DATE": "date",
    "DATE[]": "array<date>",
    "DOUBLE": "double",
    "INTEGER": "int",
    "TIMESTAMP": "timestamp_ntz",
    "VARCHAR": "string",
}


def connect_duckdb(data_dir: str | Path):
    """Open an in-process DuckDB connection with a view for each raw table."""
    connection = duckdb.connect()
    for name in FEED_SCHEMAS:
        connection.execute(
            f"CREATE VIEW {name} AS SELECT * FROM '{data_dir}/{name}.parquet'"
        )
    return connection


def run_sql_definition(data_dir: str, name: str) -> pd.DataFrame:
    """Run the named SQL definition in DuckDB and return the result as a pandas DataFrame."""
    return connect_duckdb(data_dir).sql(load_sql(name)).df(date_as_object=True)


def collect_rows(data: DataFrame | pa.Table) -> list[tuple]:
    table = data.toArrow() if isinstance(data, DataFrame) else data
    return list(zip(*(column.to_pylist() for column in table.columns), strict=True))


def get_input_files(table: Table, *partitions: int | tuple[int, int]) -> set[str]:
    return set(table.read(partitions or None).inputFiles())


def get_query_plan(df: DataFrame) -> str:
    with contextlib.redirect_stdout(io.StringIO()) as buffer:
        df.explain("formatted")
    return buffer.getvalue()


class Stop(Exception):
    """Raised to simulate a job being killed."""


def stop(*_, **__):
    raise Stop


def assert_same_rows(
    actual: DataFrame | Iterable[tuple], expected: Iterable[tuple]
) -> None:
    """Assert that two multisets of rows are equal, applying a tolerance only to floating-point values."""
    actual_rows = sorted(
        collect_rows(actual) if isinstance(actual, DataFrame) else actual,
        key=_row_sort_key,
    )
    expected_rows = sorted(expected, key=_row_sort_key)
    for left, right in zip(actual_rows, expected_rows, strict=False):
        rows_match = (
            left == right
            or len(left) == len(right)
            and all(map(_is_close, left, right))
        )
        assert (
            rows_match
        ), f"found {left}, expected {right} ({len(actual_rows)} and {len(expected_rows)} rows)"
    assert len(actual_rows) == len(
        expected_rows
    ), f"found {len(actual_rows)} rows, expected {len(expected_rows)}"


def assert_matches_sql(
    dtypes: list[tuple[str, str]], actual: pa.Table, connection, statement: str
) -> None:
    expected = connection.sql(statement)
    expected_types = [_SPARK_TYPES[str(duckdb_type)] for duckdb_type in expected.types]
    assert dtypes == list(zip(expected.columns, expected_types, strict=True))
    assert_same_rows(collect_rows(actual), expected.fetchall())


def _row_sort_key(row: tuple) -> tuple:
    """Build a sort key with non-float values first, so floating-point error does not change the row order."""
    non_float_values = [value for value in row if not isinstance(value, float)]
    return repr(non_float_values), [
        round(value, 6) if isinstance(value, float) else -math.inf for value in row
    ]


def _is_close(left: object, right: object) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=2e-9)
    return left == right
