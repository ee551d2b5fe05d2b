"""Helpers for comparing Spark results against reference SQL definitions run in DuckDB."""

from collections import Counter
from collections.abc import Iterable
from decimal import Decimal
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from lowtide.definitions import build_definition_sql


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run a DuckDB query against the tables in ``data_dir``."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for path in Path(data_dir).glob("*.parquet"):
            files = f"{path}/*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {path.stem} AS FROM '{files}'")
        return connection.sql(sql).to_arrow_table()


def run_sql_definition(name: str, data_dir: str) -> list[dict]:
    """Run the named SQL definition and return its rows."""
    return run_sql(build_definition_sql(name), data_dir).to_pylist()


def assert_matches_definition(result: DataFrame, name: str, data_dir: str) -> None:
    """Assert that ``result`` has the same columns, types and rows as the named SQL definition."""
    assert_same_table(result.toArrow(), run_sql(build_definition_sql(name), data_dir))


def assert_rows(result: DataFrame, *expected: tuple) -> None:
    """Assert that ``result`` has the expected rows in any order, rounding floats and decimals to six places."""

    def normalize(row: Iterable) -> tuple:
        return tuple(
            round(float(value), 6) if isinstance(value, float | Decimal) else value
            for value in row
        )

    assert Counter(
        normalize(row.values()) for row in result.toArrow().to_pylist()
    ) == Counter(map(normalize, expected))


def assert_same_rows(actual: DataFrame, expected: DataFrame) -> None:
    """Assert that two DataFrames have the same columns, types and rows, ignoring row order."""
    assert_same_table(actual.toArrow(), expected.toArrow())


def assert_same_table(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that two Arrow tables match: doubles within a 1e-9 tolerance, all other values exactly."""
    assert [(field.name, field.type) for field in actual.schema] == [
        (field.name, field.type) for field in expected.schema
    ]
    assert actual.num_rows == expected.num_rows
    exact_columns = [
        field.name for field in actual.schema if field.type != pa.float64()
    ]
    sort_keys = [(name, "ascending") for name in exact_columns]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    for name in actual.column_names:
        if name not in exact_columns:
            assert actual[name].is_null().equals(expected[name].is_null()), name
            np.testing.assert_allclose(
                actual[name], expected[name], rtol=1e-9, atol=1e-9, err_msg=name
            )
        elif not actual[name].equals(expected[name]):
            for actual_row, expected_row in zip(
                actual.select(exact_columns).to_pylist(),
                expected.select(exact_columns).to_pylist(),
            ):
                assert actual_row == expected_row
