"""Assertion helpers for comparing Spark results against DuckDB."""

from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema

from macroloom.sources.tables import SCHEMAS


def connect(data_dir: Path) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB connection with a view for each table in `data_dir`."""
    connection = duckdb.connect()
    for name in SCHEMAS:
        path = Path(data_dir) / f"{name}.parquet"
        if path.exists():
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(name)
    return connection


def assert_same_rows(actual: DataFrame | pa.Table, expected: pa.Table) -> None:
    """Assert that columns, types and rows match, ignoring row order and allowing floating-point tolerance."""
    actual_table = actual.toArrow() if isinstance(actual, DataFrame) else actual
    assert [(f.name, f.type) for f in actual_table.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    assert actual_table.num_rows == expected.num_rows
    float_cols = [
        field.name for field in actual_table.schema if pa.types.is_floating(field.type)
    ]
    sort_keys = [
        (name, "ascending")
        for name in sorted(actual_table.column_names, key=float_cols.__contains__)
    ]
    actual_table, expected = actual_table.sort_by(sort_keys), expected.sort_by(
        sort_keys
    )
    for name in actual_table.column_names:
        if name in float_cols:
            assert actual_table[name].is_null().equals(expected[name].is_null()), name
            np.testing.assert_allclose(
                actual_table[name], expected[name], rtol=1e-9, atol=1e-9, err_msg=name
            )
        else:
            assert actual_table[name].equals(expected[name]), name


def assert_matches_sql(
    actual: DataFrame | pa.Table, query: str, data_dir: Path
) -> None:
    """Assert that a result matches a DuckDB query over the tables in `data_dir`."""
    assert_same_rows(actual, connect(data_dir).sql(query).to_arrow_table())


def assert_matches_records(actual: DataFrame, records: list[dict]) -> None:
    """Assert that a result matches the given records, treating missing fields as null."""
    assert_same_rows(
        actual, pa.Table.from_pylist(records, to_arrow_schema(actual.schema))
    )
