"""Helpers for comparing Spark results with equivalent DuckDB queries."""

from __future__ import annotations

import os
from pathlib import Path
from types import ModuleType

import duckdb
import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame

from scorebox.catalogue import discover_queries


def data_dir(name: str, or_else: str | None = None) -> str:
    """Return the path of a dataset under ``TEST_DATA_DIR``. Only the edge-case dataset ``odd`` is optional."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1.",
            pytrace=False,
        )
    folder = Path(os.environ["TEST_DATA_DIR"]) / name
    if name == "odd" and not folder.exists():
        return (
            data_dir(or_else)
            if or_else
            else pytest.skip("There is no data set with odd rows here.")
        )
    return str(folder)


def query_duckdb(folder: str, sql: str) -> pa.Table:
    """Run SQL in DuckDB, registering each Parquet table in ``folder`` as a view named after its file."""
    with duckdb.connect() as connection:
        for path in Path(folder).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {path.stem} AS FROM '{files}'")
        return pa.table(connection.sql(sql).arrow())


def pair_queries_with_sql(queries_module: ModuleType, sql_module: ModuleType) -> list:
    """Return pytest parameters for the query functions that have an SQL constant of the same name."""
    return [
        pytest.param(function, getattr(sql_module, name.upper()), id=name)
        for name, function in discover_queries(queries_module).items()
        if hasattr(sql_module, name.upper())
    ]


def assert_same_rows(actual: DataFrame | pa.Table, expected: pa.Table) -> None:
    """Assert that columns, types and rows match, ignoring row order and comparing floats within a tolerance."""
    actual = actual.toArrow() if isinstance(actual, DataFrame) else actual
    assert actual.schema.names == expected.schema.names
    assert actual.schema.types == expected.schema.types
    assert actual.num_rows == expected.num_rows
    sort_keys = [
        (field.name, "ascending")
        for field in sorted(actual.schema, key=lambda f: pa.types.is_floating(f.type))
    ]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    for name in actual.column_names:
        actual_col, expected_col = actual[name], expected[name]
        if pa.types.is_floating(actual_col.type):
            assert actual_col.is_null().equals(expected_col.is_null()), name
            np.testing.assert_allclose(
                actual_col.to_numpy(),
                expected_col.to_numpy(),
                rtol=1e-12,
                atol=1e-12,
                err_msg=name,
            )
        elif not actual_col.equals(expected_col):
            mismatch_index = next(
                index
                for index, pair in enumerate(zip(actual_col, expected_col))
                if pair[0] != pair[1]
            )
            pytest.fail(
                f"{name}: {actual.slice(mismatch_index, 1).to_pylist()} != {expected.slice(mismatch_index, 1).to_pylist()}"
            )
