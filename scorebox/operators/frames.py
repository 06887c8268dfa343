"""Helpers for selecting columns and building DataFrames."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from scorebox.functions.text import quote_identifier


def column(name: str) -> Column:
    """Reference a column by its exact name, escaping any special characters."""
    return col(quote_identifier(name))


def columns_of(df: DataFrame, *exclude: str) -> list[Column]:
    """Return the DataFrame's columns in order, except those in ``exclude``."""
    return [column(name) for name in df.columns if name not in exclude]


def named(columns: Mapping[str, Column]) -> list[Column]:
    """Alias each expression with its key in the mapping."""
    return [expression.alias(name) for name, expression in columns.items()]


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def from_rows(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType | str
) -> DataFrame:
    """Create a small DataFrame from Python rows. Using Arrow provides size statistics and avoids a Python worker."""
    struct = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    table = pa.Table.from_pylist(
        [dict(zip(struct.names, row)) for row in rows], to_arrow_schema(struct)
    )
    return spark.createDataFrame(table, struct)
