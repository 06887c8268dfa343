"""Read raw supplier CSV files, allowing for any column order, extra columns and various null markers."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when
from pyspark.sql.types import StructField, StructType

from scorebox.functions.parsing import parse_integer
from scorebox.functions.text import is_missing_marker
from scorebox.operators.frames import column
from scorebox.schemas import LINE_NO, TEXT
from scorebox.sources.csv_records import read_records


def replace_null_markers(df: DataFrame) -> DataFrame:
    """Replace missing-value markers with null in every string column."""
    string_columns = [field.name for field in df.schema if field.dataType == TEXT]
    return df.withColumns(
        {name: when(~is_missing_marker(name), column(name)) for name in string_columns}
    )


def build_string_schema(column_names: Sequence[str]) -> StructType:
    """Build a schema that reads every column as a string."""
    return StructType([StructField(name, TEXT) for name in column_names])


def cast_to_schema(raw_df: DataFrame, required_schema: StructType) -> DataFrame:
    """Replace missing-value markers with null and parse the columns that ``required_schema`` declares as numeric."""
    numeric_fields = [field for field in required_schema if field.dataType != TEXT]
    parsed_columns = {
        field.name: parse_integer(col(field.name), field.dataType, field.name)
        for field in numeric_fields
    }
    return replace_null_markers(raw_df).withColumns(parsed_columns)


def read_raw_csv(
    spark: SparkSession, path: str, required_schema: StructType
) -> DataFrame:
    """Read a CSV file of any size, or a directory of them, storing each record's position in ``line_no``.

    Files are ordered by name. Each is parsed using its own header, so column order may differ between
    files. Short records are padded with nulls. The read fails on a missing required column, a record with
    too many fields or a malformed value in a numeric column.
    """
    return read_records(
        spark,
        path,
        LINE_NO,
        required_schema.names,
        lambda raw_df: cast_to_schema(raw_df, required_schema),
    )
