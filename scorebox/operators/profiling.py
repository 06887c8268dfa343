"""Table and column profiling with exact counts."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping, Sequence

from pyspark.sql import Column, DataFrame, DataFrameWriter, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    bit_or,
    call_function,
    coalesce,
    col,
    count,
    lit,
    pmod,
    posexplode,
    shiftright,
    when,
)
from pyspark.sql.types import IntegralType

from scorebox.operators.frames import column, from_rows, union_by_name


def row_counts(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return ``(table_name, n_rows)`` for each table."""
    return union_by_name(
        df.agg(lit(name).alias("table_name"), count("*").alias("n_rows"))
        for name, df in tables.items()
    )


def write_and_count(df: DataFrame, write_fn: Callable[[DataFrameWriter], None]) -> int:
    """Run a write and return its row count, using an ``Observation`` to avoid a second scan."""
    observation = Observation()
    write_fn(df.observe(observation, count("*").alias("rows")).write)
    return observation.get["rows"]


def value_counts(df: DataFrame) -> DataFrame:
    """Return ``(column_name, value, n_rows)`` for every value of every column, including null, in one scan.

    Values are cast to strings. Partial aggregation runs before the shuffle, so skewed values add no cost.
    """
    string_df = df.select(
        *(column(name).cast("string").alias(name) for name in df.columns)
    )
    unpivoted_df = string_df.unpivot([], None, "column_name", "value")
    return unpivoted_df.groupBy("column_name", "value").agg(count("*").alias("n_rows"))


def count_rows_where(condition: Column) -> Column:
    """Build an aggregate over :func:`value_counts` that sums ``n_rows`` where ``condition`` holds."""
    return coalesce(F.sum(when(condition, col("n_rows"))), lit(0))


def profile_columns(
    tables: Mapping[str, DataFrame], measures: Sequence[Column] | None = None
) -> DataFrame:
    """Return one row per ``table_name`` and ``column_name`` with its ``n_rows``, even for empty tables.

    ``measures`` are aggregates over :func:`value_counts`. The default is ``n_null`` and ``n_distinct``.
    """
    if measures is None:
        distinct_count = coalesce(F.sum("n_values"), lit(0))
        measures = [
            count_rows_where(col("n_values") == 0).alias("n_null"),
            distinct_count.alias("n_distinct"),
        ]
        table_counts = [
            (name, counts_df)
            for name, df in tables.items()
            for counts_df in _grouped_value_counts(df)
        ]
    else:
        table_counts = [(name, value_counts(df)) for name, df in tables.items()]
    labeled_dfs = [
        counts_df.withColumn("table_name", lit(name))
        for name, counts_df in table_counts
    ]
    all_columns_df = from_rows(
        labeled_dfs[0].sparkSession,
        [(table, name, 0) for table, df in tables.items() for name in df.columns],
        "table_name string, column_name string, n_rows bigint",
    )
    per_column = union_by_name([*labeled_dfs, all_columns_df]).groupBy(
        "table_name", "column_name"
    )
    return per_column.agg(F.sum("n_rows").alias("n_rows"), *measures)


def _grouped_value_counts(df: DataFrame) -> Iterator[DataFrame]:
    """Yield ``(column_name, n_rows, n_values)`` per bucket of column values. The null bucket has ``n_values`` 0.

    Integers are bucketed into 64-bit bitmaps, so a dense id column needs 1/64 of the groups and no string cast.
    """
    integer_cols = [
        field.name for field in df.schema if isinstance(field.dataType, IntegralType)
    ]
    other_cols = [name for name in df.columns if name not in integer_cols]
    word_index, bit_mask = to_bitmap_position(col("value"))
    strategies = [
        (integer_cols, "long", word_index, bit_count(bit_or(bit_mask))),
        (other_cols, "string", col("value"), lit(1)),
    ]
    for cols, dtype, key, n_values in (
        strategy for strategy in strategies if strategy[0]
    ):
        exploded_df = df.select(
            posexplode(array(*(column(name).cast(dtype) for name in cols))).alias(
                "place", "value"
            )
        )
        buckets_df = exploded_df.groupBy("place", key.alias("key")).agg(
            count("*").alias("n_rows"), n_values.alias("n_values")
        )
        distinct_count = when(col("key").isNull(), 0).otherwise(col("n_values"))
        yield buckets_df.select(
            lit(cols)[col("place")].alias("column_name"),
            "n_rows",
            distinct_count.alias("n_values"),
        )


def count_key_violations(df: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """Count rows that duplicate an integer key or have a null key column, as a single ``value``. 0 means valid.

    Each range of 64 consecutive keys is aggregated into one bitmap to reduce the shuffle size.
    """
    *leading_cols, last_col = key_cols
    key_not_null = coalesce(
        *(when(col(name).isNull(), False) for name in key_cols), lit(True)
    )
    word_index, bit_mask = to_bitmap_position(col(last_col))
    buckets_df = df.groupBy(*leading_cols, word_index).agg(
        (
            count("*")
            - coalesce(bit_count(bit_or(when(key_not_null, bit_mask))), lit(0))
        ).alias("surplus")
    )
    return buckets_df.agg(coalesce(F.sum("surplus"), lit(0)).alias("value"))


def to_bitmap_position(key: Column) -> tuple[Column, Column]:
    """Map an integer to its 64-bit word index and its bit mask within that word."""
    return shiftright(key, 6), call_function(
        "shiftleft", lit(1).cast("long"), pmod(key, 64).cast("int")
    )
