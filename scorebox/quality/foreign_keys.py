"""Referential integrity checks. Null foreign keys are allowed."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, count, count_if, inline, lit, struct

from scorebox.operators.frames import from_rows, union_by_name
from scorebox.operators.joins import join_lookup
from scorebox.operators.profiling import count_rows_where
from scorebox.schemas import FOREIGN_KEYS, PRIMARY_KEYS, ForeignKey, StarSchema


def foreign_key_counts(
    tables: Mapping[str, DataFrame], foreign_keys: Sequence[ForeignKey] = FOREIGN_KEYS
) -> DataFrame:
    """Return ``(table_name, column_name, orphan_rows, missing_keys, null_rows)`` for each foreign key.

    Each child table is scanned once and pre-aggregated to counts per key value before joining to the parent tables.
    """
    key_count_dfs = []
    for table in dict.fromkeys(fk.table for fk in foreign_keys):
        key_structs = [
            struct(lit(index).alias("number"), col(fk.column).alias("id"))
            for index, fk in enumerate(foreign_keys)
            if fk.table == table
        ]
        exploded_df = tables[table].select(inline(array(*key_structs)))
        key_count_dfs.append(
            exploded_df.groupBy("number", "id").agg(count("*").alias("n_rows"))
        )
    zero_counts_df = from_rows(
        key_count_dfs[0].sparkSession,
        [(index, 0) for index in range(len(foreign_keys))],
        "number int, n_rows bigint",
    )
    table_name, column_name, parent = (
        lit(list(field_values))[col("number")] for field_values in zip(*foreign_keys)
    )
    parent_keys_df = union_by_name(
        tables[name].select(
            lit(name).alias("parent"), col(PRIMARY_KEYS[name]).alias("id")
        )
        for name in dict.fromkeys(fk.parent for fk in foreign_keys)
    )
    unmatched_df = (
        union_by_name([*key_count_dfs, zero_counts_df])
        .withColumn("parent", parent)
        .join(parent_keys_df, ["parent", "id"], "left_anti")
    )
    return unmatched_df.groupBy(
        table_name.alias("table_name"), column_name.alias("column_name")
    ).agg(
        count_rows_where(col("id").isNotNull()).alias("orphan_rows"),
        count("id").alias("missing_keys"),
        count_rows_where(col("id").isNull()).alias("null_rows"),
    )


def flag_orphan_rows(tables: Mapping[str, DataFrame], table: str) -> DataFrame:
    """Add a ``broken`` flag that is true when any of a row's non-null foreign keys has no parent row."""
    df = tables[table].withColumn("broken", lit(False))
    for fk in (fk for fk in FOREIGN_KEYS if fk.table == table):
        parent_keys_df = (
            tables[fk.parent]
            .select(col(PRIMARY_KEYS[fk.parent]).alias(fk.column))
            .distinct()
        )
        df = join_lookup(
            df,
            parent_keys_df.withColumn("_found", lit(True)),
            fk.column,
            "left",
            tables[table],
        )
        is_orphan = col(fk.column).isNotNull() & col("_found").isNull()
        df = df.withColumn("broken", col("broken") | is_orphan).drop("_found")
    return df


def orphan_row_counts(star: StarSchema) -> DataFrame:
    """Return ``(table_name, n_rows, bad_rows)``, where ``bad_rows`` counts rows with any foreign key violation."""
    tables = star.tables()
    return union_by_name(
        flag_orphan_rows(tables, table).agg(
            lit(table).alias("table_name"),
            count("*").alias("n_rows"),
            count_if("broken").alias("bad_rows"),
        )
        for table in tables
    )


def drop_orphan_rows(star: StarSchema) -> StarSchema:
    """Drop the orphan rows that would cause a load to be rejected. Dropping a match cascades to its balls."""
    tables = star.tables()
    for table in tables:
        tables[table] = (
            flag_orphan_rows(tables, table).filter(~col("broken")).drop("broken")
        )
    return StarSchema.of(tables.get)
