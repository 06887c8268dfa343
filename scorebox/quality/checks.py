"""Declarative data quality checks. Each defines one metric and its pass condition.

A report has one ``(check_name, value, passed)`` row per check, regardless of other failures. A table's
row counts, foreign keys and single-column unique keys share one scan, and its other aggregates share another.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from typing import get_args

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    bit_or,
    coalesce,
    col,
    count,
    count_if,
    inline,
    lit,
    struct,
    when,
)

from scorebox.operators.frames import union_by_name
from scorebox.operators.profiling import to_bitmap_position, count_key_violations
from scorebox.schemas import PRIMARY_KEYS, ForeignKey


def is_zero(value: Column) -> Column:
    """Return the default pass condition: zero violations."""
    return value == 0


@dataclass(frozen=True, eq=False)
class Measure:
    """Checks an arbitrary aggregate over one table, such as ``F.count_distinct("season")``."""

    name: str
    table: str
    value: Column
    passes: Callable[[Column], Column] = is_zero


@dataclass(frozen=True, eq=False)
class RowCount:
    """Counts the rows of one table that match a condition, such as ``F.col("over") > 19``."""

    name: str
    table: str
    condition: Column
    passes: Callable[[Column], Column] = is_zero


@dataclass(frozen=True)
class UniqueKey:
    """Counts rows that duplicate an integer key or have a null key column. Passes at 0."""

    name: str
    table: str
    columns: Sequence[str]


@dataclass(frozen=True)
class Orphans:
    """Counts rows whose foreign key has no parent row, including null keys unless ``null_allowed``. Passes at 0."""

    name: str
    key: ForeignKey
    null_allowed: bool = True

    @property
    def table(self) -> str:
        """The child table that holds the foreign key."""
        return self.key.table


Check = Measure | RowCount | UniqueKey | Orphans


def not_null(name: str, table: str, column: str) -> RowCount:
    """Build a check that counts the nulls in a column. Passes at 0."""
    return RowCount(name, table, col(column).isNull())


def run_checks(tables: Mapping[str, DataFrame], checks: Sequence[Check]) -> DataFrame:
    """Run the checks against the named tables and return the report."""
    if len({check.name for check in checks}) != len(checks) or not checks:
        raise ValueError("Give at least one check, and a different name to each.")
    return union_by_name(
        report_df
        for table in dict.fromkeys(check.table for check in checks)
        for report_df in _table_reports(
            tables, table, [check for check in checks if check.table == table]
        )
    )


def _table_reports(
    tables: Mapping[str, DataFrame], table: str, checks: Sequence[Check]
) -> Iterator[DataFrame]:
    measures, count_checks, unique_checks, orphan_checks = (
        [c for c in checks if isinstance(c, check_type)]
        for check_type in get_args(Check)
    )
    if key_checks := [
        *orphan_checks,
        *(check for check in unique_checks if len(check.columns) == 1),
    ]:
        yield _keyed_report(tables, table, key_checks, count_checks)
    else:
        measures += [
            Measure(check.name, table, count_if(check.condition), check.passes)
            for check in count_checks
        ]
    if measures:
        yield _build_report(tables[table], measures)
    for check in unique_checks:
        if len(check.columns) > 1:
            yield _build_report(
                count_key_violations(tables[table], check.columns),
                [Measure(check.name, table, F.sum("value"))],
            )


def _keyed_report(
    tables: Mapping[str, DataFrame],
    table: str,
    key_checks: Sequence[UniqueKey | Orphans],
    count_checks: Sequence[RowCount],
) -> DataFrame:
    """Evaluate key and row count checks, pre-aggregating by key value before joining to the parent tables.

    Every row contributes to one subtotal per key check, so row counts are summed over the first check's subtotals.
    """
    checks_by_flag = {
        f"meets_{index}": check for index, check in enumerate(count_checks)
    }
    exploded_df = tables[table].select(
        inline(
            array(
                *(_encode_key(index, check) for index, check in enumerate(key_checks))
            )
        ),
        *(check.condition.alias(flag) for flag, check in checks_by_flag.items()),
    )
    subtotals_df = exploded_df.groupBy("number", "id").agg(
        (count("*") - coalesce(bit_count(bit_or("bit")), lit(0))).alias("n_rows"),
        *(count_if(flag).alias(flag) for flag in checks_by_flag),
    )

    def sum_for_check(index: int, value: Column) -> Column:
        return coalesce(F.sum(when(col("number") == index, value)), lit(0))

    measures = [
        Measure(check.name, table, sum_for_check(0, col(flag)), check.passes)
        for flag, check in checks_by_flag.items()
    ]
    for index, check in enumerate(key_checks):
        is_valid = col("found") | (
            col("id").isNull() & lit(isinstance(check, Orphans) and check.null_allowed)
        )
        measures.append(
            Measure(
                check.name, table, sum_for_check(index, when(~is_valid, col("n_rows")))
            )
        )
    parent_tables = [
        check.key.parent if isinstance(check, Orphans) else None for check in key_checks
    ]
    return _build_report(
        _with_parent_found(subtotals_df, tables, parent_tables), measures
    )


def _encode_key(index: int, check: UniqueKey | Orphans) -> Column:
    """Encode a foreign key as its value, or a unique key as a bitmap position (each set bit is one valid row)."""
    value, bit_mask = (
        to_bitmap_position(col(*check.columns))
        if isinstance(check, UniqueKey)
        else (col(check.key.column), lit(0))
    )
    return struct(lit(index).alias("number"), value.alias("id"), bit_mask.alias("bit"))


def _with_parent_found(
    subtotals_df: DataFrame,
    tables: Mapping[str, DataFrame],
    parent_tables: list[str | None],
) -> DataFrame:
    """Add a ``found`` flag indicating whether ``id`` exists in the table named by ``parent_tables[number]``."""
    primary_key_dfs = [
        tables[name].select(
            lit(name).alias("parent"), col(PRIMARY_KEYS[name]).alias("id")
        )
        for name in dict.fromkeys(filter(None, parent_tables))
    ]
    if not primary_key_dfs:
        return subtotals_df.withColumn("found", lit(False))
    parent_keys_df = (
        union_by_name(primary_key_dfs).distinct().withColumn("found", lit(True))
    )
    child_keys_df = subtotals_df.withColumn("parent", lit(parent_tables)[col("number")])
    return child_keys_df.join(parent_keys_df, ["parent", "id"], "left").fillna(
        {"found": False}
    )


def _build_report(df: DataFrame, measures: Iterable[Measure]) -> DataFrame:
    result_structs = [
        struct(
            lit(measure.name).alias("check_name"),
            measure.value.cast("long").alias("value"),
            coalesce(measure.passes(measure.value), lit(False)).alias("passed"),
        )
        for measure in measures
    ]
    return df.agg(array(*result_structs).alias("lines")).select(inline("lines"))
