"""Shuffling wide rows once, in small bundles of rows that are alike.

Aggregating rows that are nearly all distinct reduces nothing before the shuffle, yet holds a task's whole input in
memory, and hashing every column parts the neighbours that would have compressed well together. Gathered bundles
need no further shuffle for any grouping, window or lookup that includes :data:`BUNDLE`.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    desc,
    explode,
    lit,
    map_from_entries,
    pmod,
    struct,
    try_element_at,
    when,
    xxhash64,
)
from pyspark.sql.types import StructField, StructType

from scorebox.operators.dedup import drop_repeats
from scorebox.operators.frames import columns_of
from scorebox.operators.joins import fits_broadcast, join_lookup, translate
from scorebox.operators.ordering import ROWS_PER_TASK, SLICES_PER_TASK, tasks_for
from scorebox.operators.parcels import cogroup_packed, compare_alike, repartition_packed

BUNDLE = "_bundle"

# The most groups that can be listed as too large for a bundle.
MAX_CROWDED = 1_000


def is_bundled(rows: DataFrame) -> bool:
    """Whether the rows have the column that :func:`bundled` adds."""
    return BUNDLE in rows.columns and "tasks" in rows.schema[BUNDLE].metadata


def bundled(
    rows: DataFrame, by: Sequence[Column | str], ignoring: str, limit: int
) -> DataFrame:
    """Add :data:`BUNDLE` to rows that are cheap to scan. Rows that are equal but for ``ignoring`` share it.

    A group of ``by`` is one bundle, unless it has more than ``limit`` rows; then only equal rows stay together.
    If such groups abound, or one row has more copies than a task should take, the rows are returned as they are,
    and the ordinary aggregations and joins deal with them.
    """
    if BUNDLE in rows.columns:
        return rows
    code = xxhash64(*by)
    counts = (
        rows.select(code.alias("code"))
        .rollup("code")
        .count()
        .filter(f"code IS NULL OR count > {limit}")
    )
    largest = counts.orderBy(desc("count"), "code").limit(MAX_CROWDED + 2).collect()
    if crowded := [group.code for group in largest[1:]]:
        whole = xxhash64(*columns_of(rows, ignoring))
        copies = rows.filter(code.isin(crowded)).groupBy(whole).count()
        if (
            len(crowded) > MAX_CROWDED
            or not copies.filter(col("count") > ROWS_PER_TASK).isEmpty()
        ):
            return rows
        code = when(code.isin(crowded), whole).otherwise(code)
    tasks = tasks_for(rows.sparkSession, largest[0]["count"] if largest else 0)
    return rows.select("*", code.alias(BUNDLE, metadata={"tasks": tasks}))


def gathered(rows: DataFrame) -> DataFrame:
    """Bring each bundle into one task, of which there are more the more rows were bundled."""
    return (
        rows.repartition(rows.schema[BUNDLE].metadata["tasks"], BUNDLE)
        if is_bundled(rows)
        else rows
    )


def gathered_for_writing(rows: DataFrame) -> DataFrame:
    """Like :func:`gathered` for bundled rows, in far fewer bytes. A grouping after it would shuffle them again."""
    return repartition_packed(rows, rows.schema[BUNDLE].metadata["tasks"], col(BUNDLE))


def translate_gathered(
    rows: DataFrame, pairs: DataFrame, columns: Mapping[str, str], source: DataFrame
) -> DataFrame:
    """Like :func:`translate`, but gathered rows stay where they are, and each bundle is sent the pairs it needs.

    ``source`` is the cheap frame that the rows come from, with the same bundles and the same values to look up.
    """
    if not (is_bundled(rows) and is_bundled(source)) or fits_broadcast(pairs):
        return translate(rows, pairs, columns, skewed_like=source)
    found = gathered(_needed_pairs(source, pairs, columns))
    lookups = found.groupBy(BUNDLE).agg(
        map_from_entries(collect_list(struct("_key", "_value"))).alias("_pairs")
    )
    targets = {
        target: try_element_at("_pairs", col(name)) for name, target in columns.items()
    }
    return (
        rows.join(lookups.hint("shuffle_hash"), BUNDLE, "left")
        .withColumns(targets)
        .drop("_pairs")
    )


def translate_distinct(
    rows: DataFrame,
    order: str,
    kept: Sequence[str],
    pairs: DataFrame,
    columns: Mapping[str, str],
    source: DataFrame,
) -> DataFrame:
    """:func:`drop_repeats`, then :func:`translate_gathered`. Returns ``order``, the ``kept`` columns and the targets.

    Bundles of thousands of rows travel in parcels, and a task holds only a slice of its rows at a time.
    """
    if not (is_bundled(rows) and compare_alike(rows)):
        translated = translate_gathered(
            drop_repeats(gathered(rows), order), pairs, columns, source
        )
        return translated.select(order, *kept, *columns.values())

    def work(alike: pa.Table, needed: pa.Table) -> pa.Table:
        values = alike.drop_columns(order).column_names
        # Arrow would take a name that starts with a dot for a path.
        places = [alike.column_names.index(name) for name in values]
        firsts = (
            alike.group_by(places, use_threads=False)
            .aggregate([(order, "min")])
            .rename_columns([*values, order])
        )
        result = firsts.select([order, *kept])
        for name, target in columns.items():
            result = result.append_column(
                target, needed["_value"].take(pc.index_in(firsts[name], needed["_key"]))
            )
        return result.sort_by(order)

    tasks = rows.schema[BUNDLE].metadata["tasks"]
    sliced = {BUNDLE: pmod(BUNDLE, lit(SLICES_PER_TASK * tasks)).cast("int")}
    found = _needed_pairs(source.withColumns(sliced), pairs, columns)
    targets = (
        StructField(target, found.schema["_value"].dataType)
        for target in columns.values()
    )
    schema = StructType([*rows.select(order, *kept).schema, *targets])
    return cogroup_packed(rows.withColumns(sliced), found, BUNDLE, tasks, work, schema)


def _needed_pairs(
    source: DataFrame, pairs: DataFrame, columns: Iterable[str]
) -> DataFrame:
    """``(BUNDLE, _key, _value)`` for each pair whose key a bundle has in one of the columns."""
    wanted = source.select(BUNDLE, explode(array(*columns)).alias("_key")).distinct()
    return join_lookup(wanted, pairs.toDF("_key", "_value"), "_key")
