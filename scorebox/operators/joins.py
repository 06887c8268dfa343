"""Many-to-one joins that handle large lookup tables and skewed join keys."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Mapping, Sequence
from functools import reduce
from operator import or_

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    desc,
    explode,
    lit,
    pmod,
    sequence,
    shiftright,
    spark_partition_id,
    when,
    xxhash64,
)
from pyspark.sql.types import StructField, StructType

from scorebox.operators.frames import named, union_by_name
from scorebox.operators.ordering import SLICES_PER_TASK, partition_count
from scorebox.operators.parcels import cogroup_packed, arrow_equality_matches_spark
from scorebox.session import get_shuffle_partitions
from scorebox.storage import materialize

# Hot keys are salted into splits sized so that this many fill one task.
SHARES_PER_TASK = 4
# Number of bins used to summarise keys as ranges, which keeps the range predicate short.
RANGE_CELLS = 16
# Rows whose counters differ only in this many low bits are joined in the same slice.
STRETCH_BITS = 15


def fits_broadcast(df: DataFrame) -> bool:
    """Whether Spark's size figure for a frame is within ``spark.sql.autoBroadcastJoinThreshold``."""
    size = df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    return size <= df.sparkSession._jconf.autoBroadcastJoinThreshold()


def join_lookup(
    rows: DataFrame,
    lookup: DataFrame,
    on: str | Sequence[str],
    how: str = "inner",
    skewed_like: DataFrame | None = None,
    counter: str | None = None,
) -> DataFrame:
    """Join rows to a lookup table with one row per key. Null keys never match.

    The lookup is broadcast if it fits the threshold and shuffled otherwise. In a shuffle join, hot keys and null keys
    are salted if ``skewed_like`` is given: a cheap-to-scan DataFrame with the same key distribution as ``rows``, such
    as their source table. Otherwise adaptive query execution handles the skew, which requires a dedicated shuffle on
    both sides of the join. Comparing with ``<=>`` guarantees one, as it hashes keys differently from any aggregation.

    For materialized rows, ``counter`` may name a unique, non-null integer column. A single-key left join then uses
    a packed shuffle on that column, which moves far fewer bytes and distributes every key evenly.
    """
    keys = [on] if isinstance(on, str) else list(on)
    lookup = lookup.dropna(subset=keys)
    can_broadcast = fits_broadcast(lookup)
    if (
        not can_broadcast
        and counter
        and how == "left"
        and len(keys) == 1
        and arrow_equality_matches_spark(rows.select(*keys))
    ):
        return _join_packed(rows, lookup, *keys, counter)
    if not can_broadcast and how in ("inner", "left_semi"):
        rows = rows.dropna(subset=keys)
    if not can_broadcast and skewed_like is not None:
        (rows, lookup), keys = _salt_join_sides(rows, lookup, keys, skewed_like), [
            *keys,
            "_salt",
        ]
    aliases = {key: f"_lookup_{key}" for key in keys}
    lookup = lookup.withColumnsRenamed(aliases)
    if can_broadcast:
        lookup = broadcast(lookup)
        conditions = [col(key) == col(aliases[key]) for key in keys]
    else:
        conditions = [col(key).eqNullSafe(col(aliases[key])) for key in keys]
    return rows.join(lookup, conditions, how).drop("_salt", *aliases.values())


def _join_packed(
    rows: DataFrame, lookup: DataFrame, key: str, counter: str
) -> DataFrame:
    """Left join by hashing blocks of consecutive rows into slices and cogrouping each with its lookup rows."""

    def join_slice(left: pa.Table, right: pa.Table) -> pa.Table:
        matched = right.drop_columns(key).take(pc.index_in(left[key], right[key]))
        return pa.table(
            [*left.columns, *matched.columns],
            names=[*left.column_names, *matched.column_names],
        )

    num_partitions = partition_count(rows.sparkSession, rows.count())
    block_hash = xxhash64(shiftright(counter, STRETCH_BITS))
    sliced = rows.withColumn(
        "_slice", pmod(block_hash, lit(SLICES_PER_TASK * num_partitions)).cast("int")
    )
    slice_lookup = join_lookup(sliced.select("_slice", key).distinct(), lookup, key)
    schema = StructType(
        [
            *rows.schema,
            *(
                StructField(field.name, field.dataType)
                for field in lookup.drop(key).schema
            ),
        ]
    )
    return cogroup_packed(
        sliced, slice_lookup, "_slice", num_partitions, join_slice, schema
    )


def _salt_join_sides(
    rows: DataFrame, lookup: DataFrame, keys: list[str], skewed_like: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Add a ``_salt`` join key to both sides, replicating each hot key's lookup row once per salt value.

    A row's salt is derived from its partition ID, so it is stable across task retries.
    """
    # Keys are compared by hash, so both sides must have the same types.
    key_hash = xxhash64(*(col(key).try_cast(rows.schema[key].dataType) for key in keys))
    num_salts = lit(1)
    for salt_factor, hashes in _hot_keys(
        skewed_like.dropna(subset=keys), key_hash
    ).items():
        num_salts = when(key_hash.isin(hashes), salt_factor).otherwise(num_salts)
    partition_id = spark_partition_id()
    has_null_key = reduce(or_, (col(key).isNull() for key in keys))
    return (
        rows.withColumn(
            "_salt",
            when(has_null_key, partition_id).otherwise(partition_id % num_salts),
        ),
        lookup.withColumn("_salt", explode(sequence(lit(0), num_salts - 1))),
    )


def _hot_keys(rows: DataFrame, key_hash: Column) -> dict[int, list[int]]:
    """Return the hashes of keys that exceed one split, grouped by salt factor (a power of two).

    There are always fewer hot keys than splits.
    """
    num_splits = SHARES_PER_TASK * get_shuffle_partitions(rows.sparkSession)
    counts = rows.select(key_hash.alias("code")).rollup("code").count()
    top_counts = counts.orderBy(desc("count"), "code").limit(num_splits).collect()
    hot_keys = defaultdict(list)
    for key, count in top_counts[1:]:
        if (splits_needed := -(-count * num_splits // top_counts[0]["count"])) > 1:
            hot_keys[1 << (splits_needed - 1).bit_length()].append(key)
    return hot_keys


def prune_by_key_ranges(rows: DataFrame, keys: DataFrame, on: str) -> DataFrame:
    """Filter out rows that a later join on an integer key would drop, without shuffling them.

    Any number of keys is reduced to a few range predicates, which are pushed down to the scan to skip files and
    row groups. If the keys are small enough to broadcast, an exact semi join is also applied.
    """
    predicates = (
        col(on).between(low, high) for low, high in _covering_ranges(keys, on)
    )
    rows = rows.filter(reduce(or_, predicates, lit(False)))
    return join_lookup(rows, keys, on, "left_semi") if fits_broadcast(keys) else rows


def _covering_ranges(keys: DataFrame, name: str) -> list[list[int]]:
    """Return ranges covering all keys by grouping them into equal-width bins and merging adjacent non-empty bins."""
    low, high = keys.agg(F.min(name), F.max(name)).first()
    if low is None:
        return []
    key_bin = shiftright(
        col(name).cast("long"), ((high - low) // RANGE_CELLS).bit_length()
    )
    ranges, prev_bin_id = [], None
    for bin_id, start, end in sorted(
        keys.dropna(subset=name)
        .groupBy(key_bin)
        .agg(F.min(name), F.max(name))
        .collect()
    ):
        if bin_id - 1 != prev_bin_id:
            ranges.append([start, end])
        ranges[-1][1], prev_bin_id = end, bin_id
    return ranges


def drop_orphans(rows: DataFrame, parents: DataFrame, on: str) -> DataFrame:
    """Keep only rows whose key exists in ``parents``. Optimised for inputs with few orphans.

    If ``parents`` is too large to broadcast, it is compared with the distinct keys of ``rows`` instead. The rows are
    then anti joined to the few orphan keys, which avoids shuffling them as long as those keys can be broadcast.
    """
    if fits_broadcast(parents):
        return join_lookup(rows, parents, on, "left_semi")
    non_null = rows.dropna(subset=on)
    return join_lookup(
        non_null,
        orphan_keys(non_null, parents, on),
        on,
        "left_anti",
        skewed_like=non_null,
    )


def orphan_keys(rows: DataFrame, parents: DataFrame, on: str) -> DataFrame:
    """Return the distinct keys of ``rows`` missing from ``parents``, materialized so that their size is known."""
    all_keys = union_by_name(
        [rows.select(on), parents.select(on, lit(True).alias("_parent"))]
    )
    return materialize(
        all_keys.groupBy(on)
        .agg(F.count("_parent").alias("_n"))
        .filter("_n = 0")
        .select(on),
        "orphans",
    )


def aggregate_with_lookup(
    rows: DataFrame,
    lookup: DataFrame,
    on: str,
    by: Sequence[str],
    aggregates: Mapping[str, Column],
    how: str = "inner",
) -> DataFrame:
    """Join rows to a lookup table and compute sums and counts, grouped by columns from either side.

    If the lookup is too large to broadcast, the rows are pre-aggregated by join key so that only
    subtotals are shuffled into the join.
    """
    if fits_broadcast(lookup):
        return join_lookup(rows, lookup, on, how).groupBy(*by).agg(*named(aggregates))
    left_cols = [name for name in by if name not in lookup.columns]
    subtotals = join_lookup(
        rows.groupBy(on, *left_cols).agg(*named(aggregates)), lookup, on, how
    )
    return subtotals.groupBy(*by).agg(*(F.sum(name).alias(name) for name in aggregates))


def map_values(
    rows: DataFrame,
    mapping: DataFrame,
    columns: Mapping[str, str],
    skewed_like: DataFrame | None = None,
) -> DataFrame:
    """Look up each source column in a two-column ``(key, value)`` mapping and add the value as a target column.

    Unmatched rows are kept with a null target. ``columns`` maps source column names to new target column names.
    """
    for source, target in columns.items():
        rows = join_lookup(
            rows, mapping.toDF(source, target), source, "left", skewed_like
        )
    return rows


def replace_values(
    rows: DataFrame,
    mapping: DataFrame,
    columns: Sequence[str],
    skewed_like: DataFrame | None = None,
) -> DataFrame:
    """Replace values non-recursively using a two-column ``(old, new)`` mapping. Unmatched values are unchanged."""
    for name in columns:
        mapped = map_values(rows, mapping, {name: "_new"}, skewed_like)
        rows = mapped.withColumn(name, coalesce("_new", name)).drop("_new")
    return rows
