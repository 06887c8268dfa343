"""Row numbers, running totals and bounded windows for groups of any size, up to the whole table.

A regular window sorts each group in a single task. Here, large groups are range-partitioned into slices that are
processed independently, with one offset row per slice carrying the totals forward. Range boundaries are
sampled, so the slices are materialized before they are counted.

``order`` is always ascending with nulls first, and must uniquely identify the rows within a group.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    call_function,
    coalesce,
    col,
    count,
    explode,
    floor,
    greatest,
    lit,
    monotonically_increasing_id,
    sequence,
    shiftright,
    spark_partition_id,
    split,
    struct,
    when,
)

from scorebox.operators.parcels import repartition_packed
from scorebox.session import get_shuffle_partitions
from scorebox.storage import materialize

# A group of up to this many rows is never worth splitting.
SMALL_GROUP = 10_000
SLICES_PER_TASK = 4
# Sorting or aggregating this many wide rows takes a few hundred MB of memory.
ROWS_PER_TASK = 500_000

# monotonically_increasing_id() stores the row index in this many low bits, below the partition ID.
_COUNTER_BITS = 33


def partition_count(spark: SparkSession, size: int) -> int:
    """Choose a partition count for ``size`` rows, exceeding the session's setting only if needed to fit in memory."""
    return max(
        min(get_shuffle_partitions(spark), size // SMALL_GROUP + 1),
        -(-size // ROWS_PER_TASK),
    )


def sort_by_counter(rows: DataFrame, counter: str, source: DataFrame) -> DataFrame:
    """Sort rows by a unique integer column whose values all come from the same column of ``source``.

    A regular sort evaluates its input an extra time to sample range boundaries. If the source values are nearly
    consecutive, equal-width ranges are known to be balanced and the sampling pass is skipped.
    """
    num_rows, low, high = source.agg(
        count(counter), F.min(counter), F.max(counter)
    ).first()
    if not num_rows or high - low > 2 * num_rows:
        return rows.orderBy(counter)
    num_partitions = partition_count(rows.sparkSession, num_rows)
    partition_id = call_function(
        "div", col(counter) - low, lit((high - low) // num_partitions + 1)
    )
    return repartition_packed(rows, num_partitions, partition_id).sortWithinPartitions(
        counter
    )


def number_rows(
    rows: DataFrame, name: str, order: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Add consecutive bigint row numbers starting at 1, globally or within each ``by`` group."""
    return (
        running_totals(rows, {name: lit(1)}, order, by)
        if by
        else number_sorted(rows.orderBy(*order), name)
    )


def number_sorted(rows: DataFrame, name: str, compact: bool = False) -> DataFrame:
    """Materialize a freshly sorted DataFrame and add consecutive bigint row numbers starting at 1.

    ``compact`` is passed to :func:`materialize`.
    """
    ordered = materialize(
        rows.withColumn(name, monotonically_increasing_id()), "ordered", compact
    )
    partition_id = shiftright(name, _COUNTER_BITS).cast("int")
    row_counts = dict(ordered.groupBy(partition_id).count().collect())
    offsets = accumulate(
        (row_counts.get(i, 0) for i in range(max(row_counts, default=0))), initial=1
    )
    offset = split(lit(",".join(map(str, offsets))), ",").cast("array<bigint>")[
        partition_id
    ]
    return ordered.withColumn(name, offset + col(name) % 2**_COUNTER_BITS)


def running_totals(
    rows: DataFrame,
    amounts: Mapping[str, Column],
    order: Sequence[str],
    by: Sequence[str],
) -> DataFrame:
    """Add a per-group cumulative sum of each amount, including the current row. Nulls count as 0.

    Group sizes are checked first, and slicing is only used if a group exceeds the average rows per partition.
    """
    amounts = {name: coalesce(amount, lit(0)) for name, amount in amounts.items()}
    num_partitions = get_shuffle_partitions(rows.sparkSession)
    max_group_size, num_rows = (
        rows.groupBy(*by).count().agg(F.max("count"), F.sum("count")).first()
    )
    if not num_rows or max_group_size <= max(SMALL_GROUP, num_rows // num_partitions):
        return _with_cumulative_sums(rows, amounts, order, by)

    partitioned = rows.repartitionByRange(SLICES_PER_TASK * num_partitions, *by, *order)
    sliced = materialize(
        partitioned.withColumn("_slice", spark_partition_id()), "slices"
    )
    preceding = (
        Window.partitionBy(*by)
        .orderBy("_slice")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offset = struct(
        *(
            F.sum(F.sum(amount)).over(preceding).alias(name)
            for name, amount in amounts.items()
        )
    )
    has_offset = count("_slice").over(preceding) > 0
    offsets = (
        sliced.groupBy("_slice", *by)
        .agg(when(has_offset, offset).alias("_carried"))
        .dropna(subset="_carried")
    )
    # Only a slice's first group can continue from the previous slice, so there is at most one offset row per slice.
    join_key = struct("_slice", *by)
    offsets = broadcast(offsets.select(join_key.alias("_part"), "_carried"))
    return (
        _with_cumulative_sums(sliced, amounts, order, ["_slice", *by])
        .join(offsets, join_key == col("_part"), "left")
        .withColumns(
            {
                name: col(name) + coalesce(col("_carried")[name], lit(0))
                for name in amounts
            }
        )
        .drop("_slice", "_part", "_carried")
    )


def with_bounded_windows(
    rows: DataFrame,
    index_col: str,
    by: Sequence[str],
    max_offset: int,
    columns: Callable[[WindowSpec], Mapping[str, Column]],
) -> DataFrame:
    """Add window columns, such as lags and moving averages, that look at most ``max_offset`` rows in either direction.

    ``index_col`` must number each group's rows without gaps. Groups are processed in blocks of bounded size;
    rows near a block boundary are replicated into the adjacent block, and the copies are dropped afterwards.
    """
    block_size = max(SMALL_GROUP, max_offset)
    first, current, last = (
        floor((col(index_col) + offset) / block_size)
        for offset in (-max_offset, 0, max_offset)
    )
    replicated = rows.withColumn(
        "_block", explode(sequence(greatest(first, lit(0)), last))
    )
    window = Window.partitionBy(*by, "_block").orderBy(index_col)
    return (
        replicated.withColumns(dict(columns(window)))
        .filter(col("_block") == current)
        .drop("_block")
    )


def _with_cumulative_sums(
    rows: DataFrame,
    amounts: Mapping[str, Column],
    order: Sequence[str],
    by: Sequence[str],
) -> DataFrame:
    window = (
        Window.partitionBy(*by)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return rows.withColumns(
        {name: F.sum(amount).over(window) for name, amount in amounts.items()}
    )
