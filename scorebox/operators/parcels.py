"""Shuffle rows as Parquet-encoded blocks.

Spark's shuffle compresses data in row format, which takes several times the bytes of a columnar encoding. The saving
justifies an Arrow round trip whenever a whole table is shuffled only to be sorted, written, compared or looked up.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, lit, pmod
from pyspark.sql.types import StructField, StructType

from scorebox.operators.frames import columns_of
from scorebox.session import register_module_by_value

register_module_by_value(__name__)

# A task packs its buffered rows once they reach this many bytes.
BYTES_PER_LOAD = 32 << 20
# Above this many partitions, a buffer may yield blocks too small to justify the Parquet metadata overhead.
MAX_TASKS = 1_500
# Groups with fewer rows than this do not justify the Parquet metadata overhead and are shuffled unpacked.
MIN_ROWS = 100

# Types with the same equality semantics in Arrow and Spark.
_PLAIN_TYPES = {"string", "boolean", "date", "tinyint", "smallint", "int", "bigint"}


def should_pack(tasks: int) -> bool:
    """Return whether a shuffle into ``tasks`` partitions should pack rows into Parquet blocks."""
    return 1 < tasks <= MAX_TASKS


def arrow_equality_matches_spark(rows: DataFrame) -> bool:
    """Return whether every column type has the same equality semantics in Arrow and Spark."""
    return all(dtype in _PLAIN_TYPES for _, dtype in rows.dtypes)


def repartition_packed(rows: DataFrame, tasks: int, partition_id: Column) -> DataFrame:
    """Repartition rows by ``partition_id`` modulo ``tasks``, like ``repartitionById``."""
    partition_id = pmod(coalesce(partition_id, lit(0)), tasks).cast("int")
    if not should_pack(tasks):
        return rows.repartitionById(tasks, partition_id)
    packed_df = _pack_rows(rows.select(partition_id, "*"), "_task").repartitionById(
        tasks, "_task"
    )
    return packed_df.mapInArrow(
        _unpack_batches, packed_df.schema["_loose"].dataType
    ).toDF(*rows.columns)


def cogroup_packed(
    rows: DataFrame,
    other_df: DataFrame,
    group_col: str,
    tasks: int,
    func: Callable[[pa.Table, pa.Table], pa.Table],
    schema: StructType,
) -> DataFrame:
    """Cogroup ``rows`` with the small ``other_df`` and apply ``func`` to each group. Only ``rows`` is packed.

    ``group_col`` must be a non-null, non-negative int column in both DataFrames, and is not passed to ``func``.
    Each group must fit in memory. Groups absent from ``rows`` are skipped.
    """

    def unpack_and_apply(packed_table: pa.Table, other_table: pa.Table) -> pa.Table:
        if not len(packed_table):
            return pa.table({})
        unpacked_table = pa.Table.from_batches(
            _unpack_batches(packed_table.to_batches())
        ).rename_columns(data_cols)
        return func(
            unpacked_table.combine_chunks(), other_table.drop_columns(group_col)
        )

    data_cols = rows.drop(group_col).columns
    input_dfs = (
        _pack_rows(rows.select(group_col, *columns_of(rows, group_col)), group_col),
        other_df,
    )
    left, right = (
        df.repartition(tasks, group_col).groupBy(group_col) for df in input_dfs
    )
    return left.cogroup(right).applyInArrow(unpack_and_apply, schema)


def _pack_rows(keyed_df: DataFrame, key_col: str) -> DataFrame:
    """Pack rows whose first column is the shuffle key into ``(key_col, _parcel, _loose)``.

    Each output row holds either a Parquet block in ``_parcel`` or a single unpacked row in ``_loose``.
    """
    df = keyed_df.toDF(key_col, *(f"_{i}" for i in range(1, len(keyed_df.columns))))
    row_schema = StructType(
        [
            StructField(field.name, field.dataType, True, field.metadata)
            for field in df.schema.fields[1:]
        ]
    )
    return df.mapInArrow(
        _pack_batches,
        StructType()
        .add(key_col, "integer")
        .add("_parcel", "binary")
        .add("_loose", row_schema),
    )


def _pack_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in _coalesce_batches(batches):
        key_col = batch.schema.names[0]
        if (np.diff(batch[key_col].to_numpy()) < 0).any():
            batch = batch.sort_by(key_col)
        starts = np.flatnonzero(np.diff(batch[key_col].to_numpy(), prepend=-1))
        sizes = np.diff(starts, append=len(batch))
        rows, pack_mask = (
            pa.record_batch(batch.columns[1:], names=batch.schema.names[1:]),
            sizes >= MIN_ROWS,
        )
        encodings = _choose_encodings(rows)
        blocks = [
            _to_parquet_bytes(rows.slice(start, size), encodings)
            for start, size in zip(starts[pack_mask], sizes[pack_mask])
        ]
        unpacked_indices = np.flatnonzero(np.repeat(~pack_mask, sizes))
        unpacked_rows = rows.take(unpacked_indices).to_struct_array()
        for indices, block_array, row_array in (
            (
                starts[pack_mask],
                pa.array(blocks, pa.binary()),
                pa.nulls(len(blocks), unpacked_rows.type),
            ),
            (
                unpacked_indices,
                pa.nulls(len(unpacked_rows), pa.binary()),
                unpacked_rows,
            ),
        ):
            if len(indices):
                yield pa.record_batch(
                    {
                        key_col: batch[key_col].take(indices),
                        "_parcel": block_array,
                        "_loose": row_array,
                    }
                )


def _coalesce_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    buffer, buffered_bytes = [], 0
    for batch in filter(len, batches):
        buffer.append(batch)
        buffered_bytes += batch.nbytes
        if buffered_bytes >= BYTES_PER_LOAD:
            yield pa.concat_batches(buffer)
            buffer, buffered_bytes = [], 0
    if buffer:
        yield pa.concat_batches(buffer)


def _choose_encodings(rows: pa.RecordBatch) -> dict:
    """Choose delta encoding for mostly sequential columns, where dictionary encoding would only add bytes."""
    non_null_int64_cols = (
        name
        for name in rows.schema.names
        if rows[name].type == pa.int64() and not rows[name].null_count
    )
    sequential_cols = [
        name
        for name in non_null_int64_cols
        if 2 * np.count_nonzero(np.diff(rows[name].to_numpy()) == 1) > len(rows)
    ]
    return {
        "use_dictionary": [
            name for name in rows.schema.names if name not in sequential_cols
        ],
        "column_encoding": dict.fromkeys(sequential_cols, "DELTA_BINARY_PACKED"),
    }


def _to_parquet_bytes(rows: pa.RecordBatch, encodings: dict) -> bytes:
    sink = pa.BufferOutputStream()
    pq.write_table(
        pa.table(rows),
        sink,
        compression="zstd",
        write_statistics=False,
        store_schema=False,
        **encodings,
    )
    return sink.getvalue().to_pybytes()


def _unpack_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        unpacked_rows = pa.RecordBatch.from_struct_array(batch["_loose"].drop_null())
        for block in batch["_parcel"].drop_null():
            for rows in pq.ParquetFile(block.as_buffer()).iter_batches(
                use_threads=False
            ):
                yield (
                    rows
                    if rows.schema == unpacked_rows.schema
                    else rows.cast(unpacked_rows.schema)
                )
        if len(unpacked_rows):
            yield unpacked_rows
