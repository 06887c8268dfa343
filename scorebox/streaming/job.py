"""Shared streaming job infrastructure: an output and checkpoint directory, and continuous or catch-up execution."""

from __future__ import annotations

import logging
from collections.abc import Callable, Mapping
from dataclasses import dataclass, field, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, greatest, lit, max_by, when
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from scorebox.operators.frames import from_rows, union_by_name
from scorebox.session import settings
from scorebox.sources.parquet_table import ParquetTable
from scorebox.storage import (
    cached,
    join_path,
    get_filesystem_and_path,
    temporary_tables,
)

log = logging.getLogger(__name__)

_DROPPED_ROWS_SCHEMA = "stream string, batch bigint, n_rows bigint"
_POLL_SECONDS = 5

# On local disk, Spark's default checkpoint file manager spawns several shell commands per file, and
# Spark's checksums duplicate those that Hadoop's local file system already writes.
_LOCAL_CHECKPOINT_CONF = {
    "spark.sql.streaming.checkpointFileManagerClass": (
        "org.apache.spark.sql.execution.streaming.checkpointing.FileSystemBasedCheckpointFileManager"
    ),
    "spark.sql.streaming.checkpoint.fileChecksum.enabled": "false",
}


@dataclass(frozen=True, eq=False)
class StreamJob:
    """Named streaming queries that maintain ``result``. A job with the same ``folder`` resumes from its checkpoints."""

    folder: str
    result: ParquetTable
    writers: Mapping[str, DataStreamWriter]
    tuning: Mapping[str, str] = field(default_factory=dict)

    def with_tasks(self, num_partitions: int) -> StreamJob:
        """Return a copy with its own shuffle partition count, since a micro-batch is far smaller than a full load.

        A stateful job keeps the partition count that it was first started with.
        """
        return replace(
            self,
            tuning={**self.tuning, "spark.sql.shuffle.partitions": str(num_partitions)},
        )

    def start(self, **trigger: object) -> list[StreamingQuery]:
        """Start the queries with a Spark trigger, such as ``processingTime="1 minute"``."""
        fs, _ = get_filesystem_and_path(self.result.spark, self.folder)
        local_conf = _LOCAL_CHECKPOINT_CONF if fs.getScheme() == "file" else {}
        with settings(self.result.spark, {**local_conf, **self.tuning}):
            return [
                writer.option(
                    "checkpointLocation", join_path(self.folder, "progress", name)
                )
                .trigger(**trigger)
                .start()
                for name, writer in self.writers.items()
            ]

    def catch_up(self) -> DataFrame:
        """Process all available data, stop, and return the stored result."""
        self.run(availableNow=True)
        return self.result.read()

    def run(self, **trigger: object) -> None:
        """Run the queries until all terminate or one fails, recording dropped row counts for :meth:`losses`."""
        active_queries = dict(zip(self.writers, self.start(**trigger)))
        recorded_batches = set()
        try:
            while active_queries:
                for name, query in list(active_queries.items()):
                    if query.awaitTermination(_POLL_SECONDS):
                        del active_queries[name]
                    for progress in query.recentProgress:
                        num_dropped = sum(
                            state.numRowsDroppedByWatermark
                            for state in progress.stateOperators
                        )
                        if (
                            num_dropped
                            and (name, progress.batchId) not in recorded_batches
                        ):
                            recorded_batches.add((name, progress.batchId))
                            self._note_loss(name, progress.batchId, num_dropped)
        finally:
            for query in active_queries.values():
                query.stop()

    def losses(self) -> DataFrame:
        """Return ``(stream, batch, n_rows)`` for each micro-batch in which the watermark dropped late rows.

        Rows that were already aggregated together, such as redeliveries of one event, are counted as one.
        """
        return self._losses().read().distinct()

    def _note_loss(self, stream_name: str, batch_id: int, num_dropped: int) -> None:
        log.warning(
            "batch %d of %s lost %d row(s) that landed behind the watermark",
            batch_id,
            stream_name,
            num_dropped,
        )
        self._losses().append(
            from_rows(
                self.result.spark,
                [(stream_name, batch_id, num_dropped)],
                _DROPPED_ROWS_SCHEMA,
            )
        )

    def _losses(self) -> ParquetTable:
        return ParquetTable(
            self.result.spark,
            join_path(self.folder, "losses"),
            StructType.fromDDL(_DROPPED_ROWS_SCHEMA),
        )


def foreach_batch(
    stream_df: DataFrame, process_batch: Callable[[DataFrame], object]
) -> DataStreamWriter:
    """Call ``process_batch`` on each micro-batch, cached so that it can be reused without rereading the source.

    Spark replays the last micro-batch after a failure, so ``process_batch`` must be idempotent.
    """
    return foreach_batch_with_id(
        stream_df, lambda batch_df, _batch_id: process_batch(batch_df)
    )


def foreach_batch_with_id(
    stream_df: DataFrame, process_batch: Callable[[DataFrame, int], object]
) -> DataStreamWriter:
    """Like :func:`foreach_batch`, but also pass the batch ID, which is stable across replays."""

    def handle_batch(batch_df: DataFrame, batch_id: int) -> None:
        with temporary_tables(batch_df.sparkSession), cached(batch_df):
            process_batch(batch_df, batch_id)

    return stream_df.writeStream.outputMode("update").foreachBatch(handle_batch)


def update_totals_idempotently(
    totals_table: ParquetTable, deltas_df: DataFrame, key: str, batch_id: int
) -> None:
    """Add a micro-batch's deltas to stored totals. Each row tracks its last applied ``batch`` to ignore replays."""
    last_batch_id = coalesce(F.max("batch"), lit(-1))
    sum_exprs = [
        when(last_batch_id < batch_id, F.sum(name))
        .otherwise(max_by(name, "batch"))
        .alias(name)
        for name in deltas_df.drop(key).columns
    ]
    updated_batch_id = greatest(last_batch_id, lit(batch_id)).alias("batch")
    with cached(deltas_df):
        totals_table.merge(
            deltas_df,
            lambda existing_df: union_by_name([existing_df, deltas_df])
            .groupBy(key)
            .agg(*sum_exprs, updated_batch_id),
        )


def append_to_parquet(stream_df: DataFrame, path: str) -> DataStreamWriter:
    """Return a writer that appends a stream's finalized rows to a Parquet directory exactly once."""
    return stream_df.writeStream.format("parquet").option("path", path)
