"""A Parquet table with partition-level updates, which keep small incremental changes cheap."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from datetime import date
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, col, count, lit
from pyspark.sql.types import StructType

from scorebox.operators.bundles import (
    BUNDLE,
    with_bucket,
    repartition_by_bucket,
    repartition_for_write,
    is_bucketed,
)
from scorebox.operators.frames import column, columns_of, from_rows, union_by_name
from scorebox.operators.joins import join_lookup
from scorebox.operators.ordering import ROWS_PER_TASK
from scorebox.operators.profiling import write_and_count
from scorebox.session import clone_session
from scorebox.storage import (
    join_path,
    list_names,
    get_filesystem_and_path,
    materialize,
    require_replaceable,
)

IDS_PER_BUCKET = 4_096
IDS_PER_RUN = IDS_PER_BUCKET // 4
# On reload, partitions with more rows than this are split across multiple write tasks.
ROWS_PER_WRITER = 4 * ROWS_PER_TASK

# Prefix of Spark's staging directories, which hide new partitions from readers until they are renamed into place.
_STAGING = ".spark-staging-"

_FROM_FOOTERS = {
    "spark.sql.sources.useV1SourceList": "",
    "spark.sql.parquet.aggregatePushdown": True,
}


class PartitionSpec(NamedTuple):
    """A partition column's name and the expression that computes its value, an integer or a date."""

    name: str
    value: Column


def partition_by_column(name: str) -> PartitionSpec:
    """Partition by an existing table column."""
    return PartitionSpec(name, col(name))


def partition_by_id_range(id_column: str, width: int = IDS_PER_BUCKET) -> PartitionSpec:
    """Partition by ranges of ``width`` consecutive ids, so partition size stays bounded as the table grows.

    New and recent ids are adjacent, so daily changes touch only a few buckets. Hash partitioning would touch all.
    """
    return PartitionSpec("bucket", call_function("div", col(id_column), lit(width)))


def overwrite_and_read(rows: DataFrame, path: str) -> DataFrame:
    """Overwrite ``path`` with ``rows`` and read the result back."""
    table = ParquetTable(rows.sparkSession, path, rows.schema)
    table.replace(rows)
    return table.read()


@dataclass(frozen=True, eq=False)
class ParquetTable:
    """A single-writer Parquet table with an explicit schema. Reads return no rows until the first write."""

    spark: SparkSession
    path: str
    schema: StructType
    layout: PartitionSpec | None = None

    def read(self, partitions: Sequence | None = None) -> DataFrame:
        """Read the whole table or only the given partitions. Files in pruned partitions are not listed."""
        entries = set(list_names(self.spark, self.path))
        if partitions is None:
            paths = [self.path] if entries else []
        else:
            paths = [
                join_path(self.path, name)
                for name in map(self._folder_of, partitions)
                if name in entries
            ]
        if not paths:
            return from_rows(self.spark, [], self.schema)
        reader = self.spark.read.schema(self.schema).option("basePath", self.path)
        return reader.parquet(*paths).select(*map(column, self.schema.names))

    def read_keyed(self, partitions: Sequence, keys: DataFrame) -> DataFrame:
        """Read the given partitions and semi-join them with ``keys`` on all of its columns."""
        return join_lookup(self.read(partitions), keys, keys.columns, "left_semi")

    def read_matching(self, rows: DataFrame, id_column: str) -> DataFrame:
        """Read the existing rows that match ``rows`` on ``id_column``, from the partitions that ``rows`` maps to."""
        return self.read_keyed(
            self.partitions_of(rows), rows.select(id_column).distinct()
        )

    def greatest(self, name: str) -> int | None:
        """Return the maximum of an integer column, using Parquet footer statistics."""
        pushdown_session = clone_session(self.spark, _FROM_FOOTERS)
        return replace(self, spark=pushdown_session).read().agg(F.max(name)).first()[0]

    def partitions_of(self, rows: DataFrame) -> list:
        """Return the distinct partition values of ``rows``."""
        return [row[0] for row in rows.select(self.layout.value).distinct().collect()]

    def replace(self, rows: DataFrame, gather: bool = True) -> int:
        """Overwrite the whole table and return the number of rows written.

        Disabling ``gather`` skips the rebalance shuffle, but each task may then write a file to every partition.
        """
        require_replaceable(self.spark, self.path)
        return self._write(rows, "overwrite", gather, partitionOverwriteMode="static")

    def reload(self, rows: DataFrame) -> int:
        """Overwrite like :meth:`replace`, in far fewer bytes. ``rows`` is counted first, so should be cheap to scan."""
        require_replaceable(self.spark, self.path)
        rows = rows.select(*map(column, self.schema.names))
        if self.layout:
            rows = with_bucket(rows, [self.layout.value], BUNDLE, ROWS_PER_WRITER)
        output = repartition_for_write(rows) if is_bucketed(rows) else rows
        return self._write(
            output,
            "overwrite",
            output is rows,
            partitionOverwriteMode="static",
            compression="zstd",
        )

    def replace_partitions(self, rows: DataFrame) -> int:
        """Write ``rows`` with dynamic partition overwrite and return the number of rows written.

        Other partitions are untouched. The rows are written once, and each partition is then renamed into place.
        """
        return self._write(rows, "overwrite", partitionOverwriteMode="dynamic")

    def empty_partition(self, value: int | date | None) -> None:
        """Truncate one partition."""
        empty_df = from_rows(self.spark, [], self.schema).drop(self.layout.name)
        overwrite_and_read(empty_df, join_path(self.path, self._folder_of(value)))

    def append(self, rows: DataFrame) -> None:
        """Append rows to the table."""
        self._write(rows, "append")

    def not_yet_stored(self, rows: DataFrame, id_column: str) -> DataFrame:
        """Return the distinct rows not already in the table. Appending only these makes batch replays idempotent.

        ``rows`` may have a subset of the table's columns. ``id_column`` must be non-null, because only existing
        rows with matching ids are compared.
        """
        return _filter_unmatched(
            _union_with_stored(rows, self.read_matching(rows, id_column))
        )

    def append_new(
        self,
        rows: DataFrame,
        id_column: str,
        transform: Callable[[DataFrame], DataFrame],
    ) -> None:
        """Deduplicate a large batch against a table partitioned by id range, and append ``transform(new_rows)``.

        A single shuffle by id range both co-locates duplicates and limits the files per partition. Existing rows
        are filtered by the ids common to both sides, which can be broadcast even when the batch's ids are too many.
        """
        existing = self.read(self.partitions_of(rows))
        common_ids = (
            existing.select(id_column)
            .distinct()
            .join(rows.select(id_column).distinct(), id_column)
        )
        unioned = _union_with_stored(
            rows,
            join_lookup(
                existing, materialize(common_ids, "ids"), id_column, "left_semi"
            ),
        )
        bucketed = with_bucket(
            unioned,
            [partition_by_id_range(id_column, IDS_PER_RUN).value],
            "_stored",
            ROWS_PER_TASK,
        )
        self._write(
            transform(_filter_unmatched(repartition_by_bucket(bucketed))),
            "append",
            gather=not is_bucketed(bucketed),
        )

    def rewrite(
        self, partitions: Sequence, transform: Callable[[DataFrame], DataFrame]
    ) -> int:
        """Overwrite the given partitions with ``transform(existing_rows)`` and return the number of rows written."""
        self.recover()
        return self.replace_partitions(transform(self.read(partitions)))

    def renew(
        self,
        partitions: Sequence,
        keys: DataFrame,
        transform: Callable[[DataFrame], DataFrame],
    ) -> None:
        """Rewrite the given partitions, applying ``transform`` to rows matching ``keys`` and copying the rest."""

        def transform_matched(existing: DataFrame) -> DataFrame:
            matched, unmatched = (
                join_lookup(existing, keys, keys.columns, how)
                for how in ("left_semi", "left_anti")
            )
            return unmatched.unionByName(transform(matched))

        self.rewrite(partitions, transform_matched)

    def recover(self) -> None:
        """Restore missing partitions that an interrupted writer had fully staged but not yet renamed into place.

        Writers call this before reading the table.
        """
        fs, table_path = get_filesystem_and_path(self.spark, self.path)
        _, success_glob = get_filesystem_and_path(
            self.spark, join_path(self.path, f"{_STAGING}*", "_SUCCESS")
        )
        for marker in sorted(
            fs.globStatus(success_glob) or [],
            key=lambda status: -status.getModificationTime(),
        ):
            for staged in fs.listStatus(marker.getPath().getParent()):
                target = table_path.suffix(f"/{staged.getPath().getName()}")
                if (
                    "=" in target.getName()
                    and not fs.exists(target)
                    and not fs.rename(staged.getPath(), target)
                ):
                    raise RuntimeError(
                        f"The partition {target.toString()} could not be restored."
                    )

    def merge(
        self, changes: DataFrame, transform: Callable[[DataFrame], DataFrame]
    ) -> list:
        """Rewrite the partitions affected by ``changes`` with ``transform(existing_rows)`` and return their values."""
        affected_partitions = self.partitions_of(changes)
        if affected_partitions:
            self.rewrite(affected_partitions, transform)
        return affected_partitions

    def upsert(self, changes: DataFrame, keys: Sequence[str]) -> list:
        """Upsert ``changes``, replacing all existing rows with the same key. Return the affected partitions."""
        changed_keys = changes.select(*keys)
        return self.merge(
            changed_keys,
            lambda df: join_lookup(df, changed_keys, keys, "left_anti").unionByName(
                changes
            ),
        )

    def _folder_of(self, value: int | date | None) -> str:
        return f"{self.layout.name}={'__HIVE_DEFAULT_PARTITION__' if value is None else value}"

    def _write(
        self, rows: DataFrame, mode: str, gather: bool = True, **options: str
    ) -> int:
        rows, partition_by = rows.select(*map(column, self.schema.names)), None
        if self.layout:
            rows, partition_by = rows.withColumn(*self.layout), self.layout.name
        if self.layout and gather:
            # Rebalance to avoid small files while still splitting large partitions across tasks.
            rows = rows.hint("rebalance", partition_by)
        return write_and_count(
            rows,
            lambda writer: writer.options(**options).parquet(
                self.path, mode, partition_by
            ),
        )


def _union_with_stored(rows: DataFrame, existing: DataFrame) -> DataFrame:
    return union_by_name(
        [rows, existing.select(*columns_of(rows), lit(True).alias("_stored"))]
    )


def _filter_unmatched(unioned: DataFrame) -> DataFrame:
    stored_counts = unioned.groupBy(*columns_of(unioned, "_stored")).agg(
        count("_stored").alias("_stored")
    )
    return stored_counts.filter(col("_stored") == 0).drop("_stored")
