"""Utilities for shared storage paths and for intermediate tables that survive executor loss.

All access goes through the Hadoop FileSystem API, so a path may be local, on HDFS or in an object store.
"""

from __future__ import annotations

import atexit
import re
import shutil
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import closing, contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

# Entries Spark writes to a table directory: data files, partition directories, commit markers and staging directories.
_TABLE_ENTRY_PATTERN = re.compile(r"part-\d|\w+=|_SUCCESS|_temporary|\.spark-staging")

# Spark sizes scan tasks by bytes and file count, so cap rows per file to keep highly compressed data from overloading a task.
_COMPACT_WRITE_OPTIONS = {
    "compression": "zstd",
    "parquet.compression.codec.zstd.level": 1,
    "maxRecordsPerFile": 130_000,
}

_scoped_temp_paths: ContextVar[list[str] | None] = ContextVar(
    "made_in_scope", default=None
)


def join_path(folder: str, *parts: str) -> str:
    """Join path components onto a directory path."""
    return "/".join([str(folder).rstrip("/"), *parts])


def get_filesystem_and_path(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for a path."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(str(path))
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the path as a fully qualified URI, so that it resolves identically in every process."""
    fs, hadoop_path = get_filesystem_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toUri().toASCIIString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists."""
    fs, hadoop_path = get_filesystem_and_path(spark, path)
    return fs.exists(hadoop_path)


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names of a directory's direct children, or an empty list if it does not exist."""
    fs, hadoop_path = get_filesystem_and_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return sorted(entry.getPath().getName() for entry in fs.listStatus(hadoop_path))


def require_replaceable(spark: SparkSession, path: str) -> None:
    """Raise if the path contains anything but table files, so that a wrong path cannot overwrite unrelated data."""
    if unexpected_entries := [
        name for name in list_names(spark, path) if not _TABLE_ENTRY_PATTERN.match(name)
    ]:
        raise ValueError(
            f"Will not write a table over {path}: {unexpected_entries[0]} is not part of one."
        )


def create_marker(spark: SparkSession, path: str) -> None:
    """Create an empty marker file, failing if it already exists."""
    fs, hadoop_path = get_filesystem_and_path(spark, path)
    fs.create(hadoop_path, False).close()


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Write a small binary file, overwriting any existing content."""
    fs, hadoop_path = get_filesystem_and_path(spark, path)
    with closing(fs.create(hadoop_path, True)) as file:
        file.write(content)


def write_text_file(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file, overwriting any existing content."""
    write_bytes(spark, path, text.encode())


def read_text_file(spark: SparkSession, path: str) -> str | None:
    """Read a file written by :func:`write_text_file`, or return None if it does not exist."""
    fs, hadoop_path = get_filesystem_and_path(spark, path)
    if not fs.exists(hadoop_path):
        return None
    with closing(fs.open(hadoop_path)) as file:
        return bytes(file.readAllBytes()).decode()


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder for intermediate data that every executor can reach: ``spark.checkpoint.dir``.

    Only a single-machine session may leave it unset; that session gets a temporary folder until the process ends.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not re.fullmatch(r"local(\[.*\])?", sc.master):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors share."
        )
    temp_dir = tempfile.mkdtemp(prefix="scorebox-")
    atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
    sc.setCheckpointDir(temp_dir)
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path under the checkpoint directory."""
    return join_path(get_checkpoint_dir(spark), f"scorebox-{label}-{uuid.uuid4().hex}")


def new_temporary_path(spark: SparkSession, label: str) -> str:
    """Return a :func:`new_scratch_path` that the enclosing :func:`temporary_tables` block, if any, deletes on exit."""
    path = new_scratch_path(spark, label)
    if (temp_paths := _scoped_temp_paths.get()) is not None:
        temp_paths.append(path)
    return path


def materialize(frame: DataFrame, label: str, compact: bool = False) -> DataFrame:
    """Write a DataFrame to the checkpoint directory as Parquet and read it back.

    This truncates lineage like a checkpoint, but allows column pruning and gives Spark accurate size
    statistics for choosing a join strategy. Use ``compact`` for large numbers of narrow rows, such as balls.
    """
    spark = frame.sparkSession
    path = new_temporary_path(spark, label)
    frame.write.options(**(_COMPACT_WRITE_OPTIONS if compact else {})).parquet(path)
    return spark.read.schema(frame.schema).parquet(path)


def read_in_session(materialized_df: DataFrame, spark: SparkSession) -> DataFrame:
    """Read the output of :func:`materialize` in another Spark session."""
    return spark.read.schema(materialized_df.schema).parquet(
        *materialized_df.inputFiles()
    )


@contextmanager
def cached(frame: DataFrame) -> Iterator[DataFrame]:
    """Persist a DataFrame for the duration of a block. Lost partitions are recomputed."""
    try:
        yield frame.persist()
    finally:
        frame.unpersist()


@contextmanager
def temporary_tables(spark: SparkSession) -> Iterator[None]:
    """On exit, delete only the intermediate tables created inside the block.

    Intended for jobs that write out their results: DataFrames built inside the block must not be used after it.
    """
    temp_paths: list[str] = []
    token = _scoped_temp_paths.set(temp_paths)
    try:
        yield
    finally:
        _scoped_temp_paths.reset(token)
        for path in temp_paths:
            fs, hadoop_path = get_filesystem_and_path(spark, path)
            fs.delete(hadoop_path, True)
