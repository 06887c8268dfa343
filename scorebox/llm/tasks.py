"""Running this package's numpy code in Spark tasks."""

from __future__ import annotations

import io
import uuid
import zipfile
from collections.abc import Callable, Iterator, Sequence
from functools import wraps
from importlib import resources
from weakref import WeakSet

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, col, lit, make_valid_utf8
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from scorebox.llm.arrays import release_memory, iter_slices
from scorebox.operators.frames import column
from scorebox.session import settings
from scorebox.storage import (
    qualify_path,
    new_scratch_path,
    new_temporary_path,
    temporary_tables,
    write_bytes,
)

# Spark otherwise keeps the shuffle files of finished steps until the JVM happens to collect its garbage.
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}

_shipped_to = WeakSet()


def ship_library(spark: SparkSession) -> None:
    """Let the executors import the library without an installed copy.

    Unlike functions that travel inside a task, imported modules keep their caches from one task to the next.
    """
    if spark.sparkContext in _shipped_to:
        return
    content = io.BytesIO()
    folders = [("scorebox", resources.files("scorebox"))]
    with zipfile.ZipFile(content, "w", zipfile.ZIP_DEFLATED) as archive:
        while folders:
            name, folder = folders.pop()
            for entry in folder.iterdir():
                if entry.is_dir():
                    folders.append((f"{name}/{entry.name}", entry))
                elif entry.name.endswith(".py"):
                    archive.writestr(f"{name}/{entry.name}", entry.read_bytes())
    path = f"{new_scratch_path(spark, 'code')}.zip"
    write_bytes(spark, path, content.getvalue())
    spark.sparkContext.addPyFile(qualify_path(spark, path))
    _shipped_to.add(spark.sparkContext)


def text_column(name: str) -> Column:
    """A text column as every operator reads it: null is empty, and bytes that aren't UTF-8 become U+FFFD."""
    return make_valid_utf8(coalesce(column(name).cast("string"), lit("")))


def annotate(
    rows: DataFrame, text: str, fields: str, describe: Callable[[pa.Array], Sequence]
) -> DataFrame:
    """Add the ``fields`` that ``describe`` computes from texts, in place of any columns with their names.

    Only the texts go to Python. ``describe`` gets a few megabytes at a time and returns an array per field.
    """
    ship_library(rows.sparkSession)
    schema = StructType.fromDDL(fields)
    arrow_schema = to_arrow_schema(schema)

    def described(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for part in iter_slices(texts):
                yield pa.record_batch(
                    list(describe(texts[part])), arrow_schema
                ).to_struct_array()
                release_memory()

    # Declared so, the function is not evaluated a second time for a later filter on its result.
    once = arrow_udf(described, schema).asNondeterministic()
    result = f"_{uuid.uuid4().hex}"
    rows = rows.withColumn(result, once(text_column(text)))
    return rows.withColumns({name: col(result)[name] for name in schema.names}).drop(
        result
    )


def map_texts(
    docs: DataFrame, schema: str, convert: Callable[[pa.Array, pa.Array], Sequence]
) -> DataFrame:
    """The rows that ``convert`` makes of the ``doc_id`` and ``text`` of a few megabytes of documents at a time."""
    ship_library(docs.sparkSession)
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def converted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in iter_slices(batch["text"]):
                yield pa.record_batch(list(convert(*batch[part].columns)), arrow_schema)
                release_memory()

    return docs.select(
        col("doc_id").cast("long"), text_column("text").alias("text")
    ).mapInArrow(converted, schema)


def stored_result(operator: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """For operators of many steps: write the result to the shared folder, and free the space that the steps took."""

    @wraps(operator)
    def run(rows: DataFrame, *args, **options) -> DataFrame:
        spark = rows.sparkSession
        ship_library(spark)
        path = new_temporary_path(spark, operator.__name__)
        with temporary_tables(spark), settings(spark, _SHUFFLE_CLEANUP_CONF):
            result = operator(rows, *args, **options)
            result.write.parquet(path)
        return spark.read.schema(result.schema).parquet(path)

    return run
