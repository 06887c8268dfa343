"""Read and write a corpus as compact binary files of token ids, in ascending ``doc_id`` order.

Token ids are replaced by their frequency rank in the corpus, so most take one byte in :mod:`.vbyte`.
A corpus folder contains these files, with all numbers little-endian:

``ranking.bin``
    The token id for each rank, as unsigned 32-bit integers.
``shard-*.bin``
    Blocks of documents. Each block has a header (:data:`_HEADER`), one record per document (:data:`_RECORD`),
    the control bytes and the data bytes.
``manifest``
    A Parquet table of the shards in order, each with its starting token offset. It is written last and lists
    only files from successful tasks, so a lost executor or an aborted job cannot leave a corrupt corpus.
"""

from __future__ import annotations

import struct
import uuid
import zlib
from collections.abc import Iterable, Iterator
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    expr,
    lit,
    monotonically_increasing_id,
    percentile_approx,
)

from scorebox.llm import vbyte
from scorebox.llm.arrays import (
    to_binary_array,
    sizes_to_offsets,
    flatten_bytes,
    mix64,
    iter_slices,
)
from scorebox.llm.chunks import TOKEN_ID_DTYPE
from scorebox.llm.tasks import map_texts, ship_library
from scorebox.llm.tokenizing import DocumentTokenizer
from scorebox.operators.frames import from_rows
from scorebox.session import settings, get_shuffle_partitions
from scorebox.storage import (
    join_path,
    list_names,
    materialize,
    qualify_path,
    temporary_tables,
    write_bytes,
)

_MAGIC = b"TOK1"
# Magic bytes, document count, control byte count, data byte count, and the CRC-32 of the block body.
_HEADER = struct.Struct("<4sIQQI")
_RECORD = np.dtype([("doc_id", "<i8"), ("n_tokens", "<u4"), ("has_id", "?")])
_MANIFEST_SCHEMA = "shard int, file string, n_docs long, n_tokens long, start long"
_BLOCK_BYTES = 1 << 18
_SHARDS_PER_TASK = 2
_MIN_ID = -(2**63)


def write_token_files(
    docs: DataFrame,
    tokenizer: DocumentTokenizer,
    folder: str,
    shard_tokens: int = 1 << 28,
) -> None:
    """Tokenize each ``text`` in full and write the ids to a new folder, in shards of up to about ``shard_tokens``.

    Every row is a document, including duplicates. Rows with the same ``doc_id`` are adjacent in unspecified order,
    and null ids sort first. A null or empty text produces only the end id, and empty input produces a corpus with
    no shards. Other columns are ignored. Executors access the folder through ``pyarrow.fs``.
    """
    spark = docs.sparkSession
    if list_names(spark, folder):
        raise ValueError(f"Will not write token files to {folder}, which is not empty.")
    id_limit = tokenizer.id_limit()
    folder_uri = qualify_path(spark, folder)
    id_dtype = np.min_scalar_type(id_limit - 1)

    def tokenize(doc_ids: pa.Array, texts: pa.Array) -> tuple:
        ids, offsets = tokenizer.encode(texts)
        return doc_ids, to_binary_array(ids.astype(id_dtype), offsets)

    with temporary_tables(spark), settings(
        spark, {"spark.sql.parquet.compression.codec": "zstd"}
    ):
        tokens = map_texts(docs, "doc_id long, ids binary", tokenize)
        tokens = materialize(
            tokens.withColumn("row", monotonically_increasing_id()), "tokens"
        )
        counts = _token_frequencies(tokens, id_dtype, id_limit)
        ranking = np.argsort(-counts, kind="stable").astype(TOKEN_ID_DTYPE)
        write_bytes(spark, join_path(folder, "ranking.bin"), ranking.tobytes())

        n_shards = max(
            _SHARDS_PER_TASK * get_shuffle_partitions(spark),
            -(-int(counts.sum()) // shard_tokens),
        )
        encoded = _encode_documents(
            tokens,
            id_dtype,
            np.argsort(ranking).astype(TOKEN_ID_DTYPE),
            _shard_boundaries(tokens, n_shards),
        )
        sorted_docs = encoded.repartitionById(
            n_shards // _SHARDS_PER_TASK, "shard"
        ).sortWithinPartitions("shard", "doc_id")
        shard_metadata = sorted_docs.mapInArrow(
            lambda batches: _write_shards(batches, folder_uri),
            _MANIFEST_SCHEMA.rpartition(",")[0],
        )
        files = sorted(shard_metadata.collect())
    starts = sizes_to_offsets([file.n_tokens for file in files]).tolist()
    manifest = from_rows(
        spark, [(*file, start) for file, start in zip(files, starts)], _MANIFEST_SCHEMA
    )
    manifest.coalesce(1).write.parquet(join_path(folder, "manifest"))


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Return ``(doc_id, start, n_tokens, ids)`` per document, where ``start`` is its token offset in the corpus.

    ``ids`` holds the original token ids as little-endian unsigned 32-bit integers. A corrupt shard fails the read.
    """
    ship_library(spark)
    folder_uri = qualify_path(spark, folder)

    def read_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for shard in batch.to_pylist():
                yield from read_shard(
                    folder_uri, shard["file"], shard["start"], shard["n_tokens"]
                )

    manifest = spark.read.schema(_MANIFEST_SCHEMA).parquet(
        join_path(folder, "manifest")
    )
    repartitioned = manifest.repartitionById(
        manifest.count() // _SHARDS_PER_TASK + 1, "shard"
    )
    return repartitioned.mapInArrow(
        read_documents, "doc_id long, start long, n_tokens long, ids binary"
    )


def read_shard(
    folder_uri: str, name: str, start: int, n_tokens: int
) -> Iterator[pa.RecordBatch]:
    """Yield the documents for one manifest row, block by block. A training job can call this without Spark."""
    fs, path = FileSystem.from_uri(folder_uri)
    with fs.open_input_stream(join_path(path, "ranking.bin")) as file:
        ranking = np.frombuffer(file.read(), TOKEN_ID_DTYPE)
        end = start + n_tokens
    with fs.open_input_stream(join_path(path, name)) as file:
        while start < end:
            records, control, data = _read_block(file, name)
            sizes = records["n_tokens"].astype(np.int64)
            offsets, doc_ids = sizes_to_offsets(sizes), pa.array(
                records["doc_id"].copy(), mask=~records["has_id"]
            )
            ids = to_binary_array(
                ranking.take(vbyte.decode(control, data, sizes)), offsets
            )
            yield pa.record_batch(
                {
                    "doc_id": doc_ids,
                    "start": start + offsets[:-1],
                    "n_tokens": sizes,
                    "ids": ids,
                }
            )
            start += offsets[-1]


def _token_frequencies(
    tokens: DataFrame, id_dtype: np.dtype, id_limit: int
) -> np.ndarray:
    """Count the occurrences of each token id across the corpus."""

    def count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(id_limit, np.int64)
        for batch in batches:
            for part in iter_slices(batch["ids"]):
                counts += np.bincount(
                    flatten_bytes(batch["ids"][part])[0].view(id_dtype),
                    minlength=id_limit,
                )
        yield pa.record_batch(
            {"id": np.flatnonzero(counts), "count": counts[counts > 0]}
        )

    counts_by_id = (
        tokens.select("ids")
        .mapInArrow(count_tokens, "id long, count long")
        .groupBy("id")
        .sum("count")
        .toArrow()
    )
    totals = np.zeros(id_limit, np.int64)
    totals[counts_by_id[0].to_numpy()] = counts_by_id[1].to_numpy()
    return totals


def _shard_boundaries(tokens: DataFrame, n_shards: int) -> np.ndarray:
    """Return the ``doc_id`` boundaries that split the documents into roughly equal shards."""
    quantiles = expr(
        f"array({', '.join(f'{shard / n_shards}d' for shard in range(1, n_shards))})"
    )
    boundaries = percentile_approx(
        coalesce("doc_id", lit(_MIN_ID)), quantiles, 20 * n_shards
    )
    return np.array(tokens.agg(boundaries).first()[0] or [], np.int64)


def _encode_documents(
    tokens: DataFrame,
    id_dtype: np.dtype,
    rank_by_id: np.ndarray,
    boundaries: np.ndarray,
) -> DataFrame:
    """Encode each document in its final format and assign its shard, so the shuffle moves compressed data."""

    def assign_shards(doc_ids: pa.Array, row_ids: np.ndarray) -> np.ndarray:
        # Salt a hot doc_id that spans several boundaries across the shards that contain only that id.
        keys = doc_ids.fill_null(_MIN_ID).to_numpy()
        first = np.searchsorted(boundaries, keys, "left")
        last = np.searchsorted(boundaries, keys, "right")
        first = np.where(
            (keys == _MIN_ID) & doc_ids.is_valid().to_numpy(zero_copy_only=False),
            last,
            first,
        )
        return (first + mix64(row_ids).view(np.int64) % (last - first + 1)).astype(
            np.int32
        )

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for docs in (
            batch[part]
            for batch in batches
            for part in iter_slices(batch["ids"], 2 * _BLOCK_BYTES)
        ):
            ids, offsets = flatten_bytes(docs["ids"])
            offsets //= id_dtype.itemsize
            control, data = (
                to_binary_array(*stream)
                for stream in vbyte.encode(rank_by_id.take(ids.view(id_dtype)), offsets)
            )
            columns = [
                assign_shards(docs["doc_id"], docs["row"].to_numpy()),
                docs["doc_id"],
                np.diff(offsets),
                control,
                data,
            ]
            yield pa.record_batch(
                columns, ["shard", "doc_id", "n_tokens", "control", "data"]
            )

    return tokens.mapInArrow(
        encode_batches,
        "shard int, doc_id long, n_tokens long, control binary, data binary",
    )


def _write_shards(
    batches: Iterable[pa.RecordBatch], folder_uri: str
) -> Iterator[pa.RecordBatch]:
    """Stream sorted documents into one new file per shard, and yield each file's metadata."""
    fs, path = FileSystem.from_uri(folder_uri)
    for shard, shard_batches in groupby(_split_by_shard(batches), itemgetter(0)):
        name = f"shard-{shard:06}-{uuid.uuid4().hex}.bin"
        n_docs = 0
        n_tokens = 0
        with fs.open_output_stream(join_path(path, name)) as file:
            for _, docs in shard_batches:
                n_docs, n_tokens = (
                    n_docs + len(docs),
                    n_tokens + docs["n_tokens"].sum().as_py(),
                )
                for part in iter_slices(docs["data"], _BLOCK_BYTES):
                    file.write(_block(docs[part]))
        yield pa.record_batch(
            {
                "shard": [shard],
                "file": [name],
                "n_docs": [n_docs],
                "n_tokens": [n_tokens],
            }
        )


def _split_by_shard(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[np.int32, pa.RecordBatch]]:
    for batch in batches:
        for shard, start, size in zip(
            *np.unique(batch["shard"].to_numpy(), return_index=True, return_counts=True)
        ):
            yield shard, batch.slice(start, size)


def _block(docs: pa.RecordBatch) -> bytes:
    records = np.empty(len(docs), _RECORD)
    records["doc_id"], records["has_id"] = (
        docs["doc_id"].fill_null(0),
        docs["doc_id"].is_valid(),
    )
    records["n_tokens"] = docs["n_tokens"]
    (control, _), (data, _) = flatten_bytes(docs["control"]), flatten_bytes(
        docs["data"]
    )
    body = b"".join([records.tobytes(), control, data])
    return (
        _HEADER.pack(_MAGIC, len(docs), len(control), len(data), zlib.crc32(body))
        + body
    )


def _read_block(
    file: pa.NativeFile, name: str
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    magic, n_docs, n_control, n_data, checksum = _HEADER.unpack(
        file.read(_HEADER.size).ljust(_HEADER.size, b"\0")
    )
    section_ends = np.cumsum([n_docs * _RECORD.itemsize, n_control, n_data])
    if (
        magic != _MAGIC
        or not n_docs
        or zlib.crc32(body := file.read(section_ends[-1])) != checksum
    ):
        raise ValueError(f"The token file {name} is damaged.")
    records, control, data = np.split(np.frombuffer(body, np.uint8), section_ends[:-1])
    return records.view(_RECORD), control, data
