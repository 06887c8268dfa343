"""Best-two-fit packing of documents into training sequences (Friesen and Langston, SIAM J. Discrete Math. 1991).

Pieces of equal length are interchangeable, so the packing is planned from a histogram of piece lengths. The
histogram's size is bounded by the sequence capacity, regardless of corpus size. Pieces are then numbered within
each length on the cluster and joined to their slot in the plan by length and row number.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    call_function,
    col,
    collect_list,
    concat,
    crc32,
    lit,
    monotonically_increasing_id,
    sort_array,
    struct,
    when,
    xxhash64,
)

from scorebox.llm.arrays import (
    to_binary_array,
    sizes_to_offsets,
    expand_segment_indices,
)
from scorebox.llm.tasks import map_texts, stored_result
from scorebox.llm.tokenizing import DocumentTokenizer
from scorebox.operators.frames import columns_of, from_rows
from scorebox.operators.ordering import number_rows
from scorebox.storage import materialize

CAPACITY = 2048
# A slot assigns pieces ``[first, end)`` of length ``size`` to consecutive sequences, ``each`` pieces per sequence.
_SLOT_SCHEMA = (
    "size long, first long, end long, each long, first_sequence long, first_offset long"
)


def split_documents(
    docs: DataFrame, tokenizer: DocumentTokenizer, capacity: int = CAPACITY
) -> DataFrame:
    """Tokenize each document and split it into the fewest pieces of at most ``capacity`` tokens.

    Returns ``(doc_id, piece, start, length, ids)``, with ``ids`` encoded as little-endian uint32. Only a document's
    first piece can be shorter than ``capacity``. Every row is treated as a document, including duplicates and rows
    with a null id. Null or empty text yields only the end-of-document token. Other columns are ignored.
    """

    def split_batch(doc_ids: pa.Array, texts: pa.Array) -> tuple:
        ids, doc_offsets = tokenizer.encode(texts)
        n_extra_pieces, remainder = np.divmod(np.diff(doc_offsets) - 1, capacity)
        doc_idx, piece_idx = expand_segment_indices(n_extra_pieces + 1)
        lengths = np.where(piece_idx == 0, remainder[doc_idx] + 1, capacity)
        offsets = sizes_to_offsets(lengths)
        return (
            doc_ids.take(doc_idx),
            piece_idx,
            offsets[:-1] - doc_offsets[doc_idx],
            lengths,
            to_binary_array(ids, offsets),
        )

    return map_texts(
        docs, "doc_id long, piece int, start long, length long, ids binary", split_batch
    )


@stored_result
def place_pieces(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Pack rows by ``length`` and add their ``sequence_id`` and ``offset``, both zero-based and without gaps.

    Each row is placed exactly once, and empty input yields no sequences. Pieces of equal length are ordered by a
    content hash. Existing columns with the output names are overwritten. Raises ``ValueError`` if a length is null
    or not between 1 and ``capacity``.
    """
    row = struct(*columns_of(pieces.drop("sequence_id", "offset")))
    sort_hash = xxhash64(
        *(name for name in ("doc_id", "piece", "length") if name in pieces.columns)
    )
    row_id = monotonically_increasing_id()
    keyed_df = pieces.select(row, col("length").cast("long"), sort_hash, row_id).toDF(
        "row", "size", "lot", "turn"
    )
    keyed_df = materialize(keyed_df, "pieces")

    counts = np.zeros(capacity + 1, np.int64)
    for size, count in (
        keyed_df.groupBy(when(col("size").between(1, capacity), col("size")))
        .count()
        .collect()
    ):
        if size is None:
            raise ValueError(f"Every piece needs a length between 1 and {capacity}.")
        counts[size] = count
    slots_df = broadcast(
        from_rows(
            pieces.sparkSession, _assign_slots(best_two_fit(counts)), _SLOT_SCHEMA
        )
    )

    row_idx = col("number") - 1
    placed_df = number_rows(keyed_df, "number", ["lot", "turn"], by=["size"]).join(
        slots_df, "size"
    )
    placed_df = placed_df.filter((row_idx >= col("first")) & (row_idx < col("end")))
    slot_pos = row_idx - col("first")
    return placed_df.select(
        "row.*",
        (col("first_sequence") + call_function("div", slot_pos, col("each"))).alias(
            "sequence_id"
        ),
        (col("first_offset") + slot_pos % col("each") * col("size")).alias("offset"),
    )


def packing_plan(
    docs: DataFrame, tokenizer: DocumentTokenizer, capacity: int = CAPACITY
) -> DataFrame:
    """Split and place all documents, replacing ``ids`` with the checksum ``ids_crc32`` to avoid shuffling tokens."""
    pieces = split_documents(docs, tokenizer, capacity)
    return place_pieces(
        pieces.withColumn("ids_crc32", crc32("ids")).drop("ids"), capacity
    )


def assemble_sequences(placed_df: DataFrame) -> DataFrame:
    """Concatenate placed pieces in offset order into one ``(sequence_id, ids, doc_ids, offsets)`` row per sequence."""

    def concat_binary(chunks: Column) -> Column:
        return aggregate(chunks, lit(b""), lambda acc, chunk: concat(acc, chunk))

    pieces = sort_array(collect_list(struct("offset", "doc_id", "ids")))
    sequences_df = placed_df.groupBy("sequence_id").agg(
        concat_binary(pieces["ids"]), pieces["doc_id"], pieces["offset"]
    )
    return sequences_df.toDF("sequence_id", "ids", "doc_ids", "offsets")


def best_two_fit(counts: np.ndarray) -> Iterator[tuple[Counter, int]]:
    """Pack ``counts[n]`` pieces of each length ``n`` into bins of capacity ``len(counts) - 1``.

    Yields each packing pattern (pieces per length) and the number of bins that use it. A pattern repeats until too
    few pieces of some length remain, which at least halves that count, so the capacity bounds the number of patterns.
    """
    counts = counts.copy()
    while counts.any():
        pattern = Counter(_fill_bin(counts.copy()))
        n_bins = min(int(counts[size]) // per_bin for size, per_bin in pattern.items())
        for size, per_bin in pattern.items():
            counts[size] -= per_bin * n_bins
        yield pattern, n_bins


def _fill_bin(remaining: np.ndarray) -> list[int]:
    """Fill a bin greedily, longest piece first, then swap the shortest piece for a pair if that wastes less space."""
    sizes, free_space = [], len(remaining) - 1
    while len(candidates := np.flatnonzero(remaining[: free_space + 1])):
        size = int(candidates[-1])
        count = min(free_space // size, int(remaining[size]))
        sizes += [size] * count
        remaining[size] -= count
        free_space -= size * count
    pair = _best_fit_pair(remaining, free_space + sizes[-1])
    return [*sizes[:-1], *pair] if sum(pair) > sizes[-1] and len(sizes) > 1 else sizes


def _best_fit_pair(remaining: np.ndarray, free_space: int) -> tuple[int, ...]:
    """Return the two lengths that best fill ``free_space``, if any. Ties favour balanced pairs to save short pieces."""
    sizes = np.flatnonzero(remaining[:free_space])
    shorter = sizes[2 * sizes <= free_space][::-1]
    longer = sizes[np.searchsorted(sizes, free_space - shorter, side="right") - 1]
    totals = (shorter + longer) * ((longer > shorter) | (remaining[shorter] > 1))
    return (
        (int(longer[totals.argmax()]), int(shorter[totals.argmax()]))
        if totals.any()
        else ()
    )


def _assign_slots(patterns: Iterable[tuple[Counter, int]]) -> Iterator[tuple[int, ...]]:
    n_placed, sequence_id = Counter(), 0
    for pattern, n_bins in patterns:
        offset = 0
        for size, per_bin in pattern.items():
            yield size, n_placed[size], n_placed[
                size
            ] + per_bin * n_bins, per_bin, sequence_id, offset
            n_placed[size] += per_bin * n_bins
            offset += per_bin * size
        sequence_id += n_bins
