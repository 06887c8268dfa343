"""Convert documents to sets of word shingles and find the shingles shared between sets.

A shingle is a 64-bit hash. A set's ``node`` id is the sum of its shingles, so exact duplicates map to the same
node. Two different shingles or sets collide with a probability of one in 2**64.

Shingles that occur in exactly the same sets are interchangeable when computing overlap. They are merged into one
``token`` weighted by their count, so a passage shared between documents costs about as much as a single shingle.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, explode

from scorebox.llm.arrays import (
    sizes_to_offsets,
    expand_segment_indices,
    flatten_bytes,
    hash_spans,
    to_list_array,
    mix64,
    release_memory,
    find_true_runs,
    sum_segments,
)
from scorebox.llm.tasks import map_texts
from scorebox.session import get_shuffle_partitions
from scorebox.storage import materialize

SHINGLES_PER_BUCKET = 1_500_000
# A shingle in about SAMPLE_EVERY * HOT_SIGHTINGS sets or more is a hot key. To avoid skew, its postings are spread
# over all buckets and it remains a separate token. Sampling affects only how work is distributed, never the result.
SAMPLE_EVERY = 1000
HOT_SIGHTINGS = 20
_MOST_HOT = 1_000_000

_IN_WORD = ~np.isin(np.arange(256), list(b" \t\n\v\f\r"))
_ROLL = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class ShingledCorpus:
    """The shingle sets of a corpus and the tokens shared between them.

    ``members`` has one ``(doc_id, node, n_shingles)`` row per document, with a null node for an empty set.
    ``shared`` has array columns ``node``, ``token``, ``frequency`` (number of sets) and ``weight``, keyed by
    ``bucket``, the node modulo ``buckets``. A token's weight in a set may be split across several entries.
    """

    members: DataFrame
    shared: DataFrame
    buckets: int


def shingle_corpus(docs: DataFrame, width: int) -> ShingledCorpus:
    """Find the shingles shared between documents. The texts are read twice and never shuffled."""
    sample_every = SAMPLE_EVERY

    def summarise_sets(doc_ids: pa.Array, texts: pa.Array) -> tuple:
        shingles, offsets = shingle_sets(texts, width)
        nodes = sum_segments(shingles, offsets)
        sizes = np.diff(offsets)
        is_sampled = nodes % sample_every == 0
        sample = to_list_array(
            shingles[np.repeat(is_sampled, sizes)], sizes_to_offsets(sizes * is_sampled)
        )
        return doc_ids, pa.array(nodes, mask=sizes == 0), sizes, sample

    members_df = map_texts(
        docs,
        "doc_id long, node long, n_shingles long, seen array<long>",
        summarise_sets,
    )
    members_df = materialize(members_df, "sets")
    total_shingles = members_df.agg(F.sum("n_shingles")).first()[0] or 0
    n_buckets = max(
        get_shuffle_partitions(docs.sparkSession),
        -(-total_shingles // SHINGLES_PER_BUCKET),
    )
    hot_freqs = docs.sparkSession.sparkContext.broadcast(_hot_shingles(members_df))

    def build_postings(_: pa.Array, texts: pa.Array) -> list[pa.Array]:
        shingles, offsets = shingle_sets(texts, width)
        nodes = sum_segments(shingles, offsets)
        sizes = np.diff(offsets)
        is_first = ~pd.Index(nodes).duplicated()
        shingles = shingles[np.repeat(is_first, sizes)]
        nodes = np.repeat(nodes, sizes * is_first)
        partition_keys = np.where(
            hot_freqs.value.index.get_indexer(shingles) < 0, shingles, nodes
        )
        return _pack_by_bucket(
            partition_keys % n_buckets, shingle=shingles, node=nodes
        ).columns

    postings_df = map_texts(
        docs, "bucket long, shingle array<long>, node array<long>", build_postings
    )
    shared_df = postings_df.groupBy("bucket").applyInArrow(
        lambda bucket: _shared_tokens(
            *flatten_list_columns(bucket, "shingle", "node"), hot_freqs.value, n_buckets
        ),
        "bucket long, node array<long>, token array<long>, frequency array<long>, weight array<int>",
    )
    return ShingledCorpus(members_df.drop("seen"), shared_df, n_buckets)


def shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct shingles of each text as a flat array with offsets.

    Texts are ASCII-lowercased and split on ASCII whitespace. Fewer than ``width`` words form a single shingle.
    """
    data, offsets = flatten_bytes(pc.ascii_lower(texts))
    starts, lengths = find_true_runs(_IN_WORD.take(data), offsets)
    offsets = np.searchsorted(starts, offsets)
    word_counts = np.diff(offsets)
    word_hashes = np.insert(
        hash_spans(data, starts, lengths), np.repeat(offsets[1:], width), 0
    )
    rolling_hashes = word_hashes[:-width].copy()
    for step in range(1, width):
        rolling_hashes *= _ROLL
        rolling_hashes += word_hashes[step : step - width]

    sizes = np.maximum(word_counts - width + 1, word_counts > 0)
    text_idx, positions = expand_segment_indices(sizes)
    shingles = mix64(
        rolling_hashes[offsets[text_idx] + width * text_idx + positions]
    ).view(np.int64)
    for start, end in pairwise(sizes_to_offsets(sizes).tolist()):
        shingles[start:end].sort()
    is_first = (positions == 0) | (shingles != np.roll(shingles, 1))
    return shingles[is_first], sizes_to_offsets(
        sizes - np.bincount(text_idx[~is_first], minlength=len(sizes))
    )


def flatten_list_columns(rows: pa.Table, *names: str) -> list[np.ndarray]:
    """Flatten each named list column into a NumPy array."""
    return [pc.list_flatten(rows[name]).to_numpy() for name in names]


def factorize_pairs(
    left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return an integer code for each pair of hashes, and the index of one occurrence of each distinct pair."""
    codes, uniques = pd.factorize(mix64(left).view(np.int64) + right)
    unique_idx = np.empty(len(uniques), np.int64)
    unique_idx[codes] = np.arange(len(codes))
    return codes, unique_idx


def _hot_shingles(members_df: DataFrame) -> pd.Series:
    """Return the frequency of each hot shingle, estimated from the sample."""
    counts_df = (
        members_df.select("node", explode("seen").alias("shingle"))
        .distinct()
        .groupBy("shingle")
        .count()
    )
    hot_df = (
        counts_df.where(col("count") >= HOT_SIGHTINGS)
        .orderBy(desc("count"), "shingle")
        .limit(_MOST_HOT)
    )
    return hot_df.toArrow().to_pandas().set_index("shingle")["count"] * SAMPLE_EVERY


def _shared_tokens(
    shingles: np.ndarray, nodes: np.ndarray, hot_freqs: pd.Series, n_buckets: int
) -> pa.Table:
    """Convert one bucket's postings to weighted tokens, dropping shingles that occur in only one set."""
    release_memory()
    codes, uniques = pd.factorize(shingles)
    est_freqs = hot_freqs.reindex(uniques, fill_value=0).to_numpy()
    repeated_idx = np.flatnonzero(((np.bincount(codes) > 1) | (est_freqs > 0))[codes])
    repeated_idx = repeated_idx[
        factorize_pairs(shingles[repeated_idx], nodes[repeated_idx])[1]
    ]
    codes = codes[repeated_idx]
    nodes = nodes[repeated_idx]

    posting_hashes = np.zeros(len(uniques), np.int64)
    np.add.at(posting_hashes, codes, mix64(nodes).view(np.int64))
    tokens = np.where(est_freqs > 0, uniques, posting_hashes)[codes]
    frequencies = np.where(
        est_freqs > 0, est_freqs, np.bincount(codes, minlength=len(uniques))
    )[codes]
    pair_codes, rows = factorize_pairs(tokens, nodes)
    weights = np.bincount(pair_codes).astype(np.int32)
    is_shared = frequencies[rows] > 1
    rows = rows[is_shared]
    columns = {
        "node": nodes[rows],
        "token": tokens[rows],
        "frequency": frequencies[rows],
        "weight": weights[is_shared],
    }
    return pa.table(_pack_by_bucket(nodes[rows] % n_buckets, **columns))


def _pack_by_bucket(bucket_ids: np.ndarray, **columns: np.ndarray) -> pa.RecordBatch:
    """Pack records into one row of list columns per bucket, which is far cheaper to shuffle than one row per record."""
    order = np.argsort(
        bucket_ids.astype(np.min_scalar_type(bucket_ids.max(initial=0))), kind="stable"
    )
    offsets = np.flatnonzero(np.diff(bucket_ids[order], prepend=-1, append=-2))
    list_columns = {
        name: to_list_array(values[order], offsets) for name, values in columns.items()
    }
    return pa.record_batch({"bucket": bucket_ids[order[offsets[:-1]]], **list_columns})
