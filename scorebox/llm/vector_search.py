"""Approximate maximum inner product search over the learned partitions of :mod:`.partitioning`.

Each vector is assigned to its most probable partition. A query probes several of its most probable partitions and is
scored exactly against all of their vectors. The number of probes is calibrated on the indexed data.
Small partitions are packed into groups (the ``shelf`` column), so a query is shuffled per group, not per partition.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    col,
    desc,
    explode,
    inline,
    lit,
    pmod,
    row_number,
    sequence,
    xxhash64,
)

from scorebox.llm.arrays import to_list_array
from scorebox.llm.partitioning import Router
from scorebox.llm.tasks import ship_library
from scorebox.llm.vectors import (
    sample_by_hash,
    is_valid_vector,
    to_matrix,
    most_common_shape,
)
from scorebox.operators.frames import from_rows
from scorebox.storage import materialize

# Approximate number of vector components per task, for each of the index side and the query side.
BLOCK_VALUES = 1 << 20
_SCORES_AT_ONCE = 1 << 20
# Minimum number of training vectors per partition.
_SAMPLE_PER_PART = 16
_VISITS = "array<struct<shelf: int, parts: array<int>, probes: array<int>>>"


@dataclass(frozen=True)
class VectorIndex:
    """A partitioned index with ``rows`` of ``(vec_id, embedding, part)`` and the partition ``sizes``.

    ``recall`` is the recall measured on the calibration queries when searching ``probes`` partitions.
    """

    rows: DataFrame
    router: Router
    sizes: np.ndarray
    dimensions: int
    probes: int
    recall: float


def build_index(
    vectors: DataFrame,
    k: int = 20,
    recall: float = 0.95,
    sample_rows: int = 16_384,
    num_calibration_queries: int = 256,
    seed: int = 0,
) -> VectorIndex:
    """Build an index over ``(vec_id, embedding)`` rows, targeting ``recall`` for the ``k`` nearest neighbours.

    The router is trained on at most ``sample_rows`` distinct vectors. The probe count is calibrated by brute-force
    search with at most ``num_calibration_queries`` rows as queries. Rows are skipped if the id is null, or the vector
    is null, zero, non-finite, contains a null or is not of the most common length. Duplicate ids keep the
    smallest vector. Other columns are ignored, and empty input produces an index that returns no results.
    """
    ship_library(vectors.sparkSession)
    num_vectors, dimensions = most_common_shape(vectors)
    rows = _valid_vectors(vectors, dimensions)
    sample = to_matrix(
        sample_by_hash(rows, "vec_id", num_vectors, sample_rows, seed).toArrow()[
            "embedding"
        ]
    ).reshape(-1, dimensions)
    sample = np.unique(sample, axis=0) if len(sample) else np.ones((1, dimensions))
    num_partitions = max(
        1, min(math.isqrt(num_vectors) // 2, len(sample) // _SAMPLE_PER_PART)
    )
    router = Router.fit(sample, num_partitions, seed)

    def assign_partition(embeddings: pa.Array) -> pa.Array:
        return pa.array(router.home(to_matrix(embeddings)))

    rows = materialize(
        rows.withColumn("part", arrow_udf(assign_partition, "long")("embedding")),
        "index",
    )
    counts = dict(rows.groupBy("part").count().collect())
    index = VectorIndex(
        rows,
        router,
        np.array([counts.get(i, 0) for i in range(num_partitions)]),
        dimensions,
        num_partitions,
        1.0,
    )
    return _calibrate_probes(
        index,
        sample_by_hash(rows, "vec_id", num_vectors, num_calibration_queries, seed + 1),
        k,
        recall,
    )


def search(index: VectorIndex, queries: DataFrame, k: int = 20) -> DataFrame:
    """Return the top ``k`` inner products found per ``(vec_id, embedding)``, as ``(query_id, rank, vec_id, score)``.

    Scores are exact in double precision, and ties go to the smaller id. A query excludes its own id and probes extra
    partitions until they cover ``k`` other rows, so it returns fewer only if the index is too small. Queries are
    validated and deduplicated by the same rules as in :func:`build_index`.
    """
    return _search_nearest(index, _valid_vectors(queries, index.dimensions), k).drop(
        "probe"
    )


def _valid_vectors(vectors: DataFrame, dimensions: int) -> DataFrame:
    valid_rows = vectors.where(
        col("vec_id").isNotNull() & is_valid_vector(col("embedding"), dimensions)
    )
    return valid_rows.groupBy(col("vec_id").cast("long").alias("vec_id")).agg(
        F.min("embedding").alias("embedding")
    )


def _calibrate_probes(
    index: VectorIndex, queries: DataFrame, k: int, recall: float
) -> VectorIndex:
    """Run an exhaustive search and return the index with the smallest probe count that reaches ``recall``."""
    hits_by_probe = dict(
        _search_nearest(index, queries, k).groupBy("probe").count().collect()
    )
    if not hits_by_probe:
        return index
    cumulative_recall = np.cumsum(
        [hits_by_probe.get(probe, 0) for probe in range(index.probes)]
    ) / sum(hits_by_probe.values())
    last_probe = int(np.argmax(cumulative_recall >= recall))
    return replace(
        index, probes=last_probe + 1, recall=float(cumulative_recall[last_probe])
    )


def _search_nearest(index: VectorIndex, queries: DataFrame, k: int) -> DataFrame:
    """Find each query's top ``k``, tiling each partition group into vector blocks (rows) by query blocks (columns)."""
    block_size = max(1, BLOCK_VALUES // index.dimensions)
    group_ids = _group_partitions(index.sizes, block_size)
    routed_queries = materialize(
        _route_queries(index, group_ids, queries, k), "queries"
    )
    routed_queries = routed_queries.select("vec_id", "embedding", inline("visits"))
    index_rows = index.rows.withColumn("shelf", lit(group_ids)[col("part").cast("int")])
    group_sizes = np.bincount(group_ids, index.sizes)
    query_counts = routed_queries.groupBy("shelf").count().collect()
    grid_shapes = [
        (group, int(group_sizes[group]) // block_size + 1, count // block_size + 1)
        for group, count in query_counts
    ]

    def group_by_tile(df: DataFrame, hashed_axis: str, replicated_axis: str):
        grid = from_rows(
            df.sparkSession, grid_shapes, "shelf int, row long, column long"
        )
        df = df.join(broadcast(grid), "shelf").withColumn(
            hashed_axis, pmod(xxhash64("vec_id"), col(hashed_axis))
        )
        df = df.withColumn(
            replicated_axis, explode(sequence(lit(0), col(replicated_axis) - 1))
        )
        return df.groupBy("shelf", "row", "column")

    tiles = group_by_tile(routed_queries, "column", "row").cogroup(
        group_by_tile(index_rows, "row", "column")
    )
    candidates = tiles.applyInArrow(
        lambda query_table, index_table: _top_k_in_tile(query_table, index_table, k),
        "query_id long, vec_id long, score double, probe int",
    )
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    return candidates.select(
        "query_id", rank.alias("rank"), "vec_id", "score", "probe"
    ).where(col("rank") <= k)


def _group_partitions(sizes: np.ndarray, block_size: int) -> np.ndarray:
    """Return each partition's group id. Consecutive partitions are spatially close and packed up to ``block_size``."""
    starts_group, group_size = [], 0
    for size in sizes.tolist():
        starts_group.append(group_size + size >= block_size)
        group_size = size if starts_group[-1] else group_size + size
    return np.cumsum(starts_group, dtype=np.int32)


def _route_queries(
    index: VectorIndex, group_ids: np.ndarray, queries: DataFrame, k: int
) -> DataFrame:
    """Add a ``visits`` column listing, per group, the partitions each query probes and their overall probe ranks."""
    router = index.router
    sizes = index.sizes
    min_probes = index.probes
    batch_size = max(1, _SCORES_AT_ONCE // len(sizes))

    def route_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for embeddings in (
            batch.slice(start, batch_size)
            for batch in batches
            for start in range(0, len(batch), batch_size)
        ):
            ranking = router.ranking(to_matrix(embeddings))
            num_probes = np.maximum(
                min_probes,
                (sizes[ranking].cumsum(1) - sizes[ranking] <= k).sum(1, keepdims=True),
            )
            ranks = np.argsort(ranking, axis=1).astype(np.int32)
            query_idx, partitions = np.nonzero(ranks < num_probes)
            offsets = np.flatnonzero(
                np.diff(query_idx, prepend=-1)
                | np.diff(group_ids[partitions], prepend=-1)
            )
            lists = (
                to_list_array(values, np.append(offsets, len(partitions)))
                for values in (
                    partitions.astype(np.int32),
                    ranks[query_idx, partitions],
                )
            )
            routes = pa.record_batch(
                [group_ids[partitions[offsets]], *lists], ["shelf", "parts", "probes"]
            ).to_struct_array()
            yield to_list_array(
                routes, np.searchsorted(query_idx[offsets], np.arange(len(ranks) + 1))
            )

    return queries.withColumn("visits", arrow_udf(route_batches, _VISITS)("embedding"))


def _top_k_in_tile(query_table: pa.Table, index_table: pa.Table, k: int) -> pa.Table:
    """Return each query's top ``k`` vectors within a tile, restricted to the partitions it probes."""
    index_table = index_table.sort_by([("part", "ascending"), ("vec_id", "ascending")])
    queries, vectors, assignments = (
        to_matrix(query_table["embedding"]),
        to_matrix(index_table["embedding"]),
        index_table["part"].to_numpy(),
    )
    # Among duplicate vectors, only those with the smallest ids can appear in any query's top k.
    vector_bytes = pd.Series([vector.tobytes() for vector in vectors], dtype=object)
    is_candidate = (
        vector_bytes.groupby([assignments, vector_bytes], sort=False)
        .cumcount()
        .to_numpy()
        <= k
    )
    vectors, vec_ids, query_ids = (
        vectors[is_candidate],
        index_table["vec_id"].to_numpy()[is_candidate],
        query_table["vec_id"].to_numpy(),
    )
    partitions, offsets, assignments = np.unique(
        assignments[is_candidate], return_index=True, return_inverse=True
    )
    ranks = _probe_ranks(query_table, partitions)

    query_idx, vec_idx = _shortlist(
        queries, vectors, [*offsets, len(vectors)], ranks >= 0, k + 1
    )
    not_self = query_ids[query_idx] != vec_ids[vec_idx]
    query_idx = query_idx[not_self]
    vec_idx = vec_idx[not_self]
    scores = np.zeros(not_self.sum())
    # Matrix multiplication rounding depends on the tile shape, so recompute the scores in a fixed summation order.
    for query_component, vector_component in zip(queries.T.copy(), vectors.T.copy()):
        scores += query_component[query_idx] * vector_component[vec_idx]
    order = np.lexsort((vec_ids[vec_idx], -scores, query_idx))
    top_k = order[np.arange(len(order)) - np.searchsorted(query_idx, query_idx) < k]
    query_idx = query_idx[top_k]
    vec_idx = vec_idx[top_k]
    scores = scores[top_k]
    return pa.table(
        {
            "query_id": query_ids[query_idx],
            "vec_id": vec_ids[vec_idx],
            "score": scores,
            "probe": ranks[query_idx, assignments[vec_idx]],
        }
    )


def _probe_ranks(query_table: pa.Table, partitions: np.ndarray) -> np.ndarray:
    """Return a query-by-partition matrix of probe ranks, with -1 where a partition is not probed."""
    ranks = np.full((len(query_table), len(partitions)), -1, np.int32)
    query_idx = np.repeat(
        np.arange(len(query_table)),
        pc.list_value_length(query_table["parts"]).to_numpy(),
    )
    partition_idx = pd.Index(partitions).get_indexer(
        pc.list_flatten(query_table["parts"]).to_numpy()
    )
    ranks[query_idx[partition_idx >= 0], partition_idx[partition_idx >= 0]] = (
        pc.list_flatten(query_table["probes"]).to_numpy()[partition_idx >= 0]
    )
    return ranks


def _shortlist(
    queries: np.ndarray,
    vectors: np.ndarray,
    offsets: list,
    probe_mask: np.ndarray,
    top_n: int,
) -> np.ndarray:
    """Return sorted (query, vector) index pairs scoring in each query's ``top_n``, allowing for rounding error.

    ``offsets`` delimits each partition's vectors, which are scored only against the queries set in ``probe_mask``.
    """
    pairs = [np.zeros((0, 2), np.int64)]
    if len(queries) and len(vectors):
        top_n = min(top_n, len(vectors))
        batch_size = max(1, _SCORES_AT_ONCE // len(vectors))
        tolerance = (
            1e-12 * np.abs(queries).sum(1, keepdims=True) * np.abs(vectors).max()
        )
        for start in range(0, len(queries), batch_size):
            batch = slice(start, start + batch_size)
            scores = np.full((len(queries[batch]), len(vectors)), -np.inf)
            for (vec_start, vec_end), query_mask in zip(
                pairwise(offsets), probe_mask[batch].T
            ):
                scores[query_mask, vec_start:vec_end] = (
                    queries[batch][query_mask] @ vectors[vec_start:vec_end].T
                )
            threshold = (
                np.partition(scores, -top_n, axis=1)[:, [-top_n]] - tolerance[batch]
            )
            pairs.append(
                np.argwhere((scores >= threshold) & (scores > -np.inf)) + [start, 0]
            )
    return np.vstack(pairs).T
