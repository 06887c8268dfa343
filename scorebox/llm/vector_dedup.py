"""Find near-duplicate embeddings: candidate pairs from :mod:`.cross_polytope` LSH, verified by cosine similarity.

Identical vectors collapse into one ``node``. The vectors within half the threshold angle of a large cluster's
centroid form a ``core``: they are guaranteed to match each other, so they are never compared. The rest of an
oversized bucket is split into tiles of bounded size. Each tile emits only per-node link counts and a spanning
forest, so pairs are never shuffled. A pair that collides in several buckets is counted only in the first.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    call_function,
    ceil,
    coalesce,
    col,
    count,
    explode,
    first,
    greatest,
    least,
    lit,
    pmod,
    posexplode,
    sequence,
    struct,
    when,
    xxhash64,
)

from scorebox.llm.arrays import to_list_array
from scorebox.llm.components import (
    components,
    local_components,
    local_connected_components,
)
from scorebox.llm.cross_polytope import CrossPolytope
from scorebox.llm.tasks import stored_result
from scorebox.llm.vectors import (
    l2_normalise,
    sample_by_hash,
    is_valid_vector,
    to_matrix,
    most_common_shape,
)
from scorebox.operators.joins import join_lookup
from scorebox.storage import materialize

COSINE = 0.93
# Hash tables are sized for at most about BUCKET unrelated vectors per bucket; a tile has TILE vectors per side.
BUCKET, TILE = 128, 512
_HASHED_AT_ONCE = 1024
# Centroids come from a sample, and each needs _LEAST_NEAR nearby vectors. They only save work and never add links.
_CENTRE_SAMPLE = 4096
_LEAST_NEAR = 6
_NO_CORE = -1


@stored_result
def near_duplicate_vectors(
    vectors: DataFrame,
    cosine: float = COSINE,
    recall: float = 0.999,
    probes: int = 3,
    seed: int = 0,
) -> DataFrame:
    """Return ``(vec_id, n_links, component_id, kept)`` for every row of ``(vec_id, embedding, label)``.

    Two rows are linked if their labels are equal and their double-precision cosine similarity is at least
    ``cosine``. There are no false positives, and a pair exactly at the threshold is found with probability
    ``recall``. ``component_id`` is the smallest id in the connected component, and the row with that id is kept.

    A row has no links if its label is null, or its vector is null, zero, non-finite, contains a null or differs
    from the most common length. Duplicate rows are linked to each other. A row with a null id is linked like any
    other but is never kept. Other columns are ignored.
    """
    if not (0 < cosine <= 1 and 0 < recall < 1):
        raise ValueError(
            "The cosine must be above 0 and at most 1, and the recall between 0 and 1."
        )
    _, dimensions = most_common_shape(vectors)
    is_valid = col("label").isNotNull() & is_valid_vector(col("embedding"), dimensions)
    node_id = when(is_valid, xxhash64("label", "embedding")).alias("node")
    members = materialize(
        vectors.select(col("vec_id").cast("long"), node_id), "members"
    )
    nodes = vectors.filter(is_valid).groupBy(node_id, "label")
    nodes = materialize(
        nodes.agg(first("embedding").alias("embedding"), count("*").alias("copies")),
        "nodes",
    )

    max_label_size, n_nodes = (
        nodes.groupBy("label")
        .count()
        .agg(F.max("count"), F.sum("count"))
        .fillna(0)
        .first()
    )
    lsh = CrossPolytope.tuned(
        dimensions, max_label_size / BUCKET, cosine, recall, probes, seed
    )
    sample = to_matrix(
        sample_by_hash(nodes, "node", n_nodes, _CENTRE_SAMPLE, seed).toArrow()[
            "embedding"
        ]
    ).reshape(-1, dimensions)
    nodes = materialize(
        _assign_buckets(
            nodes, lsh, _cluster_centroids(l2_normalise(sample), cosine), cosine
        ),
        "hashed",
    )
    tiles = _tiles(nodes, probes).groupBy("bucket", "low", "high")
    edges = tiles.applyInArrow(
        lambda tile: _verify_tile(tile, cosine, probes), "a long, b long, links long"
    )
    edges = materialize(edges.union(_core_links(nodes)), "found")

    link_counts = edges.select("a", "links").union(
        nodes.filter("copies > 1").selectExpr("node", "copies - 1")
    )
    link_counts = link_counts.groupBy(col("a").alias("node")).agg(
        F.sum("links").alias("n_links")
    )
    member_components = local_connected_components(
        members, components(edges.filter("a != b")), "vec_id"
    )
    return join_lookup(
        member_components, link_counts, "node", "left", skewed_like=members
    ).select(
        "vec_id",
        coalesce("n_links", lit(0)).alias("n_links"),
        "component_id",
        coalesce(col("vec_id") == col("component_id"), lit(False)).alias("kept"),
    )


def _cluster_centroids(unit_vectors: np.ndarray, cosine: float) -> np.ndarray:
    """Return the unit-length centroids of the near-duplicate clusters in a sample, largest cluster first."""
    is_similar = np.vstack(
        [block @ unit_vectors.T >= cosine for block in np.array_split(unit_vectors, 16)]
    )
    unassigned = np.ones(len(unit_vectors), bool)
    centroids = [unit_vectors[:0]]
    for row in np.argsort(-is_similar.sum(1), kind="stable"):
        if (
            unassigned[row]
            and (cluster := is_similar[row] & unassigned).sum() >= _LEAST_NEAR
        ):
            centroids.append(l2_normalise(unit_vectors[cluster].mean(0, keepdims=True)))
            unassigned &= ~cluster
    return np.vstack(centroids)


def _assign_buckets(
    nodes: DataFrame, lsh: CrossPolytope, centroids: np.ndarray, cosine: float
) -> DataFrame:
    """Add each node's ``core`` and its ``visits``: the buckets it probes, ordered by hash table."""
    half_angle_cosine = np.sqrt((1 + cosine) / 2) + 1e-9

    def hash_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for start in range(0, len(batch), _HASHED_AT_ONCE):
                unit_vectors = l2_normalise(
                    to_matrix(batch.slice(start, _HASHED_AT_ONCE))
                )
                buckets = lsh.buckets(unit_vectors)
                in_core = np.insert(
                    unit_vectors @ centroids.T >= half_angle_cosine, 0, False, axis=1
                )
                visits = to_list_array(
                    buckets.ravel(), np.arange(len(unit_vectors) + 1) * buckets[0].size
                )
                yield pa.record_batch(
                    {"visits": visits, "core": in_core.argmax(1) + _NO_CORE}
                ).to_struct_array()

    assignment = arrow_udf(hash_batches, "struct<visits: array<long>, core: long>")(
        "embedding"
    )
    return nodes.withColumn("place", assignment).select(*nodes.columns, "place.*")


def _core_links(nodes: DataFrame) -> DataFrame:
    """Return the rows that :func:`_verify_tile` would produce if each core were a single tile."""
    core_nodes = nodes.filter(col("core") != _NO_CORE)
    cores = core_nodes.groupBy("label", "core").agg(
        F.min("node").alias("b"), F.sum("copies").alias("size")
    )
    return join_lookup(
        core_nodes, cores, ["label", "core"], skewed_like=core_nodes
    ).selectExpr("node", "b", "size - copies")


def _tiles(nodes: DataFrame, probes: int) -> DataFrame:
    """Replicate each probe to its tiles. A ``bucket`` has one tile per pair of node blocks, ``low`` and ``high``.

    The blocks of the bucket's largest core come last, and are paired only with the remaining (``loose``) blocks.
    """
    table_idx = call_function("div", col("pos"), lit(probes))
    visits = nodes.select("*", posexplode("visits")).select(
        "node",
        "embedding",
        "copies",
        "visits",
        "core",
        table_idx.alias("table"),
        (col("pos") % probes == 0).alias("home"),
        struct("label", table_idx.alias("table"), "col").alias("bucket"),
    )
    largest_core = F.max(
        struct(
            when(col("core") != _NO_CORE, col("count")).otherwise(0).alias("size"),
            "core",
        )
    )
    split_buckets = (
        visits.groupBy("bucket", "core")
        .count()
        .groupBy("bucket")
        .agg(
            when(largest_core["size"] > 0, largest_core["core"]).alias("main"),
            ceil(largest_core["size"] / TILE).alias("packed"),
            ceil((F.sum("count") - largest_core["size"]) / TILE).alias("loose"),
        )
    )
    split_buckets = materialize(
        split_buckets.filter("packed > 0 OR loose > 1"), "crowded"
    )
    visits = join_lookup(
        visits, split_buckets, "bucket", "left", skewed_like=visits
    ).fillna({"packed": 0, "loose": 1})

    in_largest_core = col("core") == col("main")
    n_other_blocks = col("loose")
    n_core_blocks = col("packed")
    block = when(
        in_largest_core, n_other_blocks + pmod("node", n_core_blocks)
    ).otherwise(pmod("node", n_other_blocks))
    paired_block = explode(
        sequence(
            lit(0),
            when(in_largest_core, n_other_blocks).otherwise(
                n_other_blocks + n_core_blocks
            )
            - 1,
        )
    )
    visits = (
        visits.filter(n_other_blocks > 0)
        .withColumn("block", block)
        .withColumn("facing", paired_block)
    )
    tile_keys = {"low": least("block", "facing"), "high": greatest("block", "facing")}
    return visits.withColumns(tile_keys).drop("main", "packed", "loose", "facing")


def _verify_tile(tile: pa.Table, cosine: float, probes: int) -> pa.Table:
    """Return each linked node ``a`` in a tile, with its link count and its component's representative ``b``."""
    nodes, copies, block, core = (
        tile[name].to_numpy() for name in ("node", "copies", "block", "core")
    )
    unit_vectors = l2_normalise(to_matrix(tile["embedding"]))
    home_rows = np.flatnonzero(tile["home"].to_numpy())
    query, candidate = np.nonzero(unit_vectors @ unit_vectors[home_rows].T >= cosine)
    candidate = home_rows[candidate]
    is_eligible = (
        query != candidate
        if tile["low"][0] == tile["high"][0]
        else block[query] != block[candidate]
    )
    is_eligible &= (core[query] != core[candidate]) | (core[query] == _NO_CORE)
    query = query[is_eligible]
    candidate = candidate[is_eligible]

    visits = to_matrix(tile["visits"], np.int64).reshape(len(nodes), -1, probes)
    table_idx = tile["table"][0].as_py()
    for earlier_visits in visits.swapaxes(0, 1)[:table_idx]:
        is_new = ~(
            _probes_home_bucket(earlier_visits, query, candidate)
            | _probes_home_bucket(earlier_visits, candidate, query)
        )
        query = query[is_new]
        candidate = candidate[is_new]
    is_canonical = (nodes[query] < nodes[candidate]) | ~_probes_home_bucket(
        visits[:, table_idx], candidate, query
    )
    query = query[is_canonical]
    candidate = candidate[is_canonical]

    link_counts = np.bincount(
        np.append(query, candidate), copies[np.append(candidate, query)], len(nodes)
    ).astype(np.int64)
    representatives = nodes[local_components(query, candidate, len(nodes))]
    return pa.table({"a": nodes, "b": representatives, "links": link_counts}).filter(
        link_counts > 0
    )


def _probes_home_bucket(
    visits: np.ndarray, query: np.ndarray, candidate: np.ndarray
) -> np.ndarray:
    """Return whether each query probes its candidate's home bucket in one hash table."""
    return (visits[query] == visits[candidate, :1]).any(1)
