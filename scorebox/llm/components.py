"""Distributed connected components for near-duplicate clustering. No component has to fit in a single task.

In each iteration, every task contracts its edges into stars in bounded batches. Each node is then assigned to
the centre that comes first in the iteration's pseudo-random order, and edges that still connect different centres
carry over to the next iteration. The graph shrinks by at least a constant factor, and usually by far more.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, min_by

from scorebox.llm.arrays import mix64
from scorebox.llm.tasks import ship_library
from scorebox.operators.joins import join_lookup, replace_values
from scorebox.storage import materialize

LINKS_PER_TASK = 1_000_000


def components(links: DataFrame, iteration: int = 0) -> DataFrame:
    """Return ``(node, component)`` for a bigint ``(a, b)`` edge list. Each component is identified by one of its nodes."""
    ship_library(links.sparkSession)
    edges_per_task = LINKS_PER_TASK

    def contract_to_stars(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for edges in _coalesce_batches(batches, edges_per_task):
            endpoints = np.concatenate([edges["a"].to_numpy(), edges["b"].to_numpy()])
            priorities, first_indices, local_ids = np.unique(
                mix64(mix64(endpoints) + iteration).view(np.int64), True, True
            )
            centres = local_components(*np.split(local_ids, 2), len(priorities))
            yield pa.record_batch(
                {
                    "node": endpoints[first_indices],
                    "centre": endpoints[first_indices][centres],
                    "lot": priorities[centres],
                }
            )

    candidates = materialize(
        links.select("a", "b").mapInArrow(
            contract_to_stars, "node long, centre long, lot long"
        ),
        "offers",
    )
    assignments = materialize(
        candidates.groupBy("node").agg(min_by("centre", "lot").alias("component")),
        "moves",
    )
    remaining_edges = replace_values(
        candidates, assignments, ["node", "centre"], skewed_like=candidates
    ).filter("node != centre")
    remaining_edges = materialize(
        remaining_edges.select("node", "centre").toDF("a", "b").distinct(), "links"
    )
    if not (edge_count := remaining_edges.count()):
        return assignments
    centre_components = components(
        remaining_edges.repartition(-(-edge_count // edges_per_task)), iteration + 1
    )
    return materialize(
        replace_values(
            assignments, centre_components, ["component"], skewed_like=assignments
        ),
        "components",
    )


def local_connected_components(
    members: DataFrame, node_components: DataFrame, id_column: str
) -> DataFrame:
    """Add ``component_id``: the minimum id in the row's component, or among rows with the same ``node`` if it has none."""
    joined = join_lookup(members, node_components, "node", "left", skewed_like=members)
    joined = materialize(
        joined.withColumn("component", coalesce("component", "node")), "members"
    )
    min_ids = joined.groupBy("component").agg(F.min(id_column).alias("component_id"))
    labelled = join_lookup(
        joined, min_ids, "component", "left", skewed_like=joined
    ).drop("component")
    return labelled.withColumn("component_id", coalesce("component_id", id_column))


def local_components(a: np.ndarray, b: np.ndarray, size: int) -> np.ndarray:
    """Label each of ``size`` nodes with the smallest node in its component, given edges between ``a`` and ``b``."""
    roots = np.arange(size)
    while len(a):
        np.minimum.at(roots, np.maximum(a, b), np.minimum(a, b))
        while not np.array_equal(next_roots := roots[roots], roots):
            roots = next_roots
        a, b = roots[a], roots[b]
        a, b = a[a != b], b[a != b]
    return roots


def _coalesce_batches(
    batches: Iterator[pa.RecordBatch], rows: int
) -> Iterator[pa.Table]:
    buffer = []
    for batch in batches:
        buffer.append(batch)
        if sum(map(len, buffer)) >= rows:
            yield pa.Table.from_batches(buffer)
            buffer = []
    if buffer:
        yield pa.Table.from_batches(buffer)
