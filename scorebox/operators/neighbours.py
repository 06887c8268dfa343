"""Exact k-nearest-neighbour search for low-dimensional points, without a cross join.

A k-d tree partitions the space into cells with roughly equal point counts. A point's own cell gives an upper
bound on the distance to its neighbours, so only cells within that radius are searched.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    col,
    collect_list,
    flatten,
    posexplode,
    sort_array,
)

from scorebox.operators.joins import join_lookup
from scorebox.operators.ranking import top_n_per_group
from scorebox.session import register_module_by_value
from scorebox.storage import materialize

register_module_by_value(__name__)

POINTS_PER_CELL = 256
SAMPLES_PER_CELL = 16
MAX_DEPTH = 16
DISTANCES_AT_ONCE = 1_000_000


@dataclass(frozen=True)
class KDTree:
    """A balanced k-d tree stored as two arrays. Node ``n`` has children ``2n`` and ``2n + 1``; leaves are cells."""

    axis: np.ndarray
    cut: np.ndarray

    @classmethod
    def around(cls, sample: np.ndarray, depth: int) -> KDTree:
        """Build a tree of the given depth from a sample, splitting each node on its highest-variance axis."""
        axis = np.zeros(2**depth, dtype=int)
        cut = np.full(2**depth, np.inf)
        subsets = {1: sample}
        for node in range(1, 2**depth):
            subset = subsets.pop(node, ())
            if len(subset):
                axis[node] = subset.var(axis=0).argmax()
                values = subset[:, axis[node]]
                median = np.median(values)
                cut[node] = median if median < values.max() else values.mean()
                above = values > cut[node]
                subsets[2 * node], subsets[2 * node + 1] = subset[~above], subset[above]
        return cls(axis, cut)

    def within(
        self, points: np.ndarray, radius: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return parallel arrays pairing each point's index with every cell that may intersect its search radius."""
        index = np.arange(len(points))
        node = np.ones(len(points), dtype=int)
        for _ in range(len(self.cut).bit_length() - 1):
            offset = points[index, self.axis[node]] - self.cut[node]
            row, side = np.nonzero(
                np.column_stack([offset <= radius[index], offset > -radius[index]])
            )
            index, node = index[row], 2 * node[row] + side
        return index, node


def nearest_neighbours(points: DataFrame, k: int) -> DataFrame:
    """Return the ``k`` nearest other points for each ``(id, point)`` as ``(id, place, neighbour, distance)``.

    IDs are bigints and points are arrays of doubles. Distance is Euclidean, with ties broken by the smaller ID.
    """
    points = materialize(points, "points")
    # Only the k + 1 smallest IDs at identical coordinates can be neighbours, and duplicates share one search.
    candidates = materialize(
        top_n_per_group(points, ["id"], k + 1, ["point"]), "candidates"
    )
    tree = _build_kd_tree(candidates)

    def assign_cells(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield batch.assign(
                cell=tree.within(_point_matrix(batch), np.zeros(len(batch)))[1]
            )

    def find_search_cells(cell_points: pd.DataFrame) -> pd.DataFrame:
        queries = cell_points[cell_points["place"] == 1]
        _, distances = _k_nearest(
            _point_matrix(queries), _point_matrix(cell_points), k + 1
        )
        radius = (
            distances[:, -1] * (1 + 1e-12)
            if len(cell_points) > k
            else np.full(len(queries), np.finfo(float).max)
        )
        index, cell = tree.within(_point_matrix(queries), radius)
        return pd.DataFrame(
            {"point": queries["point"].to_numpy()[index], "visited": cell}
        )

    def search_cell(queries: pd.DataFrame, cell_points: pd.DataFrame) -> pd.DataFrame:
        if queries.empty or cell_points.empty:
            return pd.DataFrame()
        cell_points = cell_points.sort_values("id")
        indices, distances = _k_nearest(
            _point_matrix(queries), _point_matrix(cell_points), k + 1
        )
        ids = cell_points["id"].to_numpy()[indices]
        return pd.DataFrame(
            {
                "point": queries["point"],
                "distance": list(distances),
                "neighbour": list(ids),
            }
        )

    indexed = candidates.mapInPandas(
        assign_cells, f"{candidates.schema.toDDL()}, cell int"
    )
    probes = indexed.groupBy("cell").applyInPandas(
        find_search_cells, "point array<double>, visited int"
    )
    matches = probes.groupBy("visited").cogroup(indexed.groupBy("cell"))
    matches = matches.applyInPandas(
        search_cell,
        "point array<double>, distance array<double>, neighbour array<bigint>",
    )
    sorted_matches = sort_array(
        flatten(collect_list(arrays_zip("distance", "neighbour")))
    )
    nearest = matches.groupBy("point").agg(
        F.slice(sorted_matches, 1, k + 1).alias("best")
    )
    neighbours = F.slice(
        F.filter("best", lambda candidate: candidate["neighbour"] != col("id")), 1, k
    )
    exploded = join_lookup(points, nearest, "point").select(
        "id", posexplode(neighbours)
    )
    return exploded.select(
        "id", (col("pos") + 1).alias("place"), "col.neighbour", "col.distance"
    )


def _build_kd_tree(candidates: DataFrame) -> KDTree:
    """Build a k-d tree from a sample bounded by the depth limit. The tree affects performance, never the result."""
    num_points = candidates.count()
    depth = min((num_points // POINTS_PER_CELL).bit_length(), MAX_DEPTH)
    fraction = min(1.0, SAMPLES_PER_CELL * 2**depth / max(num_points, 1))
    return KDTree.around(
        np.array(
            [
                row.point
                for row in candidates.select("point").sample(fraction, 1).collect()
            ]
        ),
        depth,
    )


def _point_matrix(rows: pd.DataFrame) -> np.ndarray:
    return np.stack(rows["point"].to_numpy())


def _k_nearest(
    queries: np.ndarray, candidates: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices and distances of the ``k`` nearest candidates for each query point, nearest first."""
    indices, distances = [], []
    batch_size = max(1, DISTANCES_AT_ONCE // len(candidates))
    for start in range(0, len(queries), batch_size):
        pairwise = np.sqrt(
            ((queries[start : start + batch_size, None] - candidates[None]) ** 2).sum(
                axis=2
            )
        )
        indices.append(np.argsort(pairwise, axis=1, kind="stable")[:, :k])
        distances.append(np.take_along_axis(pairwise, indices[-1], axis=1))
    return np.concatenate(indices), np.concatenate(distances)
