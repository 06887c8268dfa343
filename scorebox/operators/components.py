"""Connected components by randomised contraction (Bögeholz, Brand and Todor, ICDE 2020)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    explode,
    greatest,
    least,
    lit,
    min_by,
    when,
    xxhash64,
)

from scorebox.operators.joins import join_lookup, replace_values
from scorebox.storage import materialize


def links_within_groups(members: DataFrame, group_col: str, node_col: str) -> DataFrame:
    """Return ``(a, b)`` edges from each node to the smallest node in its group.

    This gives the same connectivity as linking all pairs, with only one edge per member.
    """
    bounds = members.groupBy(group_col).agg(
        F.min(node_col).alias("b"), F.max(node_col).alias("last")
    )
    joined = join_lookup(
        members, bounds.filter(col("b") != col("last")).drop("last"), group_col
    )
    return joined.select(col(node_col).alias("a"), "b")


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``(node, component)`` for every node connected to another by an ``(a, b)`` edge.

    Each component is labelled with one of its nodes, chosen deterministically for a given set of edges.

    Each iteration merges every node into its lowest-ranked neighbour under a new pseudo-random ordering. The
    graph shrinks by a constant factor regardless of its shape, so even long chains need few iterations.
    """
    edges, contractions = _normalise_links(edges), []
    while not contractions or not edges.isEmpty():
        contractions.append(_min_neighbours(edges, seed=len(contractions)))
        edges = _normalise_links(replace_values(edges, contractions[-1], ["a", "b"]))
    labels = contractions.pop()
    while contractions:
        labels = replace_values(contractions.pop(), labels, ["component"])
    return labels


def _min_neighbours(edges: DataFrame, seed: int) -> DataFrame:
    """Return ``(node, component)``, choosing whichever of the node and its neighbours has the lowest seeded hash."""

    def seeded_hash(name: str) -> Column:
        return xxhash64(lit(seed), name)

    min_endpoint = when(seeded_hash("a") < seeded_hash("b"), col("a")).otherwise(
        col("b")
    )
    candidates = edges.select(
        explode(array("a", "b")).alias("node"), min_endpoint.alias("offer")
    )
    return materialize(
        candidates.groupBy("node").agg(
            min_by("offer", seeded_hash("offer")).alias("component")
        ),
        "merges",
    )


def _normalise_links(edges: DataFrame) -> DataFrame:
    ordered = edges.select(least("a", "b").alias("a"), greatest("a", "b").alias("b"))
    return materialize(ordered.filter(col("a") != col("b")).distinct(), "links")
