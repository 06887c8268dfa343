"""Clustering and nearest-neighbour search on batters' scoring profiles."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, array_min, array_position, col

from scorebox.functions import scoring
from scorebox.operators.neighbours import nearest_neighbours
from scorebox.storage import materialize

MIN_BALLS = 120
BATTERS_PER_TASK = 200_000
STYLE_SHARES = {"dot_share": 0, "four_share": 4, "six_share": 6}


def build_scoring_profiles(
    fact: DataFrame, run_values: Sequence[int], min_balls: int = MIN_BALLS
) -> DataFrame:
    """Return ``(id, point)`` per batter with at least ``min_balls`` balls: the share of balls for each run value."""
    shares = array(
        *(scoring.count_balls_with_runs(runs) / scoring.balls() for runs in run_values)
    )
    by_batter = fact.dropna(subset=["batsman_id", "runs_scored"]).groupBy(
        col("batsman_id").alias("id")
    )
    profiles = by_batter.agg(shares.alias("point"), scoring.balls().alias("balls"))
    return profiles.filter(col("balls") >= min_balls).drop("balls")


def similar_batters(
    fact: DataFrame, k: int = 5, min_balls: int = MIN_BALLS
) -> DataFrame:
    """Find each qualifying batter's exact ``k`` nearest neighbours by share of 0s, 1s, 2s, 4s and 6s."""
    neighbours = nearest_neighbours(
        build_scoring_profiles(fact, (0, 1, 2, 4, 6), min_balls), k
    )
    return neighbours.withColumnsRenamed(
        {"id": "batsman_id", "neighbour": "neighbour_id"}
    )


def cluster_batting_styles(
    fact: DataFrame, num_clusters: int = 4, min_balls: int = MIN_BALLS, seed: int = 42
) -> DataFrame:
    """Cluster qualifying batters with k-means on their shares of dot balls, fours and sixes.

    Clusters are numbered in ascending order of dot-ball share.
    """
    profiles = materialize(
        build_scoring_profiles(fact, list(STYLE_SHARES.values()), min_balls), "profiles"
    )
    distances = array(
        *map(_squared_distance, sorted(_fit_centroids(profiles, num_clusters, seed)))
    )
    cluster_id = array_position(distances, array_min(distances)) - 1
    shares = (
        col("point")[index].alias(name) for index, name in enumerate(STYLE_SHARES)
    )
    return profiles.select(
        col("id").alias("batsman_id"), *shares, cluster_id.cast("int").alias("style")
    )


def _fit_centroids(profiles: DataFrame, k: int, seed: int) -> list[list[float]]:
    distinct_points = [
        row.point for row in profiles.select("point").distinct().take(k + 1)
    ]
    if len(distinct_points) <= k:
        return distinct_points or [[0.0] * len(STYLE_SHARES)]
    # K-means initialization samples per partition, so partition and sort deterministically for reproducible results.
    repartitioned = profiles.repartition(
        profiles.count() // BATTERS_PER_TASK + 1, "id"
    ).sortWithinPartitions("id")
    vectors = repartitioned.select(array_to_vector("point").alias("features"))
    model = KMeans(k=k, seed=seed, maxIter=100, tol=2e-4).fit(vectors)
    return [centre.tolist() for centre in model.clusterCenters()]


def _squared_distance(centre: list[float]) -> Column:
    return sum((col("point")[index] - value) ** 2 for index, value in enumerate(centre))
