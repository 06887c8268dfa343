"""Player ratings, computed from deliveries aggregated to one row per batter-bowler matchup."""

from __future__ import annotations

from itertools import permutations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    inline,
    lit,
    monotonically_increasing_id,
    struct,
    when,
)

from scorebox.functions import scoring
from scorebox.operators.fixed_point import solve_fixed_point
from scorebox.operators.frames import named
from scorebox.operators.joins import join_lookup, aggregate_with_lookup, map_values
from scorebox.operators.keys import distinct_values
from scorebox.storage import materialize

ROLES = {"batsman_id": "batter", "bowler_id": "bowler"}
MATCHUP_KEY = list(ROLES)


def compute_matchup_pagerank(fact: DataFrame, damping: float = 0.85) -> DataFrame:
    """Return weighted PageRank scores as ``(player_id, score)``. A wicket adds an edge from batter to bowler,
    and a six adds one from bowler to batter. Scores sum to 1.

    Dangling nodes (players with no outgoing edges) distribute their rank uniformly. This only scales the
    solution, so it is omitted from the iteration and accounted for by the final normalisation.
    """
    batter, bowler = map(col, MATCHUP_KEY)
    ball_edges = array(
        when(col("is_wicket"), _make_edge(batter, bowler)),
        when(col("runs_scored") == 6, _make_edge(bowler, batter)),
    )
    wickets_and_sixes = fact.filter(
        (batter != bowler) & (col("is_wicket") | (col("runs_scored") == 6))
    )
    edges = materialize(
        wickets_and_sixes.select(inline(ball_edges))
        .dropna()
        .groupBy("source", "target")
        .count(),
        "duels",
    )
    out_degrees = edges.groupBy("source").agg(F.sum("count").alias("defeats"))
    weight = (damping * col("count") / col("defeats")).alias("weight")
    weighted_edges = join_lookup(edges, out_degrees, "source").select(
        "source", "target", weight
    )
    nodes = distinct_values(edges, ["source", "target"], "node").withColumn(
        "value", lit(1.0)
    )
    ranks = solve_fixed_point(nodes, weighted_edges)
    total_rank = ranks.agg(F.sum("value")).scalar()
    return ranks.select(
        col("node").alias("player_id"), (col("value") / total_rank).alias("score")
    )


def aggregate_matchups(fact: DataFrame, matches: DataFrame | None = None) -> DataFrame:
    """Aggregate ``balls`` and ``runs`` off the bat per batter-bowler pair, optionally limited to ``matches``.

    Deliveries with null or out-of-range runs are excluded.
    """
    valid_deliveries = fact.dropna(subset=MATCHUP_KEY).filter(
        col("runs_scored").between(*scoring.RUN_RANGE)
    )
    aggregations = {"balls": scoring.balls(), "runs": scoring.runs("runs_scored")}
    if matches is None:
        return valid_deliveries.groupBy(*MATCHUP_KEY).agg(*named(aggregations))
    return aggregate_with_lookup(
        valid_deliveries,
        matches.select("match_id"),
        "match_id",
        MATCHUP_KEY,
        aggregations,
    )


def fit_scoring_effects(
    matchups: DataFrame, prior_balls: float = 120, tolerance: float = 1e-9
) -> tuple[float, DataFrame]:
    """Return the mean runs per ball and the fitted ``(player_id, player_role, balls, runs, effect)`` rows.

    ``matchups`` is the output of :func:`aggregate_matchups`. Expected runs per ball are the mean plus the batter
    and bowler effects. The effects are fitted by ridge regression, with a penalty equivalent to ``prior_balls``
    additional average balls per player. At the optimum, each effect is the player's runs above the mean minus
    their opponents' effects, per ball.
    """
    matchups = materialize(matchups, "duels")
    mean = matchups.agg(coalesce(F.sum("runs") / F.sum("balls"), lit(0.0))).first()[0]
    by_player_role = matchups.unpivot(
        ["balls", "runs"], MATCHUP_KEY, "role", "player_id"
    ).groupBy("role", "player_id")
    players = by_player_role.agg(
        F.sum("balls").alias("balls"), F.sum("runs").alias("runs")
    )
    players = materialize(
        players.withColumn("node", monotonically_increasing_id()), "players"
    )

    effective_balls = col("balls") + prior_balls
    for id_column, role in ROLES.items():
        nodes = players.filter(col("role") == id_column).select(
            "player_id", struct("node", effective_balls.alias("n"))
        )
        matchups = map_values(matchups, nodes, {id_column: role})
    edges = []
    for source, target in permutations(map(col, ROLES.values())):
        edges.append(
            _make_edge(source["node"], target["node"]).withField(
                "weight", -col("balls") / target["n"]
            )
        )
    residuals = players.select(
        "node", ((col("runs") - mean * col("balls")) / effective_balls).alias("value")
    )
    solution = solve_fixed_point(
        residuals, matchups.select(inline(array(*edges))), tolerance
    )
    effects = players.join(solution.toDF("node", "effect"), "node").replace(
        ROLES, subset="role"
    )
    return mean, effects.select(
        "player_id", col("role").alias("player_role"), "balls", "runs", "effect"
    )


def compute_adjusted_rates(fact: DataFrame, prior_balls: float = 120) -> DataFrame:
    """Return the raw and opponent-adjusted runs per over scored by each batter and conceded by each bowler."""
    mean, effects = fit_scoring_effects(aggregate_matchups(fact), prior_balls)
    return effects.select(
        "player_id",
        "player_role",
        "balls",
        scoring.per_over().alias("plain_rate"),
        (scoring.BALLS_PER_OVER * (mean + col("effect"))).alias("adjusted_rate"),
    )


def _make_edge(source: Column, target: Column) -> Column:
    return struct(source.alias("source"), target.alias("target"))
