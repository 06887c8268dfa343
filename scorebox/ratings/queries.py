"""Entry points for running the rating queries against a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from scorebox.ratings import players, teams
from scorebox.sources.dataset import read_star


def player_duel_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rate players by PageRank over their matchups, crediting bowlers for wickets and batters for sixes."""
    return players.compute_matchup_pagerank(read_star(spark, data_dir).fact)


def opponent_adjusted_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return opponent-adjusted scoring rates for batters and economy rates for bowlers."""
    return players.compute_adjusted_rates(read_star(spark, data_dir).fact)


def team_strength(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each team's opponent-adjusted strength per season."""
    return teams.team_strength(read_star(spark, data_dir).match)


def team_elo(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each team's Elo rating after every day it played, across all seasons."""
    return teams.team_elo(read_star(spark, data_dir).match)
