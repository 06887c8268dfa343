"""Detect team renames. A team's history is split across both names until the rename is added to the alias table."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lead, max_by, struct

from scorebox.functions import scoring
from scorebox.functions.text import strip_to_null
from scorebox.model.dimensions import match_dates
from scorebox.operators.joins import aggregate_with_lookup, map_values
from scorebox.storage import materialize


def detect_team_renames(
    deliveries: DataFrame, matches: DataFrame, min_players: int = 3
) -> DataFrame:
    """Return ``(old_name, new_name, last_season, players, share)`` for each likely team rename.

    A rename is inferred when most of the batters who kept playing after a team's last season moved to the
    same team, and that team first appeared after that season.
    """
    seasons = materialize(
        match_dates(matches).select("match_id", "season").dropna(), "seasons"
    )
    group_cols = ["batter", "season", "batting_team"]
    ball_counts = aggregate_with_lookup(
        deliveries, seasons, "match_id", group_cols, {"balls": scoring.balls()}
    )
    main_team = max_by(
        strip_to_null(col("batting_team")), struct("balls", "batting_team")
    )
    season_teams = ball_counts.groupBy(
        strip_to_null(col("batter")).alias("batter"), "season"
    ).agg(main_team.alias("old_name"))
    season_teams = materialize(season_teams, "homes").dropna()

    batter_transitions = season_teams.withColumn(
        "new_name",
        lead("old_name").over(Window.partitionBy("batter").orderBy("season")),
    )
    candidates = (
        batter_transitions.dropna()
        .groupBy("old_name", "new_name", "season")
        .agg(count("*").alias("players"))
    )
    total_players = F.sum("players").over(Window.partitionBy("old_name", "season"))
    candidates = candidates.withColumn("share", col("players") / total_players)
    candidates = map_values(
        candidates,
        season_teams.groupBy("old_name").max("season"),
        {"old_name": "last_season"},
    )
    candidates = map_values(
        candidates,
        season_teams.groupBy("old_name").min("season"),
        {"new_name": "first_season"},
    )
    is_successor = (col("season") == col("last_season")) & (
        col("first_season") > col("last_season")
    )
    meets_thresholds = (col("share") > 0.5) & (col("players") >= min_players)
    return candidates.filter(is_successor & meets_thresholds).select(
        "old_name", "new_name", "last_season", "players", "share"
    )
