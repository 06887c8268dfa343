"""Team head-to-head records and season standings."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    desc,
    desc_nulls_last,
    inline,
    struct,
    when,
)

from scorebox.functions import scoring
from scorebox.operators.joins import join_lookup, aggregate_with_lookup
from scorebox.operators.ranking import with_rank
from scorebox.schemas import StarSchema

POINTS_FOR_WIN = 2
POINTS_FOR_NO_RESULT = 1


def fixtures(star: StarSchema) -> DataFrame:
    """Return matches between two distinct teams that both exist in the team dimension."""
    matches = star.match.filter(col("team1_id") != col("team2_id"))
    for join_key in ("team1_id", "team2_id"):
        matches = join_lookup(
            matches,
            star.team.select(col("team_id").alias(join_key)),
            join_key,
            "left_semi",
        )
    return matches


def filter_decided_matches(matches: DataFrame) -> DataFrame:
    """Filter to matches between two distinct teams where one of them is the winner."""
    team1_id = col("team1_id")
    team2_id = col("team2_id")
    return matches.filter(
        (team1_id != team2_id) & col("winner_id").isin(team1_id, team2_id)
    )


def unpivot_match_teams(matches: DataFrame) -> DataFrame:
    """Unpivot each match into one row per team, adding ``team_id`` and ``opponent_id``."""
    team_structs = [
        struct(col(team_col).alias("team_id"), col(opponent_col).alias("opponent_id"))
        for team_col, opponent_col in (
            ("team1_id", "team2_id"),
            ("team2_id", "team1_id"),
        )
    ]
    return matches.select("*", inline(array(*team_structs)))


def compute_batting_totals(star: StarSchema) -> DataFrame:
    """Aggregate ``balls`` and ``runs`` per batting team, with the minimum and maximum source fact IDs."""
    totals = star.fact.groupBy(col("batting_team_id").alias("team_id")).agg(
        scoring.balls().alias("balls"),
        scoring.runs().alias("runs"),
        F.min("id").alias("first_id"),
        F.max("id").alias("last_id"),
    )
    return join_lookup(totals, star.team, "team_id", "left").select(
        "team_name", *totals.columns[1:]
    )


def compute_head_to_head(star: StarSchema) -> DataFrame:
    """Compute each team's record per opponent, including its largest win margins and the latest match date."""
    is_win = col("winner_id") == col("team_id")
    games = count("*")
    wins = count_if(is_win)
    losses = count_if(col("winner_id") == col("opponent_id"))
    return (
        unpivot_match_teams(fixtures(star))
        .groupBy("team_id", "opponent_id")
        .agg(
            games.alias("games"),
            wins.alias("wins"),
            losses.alias("losses"),
            (games - wins - losses).alias("undecided"),
            F.max(when(is_win, col("win_by_runs"))).alias("best_by_runs"),
            F.max(when(is_win, col("win_by_wickets"))).alias("best_by_wickets"),
            F.max("date").alias("last_met"),
        )
    )


def compute_season_standings(star: StarSchema) -> DataFrame:
    """Rank teams within each season by points, then net run rate. Net run rate excludes tie-break innings."""
    matches = fixtures(star).dropna(subset="season")
    wins = count_if(col("winner_id") == col("team_id"))
    no_results = count_if(col("winner_id").isNull())
    team_records = (
        unpivot_match_teams(matches)
        .groupBy("season", "team_id")
        .agg(
            count("*").alias("games"),
            wins.alias("wins"),
            no_results.alias("no_results"),
            (wins * POINTS_FOR_WIN + no_results * POINTS_FOR_NO_RESULT).alias("points"),
        )
    )
    standings = team_records.join(
        _compute_net_run_rates(star.fact, matches), ["season", "team_id"], "left"
    )
    ranked = with_rank(
        standings,
        [desc("points"), desc_nulls_last("net_run_rate"), "team_id"],
        ["season"],
    )
    return ranked.select(
        "season",
        "team_id",
        "place",
        "games",
        "wins",
        "no_results",
        "points",
        "net_run_rate",
    )


def _compute_net_run_rates(fact: DataFrame, matches: DataFrame) -> DataFrame:
    roles = ["batting_team_id", "bowling_team_id"]
    matchup_totals = aggregate_with_lookup(
        fact.filter(col("inning").isin(1, 2)),
        matches.select("match_id", "season"),
        "match_id",
        ["season", *roles],
        {"balls": scoring.balls(), "runs": scoring.runs()},
    )
    unpivoted = matchup_totals.unpivot(
        ["season", "balls", "runs"], roles, "role", "team_id"
    )
    team_totals = unpivoted.groupBy("season", "team_id").agg(
        *(
            F.sum(when(col("role") == role, col(metric))).alias(f"{role}_{metric}")
            for role in roles
            for metric in ("runs", "balls")
        )
    )
    run_rate_for, run_rate_against = (
        scoring.per_over(f"{role}_runs", f"{role}_balls") for role in roles
    )
    return team_totals.select(
        "season", "team_id", (run_rate_for - run_rate_against).alias("net_run_rate")
    )
