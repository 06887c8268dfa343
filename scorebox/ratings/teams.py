"""Team ratings.

Spark first aggregates matches into head-to-head records, so the input to the in-memory computation
is bounded by the number of teams and dates rather than by the number of matches.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    collect_list,
    count,
    count_if,
    flatten,
    greatest,
    inline,
    least,
    sort_array,
)

from scorebox.analytics.teams import filter_decided_matches, unpivot_match_teams
from scorebox.session import register_module_by_value

register_module_by_value(__name__)

ELO_START = 1500.0
ELO_SPREAD = 400.0
MAX_NEWTON_STEPS = 200


def aggregate_head_to_head(match: DataFrame) -> DataFrame:
    """Count ``games`` and ``wins`` per season, team and opponent."""
    team_matches = unpivot_match_teams(
        filter_decided_matches(match).dropna(subset="season")
    )
    return team_matches.groupBy("season", "team_id", "opponent_id").agg(
        count("*").alias("games"),
        count_if(F.col("winner_id") == F.col("team_id")).alias("wins"),
    )


def team_strength(match: DataFrame) -> DataFrame:
    """Fit each team's Bradley-Terry strength per season. The odds of winning are the ratio of the two strengths.

    One virtual draw against a team of strength 1 fixes the scale and keeps an unbeaten team's strength finite.
    """
    schema = "season int, team_id bigint, games bigint, wins bigint, strength double"
    return (
        aggregate_head_to_head(match)
        .groupBy("season")
        .applyInPandas(_fit_season, schema)
    )


def aggregate_daily_results(match: DataFrame) -> DataFrame:
    """Aggregate head-to-head results into one row per date.

    ``records`` is a flat array with four values per team pair: lower id, higher id, games and the lower id's wins.
    """
    team_pair = least("team1_id", "team2_id").alias("low"), greatest(
        "team1_id", "team2_id"
    ).alias("high")
    pair_results = (
        filter_decided_matches(match)
        .dropna(subset="date")
        .select("date", "winner_id", *team_pair)
        .groupBy("date", "low", "high")
        .agg(
            count("*").alias("games"),
            count_if(F.col("winner_id") == F.col("low")).alias("wins"),
        )
    )
    records = flatten(sort_array(collect_list(array("low", "high", "games", "wins"))))
    return pair_results.groupBy("date").agg(records.alias("records"))


def team_elo(match: DataFrame, k: float = 20.0) -> DataFrame:
    """Compute each team's Elo rating after every day it played.

    A rating changes by ``k`` times the day's mean difference between actual and expected results. Each day depends
    on the previous one, so a single task processes the output of :func:`aggregate_daily_results` in date order.
    """
    daily_results = (
        aggregate_daily_results(match).repartition(1).sortWithinPartitions("date")
    )
    schema = (
        "date date, team_id array<bigint>, games array<bigint>, rating array<double>"
    )
    daily_ratings = daily_results.mapInPandas(
        lambda batches: _compute_daily_ratings(batches, k), schema
    )
    team_ratings = daily_ratings.select(
        "date", inline(arrays_zip("team_id", "games", "rating"))
    )
    return team_ratings.select("team_id", "date", "games", "rating")


def _compute_daily_ratings(
    batches: Iterator[pd.DataFrame], k: float
) -> Iterator[pd.DataFrame]:
    """Apply Elo updates in order, yielding each day's active teams, game counts and updated ratings."""
    teams = np.zeros(0, np.int64)
    ratings = np.zeros(0)
    for batch in batches:
        daily_ratings = []
        for records in batch["records"]:
            low_ids, high_ids, games, wins = records.reshape(-1, 4).T
            active_teams, inverse_idx = np.unique(
                np.append(low_ids, high_ids), return_inverse=True
            )
            new_teams = np.setdiff1d(active_teams, teams, assume_unique=True)
            ratings = np.insert(ratings, np.searchsorted(teams, new_teams), ELO_START)
            teams = np.union1d(teams, new_teams)
            active_idx = np.searchsorted(teams, active_teams)
            team_ratings, opponent_ratings = ratings[active_idx[inverse_idx]].reshape(
                2, -1
            )
            residuals = wins - games / (
                1 + 10 ** ((opponent_ratings - team_ratings) / ELO_SPREAD)
            )
            games_played = np.bincount(inverse_idx, np.tile(games, 2)).astype(np.int64)
            ratings[active_idx] += (
                k
                * np.bincount(inverse_idx, np.append(residuals, -residuals))
                / games_played
            )
            daily_ratings.append((active_teams, games_played, ratings[active_idx]))
        yield pd.DataFrame(
            daily_ratings, columns=["team_id", "games", "rating"]
        ).assign(date=batch["date"])


def _fit_season(records: pd.DataFrame) -> pd.DataFrame:
    """Fit one season's Bradley-Terry model using Newton's method on the log-strengths."""
    teams = records.groupby(["season", "team_id"], as_index=False)[
        ["games", "wins"]
    ].sum()
    games = np.zeros((len(teams), len(teams)))
    team_idx, opponent_idx = (
        np.searchsorted(teams["team_id"], records[col])
        for col in ("team_id", "opponent_id")
    )
    games[team_idx, opponent_idx] = records["games"]
    log_strength = np.zeros(len(teams))
    for _ in range(MAX_NEWTON_STEPS):
        p_win = 1 / (1 + np.exp(log_strength[None] - log_strength[:, None]))
        p_virtual_win = 1 / (1 + np.exp(-log_strength))
        gradient = (
            teams["wins"].to_numpy() + 0.5 - p_virtual_win - (games * p_win).sum(axis=1)
        )
        variance = games * p_win * p_win.T
        step = np.linalg.solve(
            np.diag(variance.sum(axis=1) + p_virtual_win * (1 - p_virtual_win))
            - variance,
            gradient,
        )
        log_strength += step / max(1.0, np.abs(step).max())
        if np.abs(step).max() < 1e-11:
            return teams.assign(strength=np.exp(log_strength))
    raise RuntimeError(
        f"The team strengths did not settle in {MAX_NEWTON_STEPS} steps."
    )
