"""Pre-match win probability model based on team form, venue and toss.

Form is computed up to the day before the match, using running totals with one row per team and day.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, lit, struct, unix_date, when

from scorebox.analytics.innings import get_both_innings_totals
from scorebox.analytics.teams import unpivot_match_teams
from scorebox.learning.linear import (
    FIRST_SCORED_SEASON,
    fit_logistic_model,
    load_logistic_model,
)
from scorebox.operators.joins import join_lookup
from scorebox.schemas import StarSchema
from scorebox.storage import join_path, materialize

FORM_LOOKBACK_DAYS = 730
VENUE_LOOKBACK_DAYS = 36_500

# Pseudo-count of neutral games added to each team's record to shrink small samples towards zero.
PRIOR_GAMES = 10

FEATURE_COLUMNS = ("form_wins", "form_runs", "venue_wins", "toss")


def build_pre_match_features(star: StarSchema) -> DataFrame:
    """Return dated matches between distinct teams, with team 1's advantage in each of :data:`FEATURE_COLUMNS`.

    Unplayed matches are supported: a match without a winner gets features but does not count towards form.
    """
    matches = star.match.dropna(subset=["season", "date"]).filter(
        col("team1_id") != col("team2_id")
    )
    margin = col("first.runs") - col("second.runs")
    results = unpivot_match_teams(
        matches.join(get_both_innings_totals(star.fact), "match_id", "left")
    ).select(
        "team_id",
        "venue_id",
        "date",
        _encode_team_sign(col("winner_id"), "team_id", "opponent_id").alias("wins"),
        (
            _encode_team_sign(col("first.batting_team_id"), "team_id", "opponent_id")
            * margin
        ).alias("runs"),
    )
    results = materialize(results, "results")
    form_stats = _compute_trailing_record(results, [], FORM_LOOKBACK_DAYS)
    venue_stats = _compute_trailing_record(results, ["venue_id"], VENUE_LOOKBACK_DAYS)
    matches = _add_advantage_features(
        matches, form_stats, [], {"wins": "form_wins", "runs": "form_runs"}
    )
    matches = _add_advantage_features(
        matches, venue_stats, ["venue_id"], {"wins": "venue_wins"}
    )
    return matches.withColumn(
        "toss", _encode_team_sign(col("toss_winner_id"), "team1_id", "team2_id")
    )


def train_match_winner_model(
    features_df: DataFrame, model_dir: str, before: int = FIRST_SCORED_SEASON
) -> None:
    """Fit a logistic model on :func:`build_pre_match_features`. It has no intercept, so team order does not matter."""
    train_df = features_df.filter(
        (col("season") < before)
        & col("winner_id").isin(col("team1_id"), col("team2_id"))
    )
    team1_won = col("winner_id") == col("team1_id")
    fit_logistic_model(
        train_df,
        list(map(col, FEATURE_COLUMNS)),
        team1_won,
        join_path(model_dir, "winner"),
        penalty=0.05,
        intercept=False,
    )


def predict_match_win_probabilities(
    features_df: DataFrame, model_dir: str, since: int = FIRST_SCORED_SEASON
) -> DataFrame:
    """Return one row per match and team, with its ``win_probability`` and whether it ``won`` (null if no winner)."""
    team1_probability = load_logistic_model(join_path(model_dir, "winner"))(
        list(map(col, FEATURE_COLUMNS))
    )
    match_teams = unpivot_match_teams(
        features_df.filter(col("season") >= since).withColumn(
            "chance", team1_probability
        )
    )
    probability = when(col("team_id") == col("team1_id"), col("chance")).otherwise(
        1 - col("chance")
    )
    won = col("winner_id") == col("team_id")
    return match_teams.select(
        "match_id",
        "date",
        "team_id",
        "opponent_id",
        won.alias("won"),
        probability.alias("win_probability"),
    )


def _encode_team_sign(team: Column, team_column: str, opponent_column: str) -> Column:
    return (
        when(team == col(team_column), 1)
        .when(team == col(opponent_column), -1)
        .otherwise(0)
    )


def _compute_trailing_record(
    results: DataFrame, keys: Sequence[str], lookback_days: int
) -> DataFrame:
    """Return net ``wins`` and net ``runs`` per game over the preceding ``lookback_days``, by team and match date."""
    date_window = Window.partitionBy("team_id", *keys).orderBy(unix_date("date"))

    def sum_over_lookback(daily_total: Column) -> Column:
        cumulative, expired = (
            F.sum(daily_total).over(
                date_window.rangeBetween(Window.unboundedPreceding, -n)
            )
            for n in (1, lookback_days + 1)
        )
        return coalesce(cumulative, lit(0)) - coalesce(expired, lit(0))

    games = sum_over_lookback(count_if(col("wins") != 0)) + PRIOR_GAMES
    per_game = [
        (sum_over_lookback(F.sum(name)) / games).alias(name)
        for name in ("wins", "runs")
    ]
    return results.groupBy("team_id", *keys, "date").agg(*per_game)


def _add_advantage_features(
    matches: DataFrame,
    team_stats: DataFrame,
    keys: Sequence[str],
    feature_names: dict[str, str],
) -> DataFrame:
    for side in ("team1", "team2"):
        lookup = team_stats.select(
            col("team_id").alias(f"{side}_id"),
            *keys,
            "date",
            struct(*feature_names).alias(side),
        )
        matches = join_lookup(matches, lookup, [f"{side}_id", *keys, "date"], "left")
    features = {
        feature_name: coalesce(f"team1.{metric}", lit(0.0))
        - coalesce(f"team2.{metric}", lit(0.0))
        for metric, feature_name in feature_names.items()
    }
    return matches.withColumns(features).drop("team1", "team2")
