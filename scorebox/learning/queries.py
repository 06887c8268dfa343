"""Entry points for running the prediction and clustering models on a data directory.

Each prediction query trains on the seasons before 2022, saves its model to ``target`` or a new path in the
shared scratch directory, and scores with the saved model.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from scorebox.learning import styles, totals, wickets, win_chance, winners
from scorebox.sources.dataset import read_star
from scorebox.storage import materialize, new_scratch_path


def chase_win_probability(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Predict the chasing team's win probability at the start of each over."""
    star = read_star(spark, data_dir)
    model_dir = target or new_scratch_path(spark, "model")
    win_chance.train_win_probability_model(star, win_chance.CHASING, model_dir)
    return win_chance.predict_chase_probabilities(star, model_dir)


def player_win_impact(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Rank players by win probability added for their team, over their balls in all seasons."""
    star = read_star(spark, data_dir)
    model_dir = target or new_scratch_path(spark, "model")
    for inning in (win_chance.SETTING, win_chance.CHASING):
        win_chance.train_win_probability_model(star, inning, model_dir)
    return win_chance.compute_player_impacts(star, model_dir)


def innings_total_forecast(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Predict first-innings totals at the halfway point of the innings."""
    star = read_star(spark, data_dir)
    model_dir = target or new_scratch_path(spark, "model")
    totals.train_innings_total_model(star, model_dir)
    return totals.predict_innings_totals(star, model_dir)


def matchup_runs_forecast(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Predict the scoring rate for each batter-bowler matchup, including unseen pairs."""
    star = read_star(spark, data_dir)
    model_dir = target or new_scratch_path(spark, "model")
    totals.train_matchup_model(star, model_dir)
    return totals.predict_matchups(star, model_dir)


def wicket_probability(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Predict the probability of a wicket for each ball."""
    star = read_star(spark, data_dir)
    model_dir = target or new_scratch_path(spark, "model")
    wickets.train_wicket_model(star, model_dir)
    return wickets.predict_wicket_probabilities(star, model_dir)


def match_winner_forecast(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Predict each team's pre-match win probability from form, venue and toss."""
    features_df = materialize(
        winners.build_pre_match_features(read_star(spark, data_dir)), "edges"
    )
    model_dir = target or new_scratch_path(spark, "model")
    winners.train_match_winner_model(features_df, model_dir)
    return winners.predict_match_win_probabilities(features_df, model_dir)


def batter_style_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster qualifying batters into four scoring styles."""
    return styles.cluster_batting_styles(read_star(spark, data_dir).fact)


def similar_batters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each qualifying batter's five nearest neighbours by scoring profile."""
    return styles.similar_batters(read_star(spark, data_dir).fact)
