"""Regression models for first-innings totals at the halfway mark and batter-versus-bowler scoring rates."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, greatest, least, lit, when

from scorebox.functions import scoring
from scorebox.learning.linear import (
    FIRST_SCORED_SEASON,
    fit_ridge_model,
    load_ridge_model,
)
from scorebox.operators.frames import from_rows
from scorebox.operators.joins import map_values
from scorebox.ratings.players import aggregate_matchups, fit_scoring_effects
from scorebox.schemas import StarSchema
from scorebox.storage import join_path, temporary_tables

HALFWAY_OVER = scoring.OVERS_PER_INNINGS // 2


def compute_halfway_scores(star: StarSchema) -> DataFrame:
    """Return the halfway score and ``final_runs`` of each first innings that passed halfway in a match with a winner."""
    is_first_half = col("over") < HALFWAY_OVER
    innings = (
        star.fact.filter(col("inning") == 1)
        .groupBy("match_id")
        .agg(
            scoring.runs(when(is_first_half, col("total_runs"))).alias("runs_at_half"),
            count_if(is_first_half & col("is_wicket")).alias("wickets_at_half"),
            scoring.runs().alias("final_runs"),
            F.max("over").alias("last_over"),
        )
    )
    decided_matches = star.match.dropna(subset=["season", "winner_id"]).select(
        "match_id", "season"
    )
    return innings.filter(col("last_over") >= HALFWAY_OVER).join(
        decided_matches, "match_id"
    )


def train_innings_total_model(
    star: StarSchema, model_dir: str, before: int = FIRST_SCORED_SEASON
) -> None:
    """Fit a ridge model that predicts second-half runs from the halfway score and the scoring trend across seasons."""
    train_df = compute_halfway_scores(star).filter(col("season") < before)
    second_half_runs = col("final_runs") - col("runs_at_half")
    fit_ridge_model(
        train_df,
        _build_halfway_features(),
        second_half_runs,
        join_path(model_dir, "second_half"),
    )


def predict_innings_totals(
    star: StarSchema, model_dir: str, since: int = FIRST_SCORED_SEASON
) -> DataFrame:
    """Return each first innings' ``forecast`` total at the halfway mark and its actual ``final_runs``."""
    remaining_runs = greatest(
        load_ridge_model(join_path(model_dir, "second_half"))(
            _build_halfway_features()
        ),
        lit(0.0),
    )
    return (
        compute_halfway_scores(star)
        .filter(col("season") >= since)
        .select(
            "match_id",
            "runs_at_half",
            "wickets_at_half",
            "final_runs",
            (col("runs_at_half") + remaining_runs).alias("forecast"),
        )
    )


def train_matchup_model(
    star: StarSchema, model_dir: str, before: int = FIRST_SCORED_SEASON
) -> None:
    """Fit the mean runs per ball and the additive batter and bowler effects, and write both to Parquet."""
    spark = star.fact.sparkSession
    with temporary_tables(spark):
        mean, effects = fit_scoring_effects(
            _get_matchup_totals(star, col("season") < before), tolerance=1e-3
        )
        effects.select("player_role", "player_id", "effect").write.parquet(
            join_path(model_dir, "effects")
        )
    from_rows(spark, [(mean,)], "mean double").write.parquet(
        join_path(model_dir, "mean")
    )


def predict_matchups(
    star: StarSchema, model_dir: str, since: int = FIRST_SCORED_SEASON
) -> DataFrame:
    """Return ``forecast`` and ``actual`` runs per ball for each matchup. Unseen players are treated as average."""
    spark = star.fact.sparkSession
    effects, mean = (
        spark.read.parquet(join_path(model_dir, table)) for table in ("effects", "mean")
    )
    matchups = _get_matchup_totals(star, col("season") >= since)
    for role, id_column in (("batter", "batsman_id"), ("bowler", "bowler_id")):
        matchups = map_values(
            matchups,
            effects.filter(col("player_role") == role).drop("player_role"),
            {id_column: role},
        )
    prediction = (
        mean.scalar() + coalesce("batter", lit(0.0)) + coalesce("bowler", lit(0.0))
    )
    min_runs, max_runs = map(lit, scoring.RUN_RANGE)
    return matchups.select(
        "batsman_id",
        "bowler_id",
        "balls",
        (col("runs") / col("balls")).alias("actual"),
        least(greatest(prediction, min_runs), max_runs).alias("forecast"),
    )


def _build_halfway_features() -> list[Column]:
    return [
        col("runs_at_half"),
        col("wickets_at_half") ** 2,
        col("season") - FIRST_SCORED_SEASON,
    ]


def _get_matchup_totals(star: StarSchema, season_filter: Column) -> DataFrame:
    return aggregate_matchups(star.fact, star.match.filter(season_filter))
