"""Per-ball wicket probability model based on the innings phase and the batter's and bowler's history."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, log, when

from scorebox.functions import scoring
from scorebox.learning.linear import (
    FIRST_SCORED_SEASON,
    fit_logistic_model,
    load_logistic_model,
)
from scorebox.operators.joins import join_lookup, aggregate_with_lookup
from scorebox.ratings.players import MATCHUP_KEY
from scorebox.schemas import StarSchema
from scorebox.storage import join_path, materialize, temporary_tables

# Pseudo-count added to each player's observed and expected wickets to smooth small samples.
PRIOR_WICKETS = 6.0


def train_wicket_model(
    star: StarSchema, model_dir: str, before: int = FIRST_SCORED_SEASON
) -> None:
    """Save each player's risk, log(observed / expected wickets), and a logistic model that uses it as a feature.

    Risks for each training example are computed from other seasons only. This prevents target leakage, which
    would make the model overweight the risk features.
    """
    match_seasons = star.match.filter(col("season") < before).select(
        "match_id", "season"
    )
    with temporary_tables(star.fact.sparkSession):
        group_keys = ["season", *MATCHUP_KEY, "phase", "is_wicket"]
        examples = aggregate_with_lookup(
            _get_labelled_balls(star),
            match_seasons,
            "match_id",
            group_keys,
            {"balls": scoring.balls()},
        )
        examples = materialized_examples = materialize(examples, "examples")
        wicket_count = scoring.runs(when(col("is_wicket"), col("balls")))
        with_phase_rates = join_lookup(
            examples,
            examples.groupBy("phase").agg(
                (wicket_count / F.sum("balls")).alias("rate")
            ),
            "phase",
        )
        for role in MATCHUP_KEY:
            season_stats = (
                with_phase_rates.dropna(subset=role)
                .groupBy(role, "season")
                .agg(
                    wicket_count.alias("fell"),
                    F.sum(col("balls") * col("rate")).alias("due"),
                )
            )
            season_stats = materialize(season_stats, "records")
            season_stats.groupBy(role).agg(
                _risk(role, F.sum("fell"), F.sum("due"))
            ).write.parquet(join_path(model_dir, role))
            other_season_totals = (
                F.sum(name).over(Window.partitionBy(role)) - col(name)
                for name in ("fell", "due")
            )
            risks = season_stats.select(
                role, "season", _risk(role, *other_season_totals)
            )
            examples = join_lookup(
                examples,
                risks,
                [role, "season"],
                "left",
                skewed_like=materialized_examples,
            )
        fit_logistic_model(
            examples,
            _build_features(),
            col("is_wicket"),
            join_path(model_dir, "chance"),
            col("balls"),
            penalty=1e-4,
        )


def predict_wicket_probabilities(
    star: StarSchema, model_dir: str, since: int = FIRST_SCORED_SEASON
) -> DataFrame:
    """Return ``(id, is_wicket, probability)`` for each ball. Unseen players are treated as average."""
    match_ids = star.match.filter(col("season") >= since).select("match_id")
    balls = join_lookup(
        _get_labelled_balls(star),
        match_ids,
        "match_id",
        "left_semi",
        skewed_like=star.fact,
    )
    for role in MATCHUP_KEY:
        risks = balls.sparkSession.read.parquet(join_path(model_dir, role))
        balls = join_lookup(balls, risks, role, "left", skewed_like=star.fact)
    return balls.select(
        "id",
        "is_wicket",
        load_logistic_model(join_path(model_dir, "chance"))(_build_features()).alias(
            "probability"
        ),
    )


def _get_labelled_balls(star: StarSchema) -> DataFrame:
    phase = coalesce(scoring.phase(col("over")), lit("death"))
    return star.fact.dropna(subset=["over", "is_wicket"]).withColumn("phase", phase)


def _risk(role: str, observed: Column, expected: Column) -> Column:
    return log((observed + PRIOR_WICKETS) / (expected + PRIOR_WICKETS)).alias(
        f"{role}_risk"
    )


def _build_features() -> list[Column]:
    phase_indicators = [
        (col("phase") == name).cast("double") for name in ("middle", "death")
    ]
    return [
        *phase_indicators,
        *(coalesce(f"{role}_risk", lit(0.0)) for role in MATCHUP_KEY),
    ]
