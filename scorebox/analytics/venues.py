"""Toss and scoring statistics per venue, grouped by ``venue_id`` so venues with the same name are not merged."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, percentile

from scorebox.analytics.innings import get_first_innings_totals
from scorebox.schemas import StarSchema

QUARTILES = {"low_score": 0.25, "par_score": 0.5, "high_score": 0.75}


def compute_toss_effect(star: StarSchema) -> DataFrame:
    """Per venue, count toss winners who batted first and compute toss-winner and bat-first win percentages."""
    winner = col("winner_id")
    toss_winner = col("toss_winner_id")
    bat_first_team = col("batting_team_id")
    matches = _get_matches_with_winner(star).dropna(
        subset=["toss_winner_id", "batting_team_id"]
    )
    venue_stats = matches.groupBy("venue_id").agg(
        count("*").alias("matches"),
        count_if(toss_winner == bat_first_team).alias("chose_to_bat"),
        (100 * count_if(winner == toss_winner) / count("*")).alias("toss_win_pct"),
        (100 * count_if(winner == bat_first_team) / count("*")).alias(
            "bat_first_win_pct"
        ),
    )
    return star.venue.select("venue_id", "venue_name").join(venue_stats, "venue_id")


def compute_par_scores(star: StarSchema, min_matches: int = 5) -> DataFrame:
    """Compute exact quartiles of first-innings totals for venues with at least ``min_matches`` completed matches.

    Quartiles are computed from a histogram of the totals, which has at most a few hundred rows per venue.
    """
    histogram = _get_matches_with_winner(star).groupBy("venue_id", "runs").count()
    venue_stats = histogram.groupBy("venue_id").agg(
        F.sum("count").alias("matches"),
        percentile("runs", list(QUARTILES.values()), col("count")).alias("quartiles"),
    )
    par_scores = venue_stats.filter(col("matches") >= min_matches).select(
        "venue_id",
        "matches",
        *(col("quartiles")[index].alias(name) for index, name in enumerate(QUARTILES)),
    )
    return star.venue.select("venue_id", "venue_name").join(par_scores, "venue_id")


def _get_matches_with_winner(star: StarSchema) -> DataFrame:
    return star.match.dropna(subset=["winner_id", "venue_id"]).join(
        get_first_innings_totals(star.fact), "match_id"
    )
