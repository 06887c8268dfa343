"""Player statistics. Unlike on the dashboard, player ids that share a name are not merged."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    lit,
    min_by,
    struct,
    try_divide,
    unix_date,
    when,
)

from scorebox.functions import scoring
from scorebox.functions.text import strip_to_null
from scorebox.operators.frames import named
from scorebox.operators.joins import join_lookup
from scorebox.operators.ordering import running_totals, with_bounded_windows
from scorebox.schemas import StarSchema
from scorebox.storage import materialize

# Extras that are charged to the bowler and do not count toward the over.
ILLEGAL_DELIVERIES = ("wides", "noballs")


def compute_batting_scores(fact: DataFrame) -> DataFrame:
    """Compute ``balls``, ``runs``, ``fours`` and ``sixes`` per batter and innings."""
    group_keys = ["batsman_id", "match_id", "inning"]
    return (
        fact.dropna(subset=group_keys)
        .groupBy(*group_keys)
        .agg(
            scoring.balls().alias("balls"),
            scoring.runs("runs_scored").alias("runs"),
            scoring.count_balls_with_runs(4).alias("fours"),
            scoring.count_balls_with_runs(6).alias("sixes"),
        )
    )


def compute_batting_careers(star: StarSchema) -> DataFrame:
    """Compute career batting statistics for every known player who has batted."""
    score = col("runs")
    careers = (
        compute_batting_scores(star.fact)
        .groupBy(col("batsman_id").alias("player_id"))
        .agg(
            count("*").alias("innings"),
            F.sum("balls").alias("balls"),
            F.sum(score).alias("runs"),
            F.max(score).alias("high_score"),
            count_if(score.between(50, 99)).alias("fifties"),
            count_if(score >= 100).alias("hundreds"),
            F.sum("fours").alias("fours"),
            F.sum("sixes").alias("sixes"),
        )
    )
    return star.player.join(careers, "player_id").withColumn(
        "strike_rate", scoring.per_hundred("runs", "balls")
    )


def compute_bowling_careers(star: StarSchema) -> DataFrame:
    """Compute career statistics for every known bowler, with their best innings (most wickets, then fewest runs)."""
    group_keys = ["bowler_id", "match_id", "inning"]
    agg_exprs = {
        "balls": scoring.balls(),
        "runs": scoring.runs(),
        "wickets": scoring.wickets(),
        "dot_balls": count_if(col("total_runs") == 0),
    }
    per_innings = (
        star.fact.dropna(subset=group_keys).groupBy(*group_keys).agg(*named(agg_exprs))
    )
    careers = per_innings.groupBy(col("bowler_id").alias("player_id")).agg(
        *(F.sum(name).alias(name) for name in agg_exprs),
        min_by(struct("wickets", "runs"), struct(-col("wickets"), "runs")).alias(
            "best"
        ),
    )
    return star.player.join(careers, "player_id").select(
        "player_id",
        "player_name",
        *agg_exprs,
        scoring.per_over().alias("economy"),
        try_divide("runs", "wickets").alias("runs_per_wicket"),
        col("best.wickets").alias("best_wickets"),
        col("best.runs").alias("best_runs"),
    )


def compute_batter_vs_bowler(fact: DataFrame) -> DataFrame:
    """Compute statistics for each batter-bowler matchup, along with the batter's overall strike rate."""
    deliveries = fact.dropna(subset=["batsman_id", "bowler_id"])
    balls = scoring.balls().alias("balls")
    runs = scoring.runs("runs_scored").alias("runs")
    strike_rate = scoring.per_hundred("runs", "balls")
    matchups = deliveries.groupBy("batsman_id", "bowler_id").agg(
        count_distinct("match_id").alias("matches"),
        balls,
        runs,
        scoring.wickets().alias("wickets"),
    )
    overall_rates = (
        deliveries.groupBy("batsman_id")
        .agg(balls, runs)
        .select("batsman_id", strike_rate.alias("usual_strike_rate"))
    )
    return join_lookup(
        matchups.withColumn("strike_rate", strike_rate), overall_rates, "batsman_id"
    )


def compute_batter_form(
    star: StarSchema, recent_matches: int = 5, recent_days: int = 365
) -> DataFrame:
    """Compute each batter's career runs, moving average and rolling run total as of each dated match.

    Matches on the same date are ordered by id, but the rolling total over ``recent_days`` includes the whole day.
    """
    partition_cols = ["batsman_id"]
    per_match = (
        star.fact.dropna(subset=partition_cols)
        .groupBy(*partition_cols, "match_id")
        .agg(scoring.runs("runs_scored").alias("runs"))
    )
    match_dates = star.match.select("match_id", "date").dropna()
    scores = materialize(join_lookup(per_match, match_dates, "match_id"), "scores")

    career_totals = running_totals(
        scores,
        {"match_no": lit(1), "career_runs": col("runs")},
        ["date", "match_id"],
        partition_cols,
    )
    preceding_rows = recent_matches - 1
    moving_averages = with_bounded_windows(
        career_totals,
        "match_no",
        partition_cols,
        preceding_rows,
        lambda window: {
            "recent": avg("runs").over(window.rowsBetween(-preceding_rows, 0))
        },
    )
    rolling_window = (
        Window.partitionBy(*partition_cols)
        .orderBy(unix_date("date"))
        .rangeBetween(1 - recent_days, 0)
    )
    rolling_totals = scores.groupBy(*partition_cols, "date").agg(
        F.sum(F.sum("runs")).over(rolling_window).alias("past_year")
    )
    return join_lookup(
        moving_averages, rolling_totals, [*partition_cols, "date"]
    ).select(
        *partition_cols,
        "match_id",
        "date",
        "match_no",
        "runs",
        "career_runs",
        col("recent").alias(f"last{recent_matches}_average"),
        col("past_year").alias(f"runs_{recent_days}_days"),
    )


def official_economy(raw_deliveries: DataFrame, min_balls: int = 500) -> DataFrame:
    """Compute the dashboard's simplified economy rate and the official rate from raw deliveries.

    The input must include ``extras_type``. The official rate counts only legal deliveries and does not
    charge byes, leg byes or penalties to the bowler.
    """
    is_illegal = coalesce(col("extras_type").isin(*ILLEGAL_DELIVERIES), lit(False))
    agg_exprs = {
        "balls": scoring.balls(),
        "legal_balls": count_if(~is_illegal),
        "runs": scoring.runs(),
        "charged": scoring.runs("batsman_runs")
        + scoring.runs(when(is_illegal, col("extra_runs"))),
    }
    totals_by_raw_name = raw_deliveries.groupBy("bowler").agg(*named(agg_exprs))
    bowler_totals = totals_by_raw_name.groupBy(
        strip_to_null(col("bowler")).alias("player_name")
    ).agg(*(F.sum(name).alias(name) for name in agg_exprs))
    return bowler_totals.filter(
        when(col("balls") >= min_balls, col("player_name")).isNotNull()
    ).select(
        "player_name",
        "balls",
        "legal_balls",
        scoring.per_over().alias("simple_economy"),
        scoring.per_over("charged", "legal_balls").alias("official_economy"),
    )
