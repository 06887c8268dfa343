"""Innings reports: totals, over-by-over run progression and partnerships."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count_if, max_by, struct, when

from scorebox.functions import scoring
from scorebox.operators.ordering import running_totals
from scorebox.schemas import BALL_KEY

INNINGS_KEYS = ["match_id", "inning"]


def compute_innings_totals(fact: DataFrame) -> DataFrame:
    """Compute the totals for each innings. If batting team ids conflict, the smallest is used."""
    totals = (
        fact.dropna(subset=INNINGS_KEYS)
        .groupBy(*INNINGS_KEYS)
        .agg(
            F.min("batting_team_id").alias("batting_team_id"),
            scoring.balls().alias("balls"),
            scoring.runs().alias("runs"),
            scoring.runs("extra_runs").alias("extras"),
            scoring.wickets().alias("wickets"),
            scoring.count_balls_with_runs(4).alias("fours"),
            scoring.count_balls_with_runs(6).alias("sixes"),
        )
    )
    return totals.withColumn("run_rate", scoring.per_over())


def get_first_innings_totals(fact: DataFrame) -> DataFrame:
    """Return the first-innings totals for each match."""
    return compute_innings_totals(fact.filter(col("inning") == 1))


def get_both_innings_totals(fact: DataFrame) -> DataFrame:
    """Return ``first`` and ``second`` structs of team, runs and wickets for matches with both regular innings."""

    def build_innings_struct(inning: int) -> Column:
        in_innings = col("inning") == inning
        totals = struct(
            F.min(when(in_innings, col("batting_team_id"))).alias("batting_team_id"),
            scoring.runs(when(in_innings, col("total_runs"))).alias("runs"),
            count_if(in_innings & col("is_wicket")).alias("wickets"),
        )
        return when(bool_or(in_innings), totals)

    regular_innings = fact.filter(col("inning").isin(1, 2))
    return (
        regular_innings.groupBy("match_id")
        .agg(
            build_innings_struct(1).alias("first"),
            build_innings_struct(2).alias("second"),
        )
        .dropna()
    )


def compute_run_progression(fact: DataFrame) -> DataFrame:
    """Compute runs and wickets per over, their running totals, and the runs still needed in the second innings.

    Deliveries are aggregated first, so the window functions process only one row per over.
    """
    over_totals = (
        fact.dropna(subset=[*INNINGS_KEYS, "over"])
        .groupBy(*INNINGS_KEYS, "over")
        .agg(scoring.runs().alias("runs"), scoring.wickets().alias("wickets"))
    )
    target = (
        F.sum(when(col("inning") == 1, col("runs"))).over(
            Window.partitionBy("match_id")
        )
        + 1
    )
    cumulative_window = Window.partitionBy(*INNINGS_KEYS).orderBy("over")
    return (
        over_totals.withColumn("target", target)
        .withColumns(
            {
                f"{name}_so_far": F.sum(name).over(cumulative_window)
                for name in ("runs", "wickets")
            }
        )
        .withColumn(
            "runs_needed", when(col("inning") == 2, col("target") - col("runs_so_far"))
        )
        .drop("target")
    )


def add_running_totals(fact: DataFrame) -> DataFrame:
    """Add cumulative ``runs_after`` and ``wickets_after`` per innings, dropping rows with a null in ``BALL_KEY``.

    Deliveries are ordered by over and ball, with ties broken by load order. Nulls in
    ``total_runs`` and ``is_wicket`` are filled with 0 and False.
    """
    valid_deliveries = fact.dropna(subset=list(BALL_KEY)).fillna(
        {"total_runs": 0, "is_wicket": False}
    )
    increments = {
        "runs_after": col("total_runs"),
        "wickets_after": col("is_wicket").cast("int"),
    }
    return running_totals(
        valid_deliveries, increments, ["over", "ball", "id"], INNINGS_KEYS
    )


def compute_partnerships(fact: DataFrame) -> DataFrame:
    """Aggregate each innings into numbered partnerships. A wicket delivery belongs to the partnership it ends."""
    partnership_number = col("wickets_after") - col("is_wicket").cast("int") + 1
    deliveries = add_running_totals(
        fact.select("id", *BALL_KEY, "total_runs", "is_wicket")
    )
    return deliveries.groupBy(
        *INNINGS_KEYS, partnership_number.cast("int").alias("stand")
    ).agg(
        scoring.balls().alias("balls"),
        scoring.runs().alias("runs"),
        F.min("over").alias("first_over"),
        F.max("over").alias("last_over"),
        max_by("runs_after", struct("over", "ball", "id")).alias("score_at_end"),
        bool_or("is_wicket").alias("broken"),
    )
