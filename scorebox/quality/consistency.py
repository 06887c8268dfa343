"""Cricket consistency checks: invalid balls, sequence gaps in overs, innings limits and result reconciliation."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    bit_or,
    call_function,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    expr,
    floor,
    inline,
    lit,
    row_number,
    struct,
    when,
)

from scorebox.analytics.innings import INNINGS_KEYS, get_both_innings_totals
from scorebox.functions.scoring import WICKETS_PER_INNINGS, wickets
from scorebox.functions.text import equals_ignore_case
from scorebox.operators.frames import union_by_name
from scorebox.operators.joins import join_lookup
from scorebox.schemas import StarSchema

Rule = tuple[str, str | Column]

# Each rule's name, and the condition under which a ball violates it.
BALL_RULES: tuple[Rule, ...] = (
    ("total_adds_up", "total_runs <> bigint(runs_scored) + extra_runs"),
    ("over_range", "`over` NOT BETWEEN 0 AND 19"),
    ("wicket_has_kind", "is_wicket AND wicket_type IS NULL"),
    ("teams_differ", "batting_team_id = bowling_team_id"),
    ("team_plays_match", "batting_team_id <> team1_id AND batting_team_id <> team2_id"),
)

# Per-innings maximums under the laws of T20 cricket.
INNINGS_LIMITS = {"wickets": WICKETS_PER_INNINGS, "batters": 11, "overs_per_bowler": 4}


def rule_violations(star: StarSchema, rules: Sequence[Rule]) -> DataFrame:
    """Return ``(season, check_name, n_rows, value, passed)`` for row-level rules in one scan of the fact table.

    A condition is a SQL string or a Column and may reference ball and match columns. A null result is not
    a violation. Balls from unknown matches are reported under a null season.
    """
    result_structs = []
    for name, condition in rules:
        violation_count = count_if(
            expr(condition) if isinstance(condition, str) else condition
        )
        result_structs.append(
            struct(
                lit(name).alias("check_name"),
                count("*").alias("n_rows"),
                violation_count.alias("value"),
            )
        )
    per_season = join_lookup(star.fact, star.match, "match_id", "left").groupBy(
        "season"
    )
    report_df = per_season.agg(array(*result_structs).alias("lines")).select(
        "season", inline("lines")
    )
    return report_df.withColumn("passed", col("value") == 0)


def invalid_overs(fact: DataFrame) -> DataFrame:
    """Return overs with missing or duplicate ball numbers. An over that only ends early is valid.

    Ball numbers are tracked in 62-bit bitmaps, so a normal over aggregates to one row before the first shuffle.
    """
    over_keys = ["match_id", "inning", "over"]
    bits_per_word = 62
    ball_index = col("ball") - 1
    bit_mask = call_function(
        "shiftleft", lit(1).cast("long"), ball_index % bits_per_word
    )
    bitmaps_df = (
        fact.dropna(subset=over_keys)
        .filter(col("ball") >= 1)
        .groupBy(*over_keys, floor(ball_index / bits_per_word).alias("word"))
        .agg(
            bit_or(bit_mask).alias("seen"),
            count("*").alias("n_rows"),
            F.max("ball").alias("last_ball"),
        )
    )
    bitmap = col("seen")
    expected_word_index = (
        row_number().over(Window.partitionBy(*over_keys).orderBy("word")) - 1
    )
    trailing_ones = when(
        col("word") == col("due"), bit_count(bitmap.bitwiseXOR(bitmap + 1)) - 1
    ).otherwise(0)
    first_missing = when(
        trailing_ones < bits_per_word, col("due") * bits_per_word + trailing_ones + 1
    )
    last_ball = F.max("last_ball")
    distinct_count = F.sum(bit_count(bitmap))
    overs_df = (
        bitmaps_df.withColumn("due", expected_word_index)
        .groupBy(*over_keys)
        .agg(
            last_ball.alias("last_ball"),
            (last_ball - distinct_count).alias("missing_balls"),
            when(last_ball > distinct_count, F.min(first_missing)).alias(
                "first_missing"
            ),
            (F.sum("n_rows") - distinct_count).alias("repeated_balls"),
        )
    )
    return overs_df.filter((col("missing_balls") > 0) | (col("repeated_balls") > 0))


def innings_limit_violations(fact: DataFrame) -> DataFrame:
    """Return ``(match_id, inning, law, value, allowed)`` for each of the :data:`INNINGS_LIMITS` an innings exceeds.

    Each ball in such an innings may be valid on its own; the usual causes are duplicates and misspelled names.
    """
    balls = fact.dropna(subset=INNINGS_KEYS)
    batting_df = balls.groupBy(*INNINGS_KEYS).agg(
        wickets().alias("wickets"), count_distinct("batsman_id").alias("batters")
    )
    bowler_overs_df = (
        balls.dropna(subset="bowler_id")
        .groupBy(*INNINGS_KEYS, "bowler_id")
        .agg(count_distinct("over").alias("n"))
    )
    bowling_df = bowler_overs_df.groupBy(*INNINGS_KEYS).agg(
        F.max("n").alias("overs_per_bowler")
    )
    metrics_df = union_by_name(
        df.unpivot(INNINGS_KEYS, None, "law", "value")
        for df in (batting_df, bowling_df)
    )
    max_allowed = coalesce(
        *(when(col("law") == law, limit) for law, limit in INNINGS_LIMITS.items())
    )
    return metrics_df.withColumn("allowed", max_allowed).filter(
        col("value") > col("allowed")
    )


def result_mismatches(star: StarSchema) -> DataFrame:
    """Return matches won by runs or wickets whose recorded winner or margin differs from the ball-by-ball data."""
    by_runs, by_wickets = (
        equals_ignore_case(col("result"), result_type)
        for result_type in ("runs", "wickets")
    )
    first_innings = col("first")
    second_innings = col("second")
    run_diff = first_innings["runs"] - second_innings["runs"]
    winner = when(run_diff > 0, first_innings["batting_team_id"]).when(
        run_diff < 0, second_innings["batting_team_id"]
    )
    margin = when(run_diff > 0, run_diff).when(
        run_diff < 0, WICKETS_PER_INNINGS - second_innings["wickets"]
    )
    comparison_df = (
        star.match.filter(by_runs | by_wickets)
        .join(get_both_innings_totals(star.fact), "match_id")
        .select(
            "match_id",
            col("winner_id").alias("recorded_winner_id"),
            winner.alias("derived_winner_id"),
            when(by_runs, col("win_by_runs"))
            .otherwise(col("win_by_wickets"))
            .alias("recorded_margin"),
            margin.alias("derived_margin"),
        )
    )
    same_winner = col("recorded_winner_id").eqNullSafe(col("derived_winner_id"))
    return comparison_df.filter(
        ~(same_winner & col("recorded_margin").eqNullSafe(col("derived_margin")))
    )
