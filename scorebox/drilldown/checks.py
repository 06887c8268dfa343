"""Data quality drill-downs: run a single health check to verify a fix cheaply, or inspect the failing rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_distinct

from scorebox.functions.scoring import RUN_RANGE
from scorebox.operators.joins import join_lookup
from scorebox.operators.profiling import row_counts
from scorebox.quality.checks import run_checks
from scorebox.quality.suites import health_checks
from scorebox.sources.dataset import read_star


def check_fact_not_empty(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that the fact table is not empty."""
    return _run_single_check(spark, data_dir, "fact_not_empty")


def check_match_not_empty(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that the match dimension is not empty."""
    return _run_single_check(spark, data_dir, "match_not_empty")


def check_team_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that the team count equals the number of teams in the league's history."""
    return _run_single_check(spark, data_dir, "team_count")


def check_orphan_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that every delivery references an existing match."""
    return _run_single_check(spark, data_dir, "orphan_match")


def check_orphan_batsman(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that every delivery references an existing batter."""
    return _run_single_check(spark, data_dir, "orphan_batsman")


def check_null_batsman(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that no delivery has a null batter key."""
    return _run_single_check(spark, data_dir, "null_batsman")


def check_null_bowler(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that no delivery has a null bowler key."""
    return _run_single_check(spark, data_dir, "null_bowler")


def check_runs_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that runs off the bat are within the valid range."""
    return _run_single_check(spark, data_dir, "runs_range")


def check_season_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that the season count equals the number of seasons in the league's history."""
    return _run_single_check(spark, data_dir, "season_count")


def table_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row count of each warehouse table."""
    return row_counts(read_star(spark, data_dir).tables())


def match_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return exact distinct counts of seasons, dates and venues in the match dimension."""
    aliases = {"season": "seasons", "date": "playing_days", "venue_id": "venues"}
    return read_star(spark, data_dir).match.agg(
        *(count_distinct(name).alias(aliases[name]) for name in aliases)
    )


def orphan_balls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return deliveries whose match key is null or missing from the match dimension."""
    star = read_star(spark, data_dir)
    return join_lookup(
        star.fact,
        star.match.select("match_id"),
        "match_id",
        "left_anti",
        skewed_like=star.fact,
    )


def balls_without_player(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return deliveries with a null batter or bowler key."""
    return read_star(spark, data_dir).fact.filter(
        col("batsman_id").isNull() | col("bowler_id").isNull()
    )


def balls_with_impossible_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return deliveries whose runs off the bat are outside the valid range."""
    return read_star(spark, data_dir).fact.filter(
        ~col("runs_scored").between(*RUN_RANGE)
    )


def _run_single_check(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    checks = [check for check in health_checks() if check.name == name]
    return run_checks(read_star(spark, data_dir).tables(), checks)
