"""Entry points for running the dashboard panels and cricket reports against a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from scorebox.analytics import (
    breakdowns,
    dashboard,
    innings,
    players,
    sketches,
    teams,
    venues,
)
from scorebox.analytics.scope import ALL_AND_EACH, EACH_SEASON, Scope
from scorebox.model import cleaning
from scorebox.model.dimensions import match_dates
from scorebox.sources.dataset import read_deliveries, read_matches, read_star
from scorebox.sources.parquet_table import overwrite_and_read
from scorebox.storage import new_scratch_path


def seasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the seasons available on the dashboard."""
    return dashboard.seasons(read_star(spark, data_dir).match)


def kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return total matches, runs, wickets and sixes across all seasons."""
    star = read_star(spark, data_dir)
    return dashboard.kpis(star.match, star.fact).drop("scope")


def kpis_season(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return total matches, runs, wickets and sixes per season."""
    star = read_star(spark, data_dir)
    return _convert_scope_to_season(dashboard.kpis(star.match, star.fact, EACH_SEASON))


def top_run_scorers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten batters by runs across all seasons."""
    return dashboard.top_run_scorers(read_star(spark, data_dir)).drop("scope")


def top_run_scorers_season(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten batters by runs in each season."""
    return _convert_scope_to_season(
        dashboard.top_run_scorers(read_star(spark, data_dir), EACH_SEASON)
    )


def bowling_economy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most economical bowlers with at least 500 balls."""
    return dashboard.bowling_economy(read_star(spark, data_dir)).drop("scope")


def bowling_economy_season(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each season's ten most economical bowlers with at least 120 balls in that season."""
    return _convert_scope_to_season(
        dashboard.bowling_economy(read_star(spark, data_dir), EACH_SEASON)
    )


def team_win_pct(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the win percentage of every team with at least five games."""
    return dashboard.team_win_pct(read_star(spark, data_dir)).drop("scope")


def team_win_pct_season(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return win percentages per season for teams with at least five games in that season."""
    return _convert_scope_to_season(
        dashboard.team_win_pct(read_star(spark, data_dir), EACH_SEASON)
    )


def venue_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top twelve venues by average match total across all seasons."""
    return dashboard.venue_scoring(read_star(spark, data_dir)).drop("scope")


def venue_scoring_season(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top twelve venues by average match total in each season."""
    return _convert_scope_to_season(
        dashboard.venue_scoring(read_star(spark, data_dir), EACH_SEASON)
    )


def dashboard_one_season(
    spark: SparkSession, data_dir: str, season: str = "2024"
) -> DataFrame:
    """Return all five dashboard panels for the requested season (``All`` or a year)."""
    return dashboard.build_panels(read_star(spark, data_dir), Scope.of(season)).drop(
        "scope"
    )


def innings_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the totals for each innings."""
    return innings.compute_innings_totals(read_star(spark, data_dir).fact)


def run_progression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return over-by-over scores for each innings, with running totals and the runs the chasing team needs."""
    return innings.compute_run_progression(read_star(spark, data_dir).fact)


def partnerships(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the partnerships in each innings, with the score at each fall of wicket."""
    return innings.compute_partnerships(read_star(spark, data_dir).fact)


def batting_careers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return career batting statistics per player."""
    return players.compute_batting_careers(read_star(spark, data_dir))


def bowling_careers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return career bowling statistics per player, including their best innings."""
    return players.compute_bowling_careers(read_star(spark, data_dir))


def batter_vs_bowler(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return statistics for each batter-bowler matchup."""
    return players.compute_batter_vs_bowler(read_star(spark, data_dir).fact)


def batter_form(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every batter's career runs and recent form after each match."""
    return players.compute_batter_form(read_star(spark, data_dir))


def official_economy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the simplified (dashboard) and official economy rates for each qualified bowler."""
    raw_deliveries = cleaning.loadable_deliveries(
        read_deliveries(spark, data_dir), read_matches(spark, data_dir)
    )
    return players.official_economy(raw_deliveries)


def head_to_head(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every team's record against each opponent."""
    return teams.compute_head_to_head(read_star(spark, data_dir))


def season_standings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each season's league table, with points and net run rate."""
    return teams.compute_season_standings(read_star(spark, data_dir))


def toss_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return win rates by venue for the toss winner and for the team batting first."""
    return venues.compute_toss_effect(read_star(spark, data_dir))


def venue_par_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exact quartiles of first-innings totals at each venue."""
    return venues.compute_par_scores(read_star(spark, data_dir))


def phase_scoring_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return scoring metrics by season, batting team and innings phase, with all subtotals."""
    return breakdowns.build_phase_scoring_cube(read_star(spark, data_dir))


def dismissal_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return wicket counts by season and dismissal type."""
    return breakdowns.compute_dismissal_mix(read_star(spark, data_dir))


def approx_distinct_matchups(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Estimate distinct batters, bowlers and matchups per season and overall, writing the sketches to ``target``."""
    season_sketches = sketches.build_season_sketches(read_star(spark, data_dir))
    return sketches.estimate_distinct_counts(
        overwrite_and_read(
            season_sketches, target or new_scratch_path(spark, "sketches")
        )
    )


def approx_score_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper quantiles of individual scores per season."""
    return sketches.estimate_score_quantiles(read_star(spark, data_dir))


def approx_frequent_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find high-frequency names in the raw deliveries, such as placeholders and widely shared names."""
    names = read_deliveries(spark, data_dir).select(
        *cleaning.BALL_PLAYERS, *cleaning.BALL_TEAMS
    )
    return sketches.find_frequent_values(names)


def _convert_scope_to_season(panel: DataFrame) -> DataFrame:
    return panel.withColumn("scope", col("scope").cast("int")).withColumnRenamed(
        "scope", "season"
    )
