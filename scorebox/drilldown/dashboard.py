"""Dashboard drill-downs: the underlying deliveries and matches, and the full aggregates before top-N filtering."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    count,
    desc_nulls_first,
    try_divide,
)

from scorebox.analytics import dashboard
from scorebox.analytics.adhoc import run_sql
from scorebox.analytics.matches import match_scores
from scorebox.analytics.scope import Scope
from scorebox.analytics.teams import unpivot_match_teams
from scorebox.functions import scoring
from scorebox.functions.arithmetic import rounded_ratio
from scorebox.operators.joins import join_lookup
from scorebox.operators.keys import distinct_values
from scorebox.operators.ranking import top_n_per_group
from scorebox.sources.dataset import read_star

_ABOVE_PAR = """
    WITH totals AS (
        SELECT match_id, SUM(total_runs) AS runs FROM fact_deliveries GROUP BY match_id
    ), played AS (
        SELECT season, runs FROM totals JOIN dim_match USING (match_id)
    )
    SELECT season, COUNT(*) AS matches, COUNT_IF(runs >= :par) AS high_scoring FROM played GROUP BY season
"""


def matches_of_season(
    spark: SparkSession, data_dir: str, season: str = "2024"
) -> DataFrame:
    """Return the matches for ``season``, which is either ``All`` or a year."""
    return Scope.of(season).matches(read_star(spark, data_dir).match)


def matches_by_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all matches sorted by date, nulls last."""
    return read_star(spark, data_dir).match.orderBy(asc_nulls_last("date"), "match_id")


def team_appearances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per team per match. These rows form the win percentage denominator."""
    return unpivot_match_teams(read_star(spark, data_dir).match).select(
        "match_id", "season", "team_id"
    )


def counted_balls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return deliveries that reference an existing match. Only these are included in the KPIs."""
    star = read_star(spark, data_dir)
    return join_lookup(
        star.fact,
        star.match.select("match_id"),
        "match_id",
        "left_semi",
        skewed_like=star.fact,
    )


def balls_with_season(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inner join deliveries to the match dimension to add the season."""
    star = read_star(spark, data_dir)
    return join_lookup(
        star.fact,
        star.match.select("match_id", "season"),
        "match_id",
        skewed_like=star.fact,
    )


def balls_with_batter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the season, batter name and runs for deliveries that reference an existing match and batter."""
    star = read_star(spark, data_dir)
    batters = star.player.withColumnRenamed("player_id", "batsman_id")
    deliveries = join_lookup(
        balls_with_season(spark, data_dir), batters, "batsman_id", skewed_like=star.fact
    )
    return deliveries.select("id", "season", "player_name", "runs_scored")


def balls_by_phase(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count deliveries per innings phase, including those with a null phase."""
    grouped = read_star(spark, data_dir).fact.groupBy(
        scoring.phase(col("over")).alias("phase")
    )
    return grouped.agg(scoring.balls().alias("balls"))


def dismissal_kinds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct dismissal types, all of which count as wickets."""
    return distinct_values(
        read_star(spark, data_dir).fact, ["wicket_type"], "wicket_type"
    )


def stored_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum runs off the bat, extras and recorded total runs in the fact table, including orphan rows."""
    columns = ("runs_scored", "extra_runs", "total_runs")
    return read_star(spark, data_dir).fact.agg(
        *(scoring.runs(name).alias(name) for name in columns)
    )


def stored_wickets_and_sixes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count wickets and sixes in the fact table, including orphan rows."""
    return read_star(spark, data_dir).fact.agg(
        scoring.wickets().alias("wickets"),
        scoring.count_balls_with_runs(6).alias("sixes"),
    )


def season_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-season and overall match counts, showing each season's weight in the all-seasons metrics."""
    matches = read_star(spark, data_dir).match
    season_counts = matches.groupBy("season").agg(count("*").alias("matches"))
    return season_counts.withColumn("all_matches", matches.agg(count("*")).scalar())


def high_scoring_matches(
    spark: SparkSession, data_dir: str, par: int = 320
) -> DataFrame:
    """Per season, count the matches with deliveries and those with at least ``par`` total runs."""
    return run_sql(read_star(spark, data_dir), _ABOVE_PAR, par=par)


def runs_of_every_batter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return total runs for every batter, the input to the top run scorers ranking."""
    return dashboard.compute_batter_runs(read_star(spark, data_dir)).drop("scope")


def balls_of_every_bowler(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each bowler's delivery count, which determines eligibility for the economy ranking."""
    return economy_of_every_bowler(spark, data_dir).select("player_name", "balls")


def economy_of_every_bowler(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each bowler's economy rate, with no minimum delivery count."""
    return dashboard.compute_bowler_economies(read_star(spark, data_dir)).drop("scope")


def economy_of_qualified_bowlers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return economy rates for all bowlers who qualify for the economy ranking."""
    return dashboard.get_qualified_bowlers(read_star(spark, data_dir)).drop("scope")


def record_of_every_team(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return game and win counts per team, including teams with no wins or no games."""
    star = read_star(spark, data_dir)
    team_records = dashboard.compute_team_records(star).select(
        "team_id", "games", "wins"
    )
    return star.team.join(team_records, "team_id", "left").fillna(0, ["games", "wins"])


def average_of_every_venue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each venue's average match total, with no minimum match count."""
    return dashboard.compute_venue_averages(read_star(spark, data_dir)).drop("scope")


def match_totals_with_venue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the match totals used to compute the venue averages."""
    match_totals = join_lookup(
        _get_played_match_totals(spark, data_dir),
        read_star(spark, data_dir).venue.drop("city"),
        "venue_id",
    )
    return match_totals.select("match_id", "venue_name", "runs")


def totals_of_every_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each match's contribution to the KPIs, with zeros for matches without deliveries."""
    star = read_star(spark, data_dir)
    return match_scores(star.match, star.fact)


def match_runs_per_wicket(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return runs per wicket for each match, or null if no wickets fell."""
    return totals_of_every_match(spark, data_dir).select(
        "match_id", try_divide("runs", "wickets").alias("average")
    )


def match_run_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return runs per over for each match, rounded to two decimal places as on the dashboard."""
    run_rate = rounded_ratio(col("runs") * scoring.BALLS_PER_OVER, col("balls"), 2)
    return totals_of_every_match(spark, data_dir).select(
        "match_id", run_rate.alias("run_rate")
    )


def highest_match_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten highest-scoring matches to help detect duplicate loads."""
    return top_n_per_group(
        _get_played_match_totals(spark, data_dir).select("match_id", "runs"),
        [desc_nulls_first("runs"), "match_id"],
        10,
    )


def lowest_match_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten lowest-scoring matches to help detect incomplete ones."""
    return top_n_per_group(
        _get_played_match_totals(spark, data_dir).select("match_id", "runs"),
        [asc_nulls_last("runs"), "match_id"],
        10,
    )


def _get_played_match_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    star = read_star(spark, data_dir)
    return dashboard.compute_match_totals(star.match, star.fact).dropna(subset="balls")
