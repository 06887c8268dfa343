"""Intermediate transform results: the output of each cleaning rule and the parsed form of each raw value."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count

from scorebox.functions.parsing import parse_date, parse_number, to_int_or_fail
from scorebox.functions.scoring import parse_wicket_flag
from scorebox.functions.text import equals_ignore_case, strip_to_null
from scorebox.model import cleaning, dimensions
from scorebox.model.fact import with_fact_measures
from scorebox.operators.frames import named, union_by_name
from scorebox.operators.joins import replace_values, map_values
from scorebox.operators.keys import (
    assign_keys,
    distinct_values,
    keys_by_name,
    deduplicate_by_name,
    stripped_names,
)
from scorebox.operators.ordering import number_rows
from scorebox.schemas import LINE_NO, BALL_KEY
from scorebox.sources.dataset import (
    read_aliases,
    read_ball_feed,
    read_deliveries,
    read_matches,
    read_star,
)


def first_match_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first raw record for each match."""
    return cleaning.first_matches(read_matches(spark, data_dir))


def complete_ball_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ball records that have a match ID, batter and bowler."""
    return read_deliveries(spark, data_dir).filter(cleaning.is_complete())


def distinct_ball_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the complete, deduplicated ball records before team aliases are resolved."""
    return cleaning.distinct_deliveries(read_deliveries(spark, data_dir))


def renamed_match_teams(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the four team columns of each match record with aliases resolved to current names."""
    teams = read_matches(spark, data_dir).select(LINE_NO, *cleaning.MATCH_TEAMS)
    return replace_values(teams, read_aliases(spark, data_dir), cleaning.MATCH_TEAMS)


def ball_record_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the fact table measures for each raw ball record."""
    measures = with_fact_measures(read_deliveries(spark, data_dir))
    return measures.select(
        LINE_NO,
        *BALL_KEY,
        "runs_scored",
        "extra_runs",
        "total_runs",
        "is_wicket",
        "wicket_type",
    )


def team_spellings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct team spellings across both raw files, as candidates for the alias table."""
    match_teams = distinct_values(
        read_matches(spark, data_dir), ["team1", "team2"], "spelling"
    )
    delivery_teams = distinct_values(
        read_deliveries(spark, data_dir), cleaning.BALL_TEAMS, "spelling"
    )
    return union_by_name([match_teams, delivery_teams]).distinct()


def player_spellings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each raw player spelling to its name in the player dimension, or to null if it is blank."""
    spellings = distinct_values(
        read_deliveries(spark, data_dir), cleaning.BALL_PLAYERS, "spelling"
    )
    return spellings.withColumn("player_name", strip_to_null(col("spelling")))


def city_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign deterministic surrogate keys to the cities in the match file, as for teams and players."""
    cities = stripped_names(
        distinct_values(read_matches(spark, data_dir), ["city"], "city_name")
    )
    return assign_keys(cities, "city_id", "city_name")


def feed_player_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the current warehouse keys for each live event's players; unknown players get null."""
    events = read_ball_feed(spark, data_dir).select("event_id", *cleaning.BALL_PLAYERS)
    player_keys = keys_by_name(deduplicate_by_name(read_star(spark, data_dir).player))
    return map_values(
        events,
        player_keys,
        {"batter": "batsman_id", "bowler": "bowler_id"},
        skewed_like=events,
    )


def reload_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each fact row's ``id`` to its ``new_id`` after a reload, for consumers that store the old IDs."""
    return number_rows(read_star(spark, data_dir).fact.select("id"), "new_id", ["id"])


def result_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct result string and whether it parses as a win by runs or by wickets."""
    results = distinct_values(read_matches(spark, data_dir), ["result"], "result")
    return results.withColumns(
        {
            f"by_{win_type}": equals_ignore_case(col("result"), win_type)
            for win_type in ("runs", "wickets")
        }
    )


def margin_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw and parsed margin of each match record."""
    margins = read_matches(spark, data_dir).select(LINE_NO, "result_margin")
    return margins.withColumn("margin", parse_number(col("result_margin")))


def whole_margins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast each match record's margin to an integer. Fractional values fail the job, as in the transform."""
    return margin_readings(spark, data_dir).withColumn(
        "whole_margin", to_int_or_fail(col("margin"), "result_margin")
    )


def split_margins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each match record's margin into separate columns by result type."""
    return read_matches(spark, data_dir).select(
        LINE_NO, "result", *named(dimensions.margin_columns())
    )


def date_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw and parsed date of each match record."""
    return read_matches(spark, data_dir).select(
        LINE_NO, "date", parse_date(col("date")).alias("day")
    )


def season_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count match records by raw season label and year of the match date."""
    year = dimensions.date_columns()["season"].alias("year")
    return (
        read_matches(spark, data_dir)
        .groupBy(col("season").alias("label"), year)
        .agg(count("*").alias("n_rows"))
    )


def wicket_flag_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count ball records by raw wicket flag and add each flag's parsed boolean value."""
    flag_counts = (
        read_deliveries(spark, data_dir)
        .groupBy(col("is_wicket").alias("flag"))
        .agg(count("*").alias("n_rows"))
    )
    return flag_counts.withColumn("is_wicket", parse_wicket_flag(col("flag")))
