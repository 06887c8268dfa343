"""Build the team, player, venue and match dimensions.

Team and player names are trimmed when keys are assigned but not when they are looked up, so a padded name
creates a dimension row and still gets a null key; :mod:`scorebox.model.audit` reports such names. Deliveries of
unknown matches are excluded from the fact table, but their teams and players still appear in the dimensions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, when, year

from scorebox.functions.parsing import (
    parse_date,
    parse_number,
    to_int_or_fail,
    to_int_or_null,
)
from scorebox.functions.text import equals_ignore_case
from scorebox.model.cleaning import (
    BALL_PLAYERS,
    BALL_TEAMS,
    MATCH_TEAMS,
    first_matches,
    is_complete,
)
from scorebox.operators.dedup import keep_first
from scorebox.operators.frames import named, union_by_name
from scorebox.operators.joins import replace_values, map_values
from scorebox.operators.keys import (
    assign_keys,
    distinct_values,
    keys_by_name,
    stripped_names,
)
from scorebox.schemas import LINE_NO, TABLES, RawTables
from scorebox.session import run_concurrently


def team_names(raw: RawTables) -> DataFrame:
    """Return the current names of all teams, excluding those that appear only as toss winner or winner."""
    match_teams = first_matches(raw.matches.select(LINE_NO, "id", "team1", "team2"))
    raw_names = union_by_name(
        [
            distinct_values(match_teams, ["team1", "team2"], "team_name"),
            distinct_values(
                raw.deliveries.filter(is_complete()), BALL_TEAMS, "team_name"
            ),
        ]
    )
    return stripped_names(replace_values(raw_names, raw.aliases, ["team_name"]))


def team_dimension(raw: RawTables) -> DataFrame:
    """Build ``dim_team``. A renamed team has a single row, under its current name."""
    return assign_keys(team_names(raw), "team_id", "team_name")


def player_names(deliveries: DataFrame) -> DataFrame:
    """Return the trimmed batter and bowler names. Duplicate deliveries add no names, so they need not be dropped."""
    return stripped_names(
        distinct_values(deliveries.filter(is_complete()), BALL_PLAYERS, "player_name")
    )


def player_dimension(deliveries: DataFrame) -> DataFrame:
    """Build ``dim_player``."""
    return assign_keys(player_names(deliveries), "player_id", "player_name")


def venue_dimension(matches: DataFrame) -> DataFrame:
    """Build ``dim_venue``: one row per raw venue name, with the city of its first match, even if null."""
    match_venues = first_matches(
        matches.select(LINE_NO, "id", col("venue").alias("venue_name"), "city")
    )
    venues = keep_first(
        match_venues.drop("id").dropna(subset="venue_name"), ["venue_name"], LINE_NO
    )
    return assign_keys(venues.select("venue_name", "city"), "venue_id", "venue_name")


def ball_dimensions(raw: RawTables) -> list[DataFrame]:
    """Concurrently build the player and team dimensions required by the fact table."""
    spark = raw.deliveries.sparkSession
    return run_concurrently(
        spark, lambda: player_dimension(raw.deliveries), lambda: team_dimension(raw)
    )


def margin_columns(strict: bool = True) -> dict[str, Column]:
    """Split a match's margin into ``win_by_runs`` and ``win_by_wickets`` according to its result type.

    A non-numeric margin becomes null. A fractional or out-of-range margin fails the job, or becomes null if not
    ``strict``.
    """

    def parse_margin(result_type: str) -> Column:
        margin = when(
            equals_ignore_case(col("result"), result_type),
            parse_number(col("result_margin")),
        )
        return (
            to_int_or_fail(margin, "result_margin")
            if strict
            else to_int_or_null(margin)
        )

    return {
        f"win_by_{result_type}": parse_margin(result_type)
        for result_type in ("runs", "wickets")
    }


def date_columns(date_pattern: str | None = None) -> dict[str, Column]:
    """Return a match's ``date`` and ``season`` columns. Season labels such as 2020/21 are unreliable, so the season
    is the year of the match date; both are null if the date cannot be parsed."""
    match_date = parse_date(col("date"), date_pattern)
    return {"date": match_date, "season": year(match_date)}


def match_dates(matches: DataFrame) -> DataFrame:
    """Return ``(match_id, date, season)`` from raw matches, a subset of ``dim_match`` that needs no lookups."""
    deduplicated = first_matches(matches.select(LINE_NO, "id", "date"))
    return deduplicated.select(col("id").alias("match_id"), *named(date_columns()))


def match_dimension(
    matches: DataFrame,
    teams: DataFrame,
    venues: DataFrame,
    strict: bool = True,
    date_pattern: str | None = None,
) -> DataFrame:
    """Build ``dim_match`` from match records whose team aliases are already resolved.

    Rows with a team or venue missing from the dimensions are kept, with a null foreign key.
    """
    matches = matches.withColumns(
        {"match_id": col("id"), **date_columns(date_pattern), **margin_columns(strict)}
    )
    key_columns = {team: f"{team}_id" for team in MATCH_TEAMS}
    with_team_keys = map_values(
        matches.drop("venue_id", *key_columns.values()),
        keys_by_name(teams),
        key_columns,
    )
    return map_values(
        with_team_keys, keys_by_name(venues), {"venue": "venue_id"}
    ).select(*TABLES["dim_match"].names)
