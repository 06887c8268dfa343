"""Schemas for the raw files, the feeds and the five warehouse tables, plus the tables' key constraints."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

LONG = LongType()
INT = IntegerType()
TEXT = StringType()
DATE = DateType()
FLAG = BooleanType()
CLOCK = TimestampNTZType()


def _build_schema(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


# A raw record's position in its source file. "First" always means the smallest value of this column.
LINE_NO = "line_no"

# The natural key of a delivery. Duplicates and corrections share the same key.
BALL_KEY = ("match_id", "inning", "over", "ball")

# Required columns of the raw files. Extra columns are kept as strings.
RAW_MATCHES = _build_schema(
    id=LONG,
    season=TEXT,
    city=TEXT,
    date=TEXT,
    team1=TEXT,
    team2=TEXT,
    toss_winner=TEXT,
    winner=TEXT,
    result=TEXT,
    result_margin=TEXT,
    venue=TEXT,
)
RAW_DELIVERIES = _build_schema(
    match_id=LONG,
    inning=INT,
    over=INT,
    ball=INT,
    batter=TEXT,
    bowler=TEXT,
    batting_team=TEXT,
    bowling_team=TEXT,
    batsman_runs=INT,
    extra_runs=INT,
    total_runs=INT,
    is_wicket=INT,
    dismissal_kind=TEXT,
)
TEAM_ALIASES = _build_schema(old_name=TEXT, new_name=TEXT)

# The feeds extend the raw schemas with a sequence id (increasing in send order) and two UTC timestamps.
MATCH_UPDATES = StructType(
    [*_build_schema(update_id=LONG, changed_at=CLOCK, received_at=CLOCK), *RAW_MATCHES]
)
BALL_FEED = StructType(
    [*_build_schema(event_id=LONG, bowled_at=CLOCK, received_at=CLOCK), *RAW_DELIVERIES]
)

# The warehouse tables, parents first. The first column of each is its primary key.
TABLES = {
    "dim_team": _build_schema(team_id=LONG, team_name=TEXT),
    "dim_venue": _build_schema(venue_id=LONG, venue_name=TEXT, city=TEXT),
    "dim_player": _build_schema(player_id=LONG, player_name=TEXT),
    "dim_match": _build_schema(
        match_id=LONG,
        season=INT,
        date=DATE,
        city=TEXT,
        team1_id=LONG,
        team2_id=LONG,
        toss_winner_id=LONG,
        winner_id=LONG,
        venue_id=LONG,
        result=TEXT,
        win_by_runs=INT,
        win_by_wickets=INT,
    ),
    "fact_deliveries": _build_schema(
        id=LONG,
        match_id=LONG,
        inning=INT,
        over=INT,
        ball=INT,
        batsman_id=LONG,
        bowler_id=LONG,
        batting_team_id=LONG,
        bowling_team_id=LONG,
        runs_scored=INT,
        extra_runs=INT,
        total_runs=INT,
        is_wicket=FLAG,
        wicket_type=TEXT,
    ),
}
PRIMARY_KEYS = {table: schema.names[0] for table, schema in TABLES.items()}
REQUIRED_NAME_COLUMNS = {
    "dim_team": "team_name",
    "dim_venue": "venue_name",
    "dim_player": "player_name",
}


class ForeignKey(NamedTuple):
    """A column whose non-null values must be primary keys of the parent table."""

    table: str
    column: str
    parent: str


FOREIGN_KEYS = (
    ForeignKey("dim_match", "team1_id", "dim_team"),
    ForeignKey("dim_match", "team2_id", "dim_team"),
    ForeignKey("dim_match", "toss_winner_id", "dim_team"),
    ForeignKey("dim_match", "winner_id", "dim_team"),
    ForeignKey("dim_match", "venue_id", "dim_venue"),
    ForeignKey("fact_deliveries", "match_id", "dim_match"),
    ForeignKey("fact_deliveries", "batsman_id", "dim_player"),
    ForeignKey("fact_deliveries", "bowler_id", "dim_player"),
    ForeignKey("fact_deliveries", "batting_team_id", "dim_team"),
    ForeignKey("fact_deliveries", "bowling_team_id", "dim_team"),
)


@dataclass(frozen=True)
class RawTables:
    """One league's source records, with missing values as nulls, and its ``(old_name, new_name)`` team aliases."""

    matches: DataFrame
    deliveries: DataFrame
    aliases: DataFrame


@dataclass(frozen=True)
class StarSchema:
    """The five warehouse tables, grouped because surrogate keys are only consistent within one set of tables."""

    team: DataFrame
    venue: DataFrame
    player: DataFrame
    match: DataFrame
    fact: DataFrame

    @classmethod
    def of(cls, load_table: Callable[[str], DataFrame]) -> StarSchema:
        """Build a star schema by calling ``load_table`` with each warehouse table name."""
        return cls(*map(load_table, TABLES))

    def tables(self) -> dict[str, DataFrame]:
        """Return the DataFrames keyed by warehouse table name, parents first."""
        return dict(
            zip(TABLES, (self.team, self.venue, self.player, self.match, self.fact))
        )
