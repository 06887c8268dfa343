"""DuckDB SQL reference implementation of the transform and its audits, used by tests to verify the Spark results."""

from __future__ import annotations

from scorebox.functions.sql import (
    MISSING_MARKERS_SQL,
    count,
    day,
    number,
    resolve_team_alias,
    strip,
    to_exact_int,
)

MATCH_TEXT_COLUMNS = (
    "season",
    "city",
    "date",
    "team1",
    "team2",
    "toss_winner",
    "winner",
    "result",
    "result_margin",
    "venue",
    "toss_decision",
    "note",
)
BALL_NUMERIC_COLUMNS = (
    "match_id",
    "inning",
    '"over"',
    "ball",
    "batsman_runs",
    "extra_runs",
    "total_runs",
    "is_wicket",
)
BALL_TEXT_COLUMNS = (
    "batter",
    "bowler",
    "batting_team",
    "bowling_team",
    "dismissal_kind",
    "non_striker",
    "extras_type",
    "note",
)
BALL_COLUMNS = ", ".join(BALL_NUMERIC_COLUMNS + BALL_TEXT_COLUMNS)


def _nullify_markers(table: str, text_columns: tuple[str, ...]) -> str:
    replacements = ", ".join(
        f"CASE WHEN {name} NOT IN {MISSING_MARKERS_SQL} THEN {name} END AS {name}"
        for name in text_columns
    )
    return f"SELECT * REPLACE ({replacements}) FROM {table}"


def with_current_teams(*team_columns: str) -> str:
    """Return a select list of all columns, with team aliases resolved in ``team_columns``."""
    return (
        "* REPLACE ("
        + ", ".join(f"{resolve_team_alias(team)} AS {team}" for team in team_columns)
        + ")"
    )


def margin(result_type: str) -> str:
    """Return a SQL expression for a match's margin, null unless its result is ``result_type``."""
    return f"CASE WHEN lower(result) = '{result_type}' THEN {to_exact_int(number('result_margin'))} END AS win_by_{result_type}"


def match_rows(source: str, teams: str, venues: str) -> str:
    """Return a query that transforms match records into match dimension rows."""
    team_keys = ", ".join(
        f"(SELECT min(team_id) FROM {teams} WHERE team_name = {team}) AS {team}_id"
        for team in ("team1", "team2", "toss_winner", "winner")
    )
    return f"""
        SELECT id AS match_id, year({day('r.date')})::INT AS season, {day('r.date')} AS date, city, {team_keys},
               (SELECT min(venue_id) FROM {venues} WHERE venue_name = venue) AS venue_id,
               result, {margin('runs')}, {margin('wickets')}
        FROM (SELECT {with_current_teams('team1', 'team2', 'toss_winner', 'winner')} FROM {source}) r"""


def fact_rows(
    source: str, row_id: str, players: str, teams: str, missing_wicket: str = "true"
) -> str:
    """Return a query that transforms delivery records into fact table rows."""
    return f"""
        SELECT {row_id} AS id, match_id, inning, "over", ball,
               (SELECT min(player_id) FROM {players} WHERE player_name = batter) AS batsman_id,
               (SELECT min(player_id) FROM {players} WHERE player_name = bowler) AS bowler_id,
               (SELECT min(team_id) FROM {teams} WHERE team_name = batting_team) AS batting_team_id,
               (SELECT min(team_id) FROM {teams} WHERE team_name = bowling_team) AS bowling_team_id,
               batsman_runs AS runs_scored, extra_runs, total_runs,
               coalesce(is_wicket <> 0, {missing_wicket}) AS is_wicket, dismissal_kind AS wicket_type
        FROM (SELECT {with_current_teams('batting_team', 'bowling_team')} FROM {source})"""


IN_SOURCE_ORDER = "row_number() OVER (ORDER BY line_no)"

TRANSFORM_STEPS = f"""
    WITH matches AS ({_nullify_markers('raw_matches', MATCH_TEXT_COLUMNS)}),
    deliveries AS ({_nullify_markers('raw_deliveries', BALL_TEXT_COLUMNS)}),
    first_matches AS (FROM matches QUALIFY line_no = min(line_no) OVER (PARTITION BY id)),
    complete AS (FROM deliveries WHERE match_id IS NOT NULL AND batter IS NOT NULL AND bowler IS NOT NULL),
    unrepeated AS (FROM complete QUALIFY line_no = min(line_no) OVER (PARTITION BY {BALL_COLUMNS})),
    loadable AS (FROM unrepeated WHERE match_id IN (SELECT id FROM matches)),
    sides AS (
        SELECT unnest([team1, team2]) AS side FROM first_matches
        UNION SELECT unnest([batting_team, bowling_team]) FROM complete),
    dim_team AS (
        SELECT row_number() OVER (ORDER BY team_name) AS team_id, team_name
        FROM (SELECT DISTINCT {strip(resolve_team_alias('side'))} AS team_name FROM sides) WHERE team_name <> ''),
    dim_player AS (
        SELECT row_number() OVER (ORDER BY player_name) AS player_id, player_name
        FROM (SELECT DISTINCT {strip('unnest([batter, bowler])')} AS player_name FROM complete)
        WHERE player_name <> ''),
    dim_venue AS (
        SELECT row_number() OVER (ORDER BY venue) AS venue_id, venue AS venue_name, arg_min_null(city, line_no) AS city
        FROM first_matches WHERE venue IS NOT NULL GROUP BY venue),
    dim_match AS ({match_rows('first_matches', 'dim_team', 'dim_venue')}),
    fact_deliveries AS ({fact_rows('loadable', IN_SOURCE_ORDER, 'dim_player', 'dim_team')})
"""

CLEAN_MATCHES = f"""{TRANSFORM_STEPS}
    SELECT {with_current_teams('team1', 'team2', 'toss_winner', 'winner')} FROM first_matches"""
CLEAN_DELIVERIES = f"{TRANSFORM_STEPS} SELECT {with_current_teams('batting_team', 'bowling_team')} FROM unrepeated"
DIM_TEAM = f"{TRANSFORM_STEPS} FROM dim_team"
DIM_PLAYER = f"{TRANSFORM_STEPS} FROM dim_player"
DIM_VENUE = f"{TRANSFORM_STEPS} FROM dim_venue"
DIM_MATCH = f"{TRANSFORM_STEPS} FROM dim_match"
FACT_DELIVERIES = f"{TRANSFORM_STEPS} FROM fact_deliveries"

AUDIT_ROW_COUNTS = f"""{TRANSFORM_STEPS}
    SELECT 'matches_read' AS stage, count(*) AS n_rows FROM matches
    UNION ALL SELECT 'dim_match', count(*) FROM first_matches
    UNION ALL SELECT 'deliveries_read', count(*) FROM deliveries
    UNION ALL SELECT 'deliveries_complete', count(*) FROM complete
    UNION ALL SELECT 'deliveries_distinct', count(*) FROM unrepeated
    UNION ALL SELECT 'fact_deliveries', count(*) FROM loadable
"""

UNRESOLVED_LOOKUPS = f"""{TRANSFORM_STEPS},
    team_uses AS (
        SELECT column_name, raw_value, count(*) AS n_rows FROM (
            UNPIVOT (SELECT team1, team2, toss_winner, winner FROM first_matches
                     UNION ALL BY NAME SELECT batting_team, bowling_team FROM loadable)
            ON COLUMNS(*) INTO NAME column_name VALUE raw_value) GROUP BY ALL),
    player_uses AS (
        SELECT column_name, raw_value, count(*) AS n_rows FROM (
            UNPIVOT (SELECT batter, bowler FROM loadable) ON COLUMNS(*) INTO NAME column_name VALUE raw_value)
        GROUP BY ALL)
    SELECT *, {resolve_team_alias(strip('raw_value'))} IN (SELECT team_name FROM dim_team) AS repairable
    FROM team_uses WHERE {resolve_team_alias('raw_value')} NOT IN (SELECT team_name FROM dim_team)
    UNION ALL
    SELECT *, {strip('raw_value')} IN (SELECT player_name FROM dim_player)
    FROM player_uses WHERE raw_value NOT IN (SELECT player_name FROM dim_player)
"""

_DIFFERING_COLUMNS = ", ".join(
    f"CASE WHEN count(DISTINCT [{name}]) > 1 THEN '{name}' END"
    for name in MATCH_TEXT_COLUMNS
)

CONFLICTING_MATCH_ROWS = f"""{TRANSFORM_STEPS}
    SELECT id AS match_id, count(*) AS n_rows, count(DISTINCT [{', '.join(MATCH_TEXT_COLUMNS)}]) AS n_versions,
           min(line_no) AS kept_line_no, concat_ws(',', {_DIFFERING_COLUMNS}) AS differing
    FROM matches WHERE id IS NOT NULL GROUP BY id HAVING n_versions > 1
"""


def _column_profile(table: str, name: str, is_text: bool) -> str:
    text = f"{name}::VARCHAR"
    is_present = f"{text} NOT IN {MISSING_MARKERS_SQL}"
    label = name.strip('"')
    return f"""
        SELECT '{table}' AS table_name, '{label}' AS column_name, count(*) AS n_rows,
               {count(f'{name} IS NULL')} AS n_null, {count(f'{text} IN {MISSING_MARKERS_SQL}')} AS n_marker,
               count(DISTINCT {name}) FILTER ({is_present}) AS n_distinct,
               {count(f'{is_present} AND {strip(text)} <> {text}')} AS n_padded,
               (max(length({text})) FILTER ({is_present} AND {is_text}))::INT AS max_length
        FROM {table}"""


RAW_COLUMN_PROFILE = " UNION ALL ".join(
    [
        *(
            _column_profile("raw_matches", name, name != "id")
            for name in ("id", *MATCH_TEXT_COLUMNS)
        ),
        *(
            _column_profile("raw_deliveries", name, name in BALL_TEXT_COLUMNS)
            for name in BALL_NUMERIC_COLUMNS + BALL_TEXT_COLUMNS
        ),
    ]
)
