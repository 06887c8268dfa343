"""DuckDB reference queries for the ETL jobs' expected output, which the tests compare with the Spark results."""

from __future__ import annotations

from scorebox.analytics.sql import PANELS, WICKETS
from scorebox.drilldown.sql import TABLE_SIZES
from scorebox.functions.sql import count, strip, total
from scorebox.model.sql import BALL_COLUMNS, IN_SOURCE_ORDER, TRANSFORM_STEPS, fact_rows

DASHBOARD_REFRESH = PANELS
STAGE_AS_CSV = TABLE_SIZES
COPY_TO_CATALOG = TABLE_SIZES

RESTAGED_MATCH_SHEETS = f"""
    SELECT m.*, venue_name, team_name AS winner_name, count(id) AS balls, {WICKETS} AS wickets,
           count(DISTINCT player_id) AS known_batters
    FROM wh_match m LEFT JOIN wh_venue v ON m.venue_id = v.venue_id LEFT JOIN wh_team ON winner_id = team_id
    LEFT JOIN wh_fact f ON m.match_id = f.match_id LEFT JOIN wh_player ON batsman_id = player_id GROUP BY ALL
"""

EXPORT_FLAT_DELIVERIES = """
    SELECT id, f.match_id, season, date, m.city, venue_name AS venue, won.team_name AS winner, inning, "over", ball,
           bat.player_name AS batter, bowl.player_name AS bowler, batting.team_name AS batting_team,
           bowling.team_name AS bowling_team, runs_scored, extra_runs, total_runs, is_wicket, wicket_type
    FROM wh_fact f LEFT JOIN wh_match m USING (match_id) LEFT JOIN wh_venue USING (venue_id)
    LEFT JOIN wh_team won ON winner_id = won.team_id
    LEFT JOIN wh_player bat ON batsman_id = bat.player_id LEFT JOIN wh_player bowl ON bowler_id = bowl.player_id
    LEFT JOIN wh_team batting ON batting_team_id = batting.team_id
    LEFT JOIN wh_team bowling ON bowling_team_id = bowling.team_id
"""

QUARANTINE_DELIVERIES = f"""{TRANSFORM_STEPS}
    SELECT line_no, match_id,
           CASE WHEN match_id IS NULL THEN 'no_match_id' WHEN batter IS NULL THEN 'no_batter'
                WHEN bowler IS NULL THEN 'no_bowler' WHEN line_no > original THEN 'repeat' ELSE 'orphan' END AS reason,
           CASE WHEN reason = 'repeat' THEN original END AS first_line_no
    FROM (SELECT *, min(line_no) OVER (PARTITION BY {BALL_COLUMNS}) AS original FROM deliveries)
    ANTI JOIN loadable USING (line_no)
"""

_STRIPPED = ", ".join(
    f"{strip(name)} AS {name}"
    for name in ("batter", "bowler", "batting_team", "bowling_team")
)

FACT_DELIVERIES_REPAIRED = f"""{TRANSFORM_STEPS},
    tidy AS (SELECT * REPLACE ({_STRIPPED}) FROM loadable),
    usable AS (
        FROM tidy WHERE batter IN (SELECT player_name FROM dim_player)
        AND bowler IN (SELECT player_name FROM dim_player)
        AND coalesce(batsman_runs, 0) BETWEEN 0 AND 7)
    {fact_rows('usable', IN_SOURCE_ORDER, 'dim_player', 'dim_team', missing_wicket='false')}
"""

MATCH_RESULT_HISTORY = """
    WITH openers AS (
        FROM (SELECT DISTINCT *, [winner, result, result_margin] AS outcome FROM match_updates WHERE id IS NOT NULL)
        QUALIFY outcome IS DISTINCT FROM lag(outcome) OVER (PARTITION BY id ORDER BY update_id))
    SELECT id AS match_id, (row_number() OVER sent)::INT AS version, update_id, winner, result, result_margin,
           changed_at AS valid_from, lead(changed_at) OVER sent AS valid_to,
           lead(update_id) OVER sent IS NULL AS is_current
    FROM openers WINDOW sent AS (PARTITION BY id ORDER BY update_id)
"""

REFRESH_ONE_SEASON = f"""
    SELECT season, count(*) AS balls,
           {total('coalesce(CASE WHEN season = 2024 THEN runs_scored + extra_runs END, total_runs)')} AS runs,
           {count('runs_scored NOT BETWEEN 0 AND 7')} AS out_of_range
    FROM wh_fact LEFT JOIN wh_match USING (match_id)
    WHERE (season = 2024 AND runs_scored NOT BETWEEN 0 AND 7) IS NOT TRUE GROUP BY season
"""
