"""DuckDB SQL equivalents of the data quality reports, used by the tests to verify the Spark results."""

from __future__ import annotations

from scorebox.analytics.sql import INNINGS_TOTALS
from scorebox.functions.sql import MISSING_MARKERS_SQL, count, total

_BALL_KEY = 'match_id, inning, "over", ball'


def build_health_report_sql(team: str, player: str, match: str, fact: str) -> str:
    """Build the query that runs the nine health checks against the given tables."""
    return f"""
        SELECT 'fact_not_empty' AS check_name, count(*) AS value, count(*) > 0 AS passed FROM {fact}
        UNION ALL SELECT 'match_not_empty', count(*), count(*) > 0 FROM {match}
        UNION ALL SELECT 'team_count', count(*), count(*) = 15 FROM {team}
        UNION ALL SELECT 'season_count', count(DISTINCT season), count(DISTINCT season) = 17 FROM {match}
        UNION ALL SELECT 'orphan_match', count(*), count(*) = 0 FROM {fact} ANTI JOIN {match} USING (match_id)
        UNION ALL SELECT 'orphan_batsman', count(*), count(*) = 0
            FROM {fact} ANTI JOIN {player} ON batsman_id = player_id
        UNION ALL SELECT 'null_batsman', count(*), count(*) = 0 FROM {fact} WHERE batsman_id IS NULL
        UNION ALL SELECT 'null_bowler', count(*), count(*) = 0 FROM {fact} WHERE bowler_id IS NULL
        UNION ALL SELECT 'runs_range', count(*), count(*) = 0 FROM {fact} WHERE runs_scored NOT BETWEEN 0 AND 7"""


def _union_checks_sql(queries: list[str]) -> str:
    return f"SELECT *, value = 0 AS passed FROM ({' UNION ALL '.join(queries)})"


def _primary_key_check_sql(check_name: str, table: str, key: str) -> str:
    valid_key_count_sql = f"SELECT count(*) FROM (SELECT DISTINCT {key} FROM {table}) WHERE COLUMNS(*) IS NOT NULL"
    return f"SELECT '{check_name}' AS check_name, count(*) - ({valid_key_count_sql}) AS value FROM {table}"


def _not_null_check_sql(table: str, column: str) -> str:
    or_marker = (
        f"OR {column}::VARCHAR IN {MISSING_MARKERS_SQL}"
        if table.startswith("raw")
        else ""
    )
    return f"SELECT '{table}.{column}' AS check_name, count(*) AS value FROM {table} WHERE {column} IS NULL {or_marker}"


def _foreign_key_check_sql(table: str, column: str, parent: str) -> str:
    return f"""
        SELECT '{table}.{column}' AS check_name, count(c.{column}) AS value, count(DISTINCT c.{column}) AS missing_keys,
               {count(f'c.{column} IS NULL')} AS null_rows
        FROM {table} c ANTI JOIN wh_{parent} p ON c.{column} = p.{parent}_id"""


DQ_REPORT = build_health_report_sql("wh_team", "wh_player", "wh_match", "wh_fact")

DQ_PRIMARY_KEYS = _union_checks_sql(
    [
        *(
            _primary_key_check_sql(f"wh_{dim}", f"wh_{dim}", f"{dim}_id")
            for dim in ("team", "venue", "player", "match")
        ),
        *(
            _primary_key_check_sql(table, table, "id")
            for table in ("wh_fact", "raw_matches")
        ),
        *(
            _primary_key_check_sql(f"{table}_position", table, _BALL_KEY)
            for table in ("wh_fact", "raw_deliveries")
        ),
    ]
)

DQ_NOT_NULL = _union_checks_sql(
    [
        *(
            _not_null_check_sql(f"wh_{dim}", f"{dim}_name")
            for dim in ("team", "venue", "player")
        ),
        _not_null_check_sql("raw_matches", "id"),
        *(
            _not_null_check_sql("raw_deliveries", column)
            for column in ("match_id", "batter", "bowler")
        ),
    ]
)

DQ_FOREIGN_KEYS = _union_checks_sql(
    [
        *(
            _foreign_key_check_sql("wh_match", f"{role}_id", "team")
            for role in ("team1", "team2", "toss_winner", "winner")
        ),
        _foreign_key_check_sql("wh_match", "venue_id", "venue"),
        _foreign_key_check_sql("wh_fact", "match_id", "match"),
        *(
            _foreign_key_check_sql("wh_fact", f"{role}_id", "player")
            for role in ("batsman", "bowler")
        ),
        *(
            _foreign_key_check_sql("wh_fact", f"{role}_team_id", "team")
            for role in ("batting", "bowling")
        ),
    ]
)

DQ_CUSTOM_RULES = _union_checks_sql(
    [
        f"""SELECT season, '{check_name}' AS check_name, count(*) AS n_rows, {count(violation_condition)} AS value
        FROM wh_fact LEFT JOIN wh_match USING (match_id) GROUP BY season"""
        for check_name, violation_condition in {
            "total_adds_up": "total_runs::BIGINT - extra_runs <> runs_scored",
            "over_range": '"over" < 0 OR "over" > 19',
            "wicket_has_kind": "is_wicket AND wicket_type IS NULL",
            "teams_differ": "batting_team_id = bowling_team_id",
            "team_plays_match": "batting_team_id NOT IN (team1_id, team2_id)",
        }.items()
    ]
)

DQ_BALL_SEQUENCE = """
    SELECT match_id, inning, "over", last_ball, last_ball - len(seen) AS missing_balls,
           (SELECT min(n) FROM generate_series(1, last_ball) t(n)
            WHERE NOT list_contains(seen, n))::INT AS first_missing,
           n_rows - len(seen) AS repeated_balls
    FROM (SELECT match_id, inning, "over", max(ball) AS last_ball, list(DISTINCT ball) AS seen, count(*) AS n_rows
          FROM wh_fact WHERE match_id IS NOT NULL AND inning IS NOT NULL AND "over" IS NOT NULL AND ball >= 1
          GROUP BY 1, 2, 3)
    WHERE last_ball > len(seen) OR n_rows > len(seen)
"""

DQ_RESULT_RECONCILIATION = f"""
    WITH innings AS ({INNINGS_TOTALS})
    SELECT match_id, winner_id AS recorded_winner_id,
           CASE sign(a.runs - b.runs) WHEN 1 THEN a.batting_team_id WHEN -1 THEN b.batting_team_id END
               AS derived_winner_id,
           CASE lower(result) WHEN 'runs' THEN win_by_runs ELSE win_by_wickets END AS recorded_margin,
           CASE sign(a.runs - b.runs) WHEN 1 THEN a.runs - b.runs WHEN -1 THEN 10 - b.wickets END AS derived_margin
    FROM wh_match JOIN innings a USING (match_id) JOIN innings b USING (match_id)
    WHERE lower(result) IN ('runs', 'wickets') AND a.inning = 1 AND b.inning = 2
      AND (recorded_winner_id IS DISTINCT FROM derived_winner_id OR recorded_margin IS DISTINCT FROM derived_margin)
"""

DQ_INNINGS_LAWS = f"""
    FROM (SELECT match_id, inning, 'wickets' AS law, {count('is_wicket')} AS value, 10 AS allowed
          FROM wh_fact GROUP BY 1, 2
          UNION ALL SELECT match_id, inning, 'batters', count(DISTINCT batsman_id), 11 FROM wh_fact GROUP BY 1, 2
          UNION ALL SELECT match_id, inning, 'overs_per_bowler', max(overs), 4
          FROM (SELECT match_id, inning, count(DISTINCT "over") AS overs FROM wh_fact WHERE bowler_id IS NOT NULL
                GROUP BY match_id, inning, bowler_id) GROUP BY 1, 2)
    WHERE value > allowed AND match_id IS NOT NULL AND inning IS NOT NULL
"""

DQ_FEED_DELAYS = f"""
    SELECT received_at::DATE AS received_date, count(*) AS n_events, {count('delay IS NULL')} AS undated,
           {count('delay < 0')} AS early, {count('delay BETWEEN 0 AND 60')} AS within_minute,
           {count('delay > 60 AND delay <= 3600')} AS within_hour, {count('delay > 3600')} AS later,
           max(delay) AS slowest_seconds
    FROM (SELECT DISTINCT event_id, received_at, epoch(received_at - bowled_at) AS delay FROM ball_feed) GROUP BY 1
"""

DQ_FEED_AGAINST_FACT = f"""
    WITH current_balls AS (
        SELECT {_BALL_KEY}, arg_max_null(total_runs, event_id) AS fed FROM ball_feed
        WHERE COLUMNS('^(match_id|inning|over|ball|batter|bowler)$') IS NOT NULL GROUP BY ALL),
    kept AS (SELECT {_BALL_KEY}, count(*) AS copies, {total('total_runs')} AS runs FROM wh_fact GROUP BY ALL)
    SELECT match_id, {count('copies IS NULL')} AS new_balls, count(copies) AS known_balls,
           {total('copies - 1')} AS repeats_removed, {count('coalesce(fed, 0) <> runs')} AS rescored_balls,
           {total('fed')} - {total('runs')} AS run_change
    FROM current_balls LEFT JOIN kept USING ({_BALL_KEY}) GROUP BY 1
"""
