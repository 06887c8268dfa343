"""DuckDB SQL equivalents of the drill-down queries, used by the tests to verify the Spark results."""

from __future__ import annotations

from scorebox.analytics.sql import PHASE, RUNS, SIXES, WICKETS
from scorebox.functions.sql import (
    count,
    day,
    number,
    round_quotient,
    strip,
    total,
    to_exact_int,
)
from scorebox.model.sql import TRANSFORM_STEPS, margin, with_current_teams
from scorebox.quality.sql import DQ_REPORT

FIRST_MATCH_RECORDS = f"{TRANSFORM_STEPS} FROM first_matches"
COMPLETE_BALL_RECORDS = f"{TRANSFORM_STEPS} FROM complete"
DISTINCT_BALL_RECORDS = f"{TRANSFORM_STEPS} FROM unrepeated"
RENAMED_MATCH_TEAMS = f"""{TRANSFORM_STEPS}
    SELECT {with_current_teams('team1', 'team2', 'toss_winner', 'winner')}
    FROM (SELECT line_no, team1, team2, toss_winner, winner FROM matches)"""
BALL_RECORD_MEASURES = f"""{TRANSFORM_STEPS}
    SELECT line_no, match_id, inning, "over", ball, batsman_runs AS runs_scored, extra_runs, total_runs,
           is_wicket IS DISTINCT FROM 0 AS is_wicket, dismissal_kind AS wicket_type
    FROM deliveries"""
TEAM_SPELLINGS = f"""{TRANSFORM_STEPS}
    FROM (SELECT unnest([team1, team2]) AS spelling FROM matches
          UNION SELECT unnest([batting_team, bowling_team]) FROM deliveries)
    WHERE spelling IS NOT NULL"""
PLAYER_SPELLINGS = f"""{TRANSFORM_STEPS}
    SELECT spelling, nullif({strip('spelling')}, '') AS player_name
    FROM (SELECT DISTINCT unnest([batter, bowler]) AS spelling FROM deliveries) WHERE spelling IS NOT NULL"""
CITY_KEYS = f"""{TRANSFORM_STEPS}
    SELECT row_number() OVER (ORDER BY city_name) AS city_id, city_name
    FROM (SELECT DISTINCT {strip('city')} AS city_name FROM matches) WHERE city_name <> ''"""
FEED_PLAYER_KEYS = """
    SELECT event_id, batter, bowler, (SELECT min(player_id) FROM wh_player WHERE player_name = batter) AS batsman_id,
           (SELECT min(player_id) FROM wh_player WHERE player_name = bowler) AS bowler_id
    FROM ball_feed"""
RELOAD_IDS = "SELECT id, row_number() OVER (ORDER BY id) AS new_id FROM wh_fact"
RESULT_READINGS = f"""{TRANSFORM_STEPS}
    SELECT DISTINCT result, lower(result) = 'runs' AS by_runs, lower(result) = 'wickets' AS by_wickets
    FROM matches WHERE result IS NOT NULL"""
MARGIN_READINGS = f"{TRANSFORM_STEPS} SELECT line_no, result_margin, {number('result_margin')} AS margin FROM matches"
WHOLE_MARGINS = (
    f"SELECT *, {to_exact_int('margin')} AS whole_margin FROM ({MARGIN_READINGS})"
)
SPLIT_MARGINS = f"{TRANSFORM_STEPS} SELECT line_no, result, {margin('runs')}, {margin('wickets')} FROM matches"
DATE_READINGS = (
    f"{TRANSFORM_STEPS} SELECT line_no, date, {day('date')} AS day FROM matches"
)
SEASON_READINGS = f"""{TRANSFORM_STEPS}
    SELECT season AS label, year({day('date')})::INT AS year, count(*) AS n_rows FROM matches GROUP BY 1, 2"""
WICKET_FLAG_READINGS = """
    SELECT *, flag IS DISTINCT FROM 0 AS is_wicket
    FROM (SELECT is_wicket AS flag, count(*) AS n_rows FROM raw_deliveries GROUP BY 1)"""

MATCHES_OF_SEASON = "FROM wh_match WHERE season = 2024"
MATCHES_BY_DATE = "FROM wh_match ORDER BY date NULLS LAST, match_id"
TEAM_APPEARANCES = (
    "SELECT match_id, season, unnest([team1_id, team2_id]) AS team_id FROM wh_match"
)
COUNTED_BALLS = "FROM wh_fact SEMI JOIN wh_match USING (match_id)"
BALLS_WITH_SEASON = (
    "SELECT wh_fact.*, season FROM wh_fact JOIN wh_match USING (match_id)"
)
BALLS_WITH_BATTER = f"""
    SELECT id, season, player_name, runs_scored FROM ({BALLS_WITH_SEASON}) JOIN wh_player ON batsman_id = player_id"""
BALLS_BY_PHASE = f"SELECT {PHASE} AS phase, count(*) AS balls FROM wh_fact GROUP BY 1"
DISMISSAL_KINDS = (
    "SELECT DISTINCT wicket_type FROM wh_fact WHERE wicket_type IS NOT NULL"
)
STORED_RUNS = f"""
    SELECT {total('runs_scored')} AS runs_scored, {total('extra_runs')} AS extra_runs, {RUNS} AS total_runs
    FROM wh_fact"""
STORED_WICKETS_AND_SIXES = f"SELECT {WICKETS} AS wickets, {SIXES} AS sixes FROM wh_fact"
SEASON_SHARES = """
    SELECT season, count(*) AS matches, (sum(count(*)) OVER ())::BIGINT AS all_matches FROM wh_match GROUP BY season"""

_PLAYED_MATCH_TOTALS = "(SELECT match_id, sum(total_runs)::BIGINT AS runs FROM wh_fact GROUP BY 1) JOIN wh_match USING (match_id)"

HIGH_SCORING_MATCHES = f"""
    SELECT season, count(*) AS matches, {count('runs >= 320')} AS high_scoring FROM {_PLAYED_MATCH_TOTALS} GROUP BY season"""
RUNS_OF_EVERY_BATTER = f"SELECT player_name, sum(runs_scored)::BIGINT AS runs FROM ({BALLS_WITH_BATTER}) GROUP BY 1"
ECONOMY_OF_EVERY_BOWLER = f"""
    SELECT player_name, count(*) AS balls, sum(total_runs)::BIGINT AS runs, {round_quotient('6 * runs', 'balls', 2)} AS economy
    FROM ({COUNTED_BALLS}) JOIN wh_player ON bowler_id = player_id GROUP BY 1"""
BALLS_OF_EVERY_BOWLER = f"SELECT player_name, balls FROM ({ECONOMY_OF_EVERY_BOWLER})"
ECONOMY_OF_QUALIFIED_BOWLERS = f"FROM ({ECONOMY_OF_EVERY_BOWLER}) WHERE balls >= 500"
RECORD_OF_EVERY_TEAM = f"""
    SELECT *, (SELECT count(*) FROM ({TEAM_APPEARANCES}) WHERE team_id = t.team_id) AS games,
           (SELECT count(*) FROM wh_match WHERE winner_id = t.team_id) AS wins
    FROM wh_team t"""
MATCH_TOTALS_WITH_VENUE = f"SELECT match_id, venue_name, runs FROM {_PLAYED_MATCH_TOTALS} JOIN wh_venue USING (venue_id)"
AVERAGE_OF_EVERY_VENUE = f"""
    SELECT venue_name, count(*) AS matches, {round_quotient('sum(runs)', 'count(runs)', 0)} AS avg_runs
    FROM ({MATCH_TOTALS_WITH_VENUE}) GROUP BY 1"""
TOTALS_OF_EVERY_MATCH = f"""
    SELECT match_id, date, count(id) AS balls, {RUNS} AS runs, {WICKETS} AS wickets, {SIXES} AS sixes
    FROM wh_match LEFT JOIN wh_fact USING (match_id) GROUP BY 1, 2"""
MATCH_RUNS_PER_WICKET = f"SELECT match_id, runs / nullif(wickets, 0) AS average FROM ({TOTALS_OF_EVERY_MATCH})"
MATCH_RUN_RATES = f"SELECT match_id, {round_quotient('6 * runs', 'balls', 2)} AS run_rate FROM ({TOTALS_OF_EVERY_MATCH})"
HIGHEST_MATCH_TOTALS = f"""
    SELECT match_id, runs, (row_number() OVER (ORDER BY runs DESC NULLS FIRST, match_id))::INT AS place
    FROM {_PLAYED_MATCH_TOTALS} QUALIFY place <= 10"""
LOWEST_MATCH_TOTALS = f"""
    SELECT match_id, runs, (row_number() OVER (ORDER BY runs NULLS LAST, match_id))::INT AS place
    FROM {_PLAYED_MATCH_TOTALS} QUALIFY place <= 10"""

CHECK_FACT_NOT_EMPTY = f"FROM ({DQ_REPORT}) WHERE check_name = 'fact_not_empty'"
CHECK_MATCH_NOT_EMPTY = f"FROM ({DQ_REPORT}) WHERE check_name = 'match_not_empty'"
CHECK_TEAM_COUNT = f"FROM ({DQ_REPORT}) WHERE check_name = 'team_count'"
CHECK_ORPHAN_MATCH = f"FROM ({DQ_REPORT}) WHERE check_name = 'orphan_match'"
CHECK_ORPHAN_BATSMAN = f"FROM ({DQ_REPORT}) WHERE check_name = 'orphan_batsman'"
CHECK_NULL_BATSMAN = f"FROM ({DQ_REPORT}) WHERE check_name = 'null_batsman'"
CHECK_NULL_BOWLER = f"FROM ({DQ_REPORT}) WHERE check_name = 'null_bowler'"
CHECK_RUNS_RANGE = f"FROM ({DQ_REPORT}) WHERE check_name = 'runs_range'"
CHECK_SEASON_COUNT = f"FROM ({DQ_REPORT}) WHERE check_name = 'season_count'"
TABLE_SIZES = """
    SELECT 'dim_team' AS table_name, count(*) AS n_rows FROM wh_team
    UNION ALL SELECT 'dim_venue', count(*) FROM wh_venue UNION ALL SELECT 'dim_player', count(*) FROM wh_player
    UNION ALL SELECT 'dim_match', count(*) FROM wh_match UNION ALL SELECT 'fact_deliveries', count(*) FROM wh_fact"""
MATCH_COVERAGE = """
    SELECT count(DISTINCT season) AS seasons, count(DISTINCT date) AS playing_days, count(DISTINCT venue_id) AS venues
    FROM wh_match"""
ORPHAN_BALLS = "FROM wh_fact ANTI JOIN wh_match USING (match_id)"
BALLS_WITHOUT_PLAYER = "FROM wh_fact WHERE batsman_id IS NULL OR bowler_id IS NULL"
BALLS_WITH_IMPOSSIBLE_RUNS = "FROM wh_fact WHERE runs_scored NOT BETWEEN 0 AND 7"
