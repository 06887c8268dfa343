"""DuckDB SQL equivalents of the dashboard and report queries, used in tests to verify the Spark results."""

from __future__ import annotations

from scorebox.functions.sql import count, round_quotient, strip, total
from scorebox.model.sql import TRANSFORM_STEPS

RUNS = total("total_runs")
BAT_RUNS = total("runs_scored")
WICKETS = count("is_wicket")
FOURS = count("runs_scored = 4")
SIXES = count("runs_scored = 6")

_ALL_SEASONS_MATCHES = "(SELECT * REPLACE (0 AS season) FROM wh_match)"
_PER_SEASON_MATCHES = "(FROM wh_match WHERE season IS NOT NULL)"


def _build_rank_sql(order_by: str) -> str:
    return (
        f"(row_number() OVER (PARTITION BY season ORDER BY {order_by}))::INT AS place"
    )


def _build_top_run_scorers_sql(matches_sql: str) -> str:
    return f"""
        SELECT season, {_build_rank_sql('runs DESC NULLS FIRST, player_name')}, player_name, runs
        FROM (SELECT season, player_name, sum(runs_scored)::BIGINT AS runs
              FROM wh_fact JOIN {matches_sql} USING (match_id) JOIN wh_player ON batsman_id = player_id GROUP BY ALL)
        QUALIFY place <= 10"""


def _build_bowling_economy_sql(matches_sql: str, min_balls: int) -> str:
    return f"""
        SELECT season, {_build_rank_sql('economy NULLS LAST, player_name')}, player_name, economy, balls
        FROM (SELECT season, player_name, {round_quotient('6 * sum(total_runs)', 'count(*)', 2)} AS economy, count(*) AS balls
              FROM wh_fact JOIN {matches_sql} USING (match_id) JOIN wh_player ON bowler_id = player_id GROUP BY 1, 2)
        WHERE balls >= {min_balls} QUALIFY place <= 10"""


def _build_team_win_pct_sql(matches_sql: str) -> str:
    return f"""
        SELECT season, {_build_rank_sql('win_pct DESC, team_name, team_id')}, team_name, win_pct, games
        FROM (SELECT season, team_id, team_name, {count('team1_id = team_id')} + {count('team2_id = team_id')} AS games,
                     {round_quotient('100 * ' + count('winner_id = team_id'), 'games', 1)} AS win_pct
              FROM {matches_sql} JOIN wh_team ON team_id IN (team1_id, team2_id, winner_id) GROUP BY 1, 2, 3)
        WHERE games >= 5"""


def _build_venue_scoring_sql(matches_sql: str) -> str:
    return f"""
        SELECT season, {_build_rank_sql('avg_runs DESC NULLS FIRST, venue_name')}, venue_name, avg_runs
        FROM (SELECT season, venue_name, {round_quotient('sum(runs)', 'count(runs)', 0)} AS avg_runs
              FROM (SELECT match_id, sum(total_runs) AS runs FROM wh_fact GROUP BY 1)
              JOIN {matches_sql} USING (match_id) JOIN wh_venue USING (venue_id) GROUP BY 1, 2 HAVING count(*) >= 5)
        QUALIFY place <= 12"""


SEASONS = f"SELECT season, (row_number() OVER (ORDER BY season))::INT AS place FROM {_PER_SEASON_MATCHES} GROUP BY season"

_KPI_AGGREGATES = f"count(DISTINCT match_id) AS matches, {RUNS} AS runs, {WICKETS} AS wickets, {SIXES} AS sixes"
KPIS = f"SELECT {_KPI_AGGREGATES} FROM wh_match LEFT JOIN wh_fact USING (match_id)"
KPIS_SEASON = f"SELECT season, {_KPI_AGGREGATES} FROM {_PER_SEASON_MATCHES} LEFT JOIN wh_fact USING (match_id) GROUP BY season"
TOP_RUN_SCORERS = f"SELECT * EXCLUDE (season) FROM ({_build_top_run_scorers_sql(_ALL_SEASONS_MATCHES)})"
TOP_RUN_SCORERS_SEASON = _build_top_run_scorers_sql(_PER_SEASON_MATCHES)
BOWLING_ECONOMY = f"SELECT * EXCLUDE (season) FROM ({_build_bowling_economy_sql(_ALL_SEASONS_MATCHES, 500)})"
BOWLING_ECONOMY_SEASON = _build_bowling_economy_sql(_PER_SEASON_MATCHES, 120)
TEAM_WIN_PCT = (
    f"SELECT * EXCLUDE (season) FROM ({_build_team_win_pct_sql(_ALL_SEASONS_MATCHES)})"
)
TEAM_WIN_PCT_SEASON = _build_team_win_pct_sql(_PER_SEASON_MATCHES)
VENUE_SCORING = (
    f"SELECT * EXCLUDE (season) FROM ({_build_venue_scoring_sql(_ALL_SEASONS_MATCHES)})"
)
VENUE_SCORING_SEASON = _build_venue_scoring_sql(_PER_SEASON_MATCHES)


def _union_scopes(all_seasons_sql: str, per_season_sql: str) -> str:
    return f"""(SELECT 'All' AS scope, * FROM ({all_seasons_sql})
                UNION ALL SELECT season::VARCHAR, * EXCLUDE (season) FROM ({per_season_sql}))"""


_KPI_LABELS = "unnest([1, 2, 3, 4]) AS place, unnest(['matches', 'runs', 'wickets', 'sixes']) AS label"

PANELS = f"""
    SELECT scope, 'kpis' AS panel, {_KPI_LABELS}, unnest([matches, runs, wickets, sixes])::DOUBLE AS value,
           NULL::BIGINT AS sample_size
    FROM {_union_scopes(KPIS, KPIS_SEASON)}
    UNION ALL SELECT scope, 'top_run_scorers', place, player_name, runs, NULL
    FROM {_union_scopes(TOP_RUN_SCORERS, TOP_RUN_SCORERS_SEASON)}
    UNION ALL SELECT scope, 'bowling_economy', place, player_name, economy, balls
    FROM {_union_scopes(BOWLING_ECONOMY, BOWLING_ECONOMY_SEASON)}
    UNION ALL SELECT scope, 'team_win_pct', place, team_name, win_pct, games
    FROM {_union_scopes(TEAM_WIN_PCT, TEAM_WIN_PCT_SEASON)}
    UNION ALL SELECT scope, 'venue_scoring', place, venue_name, avg_runs, NULL
    FROM {_union_scopes(VENUE_SCORING, VENUE_SCORING_SEASON)}
"""

DASHBOARD_ONE_SEASON = f"""
    SELECT * EXCLUDE (scope) FROM ({PANELS}) WHERE scope = '2024'
    UNION ALL SELECT 'kpis', {_KPI_LABELS}, 0, NULL WHERE NOT EXISTS (FROM wh_match WHERE season = 2024)
"""

RAW_TO_DASHBOARD = f"""{TRANSFORM_STEPS}
    SELECT CASE WHEN grouping(season) = 1 THEN 'All' ELSE season::VARCHAR END AS scope,
           count(DISTINCT [m.match_id]) AS matches, {RUNS} AS runs, {WICKETS} AS wickets, {SIXES} AS sixes
    FROM dim_match m LEFT JOIN fact_deliveries USING (match_id) GROUP BY ROLLUP (season) HAVING scope IS NOT NULL
"""

INNINGS_TOTALS = f"""
    SELECT match_id, inning, min(batting_team_id) AS batting_team_id, count(*) AS balls, {RUNS} AS runs,
           {total('extra_runs')} AS extras, {WICKETS} AS wickets, {FOURS} AS fours, {SIXES} AS sixes,
           6 * runs / balls AS run_rate
    FROM wh_fact WHERE match_id IS NOT NULL AND inning IS NOT NULL GROUP BY 1, 2
"""

RUN_PROGRESSION = f"""
    WITH overs AS (
        SELECT match_id, inning, "over", {RUNS} AS runs, {WICKETS} AS wickets
        FROM wh_fact WHERE match_id IS NOT NULL AND inning IS NOT NULL AND "over" IS NOT NULL GROUP BY 1, 2, 3),
    course AS (
        SELECT *, (sum(runs) OVER so_far)::BIGINT AS runs_so_far, (sum(wickets) OVER so_far)::BIGINT AS wickets_so_far
        FROM overs WINDOW so_far AS (PARTITION BY match_id, inning ORDER BY "over"))
    SELECT *, CASE WHEN inning = 2 THEN 1 - runs_so_far + (
        SELECT arg_max(runs_so_far, "over") FROM course WHERE match_id = c.match_id AND inning = 1) END AS runs_needed
    FROM course c
"""

PARTNERSHIPS = f"""
    SELECT match_id, inning, stand::INT AS stand, count(*) AS balls, {RUNS} AS runs,
           min("over") AS first_over, max("over") AS last_over,
           (sum({RUNS}) OVER (PARTITION BY match_id, inning ORDER BY b.stand))::BIGINT AS score_at_end,
           last(is_wicket ORDER BY "over", ball, id) IS TRUE AS broken
    FROM (SELECT *, 1 + {WICKETS} OVER (PARTITION BY match_id, inning ORDER BY "over", ball, id
                                        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS stand
          FROM wh_fact WHERE match_id IS NOT NULL AND inning IS NOT NULL AND "over" IS NOT NULL AND ball IS NOT NULL) b
    GROUP BY match_id, inning, b.stand
"""

BATTING_CAREERS = f"""
    SELECT player_id, player_name, count(*) AS innings, {total('faced')} AS balls, {total('score')} AS runs,
           max(score) AS high_score, {count('score BETWEEN 50 AND 99')} AS fifties, {count('score >= 100')} AS hundreds,
           {total('n4')} AS fours, {total('n6')} AS sixes, 100 * runs / balls AS strike_rate
    FROM (SELECT batsman_id, count(*) AS faced, {BAT_RUNS} AS score, {FOURS} AS n4, {SIXES} AS n6
          FROM wh_fact WHERE match_id IS NOT NULL AND inning IS NOT NULL GROUP BY batsman_id, match_id, inning)
    JOIN wh_player ON batsman_id = player_id GROUP BY 1, 2
"""

BOWLING_CAREERS = f"""
    SELECT player_id, player_name, {total('bowled')} AS balls, {total('conceded')} AS runs, {total('taken')} AS wickets,
           {total('dots')} AS dot_balls, 6 * runs / balls AS economy, runs / nullif(wickets, 0) AS runs_per_wicket,
           max(taken) AS best_wickets, first(conceded ORDER BY taken DESC, conceded) AS best_runs
    FROM (SELECT bowler_id, count(*) AS bowled, {RUNS} AS conceded, {WICKETS} AS taken,
                 {count('total_runs = 0')} AS dots
          FROM wh_fact WHERE match_id IS NOT NULL AND inning IS NOT NULL GROUP BY bowler_id, match_id, inning)
    JOIN wh_player ON bowler_id = player_id GROUP BY 1, 2
"""

BATTER_VS_BOWLER = f"""
    SELECT *, 100 * runs / balls AS strike_rate, 100 * sum(runs) OVER own / sum(balls) OVER own AS usual_strike_rate
    FROM (SELECT batsman_id, bowler_id, count(DISTINCT match_id) AS matches, count(*) AS balls, {BAT_RUNS} AS runs,
                 {WICKETS} AS wickets
          FROM wh_fact WHERE batsman_id IS NOT NULL AND bowler_id IS NOT NULL GROUP BY 1, 2)
    WINDOW own AS (PARTITION BY batsman_id)
"""

BATTER_FORM = f"""
    SELECT batsman_id, match_id, date, row_number() OVER career AS match_no, runs,
           (sum(runs) OVER career)::BIGINT AS career_runs, avg(runs) OVER (career ROWS 4 PRECEDING) AS last5_average,
           (sum(runs) OVER (PARTITION BY batsman_id ORDER BY date RANGE INTERVAL 364 DAYS PRECEDING))::BIGINT
               AS runs_365_days
    FROM (SELECT batsman_id, match_id, date, {BAT_RUNS} AS runs FROM wh_fact JOIN wh_match USING (match_id)
          WHERE batsman_id IS NOT NULL AND date IS NOT NULL GROUP BY 1, 2, 3)
    WINDOW career AS (PARTITION BY batsman_id ORDER BY date, match_id)
"""

OFFICIAL_ECONOMY = f"""{TRANSFORM_STEPS}
    SELECT player_name, count(*) AS balls, {count('NOT illegal')} AS legal_balls, 6 * {RUNS} / balls AS simple_economy,
           6 * ({total('batsman_runs')} + {total('extra_runs * illegal::INT')}) / nullif(legal_balls, 0)
               AS official_economy
    FROM (SELECT *, {strip('bowler')} AS player_name, (extras_type IN ('wides', 'noballs')) IS TRUE AS illegal
          FROM loadable)
    WHERE player_name <> '' GROUP BY 1 HAVING balls >= 500
"""

_TEAM_MATCH_CTES = """
    fixtures AS (FROM wh_match WHERE team1_id <> team2_id
                 AND team1_id IN (SELECT team_id FROM wh_team) AND team2_id IN (SELECT team_id FROM wh_team)),
    sides AS (SELECT *, unnest([team1_id, team2_id]) AS team_id, unnest([team2_id, team1_id]) AS opponent_id
              FROM fixtures)
"""

HEAD_TO_HEAD = f"""
    WITH {_TEAM_MATCH_CTES}
    SELECT team_id, opponent_id, count(*) AS games, {count('winner_id = team_id')} AS wins,
           {count('winner_id = opponent_id')} AS losses, games - wins - losses AS undecided,
           max(win_by_runs) FILTER (winner_id = team_id) AS best_by_runs,
           max(win_by_wickets) FILTER (winner_id = team_id) AS best_by_wickets, max(date) AS last_met
    FROM sides GROUP BY 1, 2
"""

SEASON_STANDINGS = f"""
    WITH {_TEAM_MATCH_CTES},
    balls AS (FROM wh_fact JOIN fixtures USING (match_id) WHERE inning IN (1, 2)),
    batting AS (SELECT season, batting_team_id AS team_id, 6 * {RUNS} / count(*) AS scored FROM balls GROUP BY 1, 2),
    bowling AS (SELECT season, bowling_team_id AS team_id, 6 * {RUNS} / count(*) AS conceded FROM balls GROUP BY 1, 2),
    records AS (
        SELECT season, team_id, count(*) AS games, {count('winner_id = team_id')} AS wins,
               {count('winner_id IS NULL')} AS no_results, 2 * wins + no_results AS points
        FROM sides WHERE season IS NOT NULL GROUP BY 1, 2)
    SELECT season, team_id,
           {_build_rank_sql('points DESC, scored - conceded DESC NULLS LAST, team_id')},
           games, wins, no_results, points, scored - conceded AS net_run_rate
    FROM records LEFT JOIN batting USING (season, team_id) LEFT JOIN bowling USING (season, team_id)
"""

_VENUE_MATCHES_WITH_WINNER = f"""
    wh_match JOIN wh_venue USING (venue_id) JOIN ({INNINGS_TOTALS}) USING (match_id)
    WHERE inning = 1 AND winner_id IS NOT NULL
"""

TOSS_EFFECT = f"""
    SELECT venue_id, venue_name, count(*) AS matches, {count('toss_winner_id = batting_team_id')} AS chose_to_bat,
           100 * {count('winner_id = toss_winner_id')} / count(*) AS toss_win_pct,
           100 * {count('winner_id = batting_team_id')} / count(*) AS bat_first_win_pct
    FROM {_VENUE_MATCHES_WITH_WINNER} AND toss_winner_id IS NOT NULL AND batting_team_id IS NOT NULL GROUP BY 1, 2
"""

VENUE_PAR_SCORES = f"""
    SELECT venue_id, venue_name, count(*) AS matches, quantile_cont(runs, 0.25) AS low_score,
           quantile_cont(runs, 0.5) AS par_score, quantile_cont(runs, 0.75) AS high_score
    FROM {_VENUE_MATCHES_WITH_WINNER} GROUP BY 1, 2 HAVING count(*) >= 5
"""

PHASE = """CASE WHEN "over" BETWEEN 0 AND 5 THEN 'powerplay' WHEN "over" BETWEEN 6 AND 14 THEN 'middle'
                WHEN "over" BETWEEN 15 AND 19 THEN 'death' END"""

PHASE_SCORING_CUBE = f"""
    SELECT grouping(season, team_name, phase)::INT AS rolled_up, season, team_name, phase, count(*) AS balls,
           {RUNS} AS runs, {WICKETS} AS wickets, {SIXES} AS sixes, 6 * runs / balls AS run_rate
    FROM (SELECT *, {PHASE} AS phase FROM wh_fact) JOIN wh_match USING (match_id)
    LEFT JOIN wh_team ON batting_team_id = team_id
    GROUP BY CUBE (season, team_name, phase) HAVING count(*) > 0
"""

DISMISSAL_MIX = """
    SELECT season, count(*) AS wickets, count(*) FILTER (wicket_type IN ('caught', 'caught and bowled')) AS caught,
           count(*) FILTER (wicket_type = 'bowled') AS bowled, count(*) FILTER (wicket_type = 'lbw') AS lbw,
           count(*) FILTER (wicket_type = 'run out') AS run_out, count(*) FILTER (wicket_type = 'stumped') AS stumped,
           count(wicket_type) - caught - bowled - lbw - run_out - stumped AS other_kind,
           count(*) - count(wicket_type) AS no_kind
    FROM wh_fact JOIN wh_match USING (match_id) WHERE is_wicket GROUP BY season
"""

APPROX_FREQUENT_NAMES = f"""{TRANSFORM_STEPS}
    SELECT column_name, raw_value, count(*) AS estimated_rows
    FROM (UNPIVOT (SELECT batter, bowler, batting_team, bowling_team FROM deliveries)
          ON COLUMNS(*) INTO NAME column_name VALUE raw_value)
    GROUP BY 1, 2 QUALIFY 100 * count(*) >= sum(count(*)) OVER (PARTITION BY column_name)
"""
