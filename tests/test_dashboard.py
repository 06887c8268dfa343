"""Tests for dashboard thresholds, tie-breaking, null handling and half-up rounding."""

from __future__ import annotations

import pytest

from scorebox.analytics import dashboard
from scorebox.analytics.scope import ALL_AND_EACH, ALL_SEASONS, EACH_SEASON, Scope
from tests.rows import rows, make_star


@pytest.mark.parametrize(
    "text", ["all", "2020/21", " 2024", "24", "2024; DROP TABLE dim_match", "", None]
)
def test_scope_rejects_invalid_season(text):
    with pytest.raises(ValueError, match="season must be"):
        Scope.of(text)


def test_economy_requires_500_balls_overall_and_120_per_season(spark):
    balls_bowled = {1: 499, 2: 500, 3: 119, 4: 120}
    balls = [
        {"match_id": 1, "bowler_id": bowler_id, "total_runs": 1}
        for bowler_id, n in balls_bowled.items()
        for _ in range(n)
    ]
    star = make_star(spark, players="ABCD", matches=[{"season": 2024}], balls=balls)
    assert rows(
        dashboard.bowling_economy(star, ALL_AND_EACH), "scope", "player_name"
    ) == [
        ("2024", "A"),
        ("2024", "B"),
        ("2024", "D"),
        ("All", "B"),
    ]


def test_economy_ranks_by_rounded_value_with_nulls_last(spark):
    runs_conceded = {1: 202, 2: 201}
    balls = [
        {"bowler_id": bowler_id, "total_runs": int(n < runs)}
        for bowler_id, runs in runs_conceded.items()
        for n in range(1200)
    ]
    balls += [{"bowler_id": 3}] * 500
    star = make_star(
        spark,
        players="BCA",
        matches=[{}],
        balls=[{"match_id": 1, **ball} for ball in balls],
    )
    assert rows(dashboard.bowling_economy(star), "place", "player_name", "economy") == [
        (1, "B", 1.01),
        (2, "C", 1.01),
        (3, "A", None),
    ]


def test_top_scorers_group_and_break_ties_by_name_with_null_runs_first(
    spark, either_size
):
    names = [*"KJIHGFEDCBA", "twin", "twin", "unknown"]
    balls = [{"match_id": 1, "batsman_id": n, "runs_scored": 4} for n in range(1, 14)]
    orphan_balls = [
        {"match_id": 9, "batsman_id": 1, "runs_scored": 6},
        {"match_id": 1, "batsman_id": 99, "runs_scored": 44},
    ]
    star = make_star(
        spark,
        players=names,
        matches=[{}],
        balls=[*balls, *orphan_balls, {"match_id": 1, "batsman_id": 14}],
    )
    top_scorers = rows(dashboard.top_run_scorers(star), "place", "player_name", "runs")
    assert top_scorers == [
        (1, "unknown", None),
        (2, "twin", 8),
        *((n, name, 4) for n, name in enumerate("ABCDEFGH", start=3)),
    ]


def test_win_pct_requires_five_matches_including_those_without_a_winner(spark):
    matches = [
        {"team1_id": 1, "winner_id": 1},
        *[{"team2_id": 1}] * 15,
        *[{"team1_id": 2}] * 4,
    ]
    matches += [{"team1_id": 3, "team2_id": 3}] * 2 + [{"team1_id": 3}]
    star = make_star(spark, teams="ABC", matches=matches)
    assert rows(dashboard.team_win_pct(star).drop("scope")) == [
        (1, "A", 6.3, 16),
        (2, "C", 0.0, 5),
    ]


def test_venue_scoring_requires_five_matches_with_balls_including_null_totals(spark):
    runs_by_match = {1: 8, 2: 9, 3: None, 4: None, 5: None, 6: 50, 7: 50, 8: 50, 9: 50}
    balls = [
        {"match_id": match_id, "total_runs": runs}
        for match_id, runs in runs_by_match.items()
    ]
    star = make_star(
        spark,
        venues="AAB",
        matches=[{"venue_id": n} for n in (1, 1, 1, 2, 2, 3, 3, 3, 3, 3)],
        balls=balls,
    )
    assert rows(dashboard.venue_scoring(star).drop("scope")) == [(1, "A", 9.0)]


@pytest.mark.parametrize(
    ("scope", "labels"),
    [(ALL_SEASONS, ["All"]), (Scope.of("1999"), ["1999"]), (EACH_SEASON, [])],
)
def test_empty_warehouse_returns_zero_valued_kpis_for_requested_scope(
    spark, scope, labels
):
    metrics = list(enumerate(dashboard.KPI_METRICS, start=1))
    expected = [
        (label, "kpis", position, metric, 0.0, None)
        for label in labels
        for position, metric in metrics
    ]
    assert rows(dashboard.build_panels(make_star(spark), scope)) == expected
