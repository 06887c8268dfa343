"""Tests comparing ratings with dense reference solutions on small data with nulls, duplicates and player skew."""

from __future__ import annotations

import random
from collections import defaultdict
from datetime import date

import numpy as np
import pytest

from scorebox.ratings import players, teams
from tests.rows import rows, make_star


@pytest.fixture(scope="module")
def balls():
    rng = random.Random(7)
    records = [
        {
            "batsman_id": rng.choice([None, 1, 1, 1, 1, *range(1, 12)]),
            "bowler_id": rng.choice([None, *range(9, 16)]),
            "runs_scored": rng.choice([None, -1, 0, 0, 1, 1, 4, 6, 44]),
            "is_wicket": rng.choice([None, True, False, False, False]),
        }
        for _ in range(3_000)
    ]
    return [*records, {"batsman_id": 1, "bowler_id": 99, "is_wicket": True}]


@pytest.fixture(scope="module")
def matches():
    rng = random.Random(8)
    records = []
    for _ in range(400):
        team1 = rng.choice([None, 1, 2, 3, 4])
        team2 = rng.randrange(1, 6)
        season = rng.choice([None, 2023, 2024])
        winner = 5 if team2 == 5 else rng.choice([None, 9, team1, team1, team2])
        day = season and date(season, 5, rng.randrange(1, 9))
        records.append(
            {
                "team1_id": team1,
                "team2_id": team2,
                "winner_id": winner,
                "season": season,
                "date": day,
            }
        )
    return records


def get_match_sides(matches):
    """Yield ``(match, team, opponent)`` for both sides of each match eligible for rating."""
    for match in matches:
        pair = (match["team1_id"], match["team2_id"])
        if (
            match["season"]
            and None not in pair
            and pair[0] != pair[1]
            and match["winner_id"] in pair
        ):
            yield from ((match, *pair), (match, *reversed(pair)))


def test_matchup_pagerank_matches_exact_solution(spark, balls):
    edges = []
    for ball in balls:
        pair = (ball["batsman_id"], ball["bowler_id"])
        if None not in pair and pair[0] != pair[1]:
            edges += [pair] * bool(ball["is_wicket"]) + [pair[::-1]] * (
                ball.get("runs_scored") == 6
            )
    ids = sorted({player for edge in edges for player in edge})
    adjacency = np.zeros((len(ids), len(ids)))
    for source, target in edges:
        adjacency[ids.index(target), ids.index(source)] += 1
    adjacency[:, adjacency.sum(axis=0) == 0] = 1
    expected = np.linalg.solve(
        np.eye(len(ids)) - 0.85 * adjacency / adjacency.sum(axis=0),
        np.full(len(ids), 0.15 / len(ids)),
    )
    actual = dict(
        players.compute_matchup_pagerank(make_star(spark, balls=balls).fact).collect()
    )
    assert actual == pytest.approx(dict(zip(ids, expected)), rel=1e-7)


def test_adjusted_rates_match_exact_ridge_solution(spark, balls):
    valid_balls = [
        ball
        for ball in balls
        if ball["batsman_id"]
        and ball["bowler_id"]
        and ball.get("runs_scored") in range(8)
    ]
    matchups = [
        ((ball["batsman_id"], "batter"), (ball["bowler_id"], "bowler"))
        for ball in valid_balls
    ]
    player_roles = sorted({player for pair in matchups for player in pair})
    design = np.array(
        [[player in pair for player in player_roles] for pair in matchups], dtype=float
    )
    runs = np.array([ball["runs_scored"] for ball in valid_balls])
    effects = np.linalg.solve(
        design.T @ design + 120 * np.eye(len(player_roles)),
        design.T @ (runs - runs.mean()),
    )

    actual = rows(players.compute_adjusted_rates(make_star(spark, balls=balls).fact))
    assert [row[:2] for row in actual] == player_roles
    expected = [
        design.sum(axis=0),
        6 * design.T @ runs / design.sum(axis=0),
        6 * (runs.mean() + effects),
    ]
    np.testing.assert_allclose(
        [row[2:] for row in actual], np.transpose(expected), rtol=1e-8
    )


def test_team_strengths_reproduce_observed_wins(spark, matches):
    strengths_df = teams.team_strength(make_star(spark, matches=matches).match)
    actual = {(row.season, row.team_id): row for row in strengths_df.collect()}
    games = defaultdict(list)
    for match, team, opponent in get_match_sides(matches):
        games[match["season"], team].append(
            (actual[match["season"], opponent].strength, match["winner_id"] == team)
        )
    assert actual.keys() == games.keys()
    for key, row in actual.items():
        assert (row.games, row.wins) == (
            len(games[key]),
            sum(won for _, won in games[key]),
        )
        expected_wins = sum(
            row.strength / (row.strength + opponent_strength)
            for opponent_strength, _ in [*games[key], (1, None)]
        )
        assert expected_wins == pytest.approx(row.wins + 0.5, abs=1e-9)


def test_elo_updates_by_mean_daily_residual(spark, matches):
    ratings = defaultdict(lambda: 1500.0)
    expected = {}
    for day in sorted({match["date"] for match, _, _ in get_match_sides(matches)}):
        residuals = defaultdict(list)
        for match, team, opponent in get_match_sides(
            match for match in matches if match["date"] == day
        ):
            win_probability = 1 / (
                1 + 10 ** ((ratings[opponent] - ratings[team]) / 400)
            )
            residuals[team].append((match["winner_id"] == team) - win_probability)
        for team, values in residuals.items():
            ratings[team] += 20 * np.mean(values)
            expected[team, day, len(values)] = ratings[team]
    actual = {
        tuple(row[:3]): row.rating
        for row in teams.team_elo(make_star(spark, matches=matches).match).collect()
    }
    assert actual == pytest.approx(expected, rel=1e-12)


def test_elo_sequential_step_receives_one_row_per_date(spark, matches):
    daily_results_df = teams.aggregate_daily_results(
        make_star(spark, matches=matches * 10).match
    )
    assert daily_results_df.count() == len(
        {match["date"] for match, _, _ in get_match_sides(matches)}
    )


def test_team_strength_raises_when_not_converged(spark, matches, monkeypatch):
    monkeypatch.setattr(teams, "MAX_NEWTON_STEPS", 1)
    with pytest.raises(Exception, match="did not settle"):
        teams.team_strength(make_star(spark, matches=matches).match).collect()
