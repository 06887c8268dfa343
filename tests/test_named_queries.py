"""End-to-end tests for named queries whose results or row order are not covered by the SQL comparisons."""

from __future__ import annotations

from datetime import date

import pytest

from scorebox.catalogue import get_named_queries
from tests.compare import data_dir

KEYS = {
    "chase_win_probability": ["match_id", "over"],
    "innings_total_forecast": ["match_id"],
    "matchup_runs_forecast": ["batsman_id", "bowler_id"],
    "wicket_probability": ["id"],
    "batter_style_clusters": ["batsman_id"],
    "similar_batters": ["batsman_id", "place"],
    "player_duel_rank": ["player_id"],
    "opponent_adjusted_ratings": ["player_id", "player_role"],
    "team_strength": ["season", "team_id"],
    "team_elo": ["team_id", "date"],
    "player_name_clusters": ["spelling"],
    "venue_name_clusters": ["spelling"],
    "split_namesakes": ["player_name", "namesake"],
}


def run_named_query(spark, name: str, dataset: str = "sf0.01"):
    return get_named_queries()[name](spark, data_dir(dataset)).toArrow().to_pandas()


@pytest.mark.parametrize("name", KEYS)
def test_keys_are_unique_and_not_null(spark, name):
    keys_pdf = run_named_query(spark, name)[KEYS[name]]
    assert (
        len(keys_pdf)
        and keys_pdf.notna().all(axis=None)
        and not keys_pdf.duplicated().any()
    )


def test_matches_are_sorted_by_date_with_nulls_last(spark):
    matches_pdf = run_named_query(spark, "matches_by_date")
    sort_keys = [
        (match_date or date.max, match_id)
        for match_date, match_id in zip(matches_pdf["date"], matches_pdf["match_id"])
    ]
    assert sort_keys == sorted(sort_keys) and sort_keys[-1][0] == date.max


def test_player_win_impacts_sum_to_zero(spark):
    assert run_named_query(spark, "player_win_impact")[
        "win_impact"
    ].sum() == pytest.approx(0, abs=1e-9)


def test_match_winner_forecast_beats_chance_on_held_out_seasons(spark):
    predictions_pdf = run_named_query(spark, "match_winner_forecast", "sf0.1").dropna(
        subset="won"
    )
    assert (
        (predictions_pdf["win_probability"] - predictions_pdf["won"].astype(float)) ** 2
    ).mean() < 0.25
