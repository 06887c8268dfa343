"""Check that models beat a training-mean baseline on held-out seasons and have no target leakage."""

from __future__ import annotations

import random
from dataclasses import replace
from datetime import date, timedelta

import numpy as np
import pytest
from pyspark.sql.functions import col, when

from scorebox.learning import styles, totals, wickets, win_chance, winners
from scorebox.learning.win_chance import CHASING, SETTING
from scorebox.sources.dataset import read_star
from tests.compare import query_duckdb, assert_same_rows, data_dir
from tests.rows import rows, make_star

BALLS_JOIN_SQL = "wh_fact JOIN wh_match USING (match_id)"

CHASES_SQL = f"""
    SELECT match_id, season, winner_id = min(batting_team_id) FILTER (inning = 2) AS won,
           coalesce(sum(total_runs) FILTER (inning = 1), 0) + 1 AS target
    FROM {BALLS_JOIN_SQL} GROUP BY match_id, season, winner_id HAVING bool_or(inning = 1) AND won IS NOT NULL"""

HALFWAY_TOTALS_SQL = f"""
    SELECT match_id, season, coalesce(sum(total_runs) FILTER ("over" < 10), 0)::BIGINT AS runs_at_half,
           count(*) FILTER ("over" < 10 AND is_wicket) AS wickets_at_half,
           coalesce(sum(total_runs), 0)::BIGINT AS final_runs
    FROM {BALLS_JOIN_SQL} WHERE inning = 1 AND winner_id IS NOT NULL GROUP BY 1, 2 HAVING max("over") >= 10"""


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request):
    return data_dir(request.param)


@pytest.fixture
def star(spark, folder):
    return read_star(spark, folder)


def training_mean(folder: str, column: str, source_sql: str) -> float:
    return query_duckdb(
        folder, f"SELECT avg({column}::DOUBLE) FROM ({source_sql}) WHERE season < 2022"
    )[0][0].as_py()


def overwrite_outcomes(star, condition):
    """Return a copy of the star schema with every ball matching the condition set to a six and a wicket."""
    overrides = {"total_runs": 6, "runs_scored": 6, "is_wicket": True}
    columns = {
        name: when(condition, value).otherwise(col(name))
        for name, value in overrides.items()
    }
    return replace(star, fact=star.fact.withColumns(columns))


def log_loss(probabilities, labels) -> float:
    return -np.log(np.where(labels, probabilities, 1 - probabilities)).mean()


def test_chase_model_beats_baseline_without_leakage(star, folder, tmp_path):
    win_chance.train_win_probability_model(star, CHASING, str(tmp_path))
    predictions_df = win_chance.predict_chase_probabilities(star, str(tmp_path))
    assert_same_rows(
        predictions_df.drop("win_probability"),
        query_duckdb(
            folder,
            f"""
        SELECT c.match_id, o."over", (target - coalesce(sum(total_runs), 0))::BIGINT AS runs_needed,
               count(*) FILTER (is_wicket) AS wickets_down, won
        FROM ({CHASES_SQL}) c JOIN (SELECT DISTINCT match_id, "over" FROM wh_fact WHERE inning = 2) o USING (match_id)
        LEFT JOIN wh_fact f ON f.match_id = c.match_id AND inning = 2 AND f."over" < o."over"
        WHERE season >= 2022 AND o."over" IS NOT NULL GROUP BY 1, 2, target, won""",
        ),
    )
    pdf = predictions_df.toPandas()
    baseline = training_mean(folder, "won", CHASES_SQL)
    assert ((pdf.win_probability - pdf.won) ** 2).mean() < 0.75 * (
        (baseline - pdf.won) ** 2
    ).mean()

    perturbed_star = overwrite_outcomes(star, (col("inning") == 2) & (col("over") >= 8))
    assert rows(
        win_chance.predict_chase_probabilities(perturbed_star, str(tmp_path)).where(
            "over <= 8"
        )
    ) == rows(predictions_df.where("over <= 8"))


def test_innings_total_model_beats_baseline_without_leakage(star, folder, tmp_path):
    totals.train_innings_total_model(star, str(tmp_path / "model"))
    predictions_df = totals.predict_innings_totals(star, str(tmp_path / "model"))
    expected = query_duckdb(
        folder,
        f"SELECT * EXCLUDE (season) FROM ({HALFWAY_TOTALS_SQL}) WHERE season >= 2022",
    )
    assert_same_rows(predictions_df.drop("forecast"), expected)
    pdf = predictions_df.toPandas()
    baseline = training_mean(folder, "final_runs", HALFWAY_TOTALS_SQL)
    assert (pdf.forecast - pdf.final_runs).abs().mean() < 0.85 * (
        baseline - pdf.final_runs
    ).abs().mean()

    perturbed_star = overwrite_outcomes(
        star, (col("over") >= 10) & col("match_id").isin(pdf.match_id.tolist())
    )
    totals.train_innings_total_model(perturbed_star, str(tmp_path / "other"))
    perturbed_predictions_df = totals.predict_innings_totals(
        perturbed_star, str(tmp_path / "other")
    )
    assert dict(
        rows(perturbed_predictions_df, "match_id", "forecast")
    ) == pytest.approx(dict(zip(pdf.match_id, pdf.forecast)))


def test_wicket_model_beats_baseline_without_leakage(star, folder, tmp_path):
    labelled_balls_sql = (
        f'FROM {BALLS_JOIN_SQL} WHERE "over" IS NOT NULL AND is_wicket IS NOT NULL'
    )
    wickets.train_wicket_model(star, str(tmp_path))
    predictions_df = wickets.predict_wicket_probabilities(star, str(tmp_path))
    expected = query_duckdb(
        folder, f"SELECT id, is_wicket {labelled_balls_sql} AND season >= 2022"
    )
    assert_same_rows(predictions_df.drop("probability"), expected)
    pdf = predictions_df.toPandas()
    baseline = training_mean(folder, "is_wicket", labelled_balls_sql)
    assert pdf.probability.between(0, 1, inclusive="neither").all()
    assert log_loss(pdf.probability, pdf.is_wicket) < 0.996 * log_loss(
        baseline, pdf.is_wicket
    )
    assert pdf.probability.mean() == pytest.approx(pdf.is_wicket.mean(), rel=0.2)

    perturbed_predictions_df = wickets.predict_wicket_probabilities(
        overwrite_outcomes(star, col("is_wicket").isNotNull()), str(tmp_path)
    )
    assert rows(perturbed_predictions_df, "id", "probability") == rows(
        predictions_df, "id", "probability"
    )


def test_matchup_model_beats_baseline(star, folder, tmp_path):
    valid_balls_sql = f"FROM {BALLS_JOIN_SQL} WHERE batsman_id IS NOT NULL AND bowler_id IS NOT NULL AND runs_scored BETWEEN 0 AND 7"
    totals.train_matchup_model(star, str(tmp_path))
    predictions_df = totals.predict_matchups(star, str(tmp_path))
    matchups_sql = f"SELECT batsman_id, bowler_id, count(*) AS balls, avg(runs_scored) AS actual {valid_balls_sql} AND season >= 2022"
    assert_same_rows(
        predictions_df.drop("forecast"),
        query_duckdb(folder, f"{matchups_sql} GROUP BY 1, 2"),
    )
    pdf = predictions_df.toPandas()
    baseline = training_mean(folder, "runs_scored", valid_balls_sql)
    assert pdf.forecast.between(0, 7).all()
    model_error, baseline_error = (
        (pdf.balls * (prediction - pdf.actual) ** 2).sum()
        for prediction in (pdf.forecast, baseline)
    )
    assert model_error < baseline_error


def test_player_impacts_sum_to_zero_and_reflect_ball_outcomes(spark, tmp_path):
    star = read_star(spark, data_dir("sf0.01"))
    player_ids = [player_id for (player_id,) in rows(star.player, "player_id")]
    star = replace(
        star,
        fact=star.fact.where(
            col("batsman_id").isin(player_ids) & col("bowler_id").isin(player_ids)
        ),
    )
    for inning in (SETTING, CHASING):
        win_chance.train_win_probability_model(star, inning, str(tmp_path))
    wpa_pdf = win_chance.compute_win_probability_added(star, str(tmp_path)).toPandas()
    for _, balls in wpa_pdf.groupby("inning"):
        assert (
            balls.swing[balls.is_wicket].mean()
            < balls.swing[balls.total_runs == 0].mean()
            < 0
        )
        assert balls.swing[balls.total_runs == 6].mean() > 0

    impacts_pdf = (
        win_chance.compute_player_impacts(star, str(tmp_path))
        .toPandas()
        .sort_values("place")
    )
    assert (
        impacts_pdf.place.tolist() == list(range(1, len(impacts_pdf) + 1))
        and impacts_pdf.win_impact.is_monotonic_decreasing
    )
    assert impacts_pdf.win_impact.sum() == pytest.approx(0, abs=1e-9)
    batting_impacts = (
        impacts_pdf[impacts_pdf.balls_faced > 0].set_index("player_id").batting_impact
    )
    assert batting_impacts.to_dict() == pytest.approx(
        wpa_pdf.groupby("batsman_id").swing.sum().to_dict()
    )


def test_win_probability_defaults_to_half_without_training_data(spark, tmp_path):
    balls = [
        {"match_id": 1, "inning": inning, "over": 25, "batting_team_id": inning}
        for inning in (1, 2)
    ]
    star = make_star(spark, matches=[{"season": 2024, "winner_id": 2}], balls=balls)
    win_chance.train_win_probability_model(star, CHASING, str(tmp_path))
    assert rows(win_chance.predict_chase_probabilities(star, str(tmp_path))) == [
        (1, 25, 1, 0, True, 0.5)
    ]


def test_match_winner_model_favours_stronger_team_using_only_prior_dates(
    spark, tmp_path
):
    rng, matches = random.Random(11), []
    for day_offset in range(1_500):
        match_date, (team1_id, team2_id) = date(2019, 1, 1) + timedelta(
            days=day_offset
        ), rng.sample(range(1, 7), 2)
        winner_id = (
            team1_id
            if rng.random() < team1_id**2 / (team1_id**2 + team2_id**2)
            else team2_id
        )
        team_fields = {
            "team1_id": team1_id,
            "team2_id": team2_id,
            "toss_winner_id": rng.choice([team1_id, team2_id, None]),
        }
        schedule_fields = {
            "season": match_date.year,
            "date": match_date,
            "venue_id": rng.choice([1, 2, None]),
        }
        matches.append(schedule_fields | team_fields | {"winner_id": winner_id})
    unplayed_match = matches[-1] | {"winner_id": None}
    features_df = winners.build_pre_match_features(
        make_star(spark, matches=[*matches, unplayed_match, {}])
    )
    winners.train_match_winner_model(features_df, str(tmp_path))
    pdf = (
        winners.predict_match_win_probabilities(features_df, str(tmp_path))
        .toPandas()
        .sort_values(["match_id", "team_id"])
    )

    labelled_pdf = pdf.dropna()
    assert log_loss(
        labelled_pdf.win_probability, labelled_pdf.won.astype(bool)
    ) < 0.85 * np.log(2)
    np.testing.assert_allclose(pdf.groupby("match_id").win_probability.sum(), 1)
    assert pdf.win_probability.tolist()[-4:-2] == pdf.win_probability.tolist()[-2:]


def test_batting_style_clusters_are_compact_converged_and_deterministic(star):
    clusters_df = styles.cluster_batting_styles(star.fact)
    pdf = clusters_df.toPandas()
    points = pdf[list(styles.STYLE_SHARES)].to_numpy()
    labels = pdf["style"].to_numpy()
    centroids = np.array(
        [points[labels == cluster_id].mean(axis=0) for cluster_id in range(4)]
    )
    assert ((points - centroids[labels]) ** 2).sum() < 0.5 * (
        (points - points.mean(axis=0)) ** 2
    ).sum()
    assert (
        ((points[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1) == labels
    ).mean() >= 0.95
    assert rows(styles.cluster_batting_styles(star.fact.repartition(5))) == rows(
        clusters_df
    )


def test_batting_styles_group_identical_batters_and_require_120_non_null_balls(spark):
    balls_faced = {1: 120, 2: 120, 3: 119}
    balls = [
        {"batsman_id": batter_id, "runs_scored": 4}
        for batter_id, n in balls_faced.items()
        for _ in range(n)
    ]
    fact_df = make_star(spark, balls=[*balls, {"batsman_id": 3}]).fact
    assert rows(styles.cluster_batting_styles(fact_df)) == [
        (1, 0.0, 1.0, 0.0, 0),
        (2, 0.0, 1.0, 0.0, 0),
    ]
    assert rows(styles.similar_batters(fact_df)) == [(1, 1, 2, 0.0), (2, 1, 1, 0.0)]
