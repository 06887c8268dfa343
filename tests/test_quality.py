"""Tests that data quality checks pass on a valid warehouse and detect injected defects."""

from __future__ import annotations

import pytest
from pyspark.sql.functions import col

from scorebox.quality import consistency
from scorebox.quality.checks import run_checks
from scorebox.quality.foreign_keys import drop_orphan_rows
from scorebox.quality.suites import Expectations, constraints, validate
from tests.rows import rows, make_star

BALL = {"match_id": 1, "batsman_id": 1, "bowler_id": 1, "runs_scored": 0}
VALID_STAR_ARGS = {
    "teams": "AB",
    "players": "P",
    "matches": [{"season": 2024}, {}],
    "balls": [BALL],
}
EXPECTATIONS = Expectations(teams=2, seasons=1)


def test_valid_warehouse_passes_all_checks(spark):
    assert (
        rows(validate(make_star(spark, **VALID_STAR_ARGS), EXPECTATIONS), "passed")
        == [(True,)] * 9
    )


def test_key_checks_sharing_a_scan_count_violations_separately(spark, either_size):
    balls = [BALL | {"id": n, "bowler_id": n} for n in (1, 1, 64, 65, -1, None)]
    report_df = run_checks(
        make_star(spark, **VALID_STAR_ARGS | {"balls": balls}).tables(), constraints()
    )
    assert rows(report_df.filter("NOT passed"), "check_name", "value") == [
        ("deliveries_key", 2),
        ("fact_deliveries.bowler_id", 3),
    ]


def test_dropping_orphan_match_cascades_to_deliveries(spark, either_size):
    balls = [{"match_id": 1}, {"match_id": 2}, {"bowler_id": 9}, {}]
    cleaned_star = drop_orphan_rows(
        make_star(
            spark, teams="A", matches=[{"winner_id": 1}, {"winner_id": 2}], balls=balls
        )
    )
    assert (rows(cleaned_star.match, "match_id"), rows(cleaned_star.fact, "id")) == (
        [(1,)],
        [(1,), (4,)],
    )


def test_rules_accept_sql_or_columns_and_ignore_nulls(spark):
    star = make_star(
        spark,
        matches=[{"season": 2024}],
        balls=[{"match_id": 1, "ball": 9}, {"match_id": 1}, {"ball": 0}],
    )
    rules = [("long_over", "ball > 6"), ("early", col("season") < 2008)]
    assert rows(consistency.rule_violations(star, rules)) == [
        (None, "early", 1, 0, True),
        (None, "long_over", 1, 0, True),
        (2024, "early", 2, 0, True),
        (2024, "long_over", 2, 1, False),
    ]


def test_detects_missing_and_duplicate_balls_in_overs_of_any_length(spark):
    overs = [
        [1, 2, 3],
        [1, 2, 2],
        [2, 3],
        [1, 2, 5, 5, 0, None],
        [*range(1, 63), 64],
        [*range(1, 63), 200],
        [70],
        [*range(1, 125), 124],
        [1, 2**31 - 1],
    ]
    expected = []
    for over, ball_numbers in enumerate(overs):
        valid = [n for n in ball_numbers if n]
        missing_count = max(valid) - len(set(valid))
        duplicate_count = len(valid) - len(set(valid))
        if missing_count or duplicate_count:
            first_missing = next(
                (n for n in range(1, max(valid)) if n not in valid), None
            )
            expected.append(
                (1, 1, over, max(valid), missing_count, first_missing, duplicate_count)
            )
    balls = [
        {"match_id": 1, "inning": 1, "over": over, "ball": n}
        for over, ball_numbers in enumerate(overs)
        for n in ball_numbers
    ]
    assert (
        rows(consistency.invalid_overs(make_star(spark, balls=balls).fact)) == expected
    )
