"""Tests comparing sketch estimates with exact results."""

from __future__ import annotations

import numpy as np
import pytest

from scorebox.analytics import queries, sketches
from tests.compare import query_duckdb, data_dir
from tests.rows import rows, make_star


@pytest.mark.parametrize("name", ["odd", "sf0.1"])
def test_distinct_counts_are_within_five_percent(spark, tmp_path, name):
    exact = query_duckdb(
        data_dir(name),
        """
        SELECT if(grouping(season) = 1, 'All', season::VARCHAR) AS scope, count(DISTINCT batsman_id) AS batters,
               count(DISTINCT bowler_id) AS bowlers, count(DISTINCT [batsman_id, bowler_id]) AS matchups
        FROM wh_fact JOIN wh_match USING (match_id) WHERE batsman_id IS NOT NULL AND bowler_id IS NOT NULL
        GROUP BY ROLLUP (season) HAVING scope IS NOT NULL ORDER BY scope""",
    ).to_pandas()
    estimates = rows(
        queries.approx_distinct_matchups(spark, data_dir(name), str(tmp_path))
    )
    assert [row[0] for row in estimates] == exact.pop("scope").tolist()
    assert (
        abs(exact - np.array([row[1:] for row in estimates]))
        <= np.maximum(0.05 * exact, 2)
    ).all(axis=None)
    assert (
        rows(sketches.estimate_distinct_counts(spark.read.parquet(str(tmp_path))))
        == estimates
    )


def test_empty_input_returns_overall_row(spark):
    assert rows(
        sketches.estimate_distinct_counts(
            sketches.build_season_sketches(make_star(spark))
        )
    ) == [("All", 0, 0, 0)]


@pytest.mark.parametrize("name", ["odd", "sf0.1"])
def test_quantile_rank_error_is_within_half_a_percent(spark, name):
    scores = query_duckdb(
        data_dir(name),
        """
        SELECT season, coalesce(sum(runs_scored), 0)::BIGINT AS score FROM wh_fact JOIN wh_match USING (match_id)
        WHERE inning IS NOT NULL AND batsman_id IS NOT NULL AND season IS NOT NULL
        GROUP BY season, match_id, inning, batsman_id""",
    ).to_pandas()
    estimates = rows(queries.approx_score_quantiles(spark, data_dir(name)))
    assert len(estimates) == 3 * scores.season.nunique()
    for season, percentile, n, score in estimates:
        season_scores = scores.score[scores.season == season]
        assert n == len(season_scores) and score in season_scores.values
        assert (season_scores < score).sum() <= (percentile + 0.5) * n / 100
        assert (season_scores <= score).sum() >= (percentile - 0.5) * n // 100
