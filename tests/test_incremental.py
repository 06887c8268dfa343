"""Tests for incremental loads: feed upserts, SCD Type 2 result history and season partition refreshes."""

from __future__ import annotations

import re
from datetime import date, datetime

from scorebox.model.feed import result_history
from scorebox.operators.frames import from_rows
from scorebox.plans import merge, seasons
from scorebox.schemas import BALL_FEED, MATCH_UPDATES, TEAM_ALIASES
from scorebox.sources.warehouse import ParquetWarehouse
from tests.rows import get_file_mtimes, rows, make_star, table

LARGE_MATCH_ID = 10**9


def test_merge_feeds_upserts_only_affected_rows_and_is_idempotent(spark, tmp_path):
    over_key = {"match_id": 1, "inning": 1, "over": 0}
    existing_balls = [
        over_key | {"ball": 1},
        over_key | {"ball": 1},
        over_key | {"ball": 2},
        {"id": 40, "match_id": LARGE_MATCH_ID},
    ]
    matches = [{"city": "Old"}, {"match_id": LARGE_MATCH_ID, "city": "Far"}]
    warehouse = ParquetWarehouse(spark, str(tmp_path))
    warehouse.replace(
        make_star(
            spark, ["Ants", "Ants"], ["Park"], ["Bo", "Bo"], matches, existing_balls
        )
    )
    unaffected_mtimes = {
        path: mtime
        for path, mtime in get_file_mtimes(tmp_path).items()
        if "bucket=0/" not in path
    }

    updates_df = table(
        spark,
        MATCH_UPDATES,
        [
            {
                "update_id": 5,
                "id": 1,
                "date": "2024-5-1",
                "team1": "Old Ants",
                "result": "Runs",
                "result_margin": "7.0",
            },
            {"update_id": 4, "id": 1, "city": "Stale"},
            {"id": 2, "venue": "Park", "result": "runs", "result_margin": "7.5"},
            {"update_id": 9, "id": None},
        ],
    )
    base_event = over_key | {"batter": "Bo", "bowler": "Bo"}
    events_df = table(
        spark,
        BALL_FEED,
        [
            base_event | {"ball": 1, "batter": "Overruled", "batsman_runs": 1},
            base_event
            | {
                "ball": 1,
                "batsman_runs": 4,
                "batting_team": "Old Ants",
                "is_wicket": 0,
            },
            base_event | {"ball": 1, "batter": None, "batsman_runs": 6},
            base_event | {"ball": 4, "batter": " Al"},
            *[base_event | {"event_id": 7, "ball": 3, "batter": "Zed"}] * 2,
        ],
    )
    feeds = (
        updates_df,
        events_df,
        from_rows(spark, [("Old Ants", "Ants")], TEAM_ALIASES),
    )
    merge.merge_feeds(warehouse, *feeds)

    star = warehouse.read()
    merged_mtimes = get_file_mtimes(tmp_path)
    assert rows(
        star.match, "match_id", "date", "city", "team1_id", "venue_id", "win_by_runs"
    ) == [
        (1, date(2024, 5, 1), None, 1, None, 7),
        (2, None, None, None, 1, None),
        (LARGE_MATCH_ID, None, "Far", None, None, None),
    ]
    assert rows(star.player) == [(1, "Bo"), (2, "Bo"), (3, "Al"), (4, "Zed")]
    assert rows(
        star.fact,
        "id",
        "ball",
        "batsman_id",
        "batting_team_id",
        "runs_scored",
        "is_wicket",
    ) == [
        (1, 1, 1, 1, 4, False),
        (3, 2, None, None, None, None),
        (40, None, None, None, None, None),
        (41, 3, 4, None, None, True),
        (42, 4, None, None, None, True),
    ]
    assert unaffected_mtimes.items() <= merged_mtimes.items()
    merge.merge_feeds(warehouse, *feeds)
    assert get_file_mtimes(tmp_path) == merged_mtimes


def test_result_history_adds_a_version_for_each_outcome_change(spark, either_size):
    winners = [None, None, "A", "A", "a", "A", *["B"] * 12, None]
    timestamps = {
        n: datetime(2024, 5, n) if n != 5 else None for n in range(1, len(winners) + 1)
    }
    updates = [
        {"update_id": n, "id": 7, "winner": winners[n - 1], "changed_at": timestamps[n]}
        for n in timestamps
    ]
    history_df = result_history(
        table(spark, MATCH_UPDATES, [*reversed(updates), updates[2], {"update_id": 99}])
    )
    assert rows(
        history_df,
        "version",
        "update_id",
        "winner",
        "valid_from",
        "valid_to",
        "is_current",
    ) == [
        (1, 1, None, timestamps[1], timestamps[3], False),
        (2, 3, "A", timestamps[3], None, False),
        (3, 5, "a", None, timestamps[6], False),
        (4, 6, "A", timestamps[6], timestamps[7], False),
        (5, 7, "B", timestamps[7], timestamps[19], False),
        (6, 19, None, timestamps[19], None, True),
    ]


def test_refresh_season_does_not_rewrite_other_partitions(spark, tmp_path):
    wrong_total = {"runs_scored": 4, "extra_runs": 1, "total_runs": 9}
    invalid_runs = {"runs_scored": 44, "total_runs": 1}
    balls = [{"match_id": 1, "total_runs": 2}, {"match_id": 3, **invalid_runs}]
    balls += [
        {"match_id": match_id, **ball}
        for match_id in (1, 2, 9)
        for ball in (wrong_total, invalid_runs)
    ]
    season_table = seasons.season_table(spark, str(tmp_path))
    seasons.write_by_season(
        make_star(
            spark, matches=[{"season": n} for n in (2024, 2023, 2022)], balls=balls
        ),
        season_table,
    )
    unaffected_mtimes = {
        path: mtime
        for path, mtime in get_file_mtimes(tmp_path).items()
        if not re.match("season=202[24]", path)
    }
    for season in (2024, 2024, 2022):
        seasons.refresh_season(season_table, season)
    assert rows(seasons.season_summary(season_table)) == [
        (None, 2, 10, 1),
        (2023, 2, 10, 1),
        (2024, 2, 7, 0),
    ]
    assert (
        unaffected_mtimes
        and unaffected_mtimes.items() <= get_file_mtimes(tmp_path).items()
    )
