"""Tests for streaming jobs with one file per micro-batch, covering late data, corrections, duplicates and restarts."""

from __future__ import annotations

import os
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from scorebox.cli import main
from scorebox.schemas import (
    BALL_FEED,
    MATCH_UPDATES,
    RAW_DELIVERIES,
    TABLES,
    TEAM_ALIASES,
)
from scorebox.session import settings
from tests.rows import (
    ALIASES_CSV,
    DELIVERIES_CSV,
    MATCHES_CSV,
    rows,
    table,
    write_csv_files,
)


@pytest.fixture(autouse=True)
def awkward_zone_and_little_state(spark):
    with settings(
        spark,
        {
            "spark.sql.session.timeZone": "Asia/Kathmandu",
            "spark.sql.shuffle.partitions": "2",
        },
    ):
        yield


@pytest.fixture
def folder(tmp_path):
    return str(tmp_path / "job")


def at(minutes: float) -> datetime:
    return datetime(2024, 5, 11, 14) + timedelta(minutes=minutes)


def make_event(
    event_id: int, offset_minutes: float = 0, delay_minutes: float = 0, **overrides
) -> dict:
    metadata = {
        "event_id": event_id,
        "bowled_at": at(offset_minutes),
        "received_at": at(offset_minutes + delay_minutes),
    }
    return (
        metadata
        | {
            "match_id": 1,
            "inning": 1,
            "over": 0,
            "ball": event_id,
            "batter": "Ann",
            "bowler": "Bo",
        }
        | overrides
    )


def rerun_after_crash(job):
    """Rerun the job, simulating a crash after its last batch was written but before the checkpoint commit."""
    for commits_dir in Path(job.folder).glob("progress/*/commits"):
        last_batch_id = max(
            int(path.name) for path in commits_dir.iterdir() if path.name.isdigit()
        )
        (commits_dir / str(last_batch_id)).unlink()
        (commits_dir / f".{last_batch_id}.crc").unlink(missing_ok=True)
    return job.catch_up()


def test_ingest_deduplicates_across_runs_before_resolving_aliases(
    spark, tmp_path, folder
):
    header, *lines = DELIVERIES_CSV.splitlines()
    static_dir = write_csv_files(
        tmp_path / "static", matches=MATCHES_CSV, aliases=ALIASES_CSV
    )
    command = [
        "stream-ingest",
        "--deliveries",
        str(tmp_path / "in"),
        "--header",
        header,
        "--folder",
        folder,
    ]
    command += [
        "--matches",
        f"{static_dir}/matches.csv",
        "--aliases",
        f"{static_dir}/aliases.csv",
    ]
    for name, batch_lines in {
        "a": lines[:4],
        "b": [*lines, lines[0].replace("Old Ants", "Ants")],
    }.items():
        write_csv_files(tmp_path / "in", **{name: "\n".join([header, *batch_lines])})
        assert main(command, spark) == 0
    assert rows(
        spark.read.parquet(f"{folder}/deliveries"),
        "match_id",
        "ball",
        "batting_team",
        "note",
    ) == [
        (1, 1, "Ants", "a"),
        (1, 1, "Ants", "a"),
        (1, 1, "Ants", "b"),
        (1, 2, "Ants", "a"),
        (2, 1, "Ants", "a"),
        (2, 1, "Cats", "a"),
    ]
