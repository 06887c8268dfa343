"""Tests for the daily refresh on twelve handwritten records covering each edge case, with hand-computed results."""

from __future__ import annotations

from dataclasses import replace

import pytest

from scorebox.analytics import dashboard
from scorebox.cli import main
from scorebox.drilldown import transform
from scorebox.model import dimensions
from scorebox.sources.warehouse import ParquetWarehouse
from scorebox.storage import get_checkpoint_dir
from tests.rows import ALIASES_CSV, DELIVERIES_CSV, MATCHES_CSV, rows, write_csv_files

EXPECTED_FACT_ROWS = [
    (1, 1, 1, 0, 1, 1, 2, 1, 2, 6, 0, 6, False, None),
    (2, 1, 1, 0, 1, 1, 2, 1, 2, 6, 0, 6, False, None),
    (3, 1, 1, 0, 2, 1, 2, 1, 2, 0, 1, 1, True, "run out"),
    (4, 2, 1, 0, 1, None, 4, 1, 3, 3, 0, 3, False, None),
    (5, 2, 2, 0, 1, 4, 1, 3, 1, 1, 0, 1, True, None),
]


@pytest.fixture(scope="module")
def landing(tmp_path_factory):
    landing_dir = tmp_path_factory.mktemp("landing")
    return write_csv_files(
        landing_dir, matches=MATCHES_CSV, deliveries=DELIVERIES_CSV, aliases=ALIASES_CSV
    )


def test_pipeline_steps_run_individually_from_cli(spark, landing, tmp_path, capsys):
    staging_args = ["--staging", str(tmp_path / "staging")]
    warehouse_args = ["--warehouse", str(tmp_path / "wh")]
    source_args = ["--raw", landing, "--aliases", f"{landing}/aliases.csv"]
    assert (
        main(["transform", *source_args, "--strip-lookups", *staging_args], spark) == 0
    )
    assert main(["load", *staging_args, *warehouse_args], spark) == 0
    assert main(["validate", *warehouse_args], spark) == 1
    assert (
        main(["validate", *warehouse_args, "--teams", "4", "--seasons", "2"], spark)
        == 0
    )
    assert main(["dashboard", *warehouse_args, "--season", "2020/21"], spark) == 2
    assert (
        main(
            [
                "query",
                "top_run_scorers",
                "--data",
                warehouse_args[1],
                "--output",
                str(tmp_path / "top"),
            ],
            spark,
        )
        == 0
    )
    assert rows(spark.read.parquet(str(tmp_path / "top"))) == [
        (1, "Ann", 15),
        (2, "de Cy", 1),
    ]
    statement = "SELECT city FROM dim_match WHERE season = :year"
    assert main(["sql", statement, "--bind", "year=2021", *warehouse_args], spark) == 0
    assert main(["list"], spark) == 0
    stdout = capsys.readouterr().out
    assert "Alpha" in stdout and "bowling_economy" in stdout


@pytest.mark.parametrize(
    "command", [["dashboard"], ["validate"], ["load", "--staging", "nowhere"]]
)
def test_missing_directory_fails_without_creating_warehouse(spark, tmp_path, command):
    assert main([*command, "--warehouse", str(tmp_path / "typo")], spark) == 2
    assert not (tmp_path / "typo").exists()


def test_runtime_error_exit_code_differs_from_failed_checks(
    spark, tmp_path, monkeypatch
):
    def raise_runtime_error(_self):
        raise RuntimeError("gave up")

    monkeypatch.setattr(ParquetWarehouse, "recreate", raise_runtime_error)
    assert main(["create-schema", "--warehouse", str(tmp_path)], spark) == 2
