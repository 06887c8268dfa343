"""The two standard check suites: pre-load constraints and post-load health checks."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_distinct, lit

from scorebox.functions.scoring import RUN_RANGE, out_of_range
from scorebox.quality.checks import (
    Check,
    Measure,
    Orphans,
    RowCount,
    UniqueKey,
    not_null,
    run_checks,
)
from scorebox.quality.gate import enforce
from scorebox.schemas import (
    FOREIGN_KEYS,
    PRIMARY_KEYS,
    REQUIRED_NAME_COLUMNS,
    ForeignKey,
    StarSchema,
)


@dataclass(frozen=True)
class Expectations:
    """League-specific expected values for the warehouse health checks."""

    teams: int = 15
    seasons: int = 17
    run_range: tuple[int, int] = RUN_RANGE


def health_checks(expected: Expectations = Expectations()) -> list[Check]:
    """Return the nine completeness, integrity and validity checks. Null foreign keys count as orphans."""
    fact_table = "fact_deliveries"
    return [
        RowCount("fact_not_empty", fact_table, lit(True), lambda n: n > 0),
        Measure("match_not_empty", "dim_match", count("*"), lambda n: n > 0),
        Measure("team_count", "dim_team", count("*"), lambda n: n == expected.teams),
        Orphans(
            "orphan_match",
            ForeignKey(fact_table, "match_id", "dim_match"),
            null_allowed=False,
        ),
        Orphans(
            "orphan_batsman",
            ForeignKey(fact_table, "batsman_id", "dim_player"),
            null_allowed=False,
        ),
        not_null("null_batsman", fact_table, "batsman_id"),
        not_null("null_bowler", fact_table, "bowler_id"),
        RowCount(
            "runs_range",
            fact_table,
            out_of_range(col("runs_scored"), expected.run_range),
        ),
        Measure(
            "season_count",
            "dim_match",
            count_distinct("season"),
            lambda n: n == expected.seasons,
        ),
    ]


def validate(
    star: StarSchema,
    expected: Expectations = Expectations(),
    extra_checks: Sequence[Check] = (),
) -> DataFrame:
    """Run all health checks, then log and return the report. On failure, raise :class:`ChecksFailed` with it."""
    return enforce(run_checks(star.tables(), [*health_checks(expected), *extra_checks]))


def constraints() -> list[Check]:
    """Return the relational constraint checks: primary keys, non-null names and foreign keys."""
    return [
        *(
            UniqueKey(f"{table.split('_')[1]}_key", table, [key])
            for table, key in PRIMARY_KEYS.items()
        ),
        *(
            not_null(f"{column}_filled", table, column)
            for table, column in REQUIRED_NAME_COLUMNS.items()
        ),
        *(Orphans(f"{key.table}.{key.column}", key) for key in FOREIGN_KEYS),
    ]
