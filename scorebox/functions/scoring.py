"""Shared cricket metrics, so that all reports define runs and wickets consistently.

Every fact row counts as a ball, including wides and duplicates, and every dismissal type counts as a wicket.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, lit, try_divide, when

BALLS_PER_OVER = 6
OVERS_PER_INNINGS = 20
WICKETS_PER_INNINGS = 10

# Inclusive range of valid runs off the bat for one ball.
RUN_RANGE = (0, 7)

# Inclusive, zero-based over range for each phase of an innings.
PHASES = {"powerplay": (0, 5), "middle": (6, 14), "death": (15, 19)}


def balls() -> Column:
    """Count the balls in a group."""
    return count(lit(1))


def runs(column: str | Column = "total_runs") -> Column:
    """Sum the runs in a group, treating nulls as 0."""
    return coalesce(F.sum(column), lit(0))


def wickets() -> Column:
    """Count the balls in a group that took a wicket."""
    return count_if("is_wicket")


def count_balls_with_runs(runs_scored: int) -> Column:
    """Count the balls in a group from which the batter scored exactly ``runs_scored`` runs."""
    return count_if(col("runs_scored") == runs_scored)


def per_over(runs_col: str = "runs", balls_col: str = "balls") -> Column:
    """Compute runs per six-ball over; return null if the ball count is 0."""
    return try_divide(col(runs_col) * BALLS_PER_OVER, col(balls_col))


def per_hundred(numerator_col: str, denominator_col: str) -> Column:
    """Compute a strike rate or percentage; return null if the denominator is 0."""
    return try_divide(col(numerator_col) * 100, col(denominator_col))


def out_of_range(bat_runs: Column, run_range: tuple[int, int] = RUN_RANGE) -> Column:
    """Check whether the runs off the bat are outside ``run_range``; return false for null."""
    return coalesce(~bat_runs.between(*run_range), lit(False))


def parse_wicket_flag(raw_flag: Column, when_missing: bool = True) -> Column:
    """Parse a raw wicket flag as a boolean: non-zero is true and null becomes ``when_missing``."""
    return coalesce(raw_flag != 0, lit(when_missing))


def phase(over: Column) -> Column:
    """Map an over to its innings phase; return null if the over is out of range."""
    return coalesce(
        *(when(over.between(*over_range), name) for name, over_range in PHASES.items())
    )
