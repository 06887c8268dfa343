"""Season filtering and grouping for dashboard metrics."""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, explode, lit

from scorebox.operators.frames import from_rows, union_by_name

ALL = "All"


def parse_season(season: str | int) -> int | None:
    """Parse a four-digit year, or return None for ``All``. Raise ``ValueError`` for any other value."""
    if season == ALL:
        return None
    if not re.fullmatch(r"[0-9]{4}", str(season)):
        raise ValueError(
            f"The season must be {ALL!r} or a four-digit year, not {season!r}."
        )
    return int(season)


@dataclass(frozen=True)
class Scope:
    """Aggregation scope: all seasons combined, per season, both in a single pass, or one year.

    Results include a ``scope`` column containing ``All`` or the year as a string. Matches with a null season
    count only toward ``All``.
    """

    together: bool
    by_season: bool
    year: int | None = None

    @classmethod
    def of(cls, season: str | int) -> Scope:
        """Create a scope from ``All`` or a year."""
        year = parse_season(season)
        return cls(together=year is None, by_season=year is not None, year=year)

    @property
    def keys(self) -> list[str]:
        """The match columns to group subtotals by."""
        return ["season"] if self.by_season else []

    def matches(self, match: DataFrame) -> DataFrame:
        """Filter to the matches in this scope."""
        if self.year is not None:
            return match.filter(col("season") == self.year)
        return match if self.together else match.filter(col("season").isNotNull())

    def spread(self, subtotals: DataFrame) -> DataFrame:
        """Explode each subtotal into one row per ``scope`` it contributes to."""
        labels = [lit(ALL)] * self.together + [
            col(key).cast("string") for key in self.keys
        ]
        return subtotals.withColumn("scope", explode(array(*labels))).filter(
            col("scope").isNotNull()
        )

    def with_requested(self, scoped_df: DataFrame) -> DataFrame:
        """Append a null placeholder row for ``All`` or the requested year, so it appears even with no data."""
        labels = (
            [ALL] if self.together else [] if self.year is None else [str(self.year)]
        )
        return union_by_name(
            [
                scoped_df,
                from_rows(
                    scoped_df.sparkSession,
                    [(label,) for label in labels],
                    "scope string",
                ),
            ]
        )


ALL_SEASONS = Scope(together=True, by_season=False)
EACH_SEASON = Scope(together=False, by_season=True)
ALL_AND_EACH = Scope(together=True, by_season=True)
