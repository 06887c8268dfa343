"""Clean raw records: drop incomplete rows, deduplicate, then resolve team aliases.

The order matters. Deduplication compares every raw column and runs before aliases are resolved, so two deliveries
that differ only in a note, or in a team's old and new name, are both kept.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, shiftright

from scorebox.operators.bundles import with_bucket, repartition_by_bucket
from scorebox.operators.dedup import deduplicate, keep_first
from scorebox.operators.frames import columns_of
from scorebox.operators.joins import replace_values, drop_orphans
from scorebox.schemas import LINE_NO

MATCH_TEAMS = ("team1", "team2", "toss_winner", "winner")
BALL_TEAMS = ("batting_team", "bowling_team")
BALL_PLAYERS = ("batter", "bowler")
BALL_REQUIRED = ("match_id", *BALL_PLAYERS)

# An innings with more records than this indicates a placeholder or missing id.
LONGEST_INNINGS = 5_000
# Match ids that differ only in the low RUN_BITS bits form a range. A valid range has fewer than LONGEST_RUN records.
RUN_BITS, LONGEST_RUN = 9, 200_000


def is_complete() -> Column:
    """Check that a delivery has a non-null match id, batter and bowler."""
    return (
        col("match_id").isNotNull()
        & col("batter").isNotNull()
        & col("bowler").isNotNull()
    )


def first_matches(matches: DataFrame) -> DataFrame:
    """Return the first record for each match id. Records with a null id are treated as one match."""
    return keep_first(matches, ["id"], LINE_NO)


def match_ids(matches: DataFrame) -> DataFrame:
    """Return the distinct match ids as ``match_id``."""
    return matches.select(col("id").alias("match_id")).distinct()


def clean_matches(matches: DataFrame, aliases: DataFrame) -> DataFrame:
    """Keep the first record for each match and resolve team aliases."""
    return replace_values(first_matches(matches), aliases, MATCH_TEAMS)


def bucket_by_innings(deliveries: DataFrame) -> DataFrame:
    """Bucket deliveries by innings, which co-locates duplicates and leaves few distinct names per bucket."""
    return with_bucket(deliveries, ["match_id", "inning"], LINE_NO, LONGEST_INNINGS)


def bucket_by_match_range(deliveries: DataFrame) -> DataFrame:
    """Bucket deliveries by match id ranges sized to fill a batch, falling back to innings if ranges are too large."""
    return bucket_by_innings(
        with_bucket(
            deliveries, [shiftright("match_id", RUN_BITS)], LINE_NO, LONGEST_RUN
        )
    )


def distinct_deliveries(deliveries: DataFrame) -> DataFrame:
    """Drop incomplete deliveries and deduplicate the rest, keeping the first occurrence."""
    complete = repartition_by_bucket(
        bucket_by_innings(deliveries).filter(is_complete())
    )
    return deduplicate(complete, LINE_NO).select(*columns_of(deliveries))


def clean_deliveries(deliveries: DataFrame, aliases: DataFrame) -> DataFrame:
    """Return complete, deduplicated deliveries with team aliases resolved, including those of unknown matches."""
    return replace_values(distinct_deliveries(deliveries), aliases, BALL_TEAMS)


def loadable_deliveries(deliveries: DataFrame, matches: DataFrame) -> DataFrame:
    """Return the complete, deduplicated deliveries of known matches for the fact table, with values unchanged."""
    matched = drop_orphans(
        bucket_by_innings(deliveries), match_ids(matches), "match_id"
    )
    return distinct_deliveries(matched).select(*columns_of(deliveries))
