"""Entry points that build the transform's tables and audits from a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from scorebox.model import audit, cleaning, dimensions
from scorebox.session import run_concurrently
from scorebox.sources.dataset import (
    read_aliases,
    read_deliveries,
    read_matches,
    read_raw,
    read_table,
)


def clean_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first record for each match, with team aliases resolved."""
    return cleaning.clean_matches(
        read_matches(spark, data_dir), read_aliases(spark, data_dir)
    )


def clean_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return complete, deduplicated deliveries, with team aliases resolved."""
    return cleaning.clean_deliveries(
        read_deliveries(spark, data_dir), read_aliases(spark, data_dir)
    )


def dim_team(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the team dimension, with deterministic surrogate keys and renamed teams merged."""
    return dimensions.team_dimension(read_raw(spark, data_dir))


def dim_player(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the player dimension from all batters and bowlers, with deterministic surrogate keys."""
    return dimensions.player_dimension(read_deliveries(spark, data_dir))


def dim_venue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the venue dimension, taking each venue's city from its first match."""
    return dimensions.venue_dimension(read_matches(spark, data_dir))


def dim_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the match dimension: parsed date, derived season, team and venue keys, and margin by result type."""
    raw = read_raw(spark, data_dir)
    teams, venues = run_concurrently(
        spark,
        lambda: dimensions.team_dimension(raw),
        lambda: dimensions.venue_dimension(raw.matches),
    )
    return dimensions.match_dimension(
        cleaning.clean_matches(raw.matches, raw.aliases), teams, venues
    )


def audit_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the raw records remaining after each cleaning step."""
    return audit.stage_counts(
        read_matches(spark, data_dir), read_deliveries(spark, data_dir)
    )


def unresolved_lookups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report names that silently resolve to null keys, and whether trimming would fix them."""
    return audit.unresolved_names(read_raw(spark, data_dir))


def conflicting_match_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report matches with conflicting duplicate records, of which only the first is kept."""
    return audit.conflicting_matches(read_matches(spark, data_dir))


def raw_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every column of both raw inputs for inspection before loading."""
    return audit.raw_profile(
        {
            name: read_table(spark, data_dir, name)
            for name in ("raw_matches", "raw_deliveries")
        }
    )
