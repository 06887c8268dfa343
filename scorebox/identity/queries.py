"""Entry points for running the entity resolution reports on a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from scorebox.identity import namesakes, renames, spellings
from scorebox.sources.dataset import read_deliveries, read_matches, read_raw


def player_name_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster spellings that likely refer to the same player and map each to a canonical name."""
    return spellings.cluster_player_names(read_deliveries(spark, data_dir))


def split_namesakes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute career stats, disambiguating players of the same name by their teams, dates and teammates."""
    return namesakes.compute_namesake_careers(read_raw(spark, data_dir))


def venue_name_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster spellings that likely refer to the same venue and map each to a canonical name."""
    return spellings.cluster_venue_names(read_matches(spark, data_dir))


def team_alias_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return likely team renames as candidates for the alias table."""
    return renames.detect_team_renames(
        read_deliveries(spark, data_dir), read_matches(spark, data_dir)
    )
