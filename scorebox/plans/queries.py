"""Entry points for jobs that read a data directory and write a table.

Each job writes to ``target``, or to a new shared scratch path, and builds its result from the written data.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from scorebox.analytics.dashboard import compute_match_totals
from scorebox.model import audit, dimensions, feed
from scorebox.operators.profiling import row_counts
from scorebox.plans import seasons
from scorebox.schemas import LINE_NO
from scorebox.sources.catalog import CatalogWarehouse
from scorebox.sources.dataset import (
    read_deliveries,
    read_match_updates,
    read_matches,
    read_raw,
    read_star,
)
from scorebox.sources.parquet_table import overwrite_and_read
from scorebox.storage import new_scratch_path


def quarantine_deliveries(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Quarantine raw deliveries excluded from the fact table and return them with their rejection reasons."""
    rejected_df = audit.rejected_deliveries(
        read_deliveries(spark, data_dir), read_matches(spark, data_dir)
    )
    quarantined_df = overwrite_and_read(
        rejected_df, target or new_scratch_path(spark, "quarantine")
    )
    return quarantined_df.select(LINE_NO, "match_id", "reason", "first_line_no")


def match_result_history(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Write each match's result history as versioned rows with validity periods (SCD Type 2)."""
    return overwrite_and_read(
        feed.result_history(read_match_updates(spark, data_dir)),
        target or new_scratch_path(spark, "history"),
    )


def refresh_one_season(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    season: str | int = 2024,
) -> DataFrame:
    """Write the fact table partitioned by season, repair one partition, and return a per-season summary."""
    table = seasons.season_table(spark, target or new_scratch_path(spark, "seasons"))
    seasons.write_by_season(read_star(spark, data_dir), table)
    seasons.refresh_season(table, int(season))
    return seasons.season_summary(table)
