"""Incremental job run between full refreshes: merge the feeds into the warehouse and publish the dashboard."""

from __future__ import annotations

from pyspark.sql import DataFrame

from scorebox.plans.extracts import publish_dashboard
from scorebox.plans.merge import merge_feeds
from scorebox.quality.suites import Expectations, validate
from scorebox.session import run_concurrently
from scorebox.sources.warehouse import ParquetWarehouse


def run_update(
    warehouse: ParquetWarehouse,
    serving_path: str,
    updates: DataFrame,
    events: DataFrame,
    aliases: DataFrame,
    expectations: Expectations = Expectations(),
) -> DataFrame:
    """Merge both feeds, run the data quality checks and refresh the serving table. Return the check report.

    Failed checks raise :class:`~scorebox.quality.gate.ChecksFailed`, but only after the serving table is refreshed.
    The merges are not rolled back, and rerunning with the same feeds is idempotent.
    """
    merge_feeds(warehouse, updates, events, aliases)
    spark, star = warehouse.spark, warehouse.read()
    _, report_df = run_concurrently(
        spark,
        lambda: publish_dashboard(star, serving_path),
        lambda: validate(star, expectations),
    )
    return report_df
