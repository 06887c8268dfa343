"""Entry points for running data quality reports on a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat_ws

from scorebox.model.cleaning import BALL_REQUIRED
from scorebox.quality import consistency, feed_health
from scorebox.quality.checks import UniqueKey, not_null, run_checks
from scorebox.quality.foreign_keys import foreign_key_counts
from scorebox.quality.suites import validate
from scorebox.schemas import BALL_KEY, PRIMARY_KEYS, REQUIRED_NAME_COLUMNS
from scorebox.sources.dataset import (
    FILE_NAMES,
    read_ball_feed,
    read_deliveries,
    read_matches,
    read_star,
)


def dq_primary_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that the five warehouse primary keys and the underlying natural keys are unique and non-null."""
    checks = [
        *(
            UniqueKey(FILE_NAMES[table], table, [key])
            for table, key in PRIMARY_KEYS.items()
        ),
        UniqueKey("raw_matches", "raw_matches", ["id"]),
        UniqueKey("raw_deliveries_position", "raw_deliveries", BALL_KEY),
        UniqueKey("wh_fact_position", "fact_deliveries", BALL_KEY),
    ]
    return run_checks(_read_raw_and_warehouse_tables(spark, data_dir), checks)


def dq_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that the required warehouse name columns and required raw columns contain no nulls."""
    required_cols = [
        *REQUIRED_NAME_COLUMNS.items(),
        ("raw_matches", "id"),
        *(("raw_deliveries", name) for name in BALL_REQUIRED),
    ]
    checks = [
        not_null(f"{FILE_NAMES.get(table, table)}.{name}", table, name)
        for table, name in required_cols
    ]
    return run_checks(_read_raw_and_warehouse_tables(spark, data_dir), checks)


def dq_foreign_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that the ten foreign keys resolve, reporting counts of orphan rows and distinct missing keys."""
    counts_df = foreign_key_counts(read_star(spark, data_dir).tables()).replace(
        FILE_NAMES, subset="table_name"
    )
    return counts_df.select(
        concat_ws(".", "table_name", "column_name").alias("check_name"),
        col("orphan_rows").alias("value"),
        "missing_keys",
        "null_rows",
        (col("orphan_rows") == 0).alias("passed"),
    )


def dq_custom_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count violations of the standard row-level rules per season."""
    return consistency.rule_violations(
        read_star(spark, data_dir), consistency.BALL_RULES
    )


def dq_ball_sequence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return overs with missing or duplicate balls."""
    return consistency.invalid_overs(read_star(spark, data_dir).fact)


def dq_result_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return matches whose recorded winner or margin differs from the ball-by-ball data."""
    return consistency.result_mismatches(read_star(spark, data_dir))


def dq_innings_laws(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return innings that exceed the limits on wickets, batters or overs per bowler."""
    return consistency.innings_limit_violations(read_star(spark, data_dir).fact)


def dq_feed_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily live event latency, which indicates how long streaming jobs must wait for late data."""
    return feed_health.arrival_delays(read_ball_feed(spark, data_dir))


def dq_feed_against_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview how merging the live feed would change each match's stored balls and runs."""
    return feed_health.preview_merge(
        read_ball_feed(spark, data_dir), read_star(spark, data_dir).fact
    )


def _read_raw_and_warehouse_tables(
    spark: SparkSession, data_dir: str
) -> dict[str, DataFrame]:
    raw_tables = {
        "raw_matches": read_matches(spark, data_dir),
        "raw_deliveries": read_deliveries(spark, data_dir),
    }
    return raw_tables | read_star(spark, data_dir).tables()
