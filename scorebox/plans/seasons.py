"""A copy of the fact table partitioned by season, so each season can be read or overwritten independently."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, count_if
from pyspark.sql.types import StructType

from scorebox.functions import scoring
from scorebox.operators.joins import join_lookup
from scorebox.schemas import TABLES, StarSchema
from scorebox.sources.parquet_table import ParquetTable, partition_by_column


def season_table(spark: SparkSession, path: str) -> ParquetTable:
    """Return the table at ``path``, with the fact schema plus a ``season`` partition column."""
    schema = StructType([*TABLES["fact_deliveries"], TABLES["dim_match"]["season"]])
    return ParquetTable(spark, path, schema, partition_by_column("season"))


def write_by_season(star: StarSchema, table: ParquetTable) -> None:
    """Write the full fact table. Balls whose match is unknown or has no season go to the null partition."""
    balls = join_lookup(
        star.fact,
        star.match.select("match_id", "season"),
        "match_id",
        "left",
        skewed_like=star.fact,
    )
    table.replace(balls, gather=False)


def repair_runs(balls: DataFrame) -> DataFrame:
    """Drop balls with out-of-range runs and recompute ``total_runs`` where both components are non-null."""
    total_runs = coalesce(col("runs_scored") + col("extra_runs"), "total_runs")
    return balls.filter(~scoring.out_of_range(col("runs_scored"))).withColumn(
        "total_runs", total_runs
    )


def refresh_season(
    table: ParquetTable,
    season: int,
    repair_fn: Callable[[DataFrame], DataFrame] = repair_runs,
) -> None:
    """Overwrite one season's partition with its repaired rows. No other partition is read or written."""
    if table.rewrite([season], repair_fn) == 0:
        table.empty_partition(season)


def season_summary(table: ParquetTable) -> DataFrame:
    """Return ``(season, balls, runs, out_of_range)`` for each season in the table."""
    return (
        table.read()
        .groupBy("season")
        .agg(
            scoring.balls().alias("balls"),
            scoring.runs().alias("runs"),
            count_if(scoring.out_of_range(col("runs_scored"))).alias("out_of_range"),
        )
    )
