"""Readers for a data directory, which holds one ``<table>.parquet`` file or directory per input table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from scorebox import schemas
from scorebox.schemas import RawTables, StarSchema
from scorebox.sources.raw_csv import replace_null_markers
from scorebox.sources.warehouse import ParquetWarehouse
from scorebox.storage import join_path

# Maps each warehouse table to its file name in a data directory.
FILE_NAMES = {
    "dim_team": "wh_team",
    "dim_venue": "wh_venue",
    "dim_player": "wh_player",
    "dim_match": "wh_match",
    "fact_deliveries": "wh_fact",
}


def read_table(
    spark: SparkSession, data_dir: str, name: str, schema: StructType | None = None
) -> DataFrame:
    """Read one table as stored. Passing a schema skips schema inference."""
    reader = spark.read.schema(schema) if schema else spark.read
    return reader.parquet(join_path(data_dir, f"{name}.parquet"))


def read_star(spark: SparkSession, data_dir: str) -> StarSchema:
    """Read the current warehouse tables. ``data_dir`` may also be a versioned warehouse loaded by the daily job."""
    if (warehouse := ParquetWarehouse(spark, data_dir)).version():
        return warehouse.read()
    return StarSchema.of(
        lambda table: read_table(
            spark, data_dir, FILE_NAMES[table], schemas.TABLES[table]
        )
    )


def read_raw(spark: SparkSession, data_dir: str) -> RawTables:
    """Read the raw matches, raw deliveries and team aliases."""
    return RawTables(
        read_matches(spark, data_dir),
        read_deliveries(spark, data_dir),
        read_aliases(spark, data_dir),
    )


def read_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw matches with an inferred schema, converting missing-value markers to null."""
    return replace_null_markers(read_table(spark, data_dir, "raw_matches"))


def read_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw deliveries with an inferred schema, converting missing-value markers to null."""
    return replace_null_markers(read_table(spark, data_dir, "raw_deliveries"))


def read_aliases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the mapping from former to current team names."""
    return read_table(spark, data_dir, "team_aliases", schemas.TEAM_ALIASES)


def read_match_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the change feed of new and updated matches."""
    return read_table(spark, data_dir, "match_updates", schemas.MATCH_UPDATES)


def read_ball_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the events received from the live scoring feed."""
    return read_table(spark, data_dir, "ball_feed", schemas.BALL_FEED)
