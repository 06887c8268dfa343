"""Tests for shuffling rows in packed batches. All test data is synthetic."""

from __future__ import annotations

import re

import pytest
from pyspark.sql.functions import col, spark_partition_id

from scorebox.operators import parcels
from scorebox.session import settings
from scorebox.sources import parquet_table
from scorebox.sources.warehouse import ParquetWarehouse
from tests.rows import rows, make_star

BALLS = [
    {"match_id": (None, 1, -9_000, 9_000)[n % 4], "total_runs": n} for n in range(80)
]


@pytest.mark.parametrize("load", [1, parcels.BYTES_PER_LOAD])
def test_rows_reach_target_partition_unchanged(spark, monkeypatch, load):
    monkeypatch.setattr(parcels, "BYTES_PER_LOAD", load)
    columns = [
        "nullif(id, 3) AS n",
        "array('', ' 雨', null)[pmod(id, 3)] AS `a.b`",
        "date'2024-05-01'",
        "id > 0",
    ]
    df = spark.range(-20, 20, numPartitions=2).selectExpr(*columns)
    duplicated_df = df.union(df)
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "7"}):
        repartitioned_df = parcels.repartition_packed(duplicated_df, 3, col("n"))
        assert repartitioned_df.dtypes == duplicated_df.dtypes
        assert rows(repartitioned_df.select("*", spark_partition_id())) == [
            (*row, (row[0] or 0) % 3) for row in rows(duplicated_df)
        ]


def test_refresh_splits_skewed_bucket_across_files(
    spark, tmp_path, as_if_large, monkeypatch
):
    monkeypatch.setattr(parquet_table, "ROWS_PER_WRITER", 10)
    star = make_star(spark, balls=BALLS)
    warehouse = ParquetWarehouse(spark, str(tmp_path))
    warehouse.replace(star)
    assert (
        rows(warehouse.read().fact) == rows(star.fact)
        and len(warehouse.read().fact.inputFiles()) > 8
    )
