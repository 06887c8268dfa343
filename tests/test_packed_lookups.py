"""Tests for deduplication and lookup joins using packed shuffles. All test data is synthetic."""

from __future__ import annotations

import re

import pyarrow as pa
import pytest
from pyspark.sql.functions import col, spark_partition_id
from scorebox.operators import bundles, joins, parcels
from scorebox.operators.dedup import deduplicate
from scorebox.operators.frames import from_rows
from tests.rows import rows


@pytest.mark.parametrize(
    "extra",
    ["array('', null, string(x'ff'), string(x'fe'))", "array(0d, -0d, null, 1d)"],
)
def test_packed_dedup_and_lookup_match_standard_operators(spark, as_if_large, extra):
    columns = [
        "-id AS n",
        "if(id < 900, id % 3, id) AS k",
        "array('Ann', 'ann', '', null, '雨')[id % 5] AS name",
    ]
    df = spark.range(0, 960, numPartitions=2).selectExpr(
        *columns, f"{extra}[id % 4] AS `.extra`"
    )
    lookup_df = from_rows(
        spark, [("Ann", 1), ("", 2), (None, 3)], "name string, id int"
    )
    column_mapping = {"name": "id"}
    bucketed_df = bundles.with_bucket(df, ["k"], "n", 1_000)
    actual_df = bundles.deduplicate_and_map_values(
        bucketed_df.filter("k < 930"),
        "n",
        ["k"],
        lookup_df,
        column_mapping,
        bucketed_df,
    )
    assert rows(actual_df) == rows(
        joins.map_values(
            deduplicate(df.filter("k < 930"), "n"), lookup_df, column_mapping
        ),
        "n",
        "k",
        "id",
    )


@pytest.mark.parametrize("known", [0, 2_000])
def test_join_with_counter_uses_packed_shuffle_and_distributes_hot_key(
    spark, as_if_large, monkeypatch, capsys, known
):
    monkeypatch.setattr(joins, "STRETCH_BITS", 7)
    balls_df = spark.range(-3_000, 3_000, numPartitions=3).selectExpr(
        "id", "array(7, null, id)[pmod(id, 3)] AS k"
    )
    balls_df = balls_df.withColumn("runs", col("id") % 7)
    lookup_df = spark.range(known).selectExpr("int(id) AS k", "-id AS v")
    joined_df = joins.join_lookup(balls_df, lookup_df, "k", "left", counter="id")
    expected_df = balls_df.join(lookup_df, "k", "left")
    joined_df.explain("formatted")
    assert not re.search(r"\) Exchange\nInput .*runs", capsys.readouterr().out)
    assert joined_df.columns == ["id", "k", "runs", "v"] and rows(joined_df) == rows(
        expected_df, *joined_df.columns
    )
    assert max(
        rows(joined_df.filter("k = 7").groupBy(spark_partition_id()).count(), "count")
    ) < (700,)


def test_packing_compresses_sequential_values_and_preserves_small_groups():
    input_batch = pa.record_batch(
        {"_task": pa.array([*[0] * 10_000, 2, 1, 2], pa.int32()), "n": range(10_003)}
    )
    packed = list(parcels._pack_batches([input_batch]))
    assert sum(batch.nbytes for batch in packed) < 1_000
    assert sorted(
        pa.Table.from_batches(parcels._unpack_batches(packed))["n"].to_pylist()
    ) == list(range(10_003))


def test_packed_and_unpacked_rows_reach_target_partition_unchanged(spark):
    columns = [
        "if(id < 500, 0, id) AS n",
        "id",
        "array('', ' 雨', null)[id % 3]",
        "timestamp_seconds(id)",
        "id / 3",
    ]
    df = spark.range(0, 520, numPartitions=2).selectExpr(*columns, "array(id)")
    repartitioned_df = parcels.repartition_packed(df, 3, col("n"))
    assert rows(repartitioned_df.select("*", spark_partition_id())) == [
        (*row, row[0] % 3) for row in rows(df)
    ]
