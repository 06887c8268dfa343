"""Tests for the physical plan properties that queries need in order to scale to 1000x the data."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, spark_partition_id, when

from scorebox.analytics import dashboard
from scorebox.analytics import queries as analytics
from scorebox.analytics.scope import ALL_AND_EACH, Scope
from scorebox.model import queries as model
from scorebox.operators.joins import join_lookup, prune_by_key_ranges
from scorebox.operators.ordering import number_rows, running_totals, sort_by_counter
from scorebox.quality.checks import run_checks
from scorebox.quality.suites import constraints, health_checks
from scorebox.session import settings
from scorebox.sources.dataset import read_star
from tests.compare import data_dir


@pytest.fixture
def plan_of(capsys):
    def get_physical_plan(df) -> str:
        df.explain()
        return capsys.readouterr().out.split("== Initial Plan ==")[0]

    return get_physical_plan


def largest_partition_fraction(df) -> float:
    sizes = [
        row["count"]
        for row in df.groupBy(spark_partition_id())
        .agg(count("n").alias("count"))
        .collect()
    ]
    return max(sizes) / sum(sizes)


def test_ranking_prunes_columns_and_limits_before_shuffle(spark, plan_of):
    plan = plan_of(analytics.top_run_scorers_season(spark, data_dir("sf0.001")))
    assert (
        "ReadSchema: struct<match_id:bigint,batsman_id:bigint,runs_scored:int>" in plan
    )
    assert re.search(r"WindowGroupLimit .*Partial", plan)


def test_season_filter_is_pushed_down_to_scan(spark, plan_of):
    plan = plan_of(analytics.dashboard_one_season(spark, data_dir("sf0.001")))
    match_scans = [
        line for line in plan.splitlines() if "FileScan" in line and "season#" in line
    ]
    assert len(match_scans) >= 5 and all(
        "EqualTo(season,2024)" in scan for scan in match_scans
    )


@pytest.mark.parametrize(
    "query",
    [analytics.dashboard_one_season, analytics.season_standings, model.dim_match],
)
def test_large_inputs_avoid_broadcasts_cartesian_joins_and_python_udfs(
    spark, as_if_large, plan_of, query
):
    assert not re.search(
        "Broadcast|Cartesian|Python|Pandas", plan_of(query(spark, data_dir("sf0.001")))
    )


def test_skew_join_splits_hot_key_between_aggregations(spark, as_if_large, plan_of):
    join_key = when(col("id") % 2 == 0, 0).when(col("id") > 1, col("id"))
    df = spark.range(0, 60_000, numPartitions=8).withColumn("k", join_key)
    joined_df = (
        join_lookup(df, df.groupBy("k").count(), "k", "left")
        .groupBy("k")
        .agg(F.max("id"), F.max("count"))
    )
    low_threshold_conf = {
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
    }
    with settings(spark, low_threshold_conf):
        joined_df.collect()
    assert "skew=true" in plan_of(joined_df)


def test_row_numbers_and_running_totals_distribute_single_group_across_partitions(
    spark, as_if_large
):
    df = spark.range(20_000).withColumn("k", lit("everything"))
    assert largest_partition_fraction(number_rows(df, "n", ["id"])) < 0.6
    assert (
        largest_partition_fraction(running_totals(df, {"n": col("id")}, ["id"], ["k"]))
        < 0.4
    )


def test_hot_and_null_keys_are_distributed_without_aqe(spark, as_if_large):
    join_key = when(col("id") % 3 == 0, 0).when(col("id") % 3 == 1, col("id"))
    df = spark.range(0, 30_000, numPartitions=24).withColumn("k", join_key)
    lookup_df = spark.range(30_000).toDF("k")
    with settings(
        spark,
        {"spark.sql.adaptive.enabled": "false", "spark.sql.shuffle.partitions": "24"},
    ):
        joined_df = join_lookup(
            df, lookup_df.withColumn("v", col("k") + 1), "k", "left", skewed_like=df
        )
        assert (
            largest_partition_fraction(joined_df.withColumn("n", coalesce("v", "id")))
            < 0.15
        )
        assert joined_df.where("v <=> k + 1").count() == joined_df.count() == 30_000


def test_all_panels_share_one_fact_table_scan(spark, plan_of):
    star = read_star(spark, data_dir("sf0.001"))
    assert (
        plan_of(dashboard.compute_ball_subtotals(star, ALL_AND_EACH)).count("wh_fact")
        == 1
    )
    assert "wh_fact" not in plan_of(dashboard.build_panels(star, ALL_AND_EACH))


@pytest.mark.parametrize("suite", [health_checks, constraints])
def test_check_suite_scans_fact_table_once(spark, as_if_large, plan_of, suite):
    assert (
        plan_of(
            run_checks(read_star(spark, data_dir("sf0.001")).tables(), suite())
        ).count("wh_fact")
        == 1
    )


def test_single_season_pushes_filter_to_fact_scan_without_broadcast(
    spark, as_if_large, plan_of
):
    plan = plan_of(
        dashboard.compute_ball_subtotals(
            read_star(spark, data_dir("sf0.1")), Scope.of(2024)
        )
    )
    assert (
        re.search(r"wh_fact.*PushedFilters: .*GreaterThanOrEqual\(match_id", plan)
        and "Broadcast" not in plan
    )


def test_range_pruning_keeps_only_requested_key_ranges(spark, as_if_large):
    keys_df = spark.range(-90_000, -89_900).union(spark.range(500, 600))
    assert (
        prune_by_key_ranges(spark.range(-100_000, 100_000), keys_df, "id").count()
        == 200
    )


def test_sort_by_counter_uses_packed_shuffle(spark, as_if_large, plan_of):
    source_df = spark.range(99, -1, -1, numPartitions=3)
    sorted_df = sort_by_counter(source_df, "id", source_df)
    assert re.findall(r"Exchange .*\n\W*(\w+)", plan_of(sorted_df)) == ["MapInArrow"]
    assert [row.id for row in sorted_df.collect()] == list(range(100))
