"""Tests for optimisations that keep runtime, shuffles and memory proportional to input size. All data is synthetic."""

from __future__ import annotations

import re
import uuid

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql.functions import col, lit, spark_partition_id

from scorebox.analytics import queries as analytics
from scorebox.drilldown import transform
from scorebox.functions.parsing import parse_as
from scorebox.identity.namesakes import appearances
from scorebox.model import audit, cleaning
from scorebox.model import queries as model
from scorebox.operators import bundles, fixed_point, ordering
from scorebox.operators.frames import from_rows
from scorebox.plans import queries as plans
from scorebox.ratings.players import fit_scoring_effects
from scorebox.schemas import LONG, RAW_DELIVERIES, RAW_MATCHES, TEAM_ALIASES
from scorebox.session import settings
from scorebox.sources.dataset import read_raw
from scorebox.sources.parquet_table import ParquetTable, partition_by_id_range
from tests.rows import rows


def test_parse_as_strips_zero_fraction_without_regex(spark, capsys):
    raw_values = ["7", "7.0", "-7.000", f"{2**63 - 1}.0", None]
    df = from_rows(spark, enumerate(raw_values), "n int, text string").repartition(2)
    parsed_df = df.select("n", parse_as(col("text"), LONG, "text").alias("value"))
    assert rows(parsed_df) == list(enumerate([7, 7, -7, 2**63 - 1, None]))
    parsed_df.explain()
    assert "regexp_replace(text" not in capsys.readouterr().out


def ball(match_id, ball_index, batter="Ann"):
    return (
        match_id,
        1,
        ball_index // 6,
        ball_index % 6,
        batter,
        f"Bowler {ball_index // 6}",
        "Reds",
        "Blues",
        1,
        0,
        1,
        0,
        None,
    )


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Write a long innings, a short one with a padded name, an orphan, a null match ID and six trailing duplicates."""
    path = tmp_path_factory.mktemp("data")
    balls = [
        *(ball(1, n) for n in range(30)),
        ball(2, 0, "Bea"),
        ball(2, 1, " Bea"),
        ball(9, 0),
        ball(None, 0),
    ]
    matches = [
        (
            n,
            "2024",
            "Ely",
            "2024-05-01",
            "Reds",
            "Blues",
            "Reds",
            "Reds",
            "runs",
            "4",
            "Oval",
        )
        for n in (1, 2)
    ]
    tables = {
        "raw_deliveries": ([*balls, *[ball(1, 0)] * 6], RAW_DELIVERIES),
        "raw_matches": (matches, RAW_MATCHES),
    }
    for name, (records, schema) in tables.items():
        numbered_records = [
            (line_no, *record) for line_no, record in enumerate(records, start=1)
        ]
        df = from_rows(spark, numbered_records, f"line_no bigint, {schema.toDDL()}")
        df.withColumn("extras_type", lit("NA")).write.parquet(f"{path}/{name}.parquet")
    from_rows(spark, [("Pinks", "Reds")], TEAM_ALIASES).write.parquet(
        f"{path}/team_aliases.parquet"
    )
    return str(path)


def line_ups(spark, folder):
    return appearances(read_raw(spark, folder))


@pytest.mark.parametrize(
    "query",
    [
        plans.quarantine_deliveries,
        line_ups,
        model.audit_row_counts,
        model.clean_deliveries,
        transform.distinct_ball_records,
        analytics.official_economy,
    ],
)
def test_deliveries_are_shuffled_by_innings_not_by_all_columns(
    spark, folder, monkeypatch, capsys, query
):
    # Lower the threshold: an input this small would otherwise run in one task, with no shuffle key in the plan.
    monkeypatch.setattr(ordering, "SMALL_GROUP", 7)
    original_write = DataFrameWriter.parquet

    def explain_and_write(writer, *args):
        writer._df.explain()
        original_write(writer, *args)

    monkeypatch.setattr(DataFrameWriter, "parquet", explain_and_write)
    query(spark, folder).explain()
    exchanges = " ".join(
        re.findall("Exchange hashpartitioning.*", capsys.readouterr().out)
    )
    assert "_bundle" in exchanges and not re.search("dismissal_kind|_record", exchanges)


def test_bucketed_lookup_does_not_reshuffle_deliveries(
    spark, folder, monkeypatch, capsys
):
    monkeypatch.setattr(cleaning, "LONGEST_INNINGS", 10)
    monkeypatch.setattr(ordering, "ROWS_PER_TASK", 4)
    bucketed_df = cleaning.bucket_by_innings(read_raw(spark, folder).deliveries)
    lookup_df = from_rows(spark, [("Ann", 1), ("Bea", 2)], "name string, id int")
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        result_df = bundles.map_bucketed_values(
            cleaning.distinct_deliveries(bucketed_df),
            lookup_df,
            {"batter": "id"},
            bucketed_df,
        )
        result_df.explain()
        assert rows(result_df, "line_no", "id") == [
            *((n, 1) for n in range(1, 31)),
            (31, 2),
            (32, None),
            (33, 1),
        ]
        assert (
            len(
                set(
                    rows(
                        result_df.filter("match_id = 1").select(
                            spark_partition_id(), "id"
                        )
                    )
                )
            )
            > 5
        )
    assert re.findall(
        r"Exchange hashpartitioning\(_bundle#\w+, (\d+)\)", capsys.readouterr().out
    ) == ["10", "10"]


@pytest.mark.parametrize(
    ("limit", "value"), [("MAX_CROWDED", 1), ("MAX_CROWDED", 0), ("ROWS_PER_TASK", 5)]
)
def test_detects_duplicates_in_oversized_innings_and_heavily_duplicated_rows(
    spark, folder, monkeypatch, limit, value
):
    monkeypatch.setattr(cleaning, "LONGEST_INNINGS", 10)
    monkeypatch.setattr(bundles, limit, value)
    raw = read_raw(spark, folder)
    assert bundles.is_bucketed(cleaning.bucket_by_innings(raw.deliveries)) == (
        value == 1
    )
    rejected = rows(
        audit.rejected_deliveries(raw.deliveries, raw.matches),
        "line_no",
        "reason",
        "first_line_no",
    )
    assert rejected == [
        (33, "orphan", None),
        (34, "no_match_id", None),
        *((n, "repeat", 1) for n in range(35, 41)),
    ]


@pytest.fixture
def most_tasks(spark, monkeypatch):
    """Yield a function that runs an action with many shuffle partitions and returns its largest stage's task count."""
    monkeypatch.setattr(fixed_point, "LINKS_PER_TASK", 1)
    sc = spark.sparkContext
    job_group_id = uuid.uuid4().hex

    def measure_max_tasks(action) -> int:
        sc.setLocalProperty("spark.jobGroup.id", job_group_id)
        with settings(
            spark, {"spark.sql.shuffle.partitions": str(10 * sc.defaultParallelism)}
        ):
            action()
        tracker = sc.statusTracker()
        stage_ids = [
            stage_id
            for job_id in tracker.getJobIdsForGroup(job_group_id)
            for stage_id in tracker.getJobInfo(job_id).stageIds
        ]
        return max(
            stage.numTasks for stage in map(tracker.getStageInfo, stage_ids) if stage
        )

    yield measure_max_tasks
    sc.setLocalProperty("spark.jobGroup.id", None)


def test_fixed_point_task_count_does_not_grow_with_shuffle_partitions(
    spark, most_tasks
):
    cores = spark.sparkContext.defaultParallelism
    nodes_df = spark.range(10 * cores).selectExpr("id AS node", "1d AS value")
    ring_edges_df = nodes_df.selectExpr(
        "node AS source", f"(node + 1) % {10 * cores} AS target", "0.5d AS weight"
    )
    assert (
        most_tasks(lambda: fixed_point.solve_fixed_point(nodes_df, ring_edges_df))
        <= 3 * cores
    )


def test_scoring_effects_task_count_does_not_grow_with_shuffle_partitions(
    spark, most_tasks
):
    cores = spark.sparkContext.defaultParallelism
    matchups_df = spark.range(10 * cores).selectExpr(
        "id AS batsman_id", "id AS bowler_id", "6 AS balls", "id % 9 AS runs"
    )
    assert most_tasks(lambda: fit_scoring_effects(matchups_df)) <= 3 * cores


def test_append_new_deduplicates_rows_and_limits_file_count(
    spark, tmp_path, either_size
):
    first_batch_df = from_rows(
        spark, [(1, "a"), (1, "a"), (2, None), (9_000, "c")], "id bigint, name string"
    )
    second_batch_df = from_rows(
        spark,
        [(1, "a"), (1, "b"), (2, None), (3, None), (3, None)],
        first_batch_df.schema,
    )
    table = ParquetTable(
        spark, str(tmp_path), first_batch_df.schema, partition_by_id_range("id")
    )
    for batch_df in (first_batch_df, second_batch_df):
        table.append_new(batch_df, "id", lambda df: df)
    assert rows(table.read()) == [
        (1, "a"),
        (1, "b"),
        (2, None),
        (3, None),
        (9_000, "c"),
    ]
    assert len(table.read().inputFiles()) == 3


def test_spell_aggregation_reuses_deduplication_partitioning(
    spark, folder, monkeypatch, capsys
):
    monkeypatch.setattr(ordering, "SMALL_GROUP", 7)
    original_write = DataFrameWriter.parquet

    def explain_and_write(writer, path):
        if "spells" in path:
            writer._df.explain()
        original_write(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", explain_and_write)
    appearances_df = line_ups(spark, folder)
    exchanges = " ".join(
        re.findall("Exchange hashpartitioning.*", capsys.readouterr().out)
    )
    assert "_bundle" in exchanges and "player_name" not in exchanges
    assert rows(
        appearances_df.filter("balls_faced > 0"), "player_name", "balls_faced"
    ) == [("Ann", 30), ("Bea", 2)]
