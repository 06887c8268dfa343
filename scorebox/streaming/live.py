"""Aggregates updated after every micro-batch: the scoreboard, top run scorers and season totals."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    desc,
    lit,
    max_by,
    pmod,
    struct,
    xxhash64,
)
from pyspark.sql.types import StructType

from scorebox.functions import scoring
from scorebox.functions.text import strip_to_null
from scorebox.model.fact import with_fact_measures
from scorebox.model.feed import complete_events
from scorebox.operators.frames import named, union_by_name
from scorebox.operators.joins import prune_by_key_ranges
from scorebox.operators.ranking import top_n_per_group
from scorebox.schemas import BALL_KEY
from scorebox.sources.parquet_table import (
    PartitionSpec,
    ParquetTable,
    partition_by_column,
    partition_by_id_range,
)
from scorebox.storage import join_path, materialize
from scorebox.streaming.job import (
    StreamJob,
    update_totals_idempotently,
    foreach_batch,
    foreach_batch_with_id,
)

_BALL_COLUMNS = ("event_id", "batter", "runs_scored", "total_runs", "is_wicket")
# Batter totals are hash-partitioned by name, so that a small micro-batch rewrites only some partitions.
_BATTER_BUCKETS = 16


def live_scoreboard(events: DataFrame, folder: str) -> StreamJob:
    """Maintain the score, latest ball and number of ``corrected`` balls for each innings.

    Only the matches present in a micro-batch are recomputed.
    """
    balls_table = _get_ball_table(events, folder)
    scoreboard_table = ParquetTable(
        balls_table.spark,
        join_path(folder, "scoreboard"),
        _build_scoreboard(balls_table.read([])).schema,
        balls_table.layout,
    )

    def process_batch(batch_df: DataFrame) -> None:
        if partitions := balls_table.partitions_of(batch_df):
            match_ids_df = batch_df.select("match_id").distinct()
            balls_table.renew(
                partitions,
                match_ids_df,
                lambda existing_df: _get_latest_versions(
                    existing_df.unionByName(batch_df)
                ),
            )
            scoreboard_table.renew(
                partitions,
                match_ids_df,
                lambda _: _build_scoreboard(
                    balls_table.read_keyed(partitions, match_ids_df)
                ),
            )

    return StreamJob(
        folder,
        scoreboard_table,
        {"scoreboard": foreach_batch(_select_ball_versions(events), process_batch)},
    )


def live_top_run_scorers(events: DataFrame, folder: str, limit: int = 10) -> StreamJob:
    """Publish the top run scorers after each micro-batch. A correction retracts the runs previously credited.

    Batter totals are updated with deltas from the matches in the micro-batch, so no other balls are read.
    """
    balls_table = _get_ball_table(events, folder)
    schema = StructType.fromDDL(
        "player_name string, runs bigint, balls bigint, batch bigint"
    )
    partition_spec = PartitionSpec(
        "shelf", pmod(xxhash64("player_name"), _BATTER_BUCKETS)
    )
    batters_table = ParquetTable(
        balls_table.spark, join_path(folder, "batters"), schema, partition_spec
    )

    def compute_batter_deltas(balls_df: DataFrame, sign: int) -> DataFrame:
        by_batter = balls_df.groupBy(strip_to_null(col("batter")).alias("player_name"))
        return by_batter.agg(
            (sign * scoring.runs("runs_scored")).alias("runs"),
            (sign * scoring.balls()).alias("balls"),
        )

    def get_top_scorers() -> DataFrame:
        ranked_df = top_n_per_group(
            batters_table.read().filter(col("balls") > 0),
            [desc("runs"), "player_name"],
            limit,
        )
        return ranked_df.select("place", "player_name", "runs", "balls")

    top_scorers_table = ParquetTable(
        balls_table.spark,
        join_path(folder, "top_run_scorers"),
        get_top_scorers().schema,
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        if partitions := balls_table.partitions_of(batch_df):
            balls_table.recover()
            match_ids_df = batch_df.select("match_id").distinct()
            existing_df = balls_table.read_keyed(partitions, match_ids_df)
            latest_df = _get_latest_versions(existing_df.unionByName(batch_df))
            # Update the totals first: until the balls are written, a replayed batch computes the same deltas.
            update_totals_idempotently(
                batters_table,
                union_by_name(
                    [
                        compute_batter_deltas(latest_df, 1),
                        compute_batter_deltas(existing_df, -1),
                    ]
                ).dropna(),
                "player_name",
                batch_id,
            )
            balls_table.renew(partitions, match_ids_df, lambda _: latest_df)
            top_scorers_table.replace(get_top_scorers())

    return StreamJob(
        folder,
        top_scorers_table,
        {
            "top_run_scorers": foreach_batch_with_id(
                _select_ball_versions(events), process_batch
            )
        },
    )


def live_season_kpis(
    fact_df: DataFrame, matches_df: DataFrame, folder: str
) -> StreamJob:
    """Maintain each season's match count, runs, wickets and sixes as fact rows are appended.

    The query is stateless. A table of the batch ID in which each match first appeared keeps the match count exact.
    """
    spark = fact_df.sparkSession
    metrics = {
        "runs": scoring.runs(),
        "wickets": scoring.wickets(),
        "sixes": scoring.count_balls_with_runs(6),
    }
    output_schema = StructType.fromDDL(
        "season int, matches_seen bigint, runs bigint, wickets bigint, sixes bigint"
    )
    first_seen_schema = StructType.fromDDL("match_id bigint, batch bigint")
    first_seen_table = ParquetTable(
        spark,
        join_path(folder, "matches"),
        first_seen_schema,
        partition_by_id_range("match_id"),
    )
    kpis_table = ParquetTable(
        spark,
        join_path(folder, "kpis"),
        StructType([*output_schema, first_seen_schema["batch"]]),
        partition_by_column("season"),
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        match_totals_df = materialize(
            batch_df.dropna(subset="match_id").groupBy("match_id").agg(*named(metrics)),
            "played",
        )
        seasons_df = prune_by_key_ranges(
            matches_df.select("match_id", "season"),
            match_totals_df.select("match_id"),
            "match_id",
        )
        match_totals_df = match_totals_df.join(
            first_seen_table.read_matching(match_totals_df, "match_id"),
            "match_id",
            "left",
        )
        new_match_count = count_if(coalesce("batch", lit(batch_id)) == batch_id).alias(
            "matches_seen"
        )
        deltas_df = (
            match_totals_df.join(seasons_df, "match_id")
            .groupBy("season")
            .agg(new_match_count, *map(_sum_column, metrics))
        )
        update_totals_idempotently(kpis_table, deltas_df, "season", batch_id)
        first_seen_table.append(
            match_totals_df.filter(col("batch").isNull()).withColumn(
                "batch", lit(batch_id).cast("long")
            )
        )

    return StreamJob(
        folder,
        replace(kpis_table, schema=output_schema),
        {"kpis": foreach_batch_with_id(fact_df, process_batch)},
    )


def _sum_column(name: str) -> Column:
    return F.sum(name).alias(name)


def _select_ball_versions(events: DataFrame) -> DataFrame:
    balls_df = with_fact_measures(complete_events(events))
    return balls_df.select(
        *BALL_KEY, *_BALL_COLUMNS, col("event_id").alias("first_event_id")
    )


def _get_latest_versions(versions_df: DataFrame) -> DataFrame:
    """Return the latest version for each ball key. Idempotent and independent of input order."""
    latest_df = versions_df.groupBy(*BALL_KEY).agg(
        max_by(struct(*_BALL_COLUMNS), "event_id").alias("newest"),
        F.min("first_event_id").alias("first_event_id"),
    )
    return latest_df.select(*BALL_KEY, "newest.*", "first_event_id")


def _get_ball_table(events: DataFrame, folder: str) -> ParquetTable:
    return ParquetTable(
        events.sparkSession,
        join_path(folder, "balls"),
        _select_ball_versions(events).schema,
        partition_by_id_range("match_id"),
    )


def _build_scoreboard(balls_df: DataFrame) -> DataFrame:
    return balls_df.groupBy("match_id", "inning").agg(
        scoring.balls().alias("balls"),
        scoring.runs().alias("runs"),
        scoring.wickets().alias("wickets"),
        F.max("over").alias("last_over"),
        max_by("ball", struct("over", "ball")).alias("last_ball"),
        count_if(col("first_event_id") != col("event_id")).alias("corrected"),
    )
