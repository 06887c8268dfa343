"""Reconcile announced match results with the preceding ball events, to detect results that have none."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr
from pyspark.sql.types import StructType

from scorebox.operators.frames import union_by_name
from scorebox.operators.intervals import count_points_in_intervals
from scorebox.sources.parquet_table import ParquetTable, partition_by_id_range
from scorebox.storage import join_path
from scorebox.streaming.inputs import is_timely
from scorebox.streaming.job import StreamJob, foreach_batch

_RESULT_EVENTS_SCHEMA = "update_id bigint, match_id bigint, changed_at timestamp_ntz, n_events bigint, last_ball_at timestamp_ntz"


def join_balls_to_results(
    updates: DataFrame, events: DataFrame, folder: str, lookback_hours: int = 12
) -> StreamJob:
    """For each update with a result, count its match's timely events in the ``lookback_hours`` up to ``changed_at``.

    A result is published immediately and updated as balls arrive, whichever stream comes first. Counting along
    the match timeline avoids a stream-stream join, which would pair every result of a match with every ball.
    """
    spark = events.sparkSession
    results_df = updates.dropna(subset=["id", "result", "changed_at"])
    results_df = results_df.select(
        "update_id", col("id").alias("match_id"), "changed_at"
    )
    balls_df = events.filter(is_timely()).select("event_id", "match_id", "bowled_at")
    balls_table = ParquetTable(
        spark,
        join_path(folder, "play"),
        balls_df.schema,
        partition_by_id_range("match_id"),
    )
    results_table = ParquetTable(
        spark,
        join_path(folder, "results"),
        StructType.fromDDL(_RESULT_EVENTS_SCHEMA),
        balls_table.layout,
    )

    def count_events_per_result(
        result_updates_df: DataFrame, match_balls_df: DataFrame
    ) -> DataFrame:
        intervals_df = result_updates_df.select(*results_df.columns).dropna().distinct()
        intervals_df = intervals_df.withColumn(
            "since", col("changed_at") - expr(f"INTERVAL {lookback_hours} HOURS")
        )
        counts_df = count_points_in_intervals(
            intervals_df,
            "update_id",
            "since",
            "changed_at",
            match_balls_df,
            "bowled_at",
            "match_id",
        )
        return counts_df.withColumnsRenamed(
            {"n_points": "n_events", "last_point": "last_ball_at"}
        )

    def process_batch(batch_df: DataFrame) -> None:
        balls_table.append(
            balls_table.not_yet_stored(
                batch_df.dropna(subset="event_id").select(*balls_df.columns), "event_id"
            )
        )
        if partitions := results_table.partitions_of(batch_df):
            match_ids_df = batch_df.select("match_id").distinct()
            match_balls_df = balls_table.read_keyed(partitions, match_ids_df)
            results_table.renew(
                partitions,
                match_ids_df,
                lambda existing_df: count_events_per_result(
                    union_by_name([existing_df, batch_df]), match_balls_df
                ),
            )

    return StreamJob(
        folder,
        results_table,
        {
            "results": foreach_batch(
                union_by_name([results_df, balls_df]), process_batch
            )
        },
    )
