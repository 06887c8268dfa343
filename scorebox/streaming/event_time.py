"""Event-time windows and sessions over the ball feed. Rows are appended once the watermark finalizes them.

Only timely events are counted, and timeliness depends on the event alone. When the feed is read in arrival
order, no timely event can fall behind the watermark, so results are independent of micro-batch boundaries.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_if,
    max_by,
    session_window,
    window,
)
from pyspark.sql.streaming import DataStreamWriter

from scorebox.functions import scoring
from scorebox.functions.clock import utc_ntz_to_timestamp, timestamp_to_utc_ntz
from scorebox.model.cleaning import is_complete
from scorebox.operators.frames import named
from scorebox.schemas import BALL_KEY
from scorebox.sources.parquet_table import ParquetTable
from scorebox.storage import join_path
from scorebox.streaming.inputs import (
    EARLY_MINUTES,
    LATE_MINUTES,
    is_heartbeat,
    is_late,
    is_timely,
)
from scorebox.streaming.job import StreamJob, append_to_parquet

# Merge session windows within each partition before the shuffle.
_LOCAL_SESSION_MERGE_CONF = {
    "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition": "true"
}


def scoring_windows(
    events: DataFrame, folder: str, length: str = "30 minutes", step: str = "10 minutes"
) -> StreamJob:
    """Aggregate balls, runs and sixes per match over sliding event-time windows.

    ``length`` must be a multiple of ``step``. Balls are deduplicated, keeping the latest correction.
    Events that are not timely are written to the side table ``untimely``.
    """
    latest_balls_df = (
        _with_event_time_watermark(events)
        .groupBy(window("played", step), *BALL_KEY, "bowled_at")
        .agg(
            F.max("event_id").alias("event_id"),
            max_by("total_runs", "event_id").alias("total_runs"),
            max_by("batsman_runs", "event_id").alias("runs_scored"),
        )
    )
    windows_df = latest_balls_df.groupBy(
        "match_id", window("window", length, step).alias("span")
    ).agg(
        count("event_id").alias("balls"),
        scoring.runs().alias("runs"),
        scoring.count_balls_with_runs(6).alias("sixes"),
    )
    result_df = windows_df.filter(col("balls") > 0).select(
        "match_id",
        timestamp_to_utc_ntz(col("span.start")).alias("window_start"),
        "balls",
        "runs",
        "sixes",
    )
    untimely_writer = append_to_parquet(
        events.filter(~is_timely() & ~is_heartbeat()), join_path(folder, "untimely")
    )
    return _build_append_job(
        result_df, folder, "windows", {"untimely": untimely_writer}
    )


def play_sessions(events: DataFrame, folder: str, gap: str = "15 minutes") -> StreamJob:
    """Group each match's events into session windows. Inactivity longer than ``gap`` closes a session."""
    # Unlike dropDuplicates, an aggregation partially deduplicates redelivered events before the shuffle.
    grouped_events = _with_event_time_watermark(events).groupBy(
        "match_id", "event_id", "played"
    )
    deduplicated_df = grouped_events.agg(F.min("bowled_at").alias("bowled_at"))
    sessions_df = deduplicated_df.groupBy(
        "match_id", session_window("played", gap)
    ).agg(
        F.min("bowled_at").alias("first_ball_at"),
        F.max("bowled_at").alias("last_ball_at"),
        count("event_id").alias("n_events"),
    )
    result_df = sessions_df.filter(col("n_events") > 0).drop("session_window")
    return _build_append_job(
        result_df, folder, "sessions", tuning=_LOCAL_SESSION_MERGE_CONF
    )


def feed_quality(events: DataFrame, folder: str, patience: str = "1 hour") -> StreamJob:
    """Compute data quality metrics per hour of arrival. Failed checks are reported without stopping the stream.

    ``patience`` is the watermark delay, which keeps each window open for redeliveries and out-of-order files.
    """
    violations = {
        "incomplete": ~is_complete(),
        "out_of_range": scoring.out_of_range(col("batsman_runs")),
        "late": is_late(),
    }
    arrivals_df = events.withColumn(
        "arrived", utc_ntz_to_timestamp(col("received_at"))
    ).withWatermark("arrived", patience)
    deduplicated_df = arrivals_df.groupBy(window("arrived", "1 hour"), "event_id").agg(
        count("event_id").alias("copies"),
        *named(
            {
                name: bool_or(condition & ~is_heartbeat())
                for name, condition in violations.items()
            }
        ),
    )
    hourly_df = deduplicated_df.groupBy("window").agg(
        F.sum("copies").alias("n_rows"),
        count("event_id").alias("n_events"),
        *(count_if(name).alias(name) for name in violations),
    )
    result_df = hourly_df.filter(col("n_rows") > 0).select(
        timestamp_to_utc_ntz(col("window.start")).alias("hour_start"),
        "n_rows",
        "n_events",
        *violations,
        (col("incomplete") + col("out_of_range") == 0).alias("passed"),
    )
    return _build_append_job(result_df, folder, "quality")


def _with_event_time_watermark(events: DataFrame) -> DataFrame:
    """Return timely events and heartbeats, watermarked on the event-time column ``played``.

    The delay covers the maximum forward clock skew plus the maximum delivery latency. The extra minute is
    needed because Spark drops rows that fall exactly on the watermark.
    """
    timely_df = events.filter(is_timely() | is_heartbeat()).withColumn(
        "played", utc_ntz_to_timestamp(col("bowled_at"))
    )
    return timely_df.withWatermark(
        "played", f"{EARLY_MINUTES + LATE_MINUTES + 1} minutes"
    )


def _build_append_job(
    result_df: DataFrame,
    folder: str,
    name: str,
    extra_writers: Mapping[str, DataStreamWriter] | None = None,
    tuning: Mapping[str, str] | None = None,
) -> StreamJob:
    table = ParquetTable(
        result_df.sparkSession, join_path(folder, name), result_df.schema
    )
    return StreamJob(
        folder,
        table,
        {name: append_to_parquet(result_df, table.path), **(extra_writers or {})},
        tuning or {},
    )
