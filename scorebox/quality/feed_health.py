"""Batch health reports for validating the live feed before use."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, lit

from scorebox.functions import scoring
from scorebox.model.cleaning import BALL_PLAYERS
from scorebox.model.feed import current_balls
from scorebox.operators.joins import join_lookup, prune_by_key_ranges
from scorebox.schemas import BALL_KEY


def arrival_delays(events: DataFrame) -> DataFrame:
    """Return distinct event counts by latency bucket, and the maximum latency, for each arrival date."""
    delay_seconds = (col("received_at") - col("bowled_at")).cast("decimal(18,6)")
    deduplicated_df = events.select("event_id", "received_at", "bowled_at").distinct()
    return deduplicated_df.groupBy(
        col("received_at").cast("date").alias("received_date")
    ).agg(
        count("*").alias("n_events"),
        count_if(delay_seconds.isNull()).alias("undated"),
        count_if(delay_seconds < 0).alias("early"),
        count_if(delay_seconds.between(0, 60)).alias("within_minute"),
        count_if((delay_seconds > 60) & (delay_seconds <= 3_600)).alias("within_hour"),
        count_if(delay_seconds > 3_600).alias("later"),
        F.max(delay_seconds).cast("double").alias("slowest_seconds"),
    )


def preview_merge(events: DataFrame, fact: DataFrame) -> DataFrame:
    """Summarize a dry run of the merge for each match in the feed.

    Reports the counts of new and existing balls, stored duplicates that would be removed and existing balls
    whose runs would change, plus the net ``run_change``.
    """
    incoming_df = current_balls(
        events.select("event_id", *BALL_KEY, *BALL_PLAYERS, "total_runs")
    )
    match_ids_df = events.select("match_id").distinct()
    existing_df = (
        join_lookup(
            prune_by_key_ranges(fact, match_ids_df, "match_id"),
            match_ids_df,
            "match_id",
            "left_semi",
        )
        .groupBy(*BALL_KEY)
        .agg(scoring.balls().alias("copies"), scoring.runs().alias("stored_runs"))
    )
    return (
        incoming_df.join(existing_df, list(BALL_KEY), "left")
        .groupBy("match_id")
        .agg(
            count_if(col("copies").isNull()).alias("new_balls"),
            count("copies").alias("known_balls"),
            F.sum(coalesce(col("copies") - 1, lit(0))).alias("repeats_removed"),
            count_if(coalesce("total_runs", lit(0)) != col("stored_runs")).alias(
                "rescored_balls"
            ),
            (scoring.runs() - scoring.runs("stored_runs")).alias("run_change"),
        )
    )
