"""Sketch-based approximate aggregations for queries where exact results would need an expensive shuffle."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    arrays_zip,
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    xxhash64,
)

from scorebox.analytics.players import compute_batting_scores
from scorebox.analytics.scope import ALL_AND_EACH, Scope
from scorebox.operators.joins import fits_broadcast, join_lookup
from scorebox.operators.profiling import value_counts
from scorebox.schemas import StarSchema

SKETCH_COLUMNS = ("batters", "bowlers", "matchups")


def build_season_sketches(star: StarSchema, precision: int = 14) -> DataFrame:
    """Build HyperLogLog sketches of batters, bowlers and matchups per season, including the null season.

    At the default precision, each sketch is at most 16 KB and has a standard error of 0.8%.
    """
    deliveries = star.fact.dropna(subset=["batsman_id", "bowler_id"])
    match_seasons = star.match.select("match_id", "season")
    if not fits_broadcast(match_seasons):
        deliveries = deliveries.select("match_id", "batsman_id", "bowler_id").distinct()
    sketch_inputs = (
        col("batsman_id"),
        col("bowler_id"),
        xxhash64("batsman_id", "bowler_id"),
    )
    by_season = join_lookup(deliveries, match_seasons, "match_id").groupBy("season")
    return by_season.agg(
        *(
            hll_sketch_agg(column, precision).alias(name)
            for name, column in zip(SKETCH_COLUMNS, sketch_inputs)
        )
    )


def estimate_distinct_counts(
    sketches: DataFrame, scope: Scope = ALL_AND_EACH
) -> DataFrame:
    """Estimate distinct counts by merging stored sketches from :func:`build_season_sketches`.

    A player who appears in several seasons is counted once in the overall estimate.
    """
    by_scope = scope.with_requested(scope.spread(scope.matches(sketches))).groupBy(
        "scope"
    )
    return by_scope.agg(
        *(
            hll_sketch_estimate(hll_union_agg(name, True)).alias(name)
            for name in SKETCH_COLUMNS
        )
    )


def estimate_score_quantiles(
    star: StarSchema, percentiles: Sequence[int] = (50, 90, 99), accuracy: int = 2_000
) -> DataFrame:
    """Estimate quantiles of individual scores per season, with a relative rank error of at most ``1 / accuracy``."""
    match_seasons = star.match.select("match_id", "season").dropna()
    season_quantiles = (
        join_lookup(compute_batting_scores(star.fact), match_seasons, "match_id")
        .groupBy("season")
        .agg(
            count("*").alias("n_scores"),
            percentile_approx(
                "runs", [percentile / 100 for percentile in percentiles], accuracy
            ).alias("score"),
        )
    )
    percentile_scores = arrays_zip(lit(list(percentiles)).alias("pct"), "score")
    return season_quantiles.select(
        "season", "n_scores", inline(percentile_scores)
    ).select("season", "pct", "n_scores", "score")


def find_frequent_values(df: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Return ``(column_name, raw_value, estimated_rows)`` for the frequent values in each column.

    A value is frequent if it makes up at least ``min_share`` of the column's non-null rows. Map-side partial
    aggregation makes counting cheap here, so ``estimated_rows`` is the exact count.
    """
    non_null_counts = df.agg(*(count(name).alias(name) for name in df.columns)).unpivot(
        [], None, "column_name", "n"
    )
    counts = join_lookup(
        value_counts(df).dropna(subset="value"), non_null_counts, "column_name"
    )
    frequent_values = counts.filter(col("n_rows") / col("n") >= min_share)
    return frequent_values.select(
        "column_name",
        col("value").alias("raw_value"),
        col("n_rows").alias("estimated_rows"),
    )
