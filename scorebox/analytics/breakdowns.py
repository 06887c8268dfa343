"""Scoring and dismissal breakdowns by season and other dimensions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, grouping_id

from scorebox.functions import scoring
from scorebox.operators.joins import join_lookup, aggregate_with_lookup
from scorebox.schemas import StarSchema

# Maps each dismissal report column to the wicket_type values it counts.
DISMISSALS = {
    "caught": ("caught", "caught and bowled"),
    "bowled": ("bowled",),
    "lbw": ("lbw",),
    "run_out": ("run out",),
    "stumped": ("stumped",),
}


def build_phase_scoring_cube(star: StarSchema) -> DataFrame:
    """Build a cube of scoring metrics by season, batting team and innings phase.

    ``rolled_up`` is the grouping id, which distinguishes subtotals from null values. Its bits are 4 for season,
    2 for team and 1 for phase. Deliveries are pre-aggregated to limit the cost of the cube's 8x row expansion.
    """
    agg_exprs = {
        "balls": scoring.balls(),
        "runs": scoring.runs(),
        "wickets": scoring.wickets(),
        "sixes": scoring.count_balls_with_runs(6),
    }
    deliveries = star.fact.withColumnRenamed("batting_team_id", "team_id")
    over_totals = aggregate_with_lookup(
        deliveries,
        _get_match_seasons(star),
        "match_id",
        ["season", "team_id", "over"],
        agg_exprs,
    )
    enriched = join_lookup(over_totals, star.team, "team_id", "left").withColumn(
        "phase", scoring.phase(col("over"))
    )
    dimension_cols = ["season", "team_name", "phase"]
    cube = enriched.cube(*dimension_cols).agg(
        grouping_id().cast("int").alias("rolled_up"),
        *(F.sum(name).alias(name) for name in agg_exprs),
    )
    return cube.select(
        "rolled_up", *dimension_cols, *agg_exprs, scoring.per_over().alias("run_rate")
    )


def compute_dismissal_mix(star: StarSchema) -> DataFrame:
    """Count wickets per season, with one column per dismissal type. These columns sum to ``wickets``."""
    wicket_type = col("wicket_type")
    known_types = [
        raw_type for raw_types in DISMISSALS.values() for raw_type in raw_types
    ]
    agg_exprs = {
        "wickets": scoring.balls(),
        **{
            name: count_if(wicket_type.isin(*raw_types))
            for name, raw_types in DISMISSALS.items()
        },
        "other_kind": count_if(~wicket_type.isin(known_types)),
        "no_kind": count_if(wicket_type.isNull()),
    }
    return aggregate_with_lookup(
        star.fact.filter("is_wicket"),
        _get_match_seasons(star),
        "match_id",
        ["season"],
        agg_exprs,
    )


def _get_match_seasons(star: StarSchema) -> DataFrame:
    return star.match.select("match_id", "season")
