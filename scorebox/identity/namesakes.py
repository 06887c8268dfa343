"""Disambiguate players who share a name and whose careers are therefore merged in the player dimension.

Players are distinguished by their teammates. Line-ups of a team that share three names are treated as the
same squad, and a stint is a name's matches with one squad in one season. Non-overlapping stints are treated
as one player changing squads. If any two stints overlap, the name is considered shared and resolves to a
different player in each of its squads.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    count,
    count_distinct,
    date_add,
    explode,
    inline,
    lit,
    max_by,
    min_by,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
    year,
)

from scorebox.functions import scoring
from scorebox.functions.text import strip_to_null
from scorebox.model.cleaning import bucket_by_innings, loadable_deliveries
from scorebox.model.dimensions import match_dates
from scorebox.operators.bundles import BUNDLE, is_bucketed
from scorebox.operators.components import connected_components, links_within_groups
from scorebox.operators.joins import join_lookup, replace_values
from scorebox.operators.ordering import number_rows
from scorebox.schemas import RawTables
from scorebox.storage import materialize

STAT_COLUMNS = ("balls_faced", "runs", "balls_bowled")
MINHASH_SAMPLES_PER_LINEUP = 30


def appearances(raw: RawTables) -> DataFrame:
    """Return ``(player_name, match_id, team, date)`` and :data:`STAT_COLUMNS` per player name, match and team.

    Teams are assigned by majority vote over the balls of an innings, so a typo does not create a one-player line-up.
    """
    roles = array(
        struct(
            lit(True).alias("bats"),
            col("batter").alias("player_name"),
            col("batting_team").alias("team"),
        ),
        struct(
            lit(False).alias("bats"),
            col("bowler").alias("player_name"),
            col("bowling_team").alias("team"),
        ),
    )
    side_key = ["match_id", "inning", "bats"]
    deliveries = loadable_deliveries(bucket_by_innings(raw.deliveries), raw.matches)
    # These stats are only summed downstream, so pre-aggregate them in the buckets used for deduplication.
    bucket_cols = [BUNDLE] if is_bucketed(deliveries) else []
    player_balls = deliveries.select(
        *bucket_cols, "match_id", "inning", "batsman_runs", inline(roles)
    )
    innings_stats = player_balls.groupBy(
        *bucket_cols, *side_key, "player_name", "team"
    ).agg(scoring.balls().alias("balls"), scoring.runs("batsman_runs").alias("runs"))
    innings_stats = innings_stats.withColumns(
        {name: strip_to_null(col(name)) for name in ("player_name", "team")}
    )
    innings_stats = materialize(
        replace_values(innings_stats.drop(BUNDLE), raw.aliases, ["team"]), "spells"
    )

    team_votes = (
        innings_stats.dropna(subset="team")
        .groupBy(*side_key, "team")
        .agg(F.sum("balls").alias("votes"))
    )
    majority_teams = team_votes.groupBy(*side_key).agg(
        max_by("team", struct("votes", "team")).alias("agreed")
    )
    stats_with_team = join_lookup(
        innings_stats.dropna(subset="player_name"), majority_teams, side_key, "left"
    )
    is_batting = col("bats")
    match_stats = stats_with_team.groupBy(
        "player_name", "match_id", coalesce("agreed", "team").alias("team")
    ).agg(
        scoring.runs(when(is_batting, col("balls"))).alias("balls_faced"),
        scoring.runs(when(is_batting, col("runs"))).alias("runs"),
        scoring.runs(when(~is_batting, col("balls"))).alias("balls_bowled"),
    )
    return join_lookup(
        match_stats, match_dates(raw.matches).drop("season"), "match_id", "left"
    )


def assign_squads(appearances_df: DataFrame) -> DataFrame:
    """Add a ``squad`` label to appearances, shared by line-ups that overlap directly or transitively.

    MinHash samples name triples from each line-up, so similar line-ups are likely to share a triple and be
    grouped together. This avoids pairwise comparisons, and a single shared name cannot merge two squads.
    """
    appearances_df = appearances_df.withColumn("squad", xxhash64("match_id", "team"))
    name_hash = col("name")
    minhash_samples = array(
        *(
            min_by(name_hash, xxhash64(name_hash, lit(seed)))
            for seed in range(MINHASH_SAMPLES_PER_LINEUP)
        )
    )

    def build_triple(_: Column, index: Column) -> Column:
        # These offsets ensure that any two triples share at most one sample position.
        return sort_array(
            array(
                *(
                    col("picks")[(index + offset) % MINHASH_SAMPLES_PER_LINEUP]
                    for offset in (0, 1, 3)
                )
            )
        )

    # A line-up has fewer names than MinHash samples, so repartition before aggregating to shuffle less data.
    lineup_names = appearances_df.select(
        "squad", "team", xxhash64("player_name").alias("name")
    ).repartition("squad")
    triples = (
        lineup_names.groupBy("squad", "team")
        .agg(minhash_samples.alias("picks"))
        .withColumn("trios", transform("picks", build_triple))
    )
    triples = triples.select(
        "squad", "team", explode(array_distinct("trios")).alias("trio")
    )
    valid_triples = triples.filter(size(array_distinct("trio")) == 3).select(
        "squad", xxhash64("team", "trio").alias("trio")
    )
    squads = connected_components(
        links_within_groups(materialize(valid_triples, "trios"), "trio", "squad")
    )
    return replace_values(appearances_df, squads, ["squad"])


def disambiguate_namesakes(
    appearances_df: DataFrame, min_matches: int = 3
) -> DataFrame:
    """Add a ``namesake`` column to :func:`appearances` that numbers players of the same name in debut order.

    Stints with fewer than ``min_matches`` dated matches are ignored when deciding whether a name is shared.
    """
    appearances_df = materialize(
        assign_squads(materialize(appearances_df, "appearances")), "appearances"
    )
    stints = appearances_df.groupBy(
        "player_name", "squad", year("date").alias("season")
    ).agg(
        F.min("date").alias("joined"),
        date_add(F.max("date"), 1).alias("left"),
        count("*").alias("matches"),
        F.min("match_id").alias("opener"),
    )
    stints = materialize(stints, "stints")
    eligible_stints = stints.dropna(subset="season").filter(
        col("matches") >= min_matches
    )
    stint_events = eligible_stints.unpivot(
        "player_name", ["joined", "left"], "move", "date"
    )
    net_change = F.sum(when(col("move") == "joined", 1).otherwise(-1))
    active_counts = stint_events.groupBy("player_name", "date").agg(
        F.sum(net_change)
        .over(Window.partitionBy("player_name").orderBy("date"))
        .alias("active")
    )
    shared_name_flags = active_counts.groupBy("player_name").agg(
        (F.max("active") > 1).alias("shared")
    )

    entity_id = when(col("shared"), col("squad")).otherwise(0)
    debut_aggs = [F.min(name).alias(name) for name in ("debut", "opener")]
    members = (
        stints.withColumnRenamed("joined", "debut")
        .groupBy("player_name", "squad")
        .agg(*debut_aggs)
    )
    resolved_members = materialize(
        join_lookup(members, shared_name_flags, "player_name", "left").withColumn(
            "bearer", entity_id
        ),
        "members",
    )
    debuts = resolved_members.groupBy("player_name", "bearer").agg(*debut_aggs)
    debut_ranks = number_rows(
        materialize(debuts, "bearers"),
        "namesake",
        ["debut", "opener", "bearer"],
        ["player_name"],
    )
    ranked_members = join_lookup(
        resolved_members, debut_ranks.drop("debut", "opener"), ["player_name", "bearer"]
    )
    member_key = ["player_name", "squad"]
    return join_lookup(
        appearances_df, ranked_members.select(*member_key, "namesake"), member_key
    ).drop("squad")


def compute_namesake_careers(raw: RawTables) -> DataFrame:
    """Compute the career date range, latest team and totals for each ``player_name`` and ``namesake``."""
    return (
        disambiguate_namesakes(appearances(raw))
        .groupBy("player_name", "namesake")
        .agg(
            max_by("team", struct("date", "match_id", "team")).alias("last_team"),
            F.min("date").alias("first_played"),
            F.max("date").alias("last_played"),
            count_distinct("match_id").alias("matches"),
            *(F.sum(name).alias(name) for name in STAT_COLUMNS),
        )
    )
