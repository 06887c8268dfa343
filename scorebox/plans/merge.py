"""Incrementally merge the feeds into an existing warehouse.

Existing keys never change, and only partitions with changed rows are rewritten. Merges are idempotent:
replaying the same feed writes nothing.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_and, col, count, struct

from scorebox.model.cleaning import BALL_PLAYERS
from scorebox.model.dimensions import match_dimension
from scorebox.model.fact import BALL_COLUMNS, resolve_balls
from scorebox.model.feed import current_balls, latest_matches
from scorebox.operators.frames import columns_of
from scorebox.operators.joins import join_lookup
from scorebox.operators.keys import (
    assign_keys,
    distinct_values,
    deduplicate_by_name,
    stripped_names,
)
from scorebox.operators.ordering import number_rows
from scorebox.schemas import BALL_KEY
from scorebox.sources.parquet_table import ParquetTable
from scorebox.sources.warehouse import ParquetWarehouse
from scorebox.storage import materialize, temporary_tables

log = logging.getLogger(__name__)


def merge_feeds(
    warehouse: ParquetWarehouse,
    updates: DataFrame,
    events: DataFrame,
    aliases: DataFrame,
) -> None:
    """Merge match updates and scoring events into a loaded warehouse, dimensions before the fact table."""
    star = warehouse.read()
    merge_matches(warehouse.table("dim_match"), updates, star.team, star.venue, aliases)
    merge_balls(
        warehouse.table("fact_deliveries"),
        warehouse.table("dim_player"),
        events,
        star.team,
        aliases,
    )


def merge_matches(
    match_table: ParquetTable,
    updates: DataFrame,
    teams: DataFrame,
    venues: DataFrame,
    aliases: DataFrame,
) -> None:
    """Upsert the latest update for each match, replacing the whole row.

    An invalid margin is stored as null so that one bad update does not block the rest.
    """
    match_table.recover()
    with temporary_tables(match_table.spark):
        latest_df = latest_matches(updates, aliases)
        incoming_df = match_dimension(
            latest_df,
            deduplicate_by_name(teams),
            deduplicate_by_name(venues),
            strict=False,
        )
        existing_df = match_table.read_matching(
            updates.select(col("id").alias("match_id")), "match_id"
        )
        changes_df = materialize(incoming_df.subtract(existing_df), "changes")
        if changed_count := changes_df.count():
            match_table.upsert(changes_df, ["match_id"])
    log.info("merged %d new or revised matches", changed_count)


def merge_players(player_table: ParquetTable, events: DataFrame) -> int:
    """Insert new players from the feed's current balls and return the first id available to them.

    New names get consecutive ids after the current maximum, in code-point order.
    """
    with temporary_tables(player_table.spark):
        return _add_players(
            player_table,
            current_balls(events.select("event_id", *BALL_KEY, *BALL_PLAYERS)),
        )


def merge_balls(
    fact_table: ParquetTable,
    player_table: ParquetTable,
    events: DataFrame,
    teams: DataFrame,
    aliases: DataFrame,
) -> None:
    """Insert the feed's new players, then upsert each current ball, replacing all rows with its ``BALL_KEY``.

    An existing key keeps its smallest id. New keys get consecutive ids after the current maximum.
    """
    fact_table.recover()
    with temporary_tables(fact_table.spark):
        current_df = materialize(current_balls(events), "balls")
        _add_players(player_table, current_df)
        lookup_dfs = deduplicate_by_name(player_table.read()), deduplicate_by_name(
            teams
        )
        incoming_df = resolve_balls(
            current_df, *lookup_dfs, aliases, source=current_df
        ).select(*BALL_COLUMNS)
        changes_df = materialize(
            _changed_balls(
                incoming_df, fact_table.read_matching(current_df, "match_id")
            ),
            "changes",
        )
        if changed_count := changes_df.count():
            inserts_df = number_rows(
                changes_df.filter(col("id").isNull()).drop("id"), "id", BALL_KEY
            )
            inserts_df = inserts_df.withColumn("id", col("id") + _max_id(fact_table))
            fact_table.upsert(
                changes_df.dropna(subset="id").unionByName(inserts_df), BALL_KEY
            )
    log.info("merged %d new or corrected balls", changed_count)


def _changed_balls(incoming_df: DataFrame, existing_df: DataFrame) -> DataFrame:
    """Return incoming balls that are new, changed or stored more than once, with their existing ``id``, if any."""
    payload = struct(*columns_of(incoming_df, *BALL_KEY))
    matched_df = join_lookup(
        existing_df, incoming_df.select(*BALL_KEY, payload.alias("offered")), BALL_KEY
    )
    key_status_df = matched_df.groupBy(*BALL_KEY).agg(
        F.min("id").alias("id"),
        ((count("*") == 1) & bool_and(payload == col("offered"))).alias("settled"),
    )
    comparison_df = incoming_df.join(key_status_df, list(BALL_KEY), "left")
    return comparison_df.filter(~col("settled").eqNullSafe(True)).drop("settled")


def _add_players(player_table: ParquetTable, balls: DataFrame) -> int:
    names_df = stripped_names(distinct_values(balls, BALL_PLAYERS, "player_name"))
    max_id = _max_id(player_table)
    new_players_df = assign_keys(
        names_df.join(player_table.read(), "player_name", "left_anti"),
        "player_id",
        "player_name",
    )
    if added_count := new_players_df.count():
        player_table.append(
            new_players_df.withColumn("player_id", col("player_id") + max_id)
        )
    log.info("merged %d new players", added_count)
    return max_id + 1


def _max_id(table: ParquetTable) -> int:
    return table.greatest(table.schema.names[0]) or 0
