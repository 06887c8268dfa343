"""Current state and change history derived from the event feeds."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lag, lead, struct

from scorebox.model.cleaning import BALL_PLAYERS, MATCH_TEAMS
from scorebox.operators.dedup import keep_last
from scorebox.operators.joins import replace_values
from scorebox.operators.ordering import number_rows, with_bounded_windows
from scorebox.schemas import BALL_KEY
from scorebox.storage import materialize

OUTCOME_COLUMNS = ("winner", "result", "result_margin")


def complete_events(events: DataFrame) -> DataFrame:
    """Drop scoring events with a null in the delivery key, batter or bowler."""
    return events.dropna(subset=[*BALL_KEY, *BALL_PLAYERS])


def current_balls(events: DataFrame) -> DataFrame:
    """Return the latest complete event for each delivery, by ``event_id``."""
    return keep_last(complete_events(events), BALL_KEY, "event_id")


def latest_matches(updates: DataFrame, aliases: DataFrame) -> DataFrame:
    """Return the full latest update for each match, with team aliases resolved."""
    return replace_values(
        keep_last(updates.dropna(subset="id"), ["id"], "update_id"),
        aliases,
        MATCH_TEAMS,
    )


def result_history(updates: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of match outcomes, with each numbered version valid until the next one starts.

    An update starts a new version when its winner, result or margin differs from the previous update,
    so reverting to an earlier outcome also creates a version.
    """
    partition_by = ["match_id"]
    outcome = struct(*OUTCOME_COLUMNS)
    messages = updates.dropna(subset="id").select(
        col("id").alias("match_id"),
        "update_id",
        *OUTCOME_COLUMNS,
        col("changed_at").alias("valid_from"),
    )
    numbered = number_rows(
        materialize(messages.distinct(), "messages"),
        "number",
        ["update_id"],
        partition_by,
    )
    with_previous = with_bounded_windows(
        numbered,
        "number",
        partition_by,
        1,
        lambda window: {"before": lag(outcome).over(window)},
    )
    changes = with_previous.filter(~outcome.eqNullSafe(col("before"))).drop(
        "number", "before"
    )

    versions = number_rows(
        materialize(changes, "versions"), "version", ["update_id"], partition_by
    )
    version_start = struct("valid_from")
    with_next = with_bounded_windows(
        versions,
        "version",
        partition_by,
        1,
        lambda window: {"next": lead(version_start).over(window)},
    )
    return with_next.select(
        "match_id",
        col("version").cast("int"),
        "update_id",
        *OUTCOME_COLUMNS,
        "valid_from",
        col("next.valid_from").alias("valid_to"),
        col("next").isNull().alias("is_current"),
    )
