"""Data quality audits for the transform: dropped records, conflicting duplicates and silently failed key lookups."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    count,
    count_if,
    length,
    lit,
    struct,
    when,
)

from scorebox.functions.text import is_missing_marker, is_padded, strip
from scorebox.model import cleaning
from scorebox.model.cleaning import (
    BALL_PLAYERS,
    BALL_REQUIRED,
    BALL_TEAMS,
    MATCH_TEAMS,
    is_complete,
)
from scorebox.model.dimensions import team_names
from scorebox.operators.bundles import BUNDLE, repartition_by_bucket, is_bucketed
from scorebox.operators.frames import column, columns_of, union_by_name
from scorebox.operators.joins import (
    join_lookup,
    orphan_keys,
    replace_values,
    map_values,
)
from scorebox.operators.profiling import profile_columns, count_rows_where, value_counts
from scorebox.schemas import LINE_NO, TEXT, RawTables
from scorebox.session import run_concurrently
from scorebox.storage import materialize


def stage_counts(matches: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Return the row count after each cleaning step as ``(stage, n_rows)``, shuffling each input once."""
    bucketed = repartition_by_bucket(cleaning.bucket_by_innings(deliveries))
    record_counts = bucketed.groupBy(*columns_of(bucketed, LINE_NO)).agg(
        count("*").alias("_copies")
    )
    per_match = record_counts.groupBy("match_id").agg(
        F.sum("_copies").alias("deliveries_read"),
        F.sum(when(is_complete(), col("_copies"))).alias("deliveries_complete"),
        count_if(is_complete()).alias("deliveries_distinct"),
    )
    delivery_counts = _with_known_match(per_match, matches).agg(
        *(F.sum(stage).alias(stage) for stage in per_match.columns[1:]),
        F.sum(when(col("_known"), col("deliveries_distinct"))).alias("fact_deliveries"),
    )
    per_id = matches.groupBy("id").count()
    match_counts = per_id.agg(
        F.sum("count").alias("matches_read"), count("*").alias("dim_match")
    )
    return union_by_name(
        counts.unpivot([], None, "stage", "n_rows")
        for counts in (match_counts, delivery_counts)
    ).fillna(0)


def rejected_deliveries(deliveries: DataFrame, matches: DataFrame) -> DataFrame:
    """Return the full delivery records excluded from the fact table, each with the first ``reason`` that applies.

    The reasons are ``no_match_id``, ``no_batter``, ``no_bowler``, ``repeat`` and ``orphan``. For duplicates
    (``repeat``), ``first_line_no`` is the line number of the first occurrence.
    """
    orphans = orphan_keys(
        deliveries, cleaning.match_ids(matches), "match_id"
    ).withColumn("_orphan", lit(True))
    flagged = join_lookup(
        _with_first_line_number(deliveries),
        orphans,
        "match_id",
        "left",
        skewed_like=deliveries,
    )
    is_duplicate = is_complete() & (col(LINE_NO) > col("_first"))
    reason = coalesce(
        *(when(col(name).isNull(), f"no_{name}") for name in BALL_REQUIRED),
        when(is_duplicate, "repeat"),
        when(col("_orphan"), "orphan"),
    )
    rejection_columns = [
        reason.alias("reason"),
        when(is_duplicate, col("_first")).alias("first_line_no"),
    ]
    return flagged.select(*columns_of(deliveries), *rejection_columns).dropna(
        subset="reason"
    )


def unresolved_names(raw: RawTables) -> DataFrame:
    """Return ``(column_name, raw_value, n_rows, repairable)`` for names that resolve to a null dimension key.

    A name is repairable if it would match after trimming. The dimensions contain every delivery's trimmed names, so
    only the few deliveries with a padded name can fail the lookup, and only those need deduplicating.
    """
    canonical_columns = {f"_{team}": col(team) for team in BALL_TEAMS}
    normalised = replace_values(
        cleaning.bucket_by_innings(raw.deliveries).withColumns(canonical_columns),
        raw.aliases,
        list(canonical_columns),
    )
    padded_rows = normalised.filter(
        reduce(
            or_, (is_padded(col(name)) for name in (*BALL_PLAYERS, *canonical_columns))
        )
    )
    deliveries = cleaning.loadable_deliveries(padded_rows, raw.matches).select(
        *BALL_PLAYERS, *BALL_TEAMS
    )
    matches = cleaning.first_matches(raw.matches).select(*MATCH_TEAMS)
    name_counts, teams = run_concurrently(
        deliveries.sparkSession,
        lambda: materialize(
            union_by_name([value_counts(deliveries), value_counts(matches)]).dropna(),
            "uses",
        ),
        lambda: materialize(team_names(raw), "teams"),
    )

    name_counts = name_counts.withColumns(
        {"exact": col("value"), "tidy": strip(col("value"))}
    )
    is_player = col("column_name").isin(*BALL_PLAYERS)
    unmatched_players = name_counts.filter(
        is_player & is_padded(col("value"))
    ).withColumn("repairable", col("tidy") != "")
    unmatched_teams = replace_values(
        name_counts.filter(~is_player), raw.aliases, ["exact", "tidy"]
    )
    unmatched_teams = join_lookup(
        unmatched_teams, teams.toDF("exact"), "exact", "left_anti"
    )
    unmatched_teams = map_values(
        unmatched_teams, teams.withColumn("found", lit(True)), {"tidy": "repairable"}
    )
    unmatched = union_by_name([unmatched_players, unmatched_teams]).fillna(
        {"repairable": False}
    )
    return unmatched.select(
        "column_name", col("value").alias("raw_value"), "n_rows", "repairable"
    )


def conflicting_matches(matches: DataFrame) -> DataFrame:
    """Return matches with conflicting duplicate records, with the retained line number and the differing columns."""
    compared_columns = [name for name in matches.columns if name not in (LINE_NO, "id")]
    versions = (
        matches.dropna(subset="id")
        .groupBy(*columns_of(matches, LINE_NO))
        .agg(count("*").alias("_copies"), F.min(LINE_NO).alias(LINE_NO))
    )
    per_match = versions.groupBy(col("id").alias("match_id")).agg(
        F.sum("_copies").alias("n_rows"),
        count("*").alias("n_versions"),
        F.min(LINE_NO).alias("kept_line_no"),
        concat_ws(
            ",",
            *(when(_has_conflicting_values(name), name) for name in compared_columns),
        ).alias("differing"),
    )
    return per_match.filter(col("n_versions") > 1)


def raw_profile(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Profile each column of unmodified raw tables: null, missing-marker, distinct and padded counts, and max length."""
    tables = {name: df.drop(LINE_NO) for name, df in tables.items()}
    text_columns = [
        f"{name}.{field.name}"
        for name, df in tables.items()
        for field in df.schema
        if field.dataType == TEXT
    ]
    value = col("value")
    is_present = ~is_missing_marker("value")
    is_present_text = is_present & concat_ws(".", "table_name", "column_name").isin(
        text_columns
    )
    metrics = [
        count_rows_where(value.isNull()).alias("n_null"),
        count_rows_where(is_missing_marker("value")).alias("n_marker"),
        count_if(is_present).alias("n_distinct"),
        count_rows_where(is_present & is_padded(value)).alias("n_padded"),
        F.max(when(is_present_text, length(value))).alias("max_length"),
    ]
    return profile_columns(tables, metrics)


def _with_first_line_number(deliveries: DataFrame) -> DataFrame:
    """Add ``_first``, which holds the line number of the first occurrence for duplicated records."""
    records = cleaning.bucket_by_innings(deliveries)
    if is_bucketed(records):
        duplicate_window = Window.partitionBy(BUNDLE, *columns_of(deliveries, LINE_NO))
        return repartition_by_bucket(records).withColumn(
            "_first", F.min(LINE_NO).over(duplicate_window)
        )
    keyed = deliveries.select(
        LINE_NO, struct(*columns_of(deliveries, LINE_NO)).alias("_record")
    )
    records = keyed.groupBy("_record").agg(
        F.min(LINE_NO).alias("_first"), count("*").alias("_copies")
    )
    duplicates = materialize(
        records.filter(col("_copies") > 1).drop("_copies"), "repeated"
    )
    return join_lookup(keyed, duplicates, "_record", "left").select(
        LINE_NO, "_record.*", "_first"
    )


def _with_known_match(df: DataFrame, matches: DataFrame) -> DataFrame:
    return join_lookup(
        df,
        cleaning.match_ids(matches).withColumn("_known", lit(True)),
        "match_id",
        "left",
    )


def _has_conflicting_values(column_name: str) -> Column:
    """Return an aggregate that checks whether a column has multiple distinct values, counting null as a value."""
    values = column(column_name)
    return (F.min(values) != F.max(values)) | count(values).between(1, count("*") - 1)
