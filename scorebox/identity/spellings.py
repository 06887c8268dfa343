"""Fuzzy matching of player and venue names, where each typo otherwise creates a separate dimension row."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    left,
    length,
    lit,
    min_by,
    pandas_udf,
    regexp_replace,
    sequence,
    struct,
    substr,
    substring_index,
    xxhash64,
)

from scorebox.functions.text import WHITESPACE, strip
from scorebox.model.cleaning import BALL_PLAYERS
from scorebox.operators.components import connected_components, links_within_groups
from scorebox.operators.joins import join_lookup, replace_values
from scorebox.session import get_shuffle_partitions
from scorebox.storage import materialize

# Normalized names shorter than this must match exactly, since short names are often similar by chance.
MIN_LENGTH = 8


def normalize_spelling(spelling: Column) -> Column:
    """Normalize a spelling to lowercase Unicode NFC, strip it and collapse each run of whitespace to one space."""

    @pandas_udf("string")
    def to_lowercase_nfc(values: pd.Series) -> pd.Series:
        return values.str.normalize("NFC").str.lower()

    return regexp_replace(strip(to_lowercase_nfc(spelling)), f"[{WHITESPACE}]+", " ")


def find_single_edit_pairs(normalized_names: DataFrame) -> DataFrame:
    """Return edges that connect distinct ``form`` values one insertion, deletion or substitution apart.

    Each value is expanded into patterns with one wildcard, either replacing a character or inserted between two.
    Two values share a pattern exactly when they differ by one edit at the wildcard, which avoids pairwise comparisons.
    """
    form = col("form")
    start = col("start")
    width = col("width")
    # Repartition first: the explodes multiply the row count by about 30, which Spark cannot predict when sizing tasks.
    repartitioned = normalized_names.repartition(
        get_shuffle_partitions(normalized_names.sparkSession), xxhash64("form")
    )
    wildcards = repartitioned.withColumn("width", explode(lit([0, 1])))
    wildcards = wildcards.withColumn(
        "start", explode(sequence(lit(0), length(form) - width))
    )
    pattern = struct(
        left(form, start).alias("before"),
        substr(form, start + width + 1).alias("after"),
    )
    return links_within_groups(
        wildcards.select("form", pattern.alias("pattern")), "pattern", "form"
    )


def cluster_player_names(deliveries: DataFrame) -> DataFrame:
    """Return ``(spelling, uses, canonical, cluster_size)`` for each raw batter and bowler name.

    Spellings within edit distance 1 after normalization are clustered transitively. The most frequent is canonical.
    """
    raw_names = deliveries.unpivot([], list(BALL_PLAYERS), "role", "spelling")
    return _assign_canonical_names(
        _assign_fuzzy_groups(_count_spellings(raw_names), col("spelling"), "form"),
        ["form"],
    )


def cluster_venue_names(matches: DataFrame) -> DataFrame:
    """Cluster venues like :func:`cluster_player_names`, matching the name and the town after the comma separately.

    Same-named venues in different towns stay separate. A missing town is filled in only if the name has exactly one.
    """
    venue_name = substring_index("spelling", ",", 1)
    spellings = _assign_fuzzy_groups(
        _count_spellings(matches.select(col("venue").alias("spelling"))),
        venue_name,
        "form",
    )
    spellings = _assign_fuzzy_groups(
        spellings, substr("spelling", length(venue_name) + 2), "town"
    )
    towns = (
        spellings.where("town <> ''")
        .groupBy("form")
        .agg(F.min("town").alias("only"), F.max("town").alias("last"))
    )
    spellings = join_lookup(
        spellings, towns.where(col("only") == col("last")), "form", "left"
    )
    return _assign_canonical_names(
        spellings.withColumn("town", coalesce("only", "town")), ["form", "town"]
    )


def _count_spellings(raw_names: DataFrame) -> DataFrame:
    return (
        raw_names.dropna(subset="spelling")
        .groupBy("spelling")
        .agg(count("*").alias("uses"))
    )


def _assign_fuzzy_groups(
    spellings: DataFrame, name_part: Column, group_col: str
) -> DataFrame:
    """Add a cluster label in ``group_col``, transitively linking normalized name parts within edit distance 1."""
    spellings = materialize(
        spellings.withColumn(group_col, normalize_spelling(name_part)), "spellings"
    )
    normalized_names = (
        spellings.select(col(group_col).alias("form"))
        .where(length("form") >= MIN_LENGTH)
        .distinct()
    )
    return replace_values(
        spellings,
        connected_components(find_single_edit_pairs(normalized_names)),
        [group_col],
    )


def _assign_canonical_names(spellings: DataFrame, cluster_key: list[str]) -> DataFrame:
    spellings = spellings.where("form <> ''")
    clusters = spellings.groupBy(*cluster_key).agg(
        min_by("spelling", struct(-col("uses"), "spelling")).alias("canonical"),
        count("*").alias("cluster_size"),
    )
    return join_lookup(spellings, clusters, cluster_key).select(
        "spelling", "uses", "canonical", "cluster_size"
    )
