"""An exact Jaccard self-join on word shingles, using the adaptive prefix filtering in :mod:`.prefixes`.

Groups are found in two passes to avoid enumerating every pair in a large group of near-duplicates. The first pass
compares each set with the most central set for each of its prefix tokens. The second compares all remaining pairs
that share a prefix token, skipping those already connected by the first pass.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    call_function,
    ceil,
    coalesce,
    col,
    count,
    explode,
    expr,
    greatest,
    inline,
    isnull,
    least,
    lit,
    map_from_arrays,
    map_zip_with,
    min_by,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from scorebox.llm.components import components, local_connected_components
from scorebox.llm.prefixes import profile_sets
from scorebox.llm.shingles import shingle_corpus
from scorebox.llm.tasks import stored_result
from scorebox.operators.joins import join_lookup, map_values
from scorebox.storage import materialize

WIDTH, PERCENT = 5, 75
# Sets that share a token are joined in tiles of roughly this many sets per side.
TILE = 1000


@stored_result
def near_duplicate_groups(
    docs: DataFrame, width: int = WIDTH, percent: int = PERCENT
) -> DataFrame:
    """Return ``(doc_id, n_shingles, component_id)`` per row, labelling each connected component by its smallest ID.

    Two documents match if the ``width``-word shingle sets of their full texts have a Jaccard similarity of at least
    ``percent``. Texts that are null or have no words never match. Every row is a document, including duplicates.
    Rows with a null ID match normally; their component is null if it has no non-null ID. Other columns are ignored.
    """
    members, profiles = _build_set_profiles(docs, width, percent)
    entries = _prefix_entries(profiles)
    pivots = entries.groupBy("token").agg(F.max("own").alias("other"))
    pivot_pairs = join_lookup(entries, pivots, "token", skewed_like=entries).filter(
        "own.node != other.node"
    )
    groups = components(
        _verify_candidates(_candidate_pairs(pivot_pairs, percent), profiles, percent)
    )

    cross_pairs = _join_prefix_entries(
        join_lookup(profiles, groups, "node", "left"), percent
    )
    new_edges = materialize(
        _verify_candidates(
            _candidate_pairs(cross_pairs, percent), profiles, percent
        ).select("a", "b"),
        "bridges",
    )
    if not new_edges.isEmpty():
        groups = components(new_edges.union(groups))
    return local_connected_components(members, groups, "doc_id").select(
        "doc_id", "n_shingles", "component_id"
    )


@stored_result
def similar_pairs(
    docs: DataFrame, width: int = WIDTH, percent: int = PERCENT
) -> DataFrame:
    """Return ``(doc_id, other_id, similarity)`` for each edge of :func:`near_duplicate_groups`, smaller ID first.

    Documents with identical sets are represented by their smallest ID, with one edge to each of the others. Rows
    with a null ID are dropped. A group of distinct but mutually similar texts produces one edge per pair.
    """
    members, profiles = _build_set_profiles(
        docs.dropna(subset="doc_id"), width, percent
    )
    entry_pairs = _join_prefix_entries(
        profiles.withColumn("component", col("node")), percent
    )
    edges = _verify_candidates(
        _candidate_pairs(entry_pairs, percent), profiles, percent
    )
    edges = materialize(edges, "links")
    min_ids = members.groupBy("node").agg(F.min("doc_id").alias("first"))
    near_pairs = map_values(
        edges, min_ids, {"a": "first", "b": "doc_id"}, edges
    ).select("first", "doc_id", "similarity")
    exact_pairs = join_lookup(members, min_ids, "node", skewed_like=members).select(
        "first", "doc_id", lit(1.0)
    )
    id_cols = least("first", "doc_id").alias("doc_id"), greatest(
        "first", "doc_id"
    ).alias("other_id")
    return (
        near_pairs.union(exact_pairs)
        .filter("first != doc_id")
        .select(*id_cols, "similarity")
        .distinct()
    )


def drop_near_duplicates(
    docs: DataFrame, width: int = WIDTH, percent: int = PERCENT
) -> DataFrame:
    """Deduplicate ``docs``, keeping the full row with the smallest ID in each near-duplicate group.

    Null IDs sort last. Rows with the same ID and text count as one document, even if the text is empty.
    """
    keyed = docs.select(
        xxhash64("doc_id", "text").alias("key"), struct("*").alias("row")
    )
    groups = near_duplicate_groups(
        keyed.select(col("key").alias("doc_id"), "row.text"), width, percent
    )
    groups = groups.select(col("doc_id").alias("key"), "component_id").distinct()
    first_key = min_by("key", struct(isnull("doc_id"), "doc_id", "key")).alias("key")
    canonical = (
        groups.join(keyed.select("key", "row.doc_id").distinct(), "key")
        .groupBy("component_id")
        .agg(first_key)
    )
    return (
        keyed.dropDuplicates(["key"])
        .join(canonical, "key", "left_semi")
        .select("row.*")
    )


def _build_set_profiles(
    docs: DataFrame, width: int, percent: int
) -> tuple[DataFrame, DataFrame]:
    if width < 1 or not 0 < percent <= 100:
        raise ValueError(
            "A shingle needs at least one word, and the similarity must be from 1 to 100 percent."
        )
    corpus = shingle_corpus(docs, width)
    return corpus.members, materialize(profile_sets(corpus, percent), "profiles")


def _prefix_entries(profiles: DataFrame, *extra_cols: str) -> DataFrame:
    """Explode each prefix into one row per token, with the set's metadata in the ``own`` struct."""
    metadata = struct("centrality", "node", "size", "matches", "position").alias("own")
    return profiles.select("*", inline("prefix")).select(
        "token", "weight", metadata, *extra_cols
    )


def _join_prefix_entries(profiles: DataFrame, percent: int) -> DataFrame:
    """Self-join prefix entries on token, returning each pair once unless its sets already share a ``component``.

    For each token, only sets outside its largest component are on the left side of the join. An entry is pruned
    if its prefix position is too late to match even the smallest set with that token.
    """
    entries = _prefix_entries(
        profiles.withColumn("component", coalesce("component", "node")), "component"
    )
    entries = materialize(entries, "entries")
    counts = entries.groupBy("token", "component").agg(
        count("*").alias("count"), F.min("own.size").alias("size")
    )
    token_stats = counts.groupBy("token").agg(
        F.max(struct("count", "component"))["component"].alias("largest"),
        ceil((F.sum("count") - F.max("count")) / TILE).alias("rows"),
        ceil(F.sum("count") / TILE).alias("columns"),
        F.min("size").alias("smallest"),
    )
    eligible = join_lookup(
        entries, token_stats.filter(col("rows") > 0), "token", skewed_like=entries
    )
    min_overlap = _min_overlap(expr("own.size + smallest"), percent)
    eligible = materialize(
        eligible.filter(expr("own.size - own.position + own.matches") > min_overlap),
        "mixed",
    )

    def assign_tiles(salt_col: str, replica_col: str) -> DataFrame:
        salted = eligible.withColumn(
            salt_col, pmod(xxhash64("own.node"), col(salt_col))
        )
        return salted.withColumn(
            replica_col, explode(sequence(lit(0), col(replica_col) - 1))
        )

    left = assign_tiles("rows", "columns").filter("component != largest")
    right = assign_tiles("columns", "rows").selectExpr(
        "token", "rows", "columns", "own AS other", "component AS theirs"
    )
    joined = left.join(right, ["token", "rows", "columns"])
    return joined.filter("theirs = largest OR theirs < component")


def _candidate_pairs(entry_pairs: DataFrame, percent: int) -> DataFrame:
    """Return the ``(a, b)`` pairs whose prefixes, truncated for their set sizes, have the required match count."""
    own, other = col("own"), col("other")
    min_overlap = _min_overlap(own["size"] + other["size"], percent)
    min_matches = least(own["matches"], other["matches"])
    remaining = (
        least(own["size"] - own["position"], other["size"] - other["position"])
        - min_overlap
        + min_matches
    )
    eligible = entry_pairs.filter(
        (remaining > 0) & (least(own["size"], other["size"]) >= min_overlap)
    )
    id_cols = least("own.node", "other.node").alias("a"), greatest(
        "own.node", "other.node"
    ).alias("b")
    pairs = eligible.groupBy(*id_cols).agg(
        (F.sum(least("weight", remaining)) >= F.max(min_matches)).alias("enough")
    )
    return materialize(pairs.filter("enough").drop("enough"), "candidates")


def _min_overlap(total_size: Column, percent: int) -> Column:
    """Return the minimum number of shingles two sets must share, given the sum of their sizes."""
    return call_function("div", percent * total_size + percent + 99, lit(100 + percent))


def _verify_candidates(
    candidates: DataFrame, profiles: DataFrame, percent: int
) -> DataFrame:
    """Return ``(a, b, similarity)`` for the candidates that meet the Jaccard threshold."""
    weights = profiles.select(
        "node", struct("size", map_from_arrays("tokens", "weights").alias("weights"))
    )
    pairs = map_values(
        candidates, weights, {"a": "own", "b": "other"}, skewed_like=candidates
    )
    intersection = map_zip_with(
        "own.weights", "other.weights", lambda _, a, b: when(a == b, a).otherwise(0)
    )
    intersection_size = aggregate(
        F.map_values(intersection),
        lit(0).cast("long"),
        lambda acc, weight: acc + weight,
    )
    overlap = col("overlap")
    union_size = expr("own.size + other.size - overlap")
    verified = pairs.withColumn("overlap", intersection_size).filter(
        100 * overlap >= percent * union_size
    )
    return verified.select("a", "b", (overlap / union_size).alias("similarity"))
