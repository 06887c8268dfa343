"""Adaptive prefix filtering for set-similarity joins (Wang, Li and Feng, SIGMOD 2012).

Shingles are ordered globally, rarest first. If two sets must share ``a`` shingles, then for any ``m`` up to ``a``
they share at least ``m`` among the first ``size - a + m`` of each. A longer prefix joins with more sets, but
requiring more ``matches`` leaves fewer candidates to verify. Each set uses the length with the lowest estimated cost.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, pmod

from scorebox.llm.arrays import sizes_to_offsets, to_list_array
from scorebox.llm.shingles import ShingledCorpus, factorize_pairs, flatten_list_columns

_MATCH_LEVELS = (1, 2, 4, 8, 16, 32)
# Base cost of verifying a pair, in units of prefix entries read. Each token in the set adds one more unit.
_VERIFICATION_COST = 20
_PROFILE_SCHEMA = (
    "node long, size long, matches long, centrality double, tokens array<long>, weights array<long>, "
    "prefix array<struct<token: long, position: long, weight: long>>"
)


def profile_sets(corpus: ShingledCorpus, threshold_pct: int) -> DataFrame:
    """Return one profile per set that has enough shared shingles to reach ``threshold_pct`` percent similarity.

    A profile holds the set's shared ``tokens`` and ``weights``, its ``prefix`` and the required prefix ``matches``.
    ``centrality`` is high for sets of frequent shingles, such as the original in a group of near duplicates.
    """

    def profile_bucket(shared: pa.Table, sets: pa.Table) -> pa.Table:
        sizes = pd.Series(sets["n_shingles"].to_numpy(), sets["node"].to_numpy())
        return build_profiles(
            sizes,
            *flatten_list_columns(shared, "node", "token", "frequency", "weight"),
            threshold_pct,
        )

    bucket = pmod("node", lit(corpus.buckets)).alias("bucket")
    sets_df = corpus.members.select(bucket, "node", "n_shingles").dropna().distinct()
    return (
        corpus.shared.groupBy("bucket")
        .cogroup(sets_df.groupBy("bucket"))
        .applyInArrow(profile_bucket, _PROFILE_SCHEMA)
    )


def build_profiles(
    sizes: pd.Series,
    nodes: np.ndarray,
    tokens: np.ndarray,
    frequencies: np.ndarray,
    partial_weights: np.ndarray,
    threshold_pct: int,
) -> pa.Table:
    """Build the set profiles for one bucket from each node's set size and partial token weights."""
    codes, rows = factorize_pairs(tokens, nodes)
    weights = np.bincount(codes, partial_weights).astype(np.int64)
    set_idx = sizes.index.get_indexer(nodes[rows])
    is_eligible = (
        100 * np.bincount(set_idx, weights, len(sizes))
        >= threshold_pct * sizes.to_numpy()
    )
    order = np.flatnonzero(is_eligible[set_idx])
    order = order[
        np.lexsort((tokens[rows[order]], frequencies[rows[order]], set_idx[order]))
    ]
    tokens = tokens[rows[order]]
    frequencies = frequencies[rows[order]]
    weights = weights[order]
    set_idx = (np.cumsum(is_eligible) - 1)[set_idx[order]]
    size = sizes.to_numpy()[is_eligible]

    # Shingles unique to a set sort first but are not listed, so positions are counted back from the end.
    offsets = sizes_to_offsets(np.bincount(set_idx))
    cum_weights = sizes_to_offsets(weights)
    positions = size[set_idx] - (cum_weights[offsets[set_idx + 1]] - cum_weights[:-1])
    # The prefix must cover the smallest possible matching set, but cost is estimated for a typical one of equal size.
    min_overlap = -(-threshold_pct * size // 100)
    typical_overlap = -(-2 * threshold_pct * size // (100 + threshold_pct))
    matches = _choose_match_counts(
        set_idx,
        positions - (size - typical_overlap)[set_idx],
        weights,
        frequencies - 1,
        min_overlap,
    )
    in_prefix = positions < (size - min_overlap + matches)[set_idx]
    prefix = pa.record_batch(
        {"token": tokens, "position": positions, "weight": weights}
    ).to_struct_array()
    return pa.table(
        {
            "node": sizes.index.to_numpy()[is_eligible],
            "size": size,
            "matches": matches,
            "centrality": np.bincount(set_idx, weights * np.log(frequencies)) / size,
            "tokens": to_list_array(tokens, offsets),
            "weights": to_list_array(weights, offsets),
            "prefix": to_list_array(
                prefix.filter(in_prefix), sizes_to_offsets(in_prefix)[offsets]
            ),
        }
    )


def _choose_match_counts(
    set_idx: np.ndarray,
    rel_positions: np.ndarray,
    weights: np.ndarray,
    n_other_sets: np.ndarray,
    max_matches: np.ndarray,
) -> np.ndarray:
    """Choose the match count for each set that minimises the estimated cost of prefix reads plus verification.

    ``rel_positions`` is each token's start relative to the last shingle of the shortest prefix, and ``n_other_sets``
    is the number of other sets containing it. Only sets that overlap the shortest prefix can be candidates. The
    fraction that reach the required match count is estimated as the fraction of those matches the token contributes.
    """
    verification_cost = _VERIFICATION_COST + np.bincount(set_idx)
    costs = []
    for level in _MATCH_LEVELS:
        required = np.minimum(level, max_matches)[set_idx]
        contribution = np.clip(
            np.minimum(weights, required - rel_positions), 0, required
        )
        n_entries = np.bincount(set_idx, n_other_sets * (contribution > 0))
        n_candidates = np.bincount(
            set_idx, n_other_sets * (rel_positions <= 0) * contribution / required
        )
        costs.append(n_entries + verification_cost * n_candidates)
    return np.minimum(np.take(_MATCH_LEVELS, np.argmin(costs, axis=0)), max_matches)
