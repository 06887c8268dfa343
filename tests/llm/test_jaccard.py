"""Tests for the Jaccard similarity join against a brute-force all-pairs reference."""

from __future__ import annotations

import random
from itertools import combinations

import numpy as np
import pandas as pd
import pytest

from scorebox.llm import components, jaccard, queries, shingles, sql
from scorebox.llm.prefixes import build_profiles
from scorebox.operators.frames import from_rows
from tests.compare import query_duckdb, assert_same_rows, data_dir
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, random_text
from tests.rows import rows


def shingle_set(text: str | None, width: int = 5) -> set:
    words = (text or "").encode().lower().split()
    return {
        tuple(words[start : start + width])
        for start in range(max(len(words) - width + 1, bool(words)))
    }


def brute_force_similar_pairs(sets: list[set], threshold_pct: int) -> dict:
    pairs = (
        (a, b, len(sets[a] & sets[b]), len(sets[a] | sets[b]))
        for a, b in combinations(range(len(sets)), 2)
    )
    return {
        (a, b): overlap / union_size
        for a, b, overlap, union_size in pairs
        if overlap and 100 * overlap >= threshold_pct * union_size
    }


def reference_connected_components(num_nodes: int, edges) -> list[int]:
    component_ids = list(range(num_nodes))
    for edge in edges:
        low, high = sorted(component_ids[node] for node in edge)
        component_ids = [
            low if component_id == high else component_id
            for component_id in component_ids
        ]
    return component_ids


def make_near_duplicate_texts(seed: int) -> list[str | None]:
    """Generate near-duplicate chains and stars, many near the threshold, plus texts that only share a passage."""
    rng, texts = random.Random(seed), []
    shared_passage = random_text(rng, 60)
    for num_words in (8, 30, 45, 70, 150):
        variants = [random_text(rng, num_words).split()]
        for _ in range(25):
            words = list(rng.choice([variants[0], variants[-1], rng.choice(variants)]))
            position = rng.randrange(len(words))
            words[position : position + rng.randint(0, 1)] = random_text(
                rng, rng.randint(0, 2)
            ).split()
            variants.append(words or ["again"])
        texts += [" ".join(words) for words in variants]
    texts += [
        f"{random_text(rng, rng.randint(1, 25))}\n{shared_passage}" for _ in range(30)
    ]
    texts += [
        *EDGE_CASE_TEXTS,
        "A B\tC",
        "a b c",
        "É",
        "é",
        "1 2 3 4 5 6 7 8",
        "1 2 3 4 5 6 7",
        "go " * 9,
        "go " * 900,
    ]
    rng.shuffle(texts)
    return texts


@pytest.fixture
def crowded(as_if_large, monkeypatch):
    """Lower the thresholds so most shared shingles are hot keys, and tokens and edges span several tasks."""
    monkeypatch.setattr(shingles, "SAMPLE_EVERY", 3)
    monkeypatch.setattr(shingles, "HOT_SIGHTINGS", 4)
    monkeypatch.setattr(jaccard, "TILE", 4)
    monkeypatch.setattr(components, "LINKS_PER_TASK", 20)


def test_near_duplicate_groups_match_brute_force(spark, crowded):
    texts = make_near_duplicate_texts(1)
    shingle_sets = list(map(shingle_set, texts))
    expected = zip(
        range(len(texts)),
        map(len, shingle_sets),
        reference_connected_components(
            len(texts), brute_force_similar_pairs(shingle_sets, 75)
        ),
    )
    assert rows(jaccard.near_duplicate_groups(documents(spark, texts))) == list(
        expected
    )


def test_finds_all_similar_pairs_between_distinct_sets(spark):
    texts = make_near_duplicate_texts(2)
    shingle_sets = [shingle_set(text, 3) for text in texts]
    first_index = [shingle_sets.index(doc_shingles) for doc_shingles in shingle_sets]
    pairs = brute_force_similar_pairs(shingle_sets, 60).items()
    expected = [
        (a, b, similarity)
        for (a, b), similarity in pairs
        if first_index[a] == a and first_index[b] in (a, b)
    ]
    assert (
        rows(jaccard.similar_pairs(documents(spark, texts), width=3, percent=60))
        == expected
    )


def test_handles_edge_case_ids_and_very_long_texts(spark):
    long_text = random_text(random.Random(3), 200_000)
    texts = [
        long_text,
        f"{long_text} more",
        long_text[: len(long_text) // 2],
        "alone",
        "twice",
        "twice",
        None,
        None,
    ]
    groups_df = jaccard.near_duplicate_groups(
        documents(spark, texts, [None, 2**62, 5, None, -7, -7, 8, 9])
    )
    assert rows(groups_df, "doc_id", "component_id") == [
        (None, None),
        (None, 2**62),
        (-7, -7),
        (-7, -7),
        (5, 5),
        (8, 8),
        (9, 9),
        (2**62, 2**62),
    ]


def test_keeps_one_row_per_group_with_null_or_duplicate_ids(spark):
    records = [
        (None, "a"),
        (3, "A"),
        (3, "b"),
        (1, "b"),
        (1, "c"),
        (None, "d"),
        (None, "d"),
        (4, None),
        (4, None),
    ]
    docs_df = documents(
        spark, [text for _, text in records], [doc_id for doc_id, _ in records]
    )
    deduplicated_df = jaccard.drop_near_duplicates(docs_df)
    assert rows(deduplicated_df, "doc_id", "text") == [
        (None, "d"),
        (1, "b"),
        (1, "c"),
        (3, "A"),
        (4, None),
    ]
    assert deduplicated_df.dtypes == docs_df.dtypes


def test_empty_input_returns_no_groups(spark):
    assert jaccard.near_duplicate_groups(documents(spark, [])).isEmpty()


def test_prefix_is_extended_only_when_it_reduces_candidates():
    """The first set has many candidates from a few shingles; the second shares all its shingles with one duplicate.

    The third has no candidates with its shortest prefix, and extending it would only add high-frequency shingles.
    """
    nodes = np.array([1, 1, 1, 2, 3])
    tokens = np.array([10, 11, 12, 13, 14])
    frequencies = np.array([900, 900, 901, 2, 900])
    weights = np.array([1, 1, 85, 100, 80])
    profiles = build_profiles(
        pd.Series(100, [1, 2, 3]), nodes, tokens, frequencies, weights, 75
    ).to_pylist()
    assert profiles[0]["matches"] > 1 and [
        entry["position"] for entry in profiles[0]["prefix"]
    ] == [13, 14, 15]
    assert profiles[1]["matches"] == profiles[2]["matches"] == 1


def test_finds_connected_components_of_long_chain_and_star(spark, monkeypatch):
    monkeypatch.setattr(components, "LINKS_PER_TASK", 100)
    edges = [*((n, n + 1) for n in range(400)), *((-1, -n) for n in range(2, 200))]
    components_df = components.components(
        from_rows(spark, edges, "a long, b long").repartition(4)
    )
    assert sorted(
        row["count"] for row in components_df.groupBy("component").count().collect()
    ) == [199, 401]


def test_duplicate_texts_query_matches_duckdb(spark):
    dataset_dir = data_dir("odd", or_else="sf0.01")
    assert_same_rows(
        queries.duplicate_texts(spark, dataset_dir),
        query_duckdb(dataset_dir, sql.DUPLICATE_TEXTS),
    )
