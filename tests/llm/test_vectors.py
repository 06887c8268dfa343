"""Tests for vector search and deduplication against brute-force references."""

from __future__ import annotations

from dataclasses import replace

import numpy as np
import pytest

from scorebox.llm import queries, sql, vector_dedup, vector_search
from scorebox.llm.cross_polytope import CrossPolytope, rotate
from scorebox.llm.partitioning import partition_graph, neighbour_graph
from scorebox.llm.vectors import l2_normalise
from tests.compare import query_duckdb, assert_same_rows, data_dir
from tests.llm.corpus import embeddings, make_invalid_vectors
from tests.llm.test_jaccard import reference_connected_components
from tests.rows import rows


def make_vectors_at_cosines(
    unit_vectors: np.ndarray, cosines: np.ndarray, rng: np.random.Generator
) -> np.ndarray:
    """Generate one random vector per unit vector, with the given cosine similarity to it."""
    noise = rng.normal(size=unit_vectors.shape)
    orthogonal = l2_normalise(
        noise - unit_vectors * (unit_vectors * noise).sum(1, keepdims=True)
    )
    return (
        cosines[:, None] * unit_vectors + np.sqrt(1 - cosines**2)[:, None] * orthogonal
    )


def test_rotation_preserves_inner_products():
    columns = np.random.default_rng(0).normal(size=(32, 5)).astype(np.float32)
    rotated = rotate(columns, CrossPolytope.draw(32, 1, 1, 1, 0).signs[0, 0])
    assert np.allclose(
        rotated.T @ rotated, columns.T @ columns, atol=1e-3
    ) and not np.allclose(rotated, columns)


@pytest.mark.parametrize("buckets", [10, 10_000, 1_000_000])
def test_lsh_finds_pairs_at_threshold_for_any_table_size(buckets):
    rng = np.random.default_rng(1)
    hash_family = CrossPolytope.tuned(50, buckets, 0.93, 0.99, 3, 0)
    unit_vectors = l2_normalise(rng.normal(size=(2000, 50)))
    left_buckets = hash_family.buckets(unit_vectors)
    right_buckets = hash_family.buckets(
        make_vectors_at_cosines(unit_vectors, np.full(2000, 0.93), rng)
    )
    assert (
        (left_buckets == right_buckets[..., :1])
        | (right_buckets == left_buckets[..., :1])
    ).any((1, 2)).mean() > 0.98
    assert (left_buckets[1:, 0, 0] == left_buckets[:-1, 0, 0]).mean() < 0.02


@pytest.mark.parametrize("buckets", [130, 300, 1000])
def test_bucket_count_stays_near_target_with_multiple_hashes(buckets):
    unit_vectors = l2_normalise(
        np.random.default_rng(6).normal(size=(20 * buckets, 64))
    )
    primary_buckets = CrossPolytope.draw(64, 1, buckets, 3, 0).buckets(unit_vectors)[
        :, 0, 0
    ]
    assert buckets <= len(np.unique(primary_buckets)) <= 2 * buckets


def test_near_duplicates_match_brute_force_with_skewed_buckets(
    spark, as_if_large, monkeypatch
):
    monkeypatch.setattr(vector_dedup, "TILE", 25)
    rng = np.random.default_rng(2)
    unit_vectors = l2_normalise(rng.normal(size=(100, 24)))
    cluster = make_vectors_at_cosines(
        np.tile(unit_vectors[0], (90, 1)), rng.uniform(0.94, 1, 90), rng
    )
    vectors = np.vstack(
        [
            unit_vectors,
            7
            * make_vectors_at_cosines(unit_vectors, rng.uniform(0.92, 0.94, 100), rng),
            cluster,
            cluster[[0] * 40],
        ]
    )
    vectors, labels = vectors.astype(np.float32), (
        rng.random(len(vectors)) < 0.1
    ).astype(int)

    cosines = (
        l2_normalise(vectors.astype(float)) @ l2_normalise(vectors.astype(float)).T
    )
    adjacency = (
        (cosines >= 0.93)
        & (labels[:, None] == labels)
        & ~np.eye(len(vectors), dtype=bool)
    )
    component_ids = reference_connected_components(
        len(vectors), np.argwhere(np.triu(adjacency))
    )
    df = embeddings(spark, zip(range(len(vectors)), vectors.tolist(), labels.tolist()))
    result_df = vector_dedup.near_duplicate_vectors(df, recall=0.99999)
    assert rows(result_df) == [
        (n, adjacency[n].sum(), component_id, component_id == n)
        for n, component_id in enumerate(component_ids)
    ]


def test_dense_near_duplicate_cluster_avoids_all_pairs_comparison(spark, monkeypatch):
    original_tiles = vector_dedup._tiles
    row_counts = []
    rng = np.random.default_rng(5)
    monkeypatch.setattr(vector_dedup, "TILE", 20)
    monkeypatch.setattr(
        vector_dedup,
        "_tiles",
        lambda *args: row_counts.append(original_tiles(*args).count())
        or original_tiles(*args),
    )
    vectors = np.vstack(
        [1 + 0.05 * rng.normal(size=(1000, 32)), rng.normal(size=(200, 32))]
    )
    result_df = vector_dedup.near_duplicate_vectors(
        embeddings(spark, [(n, v, 0) for n, v in enumerate(vectors.tolist())])
    )
    assert rows(result_df, "n_links", "component_id") == [
        *((0, n) for n in range(1000, 1200)),
        *[(999, 0)] * 1000,
    ]
    assert row_counts[0] < 25 * len(vectors)


def test_invalid_vectors_have_no_near_duplicates(spark):
    ones = [1.0] * 3
    invalid_rows = [
        (10 + n, vector, 1) for n, vector in enumerate(make_invalid_vectors(3) * 2)
    ]
    records = [
        (None, ones, 1),
        (2, ones, 1),
        (2, ones, 1),
        (3, [1e-30] * 3, 1),
        (4, ones, None),
        (5, ones, None),
        *invalid_rows,
    ]
    assert rows(vector_dedup.near_duplicate_vectors(embeddings(spark, records))) == [
        (None, 3, 2, False),
        (2, 3, 2, True),
        (2, 3, 2, True),
        (3, 3, 2, False),
        *((vec_id, 0, vec_id, True) for vec_id, _, _ in records[4:]),
    ]


def test_empty_input_returns_no_rows(spark):
    empty_df = embeddings(spark, [])
    assert vector_dedup.near_duplicate_vectors(empty_df).isEmpty()
    assert vector_search.search(vector_search.build_index(empty_df), empty_df).isEmpty()


def test_graph_partitions_are_balanced_and_colocate_neighbours():
    rng = np.random.default_rng(3)
    graph = neighbour_graph(l2_normalise(rng.normal(size=(1000, 3))), 8)
    partition_ids = partition_graph(graph, 7, rng)
    assert (
        np.ptp(np.bincount(partition_ids)) <= 1
        and (partition_ids[graph] == partition_ids[:, None]).mean() > 0.8
    )


def test_clustered_vectors_with_varying_norms_need_few_probes(spark, monkeypatch):
    monkeypatch.setattr(vector_search, "BLOCK_VALUES", 16 * 30)
    rng = np.random.default_rng(4)
    vectors = rng.normal(size=(40, 16))[rng.integers(40, size=2000)] + 0.3 * rng.normal(
        size=(2000, 16)
    )
    vectors = (
        (vectors * rng.uniform(0.8, 1.2, (2000, 1))).astype(np.float32).astype(float)
    )
    df = embeddings(
        spark, [(n, vector, None) for n, vector in enumerate(vectors.tolist())]
    )
    index = vector_search.build_index(df, k=10, sample_rows=1000)
    actual = rows(vector_search.search(index, df.where("vec_id % 10 = 0"), k=10))

    scores = vectors @ vectors.T - np.diag(np.full(2000, np.inf))
    ground_truth = {
        (query_id, neighbour_id)
        for query_id in range(0, 2000, 10)
        for neighbour_id in np.argsort(-scores[query_id])[:10]
    }
    assert (
        len(actual) == 2000
        and len(
            ground_truth
            & {(query_id, neighbour_id) for query_id, _, neighbour_id, _ in actual}
        )
        >= 0.9 * 2000
    )
    assert all(
        score == pytest.approx(scores[query_id, neighbour_id], rel=1e-12)
        for query_id, _, neighbour_id, score in actual
    )
    assert index.sizes.sum() == 2000 and index.probes <= len(index.sizes) / 3


def test_search_results_are_independent_of_block_size(spark, monkeypatch):
    vectors = np.random.default_rng(7).integers(-2, 3, (600, 6)).astype(float)
    df = embeddings(
        spark, [(n, vector, None) for n, vector in enumerate(vectors.tolist())]
    )
    index = replace(vector_search.build_index(df, k=5), probes=2)
    results = []
    for block_size in (20, 150, 1000):
        monkeypatch.setattr(vector_search, "BLOCK_VALUES", 6 * block_size)
        results.append(
            rows(vector_search.search(index, df.where("vec_id % 5 = 0"), k=5))
        )
    assert results[0] == results[1] == results[2] and len(results[0]) == 600


def test_search_breaks_ties_by_lowest_id_and_ignores_invalid_vectors(spark):
    invalid_rows = [
        (100 + n, vector, None) for n, vector in enumerate(make_invalid_vectors(2))
    ]
    duplicates = [(n, [1.0, 1.0], None) for n in range(30, 0, -1)]
    df = embeddings(
        spark,
        [
            *duplicates,
            duplicates[-1],
            (None, [9.0, 9.0], None),
            (40, [-1.0, 0.0], None),
            *invalid_rows,
        ],
    )
    index = vector_search.build_index(df, k=2)
    query_df = df.where("vec_id IN (1, 7) OR vec_id >= 100")
    assert rows(vector_search.search(index, query_df, k=2)) == [
        (1, 1, 2, 2),
        (1, 2, 3, 2),
        (7, 1, 1, 2),
        (7, 2, 2, 2),
    ]
    assert rows(vector_search.search(index, query_df, k=50))[-1] == (7, 30, 40, -1)


def test_search_and_deduplication_queries_against_duckdb(spark):
    dataset_dir = data_dir("sf0.1")
    expected_pdf = query_duckdb(dataset_dir, sql.EXACT_NEAREST_VECTORS).to_pandas()
    actual_pdf = queries.nearest_vectors(spark, dataset_dir).toArrow().to_pandas()
    matched_pdf = expected_pdf.merge(actual_pdf, on=["query_id", "vec_id"])
    assert list(actual_pdf.dtypes.items()) == list(expected_pdf.dtypes.items()) and len(
        actual_pdf
    ) == len(expected_pdf)
    assert len(matched_pdf) >= 0.9 * len(expected_pdf) and np.allclose(
        matched_pdf["score_x"], matched_pdf["score_y"], rtol=1e-12
    )
    assert_same_rows(
        queries.duplicate_vectors(spark, dataset_dir),
        query_duckdb(dataset_dir, sql.DUPLICATE_VECTORS),
    )
