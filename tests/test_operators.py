"""Compare the generic operators with brute-force results on data with nulls, duplicates and key skew."""

from __future__ import annotations

import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lead

from scorebox.operators import fixed_point, neighbours
from scorebox.operators.components import connected_components
from scorebox.operators.dedup import deduplicate, keep_first, keep_last
from scorebox.operators.frames import from_rows
from scorebox.operators.intervals import count_points_in_intervals
from scorebox.operators.joins import join_lookup, replace_values, aggregate_with_lookup
from scorebox.operators.keys import assign_keys, stripped_names
from scorebox.operators.ordering import (
    number_rows,
    number_sorted,
    running_totals,
    sort_by_counter,
    with_bounded_windows,
)
from scorebox.operators.profiling import profile_columns, count_key_violations
from tests.rows import rows


def test_keep_first_and_keep_last_preserve_entire_rows(spark):
    df = from_rows(
        spark,
        [(3, 1, "c"), (1, 1, None), (2, None, "b"), (4, None, "d")],
        "n int, k int, v string",
    )
    assert rows(keep_first(df, ["k"], "n")) == [(1, 1, None), (2, None, "b")]
    assert rows(keep_last(df, ["k"], "n")) == [(3, 1, "c"), (4, None, "d")]


def test_deduplicate_compares_all_data_columns_with_null_safe_equality(spark):
    df = from_rows(
        spark,
        [(2, "a", None), (1, "a", None), (3, "a", "")],
        "n int, v string, `no. 2` string",
    )
    assert rows(deduplicate(df, "n")) == [(1, "a", None), (3, "a", "")]


def test_surrogate_keys_are_assigned_in_code_point_order(spark, either_size):
    raw_names = [
        "de Cy",
        " Zia",
        "Zia",
        "\t",
        None,
        "Émile",
        "\N{FULLWIDTH TILDE}",
        "\N{CRICKET BAT AND BALL}",
    ]
    names_df = stripped_names(
        from_rows(spark, [(name,) for name in raw_names], "name string").repartition(3)
    )
    expected = sorted({name.strip() for name in raw_names if name and name.strip()})
    assert rows(assign_keys(names_df, "key", "name")) == list(
        enumerate(expected, start=1)
    )


def test_row_numbers_are_consecutive_for_sparse_and_extreme_ids(spark, either_size):
    ids = [-(2**63), 2**63 - 1, *random.Random(1).sample(range(10**15), 500)]
    numbered_df = number_rows(
        from_rows(spark, [(n,) for n in ids], "id bigint").repartition(5), "n", ["id"]
    )
    assert rows(numbered_df, "n", "id") == list(enumerate(sorted(ids), start=1))


@pytest.mark.parametrize("gap", [1, 10**15], ids=["consecutive", "scattered"])
def test_sort_by_counter_orders_dense_and_sparse_ids(spark, either_size, gap):
    source_df = spark.range(-50 * gap, 251 * gap, gap).repartition(3)
    numbered_df = number_sorted(
        sort_by_counter(source_df.filter("id % 7 <> 0"), "id", source_df), "n"
    )
    assert rows(numbered_df, "n", "id") == list(
        enumerate((n * gap for n in range(-50, 251) if n % 7), start=1)
    )


def test_running_totals_accumulate_across_partitions(spark, either_size):
    rng = random.Random(2)
    hot_keys = [None, None, "hot", "hot", "hot"]
    records = [
        (rng.choice([*hot_keys, str(n % 40)]), n, rng.choice([None, -1, 4]))
        for n in range(900)
    ]
    totals, expected = Counter(), []
    for group, n, amount in records:
        totals[group] += amount or 0
        expected.append((n, totals[group]))
    df = from_rows(
        spark, rng.sample(records, len(records)), "g string, n int, amount int"
    )
    assert (
        rows(running_totals(df, {"total": col("amount")}, ["n"], ["g"]), "n", "total")
        == expected
    )


def test_bounded_windows_span_block_boundaries(spark, either_size):
    df = from_rows(
        spark,
        [(group, n) for group in ("a", None) for n in range(1, 31)],
        "g string, n bigint",
    )

    def build_window_columns(window):
        return {
            "sum": F.sum("n").over(window.rowsBetween(-4, 0)),
            "next": lead("n").over(window),
        }

    expected = [
        (n, sum(range(max(1, n - 4), n + 1)), n + 1 if n < 30 else None)
        for n in range(1, 31)
    ]
    assert rows(
        with_bounded_windows(df, "n", ["g"], 4, build_window_columns),
        "n",
        "sum",
        "next",
    ) == sorted(expected * 2)


def test_null_join_keys_never_match(spark, either_size):
    df = from_rows(spark, [(1,), (2,), (None,)], "k int")
    lookup_df = from_rows(spark, [(1, "one"), (None, "none")], "k int, v string")
    assert rows(join_lookup(df, lookup_df, "k", "left")) == [
        (None, None),
        (1, "one"),
        (2, None),
    ]
    assert rows(join_lookup(df, lookup_df, "k", "left_anti")) == [(None,), (2,)]
    assert rows(
        aggregate_with_lookup(df, lookup_df, "k", ["v"], {"n": count("*")}, "left")
    ) == [(None, 2), ("one", 1)]


def test_replace_values_matches_exactly_and_does_not_chain(spark):
    mapping_df = from_rows(spark, [("a", "b"), ("b", "c")], "old string, new string")
    df = from_rows(spark, [("a",), ("b",), (" a",), ("A",), (None,)], "v string")
    assert rows(replace_values(df, mapping_df, ["v"])) == [
        (None,),
        (" a",),
        ("A",),
        ("b",),
        ("c",),
    ]


def test_key_violations_include_duplicate_and_null_keys(spark):
    keys = [
        (1, 0),
        (1, 63),
        (1, 64),
        (1, -1),
        (1, -64),
        (2, 0),
        (1, 63),
        (1, -1),
        (None, 0),
        (1, None),
        (1, None),
    ]
    assert rows(
        count_key_violations(from_rows(spark, keys, "a int, b bigint"), ["a", "b"])
    ) == [(5,)]


def test_profile_columns_includes_empty_tables(spark):
    tables = {
        "full": from_rows(spark, [(1,), (1,), (None,)], "a int"),
        "none": from_rows(spark, [], "b string"),
    }
    assert rows(profile_columns(tables)) == [
        ("full", "a", 3, 1, 1),
        ("none", "b", 0, 0, 0),
    ]


def test_count_points_in_intervals_matches_brute_force(spark, either_size):
    rng = random.Random(3)
    points = [(rng.choice([1, 1, 1, 2]), rng.randrange(60)) for _ in range(120)]
    intervals = [
        (key, rng.choice([1, 2, 3]), key % 60, key % 60 + rng.randrange(5))
        for key in range(150)
    ]
    expected = []
    for key, group, start, end in intervals:
        in_range = [
            position
            for point_group, position in points
            if point_group == group and start <= position <= end
        ]
        expected.append((key, group, end, len(in_range), max(in_range, default=None)))
    intervals_df = from_rows(spark, intervals, "key int, g int, lo int, hi int")
    counts_df = count_points_in_intervals(
        intervals_df,
        "key",
        "lo",
        "hi",
        from_rows(spark, points, "g int, at int"),
        "at",
        "g",
    )
    assert rows(counts_df) == expected


def test_connected_components_of_chain_star_and_pair_graphs(spark):
    edges = [
        *((n, n + 1) for n in range(40)),
        *((100, n) for n in range(101, 130)),
        (200, 201),
        (201, 200),
        (300, 300),
    ]
    nodes_by_component = defaultdict(set)
    for node, component in connected_components(
        from_rows(spark, edges, "a int, b int")
    ).collect():
        nodes_by_component[component].add(node)
    assert sorted(nodes_by_component.values(), key=min) == [
        set(range(41)),
        set(range(100, 130)),
        {200, 201},
    ]
    assert all(component in nodes for component, nodes in nodes_by_component.items())


@pytest.mark.parametrize("links_per_task", [10, 50_000], ids=["hub split", "hub whole"])
def test_fixed_point_matches_direct_solution(spark, monkeypatch, links_per_task):
    monkeypatch.setattr(fixed_point, "LINKS_PER_TASK", links_per_task)
    rng = np.random.default_rng(4)
    weights = rng.normal(size=(40, 40)) * (rng.random((40, 40)) < 0.08)
    weights[:, 0], weights[-1], weights[:, -1] = 1, 0, 0
    weights *= 0.9 / np.abs(weights).sum(axis=1, keepdims=True).clip(min=1)
    constants = rng.normal(size=40)
    edges = [
        (int(source), int(target), weights[target, source])
        for target, source in zip(*weights.nonzero())
    ]
    solution_df = fixed_point.solve_fixed_point(
        from_rows(spark, enumerate(constants), "node int, value double"),
        from_rows(spark, edges, "source int, target int, weight double"),
    )
    expected = np.linalg.solve(np.eye(40) - weights, constants)
    np.testing.assert_allclose(
        [value for _, value in rows(solution_df)], expected, atol=1e-7
    )


def test_fixed_point_raises_on_non_convergence(spark):
    constants_df = from_rows(spark, [(1, 1.0)], "node int, value double")
    self_loop_df = from_rows(
        spark, [(1, 1, 1.0)], "source int, target int, weight double"
    )
    with pytest.raises(RuntimeError, match="No convergence"):
        fixed_point.solve_fixed_point(constants_df, self_loop_df, max_cycles=1)


@pytest.mark.parametrize("size", [1, 4, 400])
def test_nearest_neighbours_are_exact_with_ties_and_duplicates(
    spark, monkeypatch, size
):
    monkeypatch.setattr(neighbours, "POINTS_PER_CELL", 8)
    points = np.random.default_rng(5).integers(0, 9, size=(size, 3)) / 8
    points[::3] = points[0]
    expected = []
    for point_id, point in enumerate(points):
        candidates = sorted(
            (np.sqrt(((point - other) ** 2).sum()), n)
            for n, other in enumerate(points)
            if n != point_id
        )
        expected += [
            (point_id, rank, n, distance)
            for rank, (distance, n) in enumerate(candidates[:5], start=1)
        ]
    df = from_rows(spark, enumerate(points.tolist()), "id bigint, point array<double>")
    assert rows(neighbours.nearest_neighbours(df, 5)) == expected
