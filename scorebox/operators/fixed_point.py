"""Solve ``x = c + Wx``, with one unknown per node, on graphs too large for a single machine."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import ceil, coalesce, col, count, expr, lit, pmod, xxhash64

from scorebox.operators.joins import join_lookup
from scorebox.session import clone_session, get_shuffle_partitions, run_concurrently
from scorebox.storage import cached, materialize, read_in_session

PASSES_PER_CYCLE = 8
# Minimum number of edges that justifies a task, and the maximum assigned to one.
LINKS_PER_TASK = 50_000
MAX_LINKS_PER_TASK = 2_000_000

# Krylov vector columns: wave0 is the residual, and each later vector is the previous one multiplied by W.
_WAVES = [f"wave{i}" for i in range(PASSES_PER_CYCLE + 1)]
_PASSES = list(zip(_WAVES, _WAVES[1:]))


def solve_fixed_point(
    constants: DataFrame,
    links: DataFrame,
    tolerance: float = 1e-9,
    max_cycles: int = 200,
) -> DataFrame:
    """Return ``(node, value)`` where each value equals its constant plus the weighted sum of incoming values.

    ``constants`` holds ``(node, value)`` for every node, and ``links`` holds ``(source, target, weight)`` edges.
    Repeated propagation along the edges must eventually shrink the values (spectral radius below 1).

    Each cycle propagates the residual several times in a single Spark plan of joins and sums. Instead of summing
    the resulting Krylov vectors, it takes the linear combination that minimises the residual (restarted GMRES),
    which needs far fewer passes. Only their inner products are collected to the driver. Iteration stops when no
    residual exceeds ``tolerance``, which is relative for values above 1 in magnitude and absolute otherwise.
    """
    spark = links.sparkSession
    initial = constants.select(
        "node", lit(0.0).alias("value"), col("value").alias("wave0")
    )
    state, stored = run_concurrently(
        spark,
        lambda: materialize(initial, "state"),
        lambda: materialize(links, "links"),
    )
    num_edges = stored.count()
    # Every task in every pass reports metrics to the driver, so only exceed the core count if the edges require it.
    num_cores = min(
        get_shuffle_partitions(spark), spark.sparkContext.defaultParallelism
    )
    num_partitions = max(
        min(num_cores, num_edges // LINKS_PER_TASK), num_edges // MAX_LINKS_PER_TASK + 1
    )
    # A fixed partition count avoids reshuffling the edges, so each pass needs only one shuffle.
    session = clone_session(
        spark,
        {
            "spark.sql.adaptive.enabled": False,
            "spark.sql.shuffle.partitions": num_partitions,
        },
    )
    state = read_in_session(state, session)
    edges, hubs = _partition_links(
        state,
        read_in_session(stored, session),
        max(LINKS_PER_TASK, num_edges // (2 * num_partitions)),
    )

    residual_norm = float("inf")
    with cached(edges):
        for _ in range(max_cycles):
            for before, after in _PASSES:
                state = _propagate(state, edges, hubs, before, after)
            state, residual_norm = _advance_state(
                materialize(state, "state"), residual_norm
            )
            if residual_norm <= tolerance:
                return read_in_session(
                    materialize(state.drop("wave0"), "solution"), spark
                )
    raise RuntimeError(
        f"No convergence in {max_cycles} cycles; the remainder is still {residual_norm:.3g}."
    )


def _partition_links(
    nodes: DataFrame, links: DataFrame, edges_per_shard: int
) -> tuple[DataFrame, DataFrame | None]:
    """Return the edges partitioned for repeated joins, and any hubs (high out-degree nodes) split into ``shards``.

    Every node also gets a null-weight self-loop that preserves its existing state during propagation.
    """
    hubs = (
        links.groupBy("source")
        .agg(ceil(count("*") / edges_per_shard).alias("shards"))
        .filter("shards > 1")
    )
    self_loops = nodes.select(col("node").alias("source"), col("node").alias("target"))
    edges = links.unionByName(self_loops, allowMissingColumns=True)
    if hubs.isEmpty():
        return edges.repartition("source"), None
    hubs = materialize(hubs, "hubs")
    shard = pmod(xxhash64("target"), coalesce("shards", lit(1)))
    edges = (
        join_lookup(edges, hubs, "source", "left")
        .withColumn("shard", shard)
        .drop("shards")
    )
    return edges.repartition("source", "shard"), hubs


def _propagate(
    state: DataFrame, edges: DataFrame, hubs: DataFrame | None, before: str, after: str
) -> DataFrame:
    sources = state.withColumnRenamed("node", "source")
    keys = ["source"]
    if hubs is not None:
        shards = expr("explode(sequence(0L, coalesce(shards, 1) - 1))")
        sources = join_lookup(sources, hubs, "source", "left").withColumn(
            "shard", shards
        )
        keys = ["source", "shard"]
    state_exprs = [
        f"sum(if(weight IS NULL, {name}, 0)) AS {name}" for name in state.columns[1:]
    ]
    weighted_sum = f"coalesce(sum(weight * {before}), 0) AS {after}"
    by_target = edges.join(sources.hint("shuffle_hash"), keys).groupBy(
        col("target").alias("node")
    )
    return by_target.agg(*map(expr, [*state_exprs, weighted_sum]))


def _advance_state(state: DataFrame, prev_norm: float) -> tuple[DataFrame, float]:
    """Update the values from one cycle's Krylov vectors. Return the next state and its largest scaled residual."""
    gmres = _update_expressions(_fit_coefficients(state))
    plain = _update_expressions(np.ones(PASSES_PER_CYCLE))
    norms = (
        f"coalesce(max(abs({residual}) / greatest(abs({value}), 1)), 0)"
        for value, residual in (gmres, plain)
    )
    gmres_norm, plain_norm = state.selectExpr(*norms).first()
    # Plain fixed-point iteration always converges eventually, so fall back to it when GMRES stagnates.
    (value, residual), norm = (
        (gmres, gmres_norm)
        if gmres_norm < min(0.9 * prev_norm, plain_norm)
        else (plain, plain_norm)
    )
    return state.selectExpr("node", f"{value} AS value", f"{residual} AS wave0"), norm


def _fit_coefficients(state: DataFrame) -> np.ndarray:
    """Fit a coefficient for each Krylov vector by least squares on the relative residuals."""
    scale = f"greatest(abs(value + {' + '.join(_WAVES)}), 1)"
    vectors = [*(f"{before} - {after}" for before, after in _PASSES), "wave0"]
    scaled = state.selectExpr(
        *(f"({vector}) / {scale} AS v{index}" for index, vector in enumerate(vectors))
    )
    upper = np.triu_indices(len(vectors))
    gram = np.zeros((len(vectors), len(vectors)))
    gram[upper] = scaled.selectExpr(
        *(f"coalesce(sum(v{i} * v{j}), 0)" for i, j in zip(*upper))
    ).first()
    gram += np.triu(gram, 1).T
    norms = np.sqrt(np.diag(gram)[:-1]).clip(min=1e-150)
    coefficients, *_ = np.linalg.lstsq(
        gram[:-1, :-1] / np.outer(norms, norms), gram[:-1, -1] / norms, rcond=1e-14
    )
    return coefficients / norms


def _update_expressions(coefficients: np.ndarray) -> tuple[str, str]:
    """Build SQL expressions for the updated value and residual.

    Adding a Krylov vector to the value subtracts it from the residual and adds the next vector in its place.
    """
    terms = [
        (f"({coef:.17e})", *vector_cols)
        for coef, vector_cols in zip(coefficients, _PASSES)
    ]
    correction = " + ".join(f"{coef} * {before}" for coef, before, _ in terms)
    reduction = " + ".join(
        f"{coef} * ({before} - {after})" for coef, before, after in terms
    )
    return f"value + {correction}", f"wave0 - ({reduction})"
