"""Learned space partitions (Dong, Indyk, Razenshteyn and Wagner, ICLR 2020).

The neighbour graph of a sample is cut into parts of equal size that keep neighbours together. A small network
then learns in which parts a vector's neighbours lie, which extends the partition to all of space.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from scorebox.llm.adam import Adam
from scorebox.llm.arrays import softmax
from scorebox.llm.vectors import l2_normalise

_NEIGHBOURS = 12
_BATCH_SIZE = 256
_SMOOTHING_STEPS, _REFINING_STEPS = 40, 20
_HIDDEN = 64
_STEPS = 400
_BATCH = 256
_RATE = 0.01


@dataclass(frozen=True)
class Router:
    """A classifier from directions to parts, with one hidden layer and a linear path beside it."""

    weights: dict[str, np.ndarray]

    @classmethod
    def fit(cls, sample: np.ndarray, parts: int, seed: int) -> Router:
        """Partition a sample's neighbour graph, and learn for each vector the parts of it and its neighbours."""
        random = np.random.default_rng(seed)
        inputs = _normalise_inputs(sample)
        graph = neighbour_graph(inputs, min(_NEIGHBOURS, len(inputs)))
        votes = partition_graph(graph, parts, random)[graph]
        shapes = {
            "hidden": (inputs.shape[1], _HIDDEN),
            "output": (_HIDDEN, parts),
            "linear": (inputs.shape[1], parts),
        }
        router = cls(
            {
                name: random.normal(0, 0.03, shape).astype(np.float32)
                for name, shape in shapes.items()
            }
        )
        optimiser = Adam(router.weights)
        for step, rows in enumerate(
            random.integers(len(inputs), size=(_STEPS, _BATCH))
        ):
            optimiser.step(
                router._gradients(inputs[rows], votes[rows]),
                _RATE * (1 - step / _STEPS),
            )
        return router

    def ranking(self, vectors: np.ndarray) -> np.ndarray:
        """For each vector, all parts from the most probable to the least."""
        return np.argsort(
            -self._forward(_normalise_inputs(vectors))[1], axis=1, kind="stable"
        )

    def home(self, vectors: np.ndarray) -> np.ndarray:
        """The most probable part of each vector."""
        return self._forward(_normalise_inputs(vectors))[1].argmax(1)

    def _forward(self, inputs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        hidden = np.maximum(inputs @ self.weights["hidden"], 0)
        return hidden, hidden @ self.weights["output"] + inputs @ self.weights["linear"]

    def _gradients(
        self, inputs: np.ndarray, votes: np.ndarray
    ) -> dict[str, np.ndarray]:
        hidden, logits = self._forward(inputs)
        errors = softmax(logits, axis=1)
        np.subtract.at(
            errors, (np.arange(len(votes))[:, None], votes), 1 / votes.shape[1]
        )
        by_hidden = errors @ self.weights["output"].T * (hidden > 0)
        return {
            "hidden": inputs.T @ by_hidden,
            "output": hidden.T @ errors,
            "linear": inputs.T @ errors,
        }


def neighbour_graph(vectors: np.ndarray, degree: int) -> np.ndarray:
    """For each of some vectors of equal length, the ``degree`` nearest, among which it is itself."""
    blocks = np.array_split(vectors, len(vectors) // _BATCH_SIZE + 1)
    return np.vstack(
        [
            np.argpartition(block @ vectors.T, -degree, axis=1)[:, -degree:].copy()
            for block in blocks
        ]
    )


def partition_graph(
    graph: np.ndarray, parts: int, random: np.random.Generator
) -> np.ndarray:
    """The part of each node, by recursive bisection. The parts are of equal size, give or take a node."""
    labels = np.zeros(len(graph), np.int64)
    edges = np.stack([np.repeat(np.arange(len(graph)), graph.shape[1]), graph.ravel()])
    pending = [(np.arange(len(graph)), np.hstack([edges, edges[::-1]]), range(parts))]
    while pending:
        nodes, edges, numbers = pending.pop()
        labels[nodes] = numbers[0]
        if len(numbers) > 1 and len(nodes) > 1:
            half = len(numbers) // 2
            first = _bisect(
                edges, len(nodes), len(nodes) * half // len(numbers), random
            )
            for side, theirs in ((first, numbers[:half]), (~first, numbers[half:])):
                pending.append(
                    (
                        nodes[side],
                        (np.cumsum(side) - 1)[edges[:, side[edges].all(0)]],
                        theirs,
                    )
                )
    return labels


def _bisect(
    edges: np.ndarray, size: int, wanted: int, random: np.random.Generator
) -> np.ndarray:
    """Choose ``wanted`` nodes with few edges to the rest.

    Averaging random values over neighbours leaves the graph's slowest mode, whose highest nodes are a first cut.
    Nodes then change sides, in equal numbers, by how strongly their neighbours pull.
    """
    degrees = np.maximum(np.bincount(edges[0], minlength=size), 1)

    def pull(values: np.ndarray) -> np.ndarray:
        return np.bincount(edges[0], values[edges[1]], size) / degrees

    def highest(values: np.ndarray) -> np.ndarray:
        return np.isin(np.arange(size), np.argpartition(-values, wanted)[:wanted])

    values = random.normal(size=size)
    for _ in range(_SMOOTHING_STEPS):
        values = pull(values - values.mean())
        values /= values.std() or 1
    for _ in range(_REFINING_STEPS):
        values = 0.5 * values + pull(highest(values) - 0.5)
    return highest(values)


def _normalise_inputs(vectors: np.ndarray) -> np.ndarray:
    """Directions with components of about unit size."""
    return (l2_normalise(vectors) * vectors.shape[1] ** 0.5).astype(np.float32)
