"""Cross-polytope LSH for cosine similarity (Andoni, Indyk, Laarhoven, Razenshteyn and Schmidt, NIPS 2015).

Each vector is rotated by three rounds of random sign flips and the fast Hadamard transform, then hashed to the
nearest signed axis. A bucket ID concatenates several such hashes; the last uses only as many axes as are needed
to reach the target bucket count. Multi-probe lookup also checks the next-closest buckets.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np

from scorebox.llm.vectors import l2_normalise

_ROUNDS = 3
# Below this dimension, Hadamard rotations are a poor approximation of random rotations.
_MIN_WIDTH = 16
_TRIAL_PAIRS = 4000


@dataclass(frozen=True)
class CrossPolytope:
    """LSH tables with ``signs`` indexed by (table, hash, round, dimension). The last hash uses ``last_axes`` axes."""

    signs: np.ndarray
    probes: int
    last_axes: int

    @classmethod
    def draw(
        cls, dimensions: int, n_tables: int, n_buckets: float, probes: int, seed: int
    ) -> CrossPolytope:
        """Create random tables with one to two times ``n_buckets`` buckets, using at least one full hash."""
        width = _padded_width(dimensions)
        n_buckets = max(n_buckets, 2 * _padded_width(dimensions))
        n_hashes = 1
        while (2 * width) ** n_hashes < n_buckets:
            n_hashes += 1
        signs = np.random.default_rng(seed).choice(
            np.float32([-1, 1]), (n_tables, n_hashes, _ROUNDS, width, 1)
        )
        return cls(
            signs, probes, math.ceil(n_buckets / (2 * width) ** (n_hashes - 1) / 2)
        )

    @classmethod
    def tuned(
        cls,
        dimensions: int,
        n_buckets: float,
        cosine: float,
        recall: float,
        probes: int,
        seed: int,
    ) -> CrossPolytope:
        """Create enough tables of at least ``n_buckets`` buckets to reach ``recall`` at similarity ``cosine``.

        Per-table recall is estimated on random pairs at exactly that similarity. Closer pairs have higher recall.
        """
        base, noise = np.random.default_rng(seed).normal(
            size=(2, _TRIAL_PAIRS, _padded_width(dimensions))
        )
        base = l2_normalise(base)
        ortho = l2_normalise(noise - base * (base * noise).sum(1, keepdims=True))
        trial = cls.draw(dimensions, 1, n_buckets, probes, seed)
        left, right = (
            trial.buckets(side)[:, 0]
            for side in (base, cosine * base + (1 - cosine**2) ** 0.5 * ortho)
        )
        collisions = ((left == right[:, :1]) | (right == left[:, :1])).any(1).sum()
        n_tables = math.ceil(
            math.log(1 - recall) / math.log(1 - (collisions + 1) / (_TRIAL_PAIRS + 2))
        )
        return cls.draw(dimensions, n_tables, n_buckets, probes, seed)

    def buckets(self, vectors: np.ndarray) -> np.ndarray:
        """Return bucket IDs for unit vectors, indexed by (vector, table, probe). Probe 0 is the primary bucket."""
        padded = np.zeros((self.signs.shape[3], len(vectors)), np.float32)
        padded[: vectors.shape[1]] = vectors.T
        return np.stack([self._probe(padded, table) for table in self.signs], axis=1)

    def _probe(self, columns: np.ndarray, table: np.ndarray) -> np.ndarray:
        """Return the lowest-cost buckets. An axis costs the squared gap between its projection and the largest."""
        n_vectors = columns.shape[1]
        buckets = np.zeros((n_vectors, 1), np.int64)
        costs = np.zeros((n_vectors, 1), np.float32)
        for hash_number, signs in enumerate(table, 1):
            rotated = rotate(columns, signs)[
                : self.last_axes if hash_number == len(table) else None
            ].T
            scores = np.hstack([rotated, -rotated])
            axes = np.argpartition(
                -scores, range(min(self.probes, scores.shape[1])), axis=1
            )[:, : self.probes]
            scores = np.take_along_axis(scores, axes, 1)
            costs = (
                costs[:, :, None] + (scores[:, :1] - scores)[:, None] ** 2
            ).reshape(n_vectors, -1)
            buckets = (buckets[:, :, None] * 2 * len(columns) + axes[:, None]).reshape(
                n_vectors, -1
            )
            top_probes = np.argsort(costs, axis=1, kind="stable")[:, : self.probes]
            buckets = np.take_along_axis(buckets, top_probes, 1)
            costs = np.take_along_axis(costs, top_probes, 1)
        return buckets


def rotate(columns: np.ndarray, signs: np.ndarray) -> np.ndarray:
    """Rotate column vectors by applying sign flips and a Hadamard transform in each round."""
    width, n_vectors = columns.shape
    for flips in signs:
        columns = columns * (flips * width**-0.5)
        for level in range(width.bit_length() - 1):
            upper, lower = columns.reshape(-1, 2, n_vectors << level).swapaxes(0, 1)
            upper[:], lower[:] = upper + lower, upper - lower
    return columns


def _padded_width(dimensions: int) -> int:
    return max(_MIN_WIDTH, 1 << (dimensions - 1).bit_length())
