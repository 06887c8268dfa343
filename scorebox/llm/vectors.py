"""Validation, sampling and conversion helpers for embedding columns."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_min,
    coalesce,
    col,
    forall,
    lit,
    pmod,
    size,
    struct,
    xxhash64,
)


def is_valid_vector(vector: Column, dimensions: int | None = None) -> Column:
    """Check that a vector is non-zero, has only finite components and matches ``dimensions`` if given. Never null."""
    min_value = array_min(vector)
    max_value = array_max(vector)
    infinity = float("inf")
    is_finite = (
        forall(vector, lambda component: component.isNotNull())
        & (min_value > -infinity)
        & (max_value < infinity)
    )
    is_valid = is_finite & ((min_value != 0) | (max_value != 0))
    return coalesce(
        is_valid if dimensions is None else is_valid & (size(vector) == dimensions),
        lit(False),
    )


def most_common_shape(vectors: DataFrame) -> tuple[int, int]:
    """Return ``(count, length)`` for the most common valid ``embedding`` length, or ``(0, 1)`` if none are valid."""
    length_counts = (
        vectors.filter(is_valid_vector(col("embedding")))
        .groupBy(size("embedding").alias("length"))
        .count()
    )
    return tuple(
        length_counts.agg(F.max(struct("count", "length"))).first()[0] or (0, 1)
    )


def sample_by_hash(
    df: DataFrame, key: str, approx_count: int, sample_size: int, seed: int
) -> DataFrame:
    """Sample the ``sample_size`` rows with the smallest key hashes. A prefilter keeps the final task's input small."""
    hash_fraction = pmod(xxhash64(lit(seed), key), lit(2**40)) / 2**40
    return (
        df.filter(hash_fraction * approx_count < 8 * sample_size)
        .orderBy(hash_fraction, key)
        .limit(sample_size)
        .select(key, "embedding")
    )


def to_matrix(
    list_array: pa.Array | pa.ChunkedArray, dtype: type = np.float64
) -> np.ndarray:
    """Convert an Arrow array of equal-length lists to a matrix with one row per list."""
    values = np.asarray(pc.list_flatten(list_array), dtype)
    return values.reshape(len(list_array), len(values) // max(len(list_array), 1))


def l2_normalise(vectors: np.ndarray) -> np.ndarray:
    """Normalise vectors to unit length, rescaling first to avoid overflow and underflow."""
    scaled = vectors / np.abs(vectors).max(1, keepdims=True)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)
