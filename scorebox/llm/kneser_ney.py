"""Character language models with interpolated Kneser-Ney smoothing (Chen and Goodman, 1998), one per language.

Text is lowercased, and each run of non-letters is collapsed to one space. An n-gram packs up to four 16-bit
symbols into one integer, with the earliest in the lowest bits. Spark counts n-grams over all documents and
derives the lower orders; only the size of the stored models is bounded.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    call_function,
    col,
    count_if,
    lit,
    shiftrightunsigned,
    when,
)

from scorebox.llm.arrays import (
    sizes_to_offsets,
    view_sliding_integers,
    mix64,
    sum_segments,
    iter_slices,
)
from scorebox.operators.frames import union_by_name

ORDER = 4
_BITS = 16
_SPACE = ord(" ")
# Letters that do not fit in 16 bits are hashed into the surrogate range, which contains no real characters.
_SURROGATES = range(0xD800, 0xE000)


@dataclass(frozen=True)
class HashTable:
    """A numeric lookup table that uses binary search over sorted key hashes."""

    hashes: np.ndarray
    values: np.ndarray

    @classmethod
    def of(cls, hashes: np.ndarray, values: np.ndarray) -> HashTable:
        """Build a table from hashes in any order. Duplicate hashes must have the same value."""
        hashes, first_indices = np.unique(hashes, return_index=True)
        return cls(hashes, values[first_indices].astype(np.float32))

    def get(self, hashes: np.ndarray, default: float) -> np.ndarray:
        """Return the value for each hash, or ``default`` if it is missing."""
        if not len(self.hashes):
            return np.full(len(hashes), default)
        indices = np.minimum(np.searchsorted(self.hashes, hashes), len(self.hashes) - 1)
        return np.where(self.hashes[indices] == hashes, self.values[indices], default)


@dataclass(frozen=True)
class CharacterModels:
    """Per-language models: P(symbol | context) = weight(n-gram) + backoff(context) * P(symbol | shorter context)."""

    languages: tuple[str, ...]
    weights: tuple[HashTable, ...]
    backoffs: tuple[HashTable, ...]

    def probabilities(self, ngrams: np.ndarray) -> Iterator[np.ndarray]:
        """Yield, for each language, the probability of each n-gram's last symbol given its context."""
        levels = []
        for order in range(1, ORDER + 1):
            codes, suffixes = pd.factorize(ngrams >> np.uint64(_BITS * (ORDER - order)))
            levels.append((codes, *_hashes(suffixes, np.uint64(order))))
        for weights, backoffs in zip(self.weights, self.backoffs):
            probs = np.full(len(ngrams), 2.0**-_BITS)
            for codes, ngram_hashes, context_hashes in levels:
                probs = (
                    weights.get(ngram_hashes, 0.0)[codes]
                    + backoffs.get(context_hashes, 1.0)[codes] * probs
                )
            yield probs

    def cross_entropies(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the bits per symbol for each text (row) and language (column), and each text's symbol count."""
        ngrams, offsets = extract_ngrams(texts)
        codes, unique_ngrams = pd.factorize(ngrams)
        bits = np.zeros((len(texts), len(self.languages)))
        lengths = np.diff(offsets)
        for lang_index, probs in enumerate(self.probabilities(unique_ngrams)):
            bits[:, lang_index] = sum_segments((-np.log2(probs)).take(codes), offsets)
        return bits / np.maximum(lengths, 1)[:, None], lengths


def extract_ngrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the n-gram ending at each symbol, and per-text offsets. A text without letters has no n-grams."""
    pad_width = ORDER - 1
    padded = [f"{' ' * pad_width}{text} " for text in texts.to_pylist()]
    offsets = sizes_to_offsets([len(text) for text in padded])
    symbols = _symbol_table().take(
        np.frombuffer("".join(padded).encode("utf-32-le"), "<u4")
    )
    mask = symbols != _SPACE
    mask[1:] |= mask[:-1].copy()
    mask[(offsets[:-1, None] + np.arange(pad_width)).ravel()] = True
    offsets = offsets - np.searchsorted(np.flatnonzero(~mask), offsets)
    valid = np.ones(offsets[-1], bool)
    valid[(offsets[1:, None] - 1 - np.arange(pad_width)).ravel()] = False
    return view_sliding_integers(symbols[mask], "<u8")[:-1].copy()[
        valid
    ], offsets - pad_width * np.arange(len(offsets))


def count_ngrams(labelled: DataFrame) -> DataFrame:
    """Aggregate ``(lang, fold, text)`` into ``(lang, fold, gram, count)``. Map-side counting avoids hot keys."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for indices in (
                batch.select(["lang", "fold"])
                .to_pandas()
                .groupby(["lang", "fold"])
                .indices.values()
            ):
                texts = batch["text"].take(indices)
                for chunk in iter_slices(texts):
                    codes, ngrams = pd.factorize(
                        extract_ngrams(texts[chunk])[0].view(np.int64)
                    )
                    keys = batch.select(["lang", "fold"]).take(
                        np.full(len(ngrams), indices[0])
                    )
                    yield keys.append_column("gram", ngrams).append_column(
                        "count", np.bincount(codes)
                    )

    counts = labelled.mapInArrow(
        count_partition, "lang string, fold int, gram long, count long"
    )
    return counts.groupBy("lang", "fold", "gram").agg(F.sum("count").alias("count"))


def estimate_models(counts: DataFrame, max_grams: int) -> CharacterModels:
    """Estimate models from ``(lang, gram, count)``, storing at most ``max_grams`` n-grams in total.

    Each (language, order) gets an equal budget of k n-grams and keeps those with at least 1/k of its total count.
    The probability mass of pruned n-grams moves to their context's backoff, so every distribution still sums to one.
    """
    count, order = col("count"), col("order")
    level = counts.groupBy("lang", "gram").agg(F.sum(count).alias("count"))
    levels = []
    for length in range(ORDER, 0, -1):
        levels.append(level.withColumn("order", lit(length)))
        # Lower orders use continuation counts: the number of distinct preceding symbols.
        level = level.groupBy(
            "lang", shiftrightunsigned("gram", _BITS).alias("gram")
        ).count()
    ngrams = union_by_name(levels)

    n_levels = ORDER * counts.select("lang").distinct().count()
    if n_levels > max_grams:
        raise ValueError(
            f"{max_grams} n-grams are too few for {n_levels // ORDER} languages."
        )
    n_singletons = count_if(count == 1)
    n_doubletons = count_if(count == 2)
    discount = ((n_singletons + 1) / (n_singletons + 2 * n_doubletons + 2)).alias(
        "discount"
    )
    params = ngrams.groupBy("lang", "order").agg(
        discount, (F.sum(count) / max_grams * n_levels).alias("least")
    )

    # Window partitions are bounded: a context has at most one n-gram per symbol.
    context = col("gram").bitwiseAND(
        call_function("shiftleft", lit(1).cast("long"), _BITS * (order - 1)) - 1
    )
    context_window = Window.partitionBy("lang", "order", "context")
    weight = when(
        count >= col("least"),
        (count - col("discount")) / F.sum(count).over(context_window),
    )
    ngrams = ngrams.join(broadcast(params), ["lang", "order"]).withColumn(
        "context", context
    )
    ngrams = ngrams.withColumn("weight", weight).withColumn(
        "backoff", 1 - F.sum("weight").over(context_window)
    )
    model_table = (
        ngrams.dropna(subset="weight")
        .select("lang", "order", "gram", "weight", "backoff")
        .toArrow()
    )

    languages = sorted(model_table["lang"].unique().to_pylist())
    weights = []
    backoffs = []
    for language in languages:
        rows = model_table.filter(pc.equal(model_table["lang"], language))
        ngram_hashes, context_hashes = _hashes(
            rows["gram"].to_numpy().view(np.uint64),
            rows["order"].to_numpy().astype(np.uint64),
        )
        weights.append(HashTable.of(ngram_hashes, rows["weight"].to_numpy()))
        backoffs.append(HashTable.of(context_hashes, rows["backoff"].to_numpy()))
    return CharacterModels(tuple(languages), tuple(weights), tuple(backoffs))


def _hashes(ngrams: np.ndarray, orders: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes of the n-grams and of their contexts."""
    contexts = ngrams & (np.uint64(1) << _BITS * (orders - 1)) - 1
    return mix64(mix64(ngrams) + orders), mix64(mix64(contexts) + orders)


@lru_cache(maxsize=1)
def _symbol_table() -> np.ndarray:
    """Build the lookup table from code point to 16-bit symbol."""
    characters = np.arange(sys.maxunicode + 1, dtype="<u4").view("<U1")
    letters = np.flatnonzero(np.strings.isalpha(characters))
    lower = np.array(
        [ord(letter.lower()[0]) for letter in characters[letters].tolist()]
    )
    table = np.full(len(characters), _SPACE, "<u2")
    table[letters] = np.where(
        lower >> _BITS, _SURROGATES.start + lower % len(_SURROGATES), lower
    )
    return table
