"""Tokenisation for the toxicity model: words, character n-grams and overlapping windows."""

from __future__ import annotations

import string
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from scorebox.llm.arrays import (
    expand_segment_indices,
    flatten_bytes,
    hash_spans,
    view_sliding_integers,
    find_true_runs,
)
from scorebox.llm.recurrent import PADDING

WINDOW, STRIDE = 40, 32
# Lengths, in bytes, of the prefix and suffix n-grams that represent a word.
_BEGINNINGS, _ENDINGS = (3, 4, 5, 6, 7, 8), (4, 6)
# Word characters are ASCII letters, ASCII digits and all non-ASCII characters.
_IS_WORD_BYTE = np.isin(
    np.arange(256),
    [*(string.ascii_letters + string.digits).encode(), *range(0x80, 0x100)],
)


@dataclass(frozen=True)
class Words:
    """A batch of lowercased, tokenised texts. ``sequence`` holds each token's 1-based id in the batch vocabulary.

    Each distinct word has an entry in ``hashes`` and a column in ``grams`` holding its prefixes and suffixes, which
    it shares with its inflections and compounds. An n-gram longer than the word is 0.
    """

    sequence: np.ndarray
    bounds: np.ndarray
    hashes: np.ndarray
    grams: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> Words:
        """Split texts into words."""
        data, offsets = flatten_bytes(pc.utf8_lower(texts))
        starts, lengths = find_true_runs(_IS_WORD_BYTE.take(data), offsets)
        token_ids, hashes = pd.factorize(hash_spans(data, starts, lengths))
        occurrence_idx = np.empty(len(hashes), np.int64)
        occurrence_idx[token_ids] = np.arange(len(token_ids))
        ngrams = _affix_ngrams(data, starts[occurrence_idx], lengths[occurrence_idx])
        return cls(
            (token_ids + 1).astype(np.int32),
            np.searchsorted(starts, offsets),
            hashes,
            ngrams,
        )

    def windows(self) -> tuple[np.ndarray, np.ndarray]:
        """Return overlapping windows covering every token, one per column, and the text index of each window."""
        token_counts = np.diff(self.bounds)
        text_idx, window_idx = expand_segment_indices(
            (np.maximum(token_counts - WINDOW, 0) + STRIDE - 1) // STRIDE
            + (token_counts > 0)
        )
        starts = self.bounds[text_idx] + np.minimum(
            window_idx * STRIDE, np.maximum(token_counts[text_idx] - WINDOW, 0)
        )
        positions = starts + np.arange(WINDOW)[:, None]
        return (
            np.where(
                positions < self.bounds[text_idx + 1],
                self.sequence.take(positions, mode="clip"),
                PADDING,
            ),
            text_idx,
        )


def _affix_ngrams(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Encode affixes as integers, with prefixes in the high bytes and suffixes in the low bytes to avoid collisions."""
    integers = view_sliding_integers(data, "<u8")
    leading_bytes = integers[starts]
    prefixes = [leading_bytes << 8 * (8 - size) for size in _BEGINNINGS]
    suffixes = [
        integers[starts + np.maximum(lengths - size, 0)] & (1 << 8 * size) - 1
        for size in _ENDINGS
    ]
    return np.array(prefixes + suffixes) * (
        lengths >= np.array(_BEGINNINGS + _ENDINGS)[:, None]
    )
