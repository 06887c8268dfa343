"""Tokenization with a word-level cache, so that a repeated word costs a single lookup.

The split pattern of byte-level tokenizers always starts a new match at the last whitespace character before
non-whitespace, and after the last letter of a word. Splitting texts at these points does not change the tokens.
"""

from __future__ import annotations

import string
from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from scorebox.llm.arrays import to_binary_array, flatten_bytes, hash_spans

# Token ids are stored as little-endian unsigned 32-bit integers.
TOKEN_ID_DTYPE = np.dtype("<u4")

# UTF-8 lead bytes of whitespace characters, plus the control characters.
_WHITESPACE_LEAD_BYTES = [*range(0x21), 0xC2, 0xE1, 0xE2, 0xE3]


def _build_safe_split_table() -> np.ndarray:
    """Build a lookup of whether a split before a byte is safe, keyed by the previous (row 0) or next (row 1) byte and itself."""
    byte = np.arange(256)
    is_letter = np.isin(byte, list(string.ascii_letters.encode()))
    is_word_end = is_letter[:, None] & ((byte < 0x80) & ~is_letter)
    is_last_space = ~np.isin(byte, _WHITESPACE_LEAD_BYTES)[:, None] & np.isin(
        byte, list(b" \n")
    )
    return np.stack([is_word_end, is_last_space]).reshape(2, -1)


_AFTER, _BEFORE = _build_safe_split_table()


class ChunkEncoder:
    """Encodes texts chunk by chunk with ``encode_chunks``, caching up to about ``memory`` bytes of results.

    Cache entries are looked up by chunk hash and verified by comparing bytes.
    """

    def __init__(
        self, encode_chunks: Callable[[pa.Array], pa.Array], memory: int = 40 << 20
    ):
        self._encode_chunks = encode_chunks
        self._memory = memory
        self._chunks = self._ids = pa.array([b""])
        self._hashes = np.array([2**64 - 1], np.uint64)
        self._places = np.zeros(1, np.int32)

    def encode(
        self, texts: pa.Array, no_split: Sequence[bool] = ()
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and per-text offsets. A text flagged in ``no_split`` is a single chunk."""
        data, offsets = flatten_bytes(texts)
        split_points = _find_split_points(data, offsets, no_split)
        chunks = to_binary_array(data, split_points).dictionary_encode()
        cache_indices = self._learn(chunks.dictionary)
        ids, id_offsets = flatten_bytes(
            self._ids.take(cache_indices).cast(pa.large_binary()).take(chunks.indices)
        )
        self._make_room()
        return (
            ids.view(TOKEN_ID_DTYPE),
            id_offsets[np.searchsorted(split_points, offsets)]
            // TOKEN_ID_DTYPE.itemsize,
        )

    def _learn(self, chunks: pa.Array) -> np.ndarray:
        """Return the cache index of each distinct chunk, encoding and inserting any cache misses."""
        data, offsets = flatten_bytes(chunks)
        hashes = hash_spans(data, offsets[:-1], np.diff(offsets))
        order = np.argsort(hashes)
        slots = np.empty(len(chunks), np.int64)
        slots[order] = np.searchsorted(self._hashes, hashes[order])
        cache_indices = self._places[slots]
        misses = order[
            pc.not_equal(self._chunks.take(cache_indices), chunks).to_numpy(
                zero_copy_only=False
            )[order]
        ]
        cache_indices[misses] = len(self._chunks) + np.arange(len(misses))
        self._ids = pa.concat_arrays(
            [self._ids, self._encode_chunks(chunks.take(misses))]
        )
        self._chunks = pa.concat_arrays([self._chunks, chunks.take(misses)])
        self._hashes = np.insert(self._hashes, slots[misses], hashes[misses])
        self._places = np.insert(self._places, slots[misses], cache_indices[misses])
        return cache_indices

    def _make_room(self) -> None:
        """Shrink the cache to its memory limit. Evict the newest entries, since frequent chunks tend to appear early."""
        while (
            len(self._chunks) > 1
            and self._chunks.nbytes + self._ids.nbytes > self._memory
        ):
            size = len(self._chunks) * 3 // 4
            keep_mask = self._places < size
            self._chunks, self._ids = self._chunks[:size], self._ids[:size]
            self._hashes, self._places = (
                self._hashes[keep_mask],
                self._places[keep_mask],
            )


def _find_split_points(
    data: np.ndarray, offsets: np.ndarray, no_split: Sequence[bool]
) -> np.ndarray:
    is_split = np.zeros(len(data) + 1, bool)
    high_bytes = data.astype(np.uint16) << 8
    is_split[1:-1] = _AFTER.take(high_bytes[:-1] | data[1:])
    is_split[:-2] |= _BEFORE.take(high_bytes[1:] | data[:-1])
    # Do not split before a text's last byte, because its lookahead byte belongs to the next text.
    is_split[offsets[offsets > 0] - 1] = False
    for text_index in np.flatnonzero(no_split):
        is_split[offsets[text_index] : offsets[text_index + 1]] = False
    is_split[offsets] = True
    return np.flatnonzero(is_split)
