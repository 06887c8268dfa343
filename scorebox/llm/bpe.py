"""Backtracking byte-level BPE encoder that produces the same ids as rank-based merging.

A token sequence is a valid BPE encoding if and only if every adjacent pair is the BPE encoding of its own bytes.
The encoder therefore takes the longest matching token, and tries shorter ones or backtracks when it is not
compatible with the previous token. Each prefix has exactly one valid encoding, so dead-end positions are never
revisited and the running time is linear in the length of the text.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from functools import lru_cache
from itertools import chain, pairwise
from pathlib import Path

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf

from scorebox.llm.arrays import (
    to_binary_array,
    sizes_to_offsets,
    flatten_bytes,
    iter_slices,
)
from scorebox.llm.chunks import TOKEN_ID_DTYPE, ChunkEncoder
from scorebox.llm.tasks import annotate, ship_library
from scorebox.operators.frames import column

# Pre-tokenization pattern shared by the GPT-2 family of vocabularies.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

_NO_TOKEN, _NO_RANK = -1, 2**32
_PAIR_CACHE_SIZE = 600_000


class BacktrackingEncoder:
    """Encodes pre-tokenized pieces. Bytes are decoded as Latin-1 because the Aho-Corasick automaton matches strings."""

    def __init__(self, ranks: Mapping[bytes, int]):
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError(
                "A byte-level vocabulary needs a token for each of the 256 bytes."
            )
        self._ranks = {token.decode("latin-1"): rank for token, rank in ranks.items()}
        # The last entry stays empty for _NO_TOKEN, the sentinel that precedes the first token of a piece.
        self._spellings = [""] * (max(ranks.values()) + 2)
        self._automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS)
        for token_text, token in self._ranks.items():
            self._spellings[token] = token_text
            self._automaton.add_word(token_text, token)
        self._automaton.make_automaton()
        self._widths = [len(token_text) for token_text in self._spellings]
        self._shorter = [
            self._longest_proper_prefix(token_text) for token_text in self._spellings
        ]
        self._compatible: dict[int, bool] = {}

    def encode(self, piece: bytes) -> list[int]:
        """Return the token ids for one match of the split pattern. A piece in the vocabulary maps to a single id."""
        text = piece.decode("latin-1")
        if text in self._ranks:
            return [self._ranks[text]]
        token_lengths = self._widths
        prefix_tokens = self._shorter
        pair_cache = self._compatible
        size = len(text)
        longest_match = [_NO_TOKEN] * (size + 1)
        for last_index, token in self._automaton.iter(text):
            longest_match[last_index + 1 - token_lengths[token]] = token

        tokens = [_NO_TOKEN]
        dead_ends = set()
        position = 0
        token = longest_match[0]
        while position < size:
            if token == _NO_TOKEN:
                dead_ends.add(position)
                position -= token_lengths[tokens[-1]]
                token = prefix_tokens[tokens.pop()]
                continue
            end = position + token_lengths[token]
            is_valid = end not in dead_ends
            if (
                is_valid
                and (
                    is_valid := pair_cache.get(
                        pair_key := tokens[-1] * len(token_lengths) + token
                    )
                )
                is None
            ):
                is_valid = pair_cache[pair_key] = self._stay_apart(tokens[-1], token)
            if is_valid:
                tokens.append(token)
                position, token = end, longest_match[end]
            else:
                token = prefix_tokens[token]
        if len(pair_cache) > _PAIR_CACHE_SIZE:
            pair_cache.clear()
        return tokens[1:]

    def _stay_apart(self, left: int, right: int) -> bool:
        """Check whether merging the bytes of two tokens, lowest rank first, reproduces the same pair."""
        pair = [self._spellings[left], self._spellings[right]]
        get_rank = self._ranks.get
        parts = list("".join(pair))
        ranks = [
            get_rank(first + second, _NO_RANK) for first, second in pairwise(parts)
        ]
        while ranks and (min_rank := min(ranks)) != _NO_RANK:
            index = ranks.index(min_rank)
            parts[index] += parts.pop(index + 1)
            del ranks[index]
            if index:
                ranks[index - 1] = get_rank(parts[index - 1] + parts[index], _NO_RANK)
            if index < len(ranks):
                ranks[index] = get_rank(parts[index] + parts[index + 1], _NO_RANK)
        return parts == list(filter(None, pair))

    def _longest_proper_prefix(self, token_text: str) -> int:
        prefixes = (token_text[:end] for end in range(len(token_text) - 1, 0, -1))
        return next(
            (self._ranks[prefix] for prefix in prefixes if prefix in self._ranks),
            _NO_TOKEN,
        )


@dataclass(frozen=True)
class Vocabulary:
    """BPE vocabulary holding the contents of a rank file: one base64-encoded token and its rank per line."""

    listing: bytes

    @classmethod
    def from_file(cls, path: str) -> Vocabulary:
        """Load a rank file. The file only needs to exist on the submitting machine."""
        return cls(Path(path).read_bytes())

    def ranks(self) -> dict[bytes, int]:
        """Return a mapping from each token to its rank, which is also its id."""
        fields = self.listing.split()
        return {
            base64.b64decode(token): int(rank)
            for token, rank in zip(fields[::2], fields[1::2], strict=True)
        }

    def encode(self, texts: pa.Array) -> pa.Array:
        """Encode each text to token ids, packed as little-endian unsigned 32-bit integers."""
        return to_binary_array(*_build_text_encoder(self).encode(texts))

    def decode(self, encoded: pa.Array) -> pa.Array:
        """Decode each sequence of packed token ids to bytes. Out-of-vocabulary ids raise an error."""
        ids, offsets = flatten_bytes(encoded)
        tokens = _build_token_lookup(self).take(ids.view(TOKEN_ID_DTYPE))
        if tokens.null_count or (offsets % TOKEN_ID_DTYPE.itemsize).any():
            raise ValueError("These are not ids of this vocabulary.")
        data, token_offsets = flatten_bytes(tokens)
        return to_binary_array(data, token_offsets[offsets // TOKEN_ID_DTYPE.itemsize])


def encode(
    docs: DataFrame,
    vocabulary: Vocabulary,
    text_column: str = "text",
    round_trip: bool = False,
) -> DataFrame:
    """Tokenize each full text, adding ``ids`` (little-endian unsigned 32-bit integers) and the count ``n_tokens``.

    ``round_trip`` also adds the output of :func:`decode` in the same pass. No special tokens are added, and null
    or empty texts produce no ids. No shuffle is required. Duplicate rows and all other columns, including nulls,
    are preserved, but existing columns with the same names as the outputs are replaced.
    """

    def encode_batch(texts: pa.Array) -> list:
        ids = vocabulary.encode(texts)
        fields = [ids, np.diff(flatten_bytes(ids)[1]) // TOKEN_ID_DTYPE.itemsize]
        return [*fields, vocabulary.decode(ids)] if round_trip else fields

    return annotate(
        docs,
        text_column,
        "ids binary, n_tokens long" + (", decoded binary" if round_trip else ""),
        encode_batch,
    )


def decode(df: DataFrame, vocabulary: Vocabulary, ids_column: str = "ids") -> DataFrame:
    """Decode token ids to bytes, adding or replacing the ``decoded`` column. Null ids decode to empty bytes."""
    ship_library(df.sparkSession)

    def decode_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return (
            vocabulary.decode(batch[batch_slice])
            for batch in batches
            for batch_slice in iter_slices(batch)
        )

    return df.withColumn(
        "decoded", arrow_udf(decode_batches, "binary")(column(ids_column))
    )


@lru_cache(maxsize=1)
def _build_text_encoder(vocabulary: Vocabulary) -> ChunkEncoder:
    encode_piece = BacktrackingEncoder(vocabulary.ranks()).encode
    split = regex.compile(SPLIT_PATTERN).findall

    def encode_chunks(chunks: pa.Array) -> pa.Array:
        texts = chunks.cast(pa.string()).to_numpy(zero_copy_only=False)
        encoded = [
            tuple(
                chain.from_iterable(
                    [encode_piece(piece.encode()) for piece in split(t)]
                )
            )
            for t in texts
        ]
        return to_binary_array(
            np.fromiter(chain.from_iterable(encoded), TOKEN_ID_DTYPE),
            sizes_to_offsets([len(ids) for ids in encoded]),
        )

    return ChunkEncoder(encode_chunks)


@lru_cache(maxsize=1)
def _build_token_lookup(vocabulary: Vocabulary) -> pa.Array:
    tokens = {rank: token for token, rank in vocabulary.ranks().items()}
    return pa.array(
        [tokens.get(rank) for rank in range(max(tokens) + 1)], pa.large_binary()
    )
