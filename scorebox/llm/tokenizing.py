"""Documents as token ids, by a tokenizer file of the ``tokenizers`` library."""

from __future__ import annotations

import json
import os
from collections.abc import Callable
from dataclasses import dataclass
from functools import lru_cache, partial
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from scorebox.llm.arrays import to_binary_array, sizes_to_offsets, flatten_bytes
from scorebox.llm.chunks import TOKEN_ID_DTYPE, ChunkEncoder

# The library is called for this many chunks at once.
_CHUNKS_PER_CALL = 64


def vocabulary_path(name: str, folder: str | None = None) -> str:
    """A vocabulary file in a folder, by default the one that the environment names in ``TOKENIZER_DIR``."""
    if not (folder := folder or os.environ.get("TOKENIZER_DIR")):
        raise ValueError(f"Name the folder that holds {name}, or set TOKENIZER_DIR.")
    return str(Path(folder, name))


@dataclass(frozen=True)
class DocumentTokenizer:
    """A tokenizer that travels with the tasks and ends every document with ``end_id``.

    It adds no other special token, and neither pads nor truncates. As in the library, a special token that a
    text spells out gets its special id.
    """

    definition: str
    end_id: int = 0

    @classmethod
    def from_file(cls, path: str, end_id: int = 0) -> DocumentTokenizer:
        """Read a tokenizer's JSON file, which only the submitting machine needs to have."""
        return cls(Path(path).read_text(encoding="utf-8"), end_id)

    def id_limit(self) -> int:
        """One more than the largest id that can occur."""
        return (
            max(self.end_id, *Tokenizer.from_str(self.definition).get_vocab().values())
            + 1
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all documents back to back, and their bounds."""
        ids, bounds = _encoder(self.definition)(texts)
        return np.insert(ids, bounds[1:], self.end_id), bounds + np.arange(len(bounds))


@lru_cache(maxsize=1)
def _encoder(definition: str) -> Callable[[pa.Array], tuple[np.ndarray, np.ndarray]]:
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_padding()
    tokenizer.no_truncation()
    if not _is_plain_byte_level(json.loads(definition)):
        return partial(_encode_whole, tokenizer)
    vocabulary = tokenizer.get_vocab()
    widths = np.zeros(max(vocabulary.values()) + 1, np.int64)
    widths[list(vocabulary.values())] = [len(token) for token in vocabulary]
    by_chunks = ChunkEncoder(partial(_encode_chunks, tokenizer, widths))
    added = [
        token.content.encode()
        for token in tokenizer.get_added_tokens_decoder().values()
    ]

    def encode(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        # A cut could fall inside an added token, which the library recognises before it splits a text.
        content = flatten_bytes(texts)[0].tobytes()
        whole = np.zeros(len(texts), bool)
        for token in filter(content.__contains__, added):
            whole |= pc.match_substring(texts, token).to_numpy(zero_copy_only=False)
        return by_chunks.encode(texts, whole)

    return encode


def _is_plain_byte_level(parts: dict) -> bool:
    """Whether a tokenizer is plain byte-level BPE, whose tokens have a character for each byte of the text."""
    splitter = parts["pre_tokenizer"] or {}
    model = parts["model"]
    changes_text = parts["normalizer"] or splitter.get("add_prefix_space")
    changes_tokens = any(
        map(
            model.get,
            ("dropout", "continuing_subword_prefix", "end_of_word_suffix", "unk_token"),
        )
    )
    eats_spaces = any(
        extra["lstrip"] or extra["rstrip"] for extra in parts["added_tokens"]
    )
    plain_extras = (
        all(extra["content"].isascii() for extra in parts["added_tokens"])
        and not eats_spaces
    )
    byte_level = (
        splitter.get("type") == "ByteLevel"
        and splitter.get("use_regex", True)
        and "merges" in model
    )
    return byte_level and plain_extras and not (changes_text or changes_tokens)


def _encode_whole(
    tokenizer: Tokenizer, texts: pa.Array
) -> tuple[np.ndarray, np.ndarray]:
    encoded = [
        tokenizer.encode(text, add_special_tokens=False).ids
        for text in texts.to_pylist()
    ]
    return np.fromiter(chain.from_iterable(encoded), TOKEN_ID_DTYPE), sizes_to_offsets(
        [len(ids) for ids in encoded]
    )


def _encode_chunks(
    tokenizer: Tokenizer, widths: np.ndarray, chunks: pa.Array
) -> pa.Array:
    """Encode many chunks in each call, and tell their ids apart by the bytes that the tokens stand for."""
    words = chunks.cast(pa.string()).to_numpy(zero_copy_only=False).tolist()
    calls = (
        [words[start : start + _CHUNKS_PER_CALL]]
        for start in range(0, len(words), _CHUNKS_PER_CALL)
    )
    encoded = (
        tokenizer.encode_batch_fast(
            call, is_pretokenized=True, add_special_tokens=False
        )
        for call in calls
    )
    ids = np.fromiter(
        chain.from_iterable(encoding.ids for (encoding,) in encoded), TOKEN_ID_DTYPE
    )
    return to_binary_array(
        ids, np.searchsorted(sizes_to_offsets(widths[ids]), flatten_bytes(chunks)[1])
    )
