"""Tests for tokenization, BPE, sequence packing and token files, using reference tokenizers and round trips."""

from __future__ import annotations

import hashlib
import random
import zlib
from collections import Counter, defaultdict
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from scorebox.llm import bpe, packing, queries, vbyte
from scorebox.llm.arrays import to_binary_array, sizes_to_offsets, flatten_bytes
from scorebox.llm.chunks import ChunkEncoder
from scorebox.llm.token_files import read_token_files, write_token_files
from scorebox.llm.tokenizing import DocumentTokenizer, vocabulary_path
from scorebox.operators.frames import from_rows
from scorebox.sources.dataset import read_table
from tests.compare import data_dir
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, ids_in, random_text
from tests.rows import rows

TEXT_FRAGMENTS = [
    *"ab Z1.'\n\t\r\x1c\x85\xa0 　é雨🏏́",
    "'s",
    "'ll",
    "  ",
    " the",
    "ing",
    "<|endoftext|>",
]
TEXTS = st.lists(
    st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=14).map("".join), max_size=6
)


@pytest.fixture(scope="module")
def tokenizer():
    return DocumentTokenizer.from_file(vocabulary_path(queries.TOKENIZER_FILE))


@pytest.fixture(scope="module")
def library_ids(tokenizer):
    reference_tokenizer = Tokenizer.from_str(tokenizer.definition)
    return lambda text: [
        *reference_tokenizer.encode(text or "", add_special_tokens=False).ids,
        0,
    ]


@pytest.fixture(scope="module")
def vocabulary():
    return bpe.Vocabulary.from_file(vocabulary_path(queries.RANK_FILE))


@pytest.fixture(scope="module")
def merged_ids(vocabulary):
    return build_reference_encoder(vocabulary.ranks())


@pytest.fixture(scope="module")
def given_texts(spark):
    return rows(
        read_table(spark, data_dir("odd", or_else="sf0.01"), "documents"),
        "doc_id",
        "text",
    )


def build_reference_encoder(ranks: dict[bytes, int]):
    return tiktoken.Encoding(
        "own", pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    ).encode_ordinary


def packed(token_ids: list[int]) -> bytes:
    return np.array(token_ids, "<u4").tobytes()


def split_token_ids(token_ids: np.ndarray, offsets: np.ndarray) -> list[list[int]]:
    return [token_ids[start:end].tolist() for start, end in pairwise(offsets)]


@settings(deadline=None, max_examples=300)
@given(texts=TEXTS)
def test_chunked_encoding_matches_reference_tokenizers(
    tokenizer, library_ids, vocabulary, merged_ids, texts
):
    text_array = pa.array(texts, pa.string())
    assert split_token_ids(*tokenizer.encode(text_array)) == list(
        map(library_ids, texts)
    )
    assert list(map(ids_in, vocabulary.encode(text_array).to_pylist())) == list(
        map(merged_ids, texts)
    )


def test_other_tokenizer_types_encode_without_chunking():
    word_tokenizer = DocumentTokenizer.from_file(
        vocabulary_path("word_bpe_49k.json"), end_id=49407
    )
    expected = (
        Tokenizer.from_str(word_tokenizer.definition)
        .encode("Leg  Before!", add_special_tokens=False)
        .ids
    )
    assert split_token_ids(*word_tokenizer.encode(pa.array(["Leg  Before!", ""]))) == [
        [*expected, 49407],
        [49407],
    ]


def test_chunk_cache_eviction_preserves_tokens():
    def encode_bytes(chunks: pa.Array) -> pa.Array:
        data, offsets = flatten_bytes(chunks)
        return to_binary_array(data.astype("<u4"), offsets)

    encoder = ChunkEncoder(encode_bytes, memory=500)
    rng = random.Random(1)
    for text in (random_text(rng, 100) for _ in range(10)):
        assert split_token_ids(*encoder.encode(pa.array([text]))) == [
            list(text.encode())
        ]


@settings(deadline=None, max_examples=300)
@given(
    tokens=st.lists(st.text("abc", min_size=2, max_size=5), unique=True, max_size=25),
    piece=st.text("abc", min_size=1, max_size=40),
)
def test_backtracking_encoder_matches_tiktoken_for_any_ranks(tokens, piece):
    token_bytes = [*(bytes([byte]) for byte in range(256)), *map(str.encode, tokens)]
    ranks = {token: rank for rank, token in enumerate(token_bytes)}
    assert bpe.BacktrackingEncoder(ranks).encode(
        piece.encode()
    ) == build_reference_encoder(ranks)(piece)


def test_bpe_round_trips_edge_case_texts(spark, vocabulary, merged_ids):
    texts = [
        *EDGE_CASE_TEXTS,
        random_text(random.Random(2), 30_000).replace(" ", ""),
        "=" * 5000,
        " " * 5000,
    ]
    decoded_df = bpe.decode(bpe.encode(documents(spark, texts), vocabulary), vocabulary)
    expected = [
        (n, packed(merged_ids(text or "")), (text or "").encode())
        for n, text in enumerate(texts)
    ]
    assert rows(decoded_df, "doc_id", "ids", "decoded") == expected
    assert bpe.encode(documents(spark, []), vocabulary).isEmpty()


def test_bpe_matches_tiktoken_on_dataset_documents(spark, merged_ids, given_texts):
    def compute_count_and_digests(text: str) -> tuple:
        token_ids = merged_ids(text)
        return (
            len(token_ids),
            hashlib.sha256(packed(token_ids)).hexdigest(),
            hashlib.sha256(text.encode()).hexdigest(),
        )

    result_df = queries.bpe_round_trips(spark, data_dir("odd", or_else="sf0.01"))
    assert rows(result_df) == [
        (doc_id, *compute_count_and_digests(text or "")) for doc_id, text in given_texts
    ]


def test_best_two_fit_uses_fewer_bins_than_greedy_packing():
    patterns = packing.best_two_fit(np.bincount([5, 4, 4, 3, 2, 2], minlength=11))
    assert [(sorted(pattern.elements()), repeats) for pattern, repeats in patterns] == [
        ([2, 3, 5], 1),
        ([2, 4, 4], 1),
    ]


@given(st.lists(st.integers(1, 30), max_size=200))
def test_packing_plan_assigns_each_piece_once_within_capacity(sizes):
    plan = list(packing.best_two_fit(np.bincount(np.array(sizes, int), minlength=31)))
    assert all(sum(pattern.elements()) <= 30 for pattern, _ in plan)
    assert Counter(
        size for pattern, repeats in plan for size in [*pattern.elements()] * repeats
    ) == Counter(sizes)


def test_packed_sequences_preserve_tokens_of_edge_case_documents(
    spark, either_size, tokenizer, library_ids
):
    texts = [*EDGE_CASE_TEXTS, *["hot"] * 30]
    doc_ids = [*range(len(EDGE_CASE_TEXTS) - 1), None, *[99] * 30]
    placements_df = packing.place_pieces(
        packing.split_documents(documents(spark, texts, doc_ids), tokenizer, 16), 16
    )
    sequences = dict(
        rows(packing.assemble_sequences(placements_df), "sequence_id", "ids")
    )
    actual = {}
    expected = {}
    for doc_id, _, sequence_id, offset, length in rows(
        placements_df, "doc_id", "piece", "sequence_id", "offset", "length"
    ):
        actual.setdefault(doc_id, []).extend(
            ids_in(sequences[sequence_id])[offset : offset + length]
        )
    for doc_id, text in zip(doc_ids, texts):
        expected.setdefault(doc_id, []).extend(library_ids(text))
    assert actual == expected and max(map(len, sequences.values())) == 16 * 4
    assert sum(map(len, sequences.values())) == 4 * sum(map(len, expected.values()))


def test_packing_handles_empty_input_and_rejects_oversized_pieces(spark, tokenizer):
    assert packing.packing_plan(documents(spark, []), tokenizer).isEmpty()
    with pytest.raises(ValueError, match="between 1 and 4"):
        packing.place_pieces(from_rows(spark, [(5,)], "length int"), 4)


def test_packing_is_near_optimal_on_dataset_documents(spark, library_ids, given_texts):
    plan_df = queries.packed_pieces(spark, data_dir("odd", or_else="sf0.01"))
    expected = []
    sequence_lengths = defaultdict(int)
    for doc_id, text in given_texts:
        token_ids = library_ids(text)
        spans = pairwise(
            [0, *range((len(token_ids) - 1) % 2048 + 1, len(token_ids) + 1, 2048)]
        )
        expected += [
            (doc_id, n, start, end - start, zlib.crc32(packed(token_ids[start:end])))
            for n, (start, end) in enumerate(spans)
        ]
    assert rows(plan_df, "doc_id", "piece", "start", "length", "ids_crc32") == expected
    for sequence_id, offset, length in rows(plan_df, "sequence_id", "offset", "length"):
        assert offset == sequence_lengths[sequence_id] and offset + length <= 2048
        sequence_lengths[sequence_id] += length
    assert len(sequence_lengths) <= sum(sequence_lengths.values()) / 2048 * 1.005 + 1


@given(
    st.lists(
        st.lists(
            st.sampled_from([0, 1, 255, 256, 65535, 65536, 2**24 - 1, 2**24, 2**32 - 1])
        )
    )
)
def test_vbyte_round_trips_all_integer_widths(sequences):
    values = [value for sequence in sequences for value in sequence]
    sizes = np.array([len(sequence) for sequence in sequences], int)
    (control, _), (data, _) = vbyte.encode(
        np.array(values, "<u4"), sizes_to_offsets(sizes)
    )
    assert vbyte.decode(control, data, sizes).tolist() == values


def test_vbyte_separates_control_and_data_bytes():
    (control, _), (data, _) = vbyte.encode(
        np.array([7, 0x0102, 0x030405], "<u4"), np.array([0, 3])
    )
    assert control.tolist() == [0b00_10_01_00] and data.tolist() == [
        7,
        2,
        1,
        5,
        4,
        3,
        0,
    ]


def test_token_files_store_edge_case_documents_in_id_order(
    spark, tmp_path, tokenizer, library_ids
):
    texts = [
        *EDGE_CASE_TEXTS,
        random_text(random.Random(4), 150_000),
        *["hot"] * 20,
        *["nameless"] * 9,
    ]
    doc_ids = [
        *random.Random(5).sample(range(-50, 50, 2), len(EDGE_CASE_TEXTS)),
        -(2**63),
        *[1] * 20,
        *[None] * 9,
    ]
    output_dir = str(tmp_path / "token files")
    write_token_files(documents(spark, texts, doc_ids), tokenizer, output_dir)
    sorted_docs = sorted(
        zip(doc_ids, map(library_ids, texts)),
        key=lambda doc: (doc[0] is not None, doc[0] or 0),
    )
    offsets = accumulate((len(token_ids) for _, token_ids in sorted_docs), initial=0)
    expected = [
        (offset, doc_id, packed(token_ids))
        for offset, (doc_id, token_ids) in zip(offsets, sorted_docs)
    ]
    assert (
        rows(read_token_files(spark, output_dir), "start", "doc_id", "ids") == expected
    )

    shards = sorted(
        tmp_path.glob("*/shard-*.bin"), key=lambda shard: shard.stat().st_size
    )
    assert sum(shard.stat().st_size for shard in shards) < 1.3 * expected[-1][0]
    with pytest.raises(ValueError, match="not empty"):
        write_token_files(documents(spark, []), tokenizer, output_dir)
    # Truncate a shard to simulate corruption.
    shards[-1].write_bytes(shards[-1].read_bytes()[:-1])
    with pytest.raises(Exception, match="is damaged"):
        read_token_files(spark, output_dir).count()


def test_token_files_round_trip_empty_corpus(spark, tmp_path, tokenizer):
    write_token_files(documents(spark, []), tokenizer, str(tmp_path))
    assert read_token_files(spark, str(tmp_path)).isEmpty()


def test_token_files_round_trip_dataset_documents(spark, library_ids, given_texts):
    encoded = {doc_id: library_ids(text) for doc_id, text in given_texts}
    offsets = accumulate(map(len, encoded.values()), initial=0)
    expected = [
        (doc_id, offset, len(token_ids), zlib.crc32(packed(token_ids)))
        for (doc_id, token_ids), offset in zip(encoded.items(), offsets)
    ]
    assert (
        rows(queries.stored_tokens(spark, data_dir("odd", or_else="sf0.01")))
        == expected
    )
