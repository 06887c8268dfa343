"""Queries that run the corpus operators with production settings on the full tables in a data directory.

The directory contains ``documents``, ``labels``, ``pages`` and ``embeddings``. Token ids are reported as digests.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, sha2

from scorebox.llm import bpe
from scorebox.llm.folds import is_held_out
from scorebox.llm.html_text import extract_text
from scorebox.llm.jaccard import near_duplicate_groups
from scorebox.llm.language import identify_language, train_identifier
from scorebox.llm.licenses import scan_licenses
from scorebox.llm.packing import packing_plan
from scorebox.llm.token_files import read_token_files, write_token_files
from scorebox.llm.tokenizing import DocumentTokenizer, vocabulary_path
from scorebox.llm.toxicity import score_toxicity, train_toxicity
from scorebox.llm.vector_dedup import near_duplicate_vectors
from scorebox.llm.vector_search import build_index, search
from scorebox.sources.dataset import read_table
from scorebox.storage import new_temporary_path

TOKENIZER_FILE = "byte_bpe_50k.json"
RANK_FILE = "byte_bpe_multi_50k.tiktoken"


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page."""
    return extract_text(read_table(spark, data_dir, "pages")).select(
        "page_id", "url", "text", "n_chars"
    )


def duplicate_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to its near-duplicate group."""
    return near_duplicate_groups(read_table(spark, data_dir, "documents"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity with a model trained without the held-out labels."""
    docs = read_table(spark, data_dir, "documents")
    model = train_toxicity(
        docs, read_table(spark, data_dir, "labels").filter(~is_held_out())
    )
    return score_toxicity(docs, model).select(
        "doc_id", is_held_out().alias("held_out"), "score", "predicted"
    )


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return the training sequence and offset assigned to each document piece."""
    tokenizer = DocumentTokenizer.from_file(
        vocabulary_path(TOKENIZER_FILE, tokenizer_dir)
    )
    return packing_plan(read_table(spark, data_dir, "documents"), tokenizer)


def bpe_round_trips(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode each document with the multilingual vocabulary and return digests of its token ids and decoded bytes."""
    vocabulary = bpe.Vocabulary.from_file(vocabulary_path(RANK_FILE, tokenizer_dir))
    return bpe.encode(
        read_table(spark, data_dir, "documents"), vocabulary, round_trip=True
    ).select(
        "doc_id",
        "n_tokens",
        sha2("ids", 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify each document's language with models trained without the held-out documents."""
    docs = read_table(spark, data_dir, "documents")
    return identify_language(
        docs, train_identifier(docs.filter(~is_held_out()))
    ).select(
        "doc_id",
        is_held_out().alias("held_out"),
        "lang_pred",
        "score",
        "cross_entropy",
        "rejected",
    )


def stored_tokens(
    spark: SparkSession,
    data_dir: str,
    folder: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write all documents as token files to ``folder`` (a temporary path by default) and read back a summary."""
    folder = folder or new_temporary_path(spark, "token-files")
    tokenizer = DocumentTokenizer.from_file(
        vocabulary_path(TOKENIZER_FILE, tokenizer_dir)
    )
    write_token_files(read_table(spark, data_dir, "documents"), tokenizer, folder)
    return read_token_files(spark, folder).select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def nearest_vectors(
    spark: SparkSession, data_dir: str, query_stride: int = 20, k: int = 20
) -> DataFrame:
    """Find the ``k`` nearest neighbours of each embedding whose id is a multiple of ``query_stride``."""
    vectors = read_table(spark, data_dir, "embeddings")
    return search(
        build_index(vectors, k), vectors.filter(col("vec_id") % query_stride == 0), k
    )


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the licences detected in each document, with the supporting sentence ids."""
    docs = read_table(spark, data_dir, "documents")
    return scan_licenses(docs).select("doc_id", "license", "licenses", "sentence_ids")


def duplicate_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each embedding to its near-duplicate group, comparing only embeddings with the same label."""
    return near_duplicate_vectors(read_table(spark, data_dir, "embeddings"))
