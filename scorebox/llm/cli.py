"""Prepare a text corpus for training: each command reads a Parquet table and writes a new folder."""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from scorebox.llm import bpe, jaccard, packing, toxicity, vector_search
from scorebox.llm.html_text import extract_text
from scorebox.llm.language import identify_language, train_identifier
from scorebox.llm.licenses import scan_licenses
from scorebox.llm.token_files import write_token_files
from scorebox.llm.tokenizing import DocumentTokenizer
from scorebox.llm.vector_dedup import COSINE, near_duplicate_vectors
from scorebox.session import build_session
from scorebox.storage import temporary_tables

_OPTIONS = {
    "input": dict(help="Parquet table to read"),
    "output": dict(help="new folder for the result"),
    "--labels": dict(
        required=True,
        help="Parquet table of doc_id and toxic, for some of the documents",
    ),
    "--examples": dict(
        required=True, help="Parquet table of text and lang to learn from"
    ),
    "--queries": dict(
        required=True, help="Parquet table of vec_id and embedding to search for"
    ),
    "--tokenizer": dict(required=True, help="JSON file of the tokenizers library"),
    "--ranks": dict(
        required=True, help="file with a line of base64 bytes and rank for each token"
    ),
    "--end-id": dict(
        type=int,
        default=DocumentTokenizer.end_id,
        help="the id that ends each document",
    ),
    "--capacity": dict(type=int, default=packing.CAPACITY, help="tokens in a sequence"),
    "--percent": dict(
        type=int,
        default=jaccard.PERCENT,
        help="least Jaccard similarity of near duplicates",
    ),
    "--cosine": dict(
        type=float, default=COSINE, help="least cosine of near duplicates"
    ),
    "--nearest": dict(type=int, default=20, help="neighbours of each query"),
}


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run one command. Existing output is never overwritten."""
    args = _build_parser().parse_args(argv)
    spark = spark or build_session()
    with temporary_tables(spark):
        if (result := args.handler(spark.read.parquet(args.input), args)) is not None:
            result.write.parquet(args.output)


def _build_parser() -> argparse.ArgumentParser:
    commands = {
        "extract": (_extract,),
        "toxicity": (_toxicity, "--labels"),
        "language": (_language, "--examples"),
        "licenses": (_licenses,),
        "dedup": (_dedup, "--percent"),
        "encode": (_encode, "--ranks"),
        "pack": (_pack, "--tokenizer", "--end-id", "--capacity"),
        "token-files": (_token_files, "--tokenizer", "--end-id"),
        "dedup-vectors": (_dedup_vectors, "--cosine"),
        "search": (_search, "--queries", "--nearest"),
    }
    parser = argparse.ArgumentParser(prog="scorebox.llm", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for name, (handler, *options) in commands.items():
        command = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        command.set_defaults(handler=handler)
        for option in ("input", "output", *options):
            command.add_argument(option, **_OPTIONS[option])
    return parser


def _extract(pages: DataFrame, _args: argparse.Namespace) -> DataFrame:
    """Replace each page's HTML with its main text."""
    return extract_text(pages).drop("html")


def _toxicity(docs: DataFrame, args: argparse.Namespace) -> DataFrame:
    """Add a toxicity score to each document, using a model trained on the labelled documents."""
    return toxicity.score_toxicity(
        docs, toxicity.train_toxicity(docs, docs.sparkSession.read.parquet(args.labels))
    )


def _language(docs: DataFrame, args: argparse.Namespace) -> DataFrame:
    """Identify each document's language and flag documents that match none of the training languages."""
    return identify_language(
        docs, train_identifier(docs.sparkSession.read.parquet(args.examples))
    )


def _licenses(docs: DataFrame, _args: argparse.Namespace) -> DataFrame:
    """Detect the licences declared in each document."""
    return scan_licenses(docs)


def _dedup(docs: DataFrame, args: argparse.Namespace) -> DataFrame:
    """Deduplicate documents, keeping one per near-duplicate cluster."""
    return jaccard.drop_near_duplicates(docs, percent=args.percent)


def _encode(docs: DataFrame, args: argparse.Namespace) -> DataFrame:
    """Add each document's byte-level BPE ids."""
    return bpe.encode(docs, bpe.Vocabulary.from_file(args.ranks))


def _pack(docs: DataFrame, args: argparse.Namespace) -> DataFrame:
    """Pack the documents' tokens into training sequences."""
    pieces = packing.split_documents(
        docs, DocumentTokenizer.from_file(args.tokenizer, args.end_id), args.capacity
    )
    return packing.assemble_sequences(packing.place_pieces(pieces, args.capacity))


def _token_files(docs: DataFrame, args: argparse.Namespace) -> None:
    """Write the documents' tokens as binary shards."""
    write_token_files(
        docs, DocumentTokenizer.from_file(args.tokenizer, args.end_id), args.output
    )


def _dedup_vectors(vectors: DataFrame, args: argparse.Namespace) -> DataFrame:
    """Assign each embedding to a near-duplicate cluster within its label."""
    return near_duplicate_vectors(vectors, args.cosine)


def _search(vectors: DataFrame, args: argparse.Namespace) -> DataFrame:
    """Find the embeddings with the largest inner product for each query."""
    index = vector_search.build_index(vectors, args.nearest)
    return vector_search.search(
        index, vectors.sparkSession.read.parquet(args.queries), args.nearest
    )
