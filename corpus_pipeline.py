"""Pipeline that filters, deduplicates and packs raw documents into a training sequence plan.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the data directory containing ``documents`` and
``labels``. Every stage except the last is a row filter that preserves the schema and values. Empty input
produces empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, struct

from scorebox.llm.folds import is_held_out
from scorebox.llm.jaccard import drop_near_duplicates
from scorebox.llm.language import identify_language, train_identifier
from scorebox.llm.packing import packing_plan
from scorebox.llm.queries import TOKENIZER_FILE
from scorebox.llm.tasks import stored_result
from scorebox.llm.tokenizing import DocumentTokenizer, vocabulary_path
from scorebox.llm.toxicity import score_toxicity, train_toxicity
from scorebox.sources.dataset import read_table
from scorebox.storage import materialize


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic by a model trained on ``sf_dir``. Null and empty texts are kept."""
    labels = read_table(spark, sf_dir, "labels").filter(~is_held_out())
    model = train_toxicity(read_table(spark, sf_dir, "documents"), labels)
    return (
        score_toxicity(_wrap_rows_in_struct(docs), model)
        .filter(col("predicted") == 0)
        .select("row.*")
    )


def drop_unknown_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents rejected by a language identifier trained on ``sf_dir``, such as those without letters."""
    identifier = train_identifier(
        read_table(spark, sf_dir, "documents").filter(~is_held_out())
    )
    return (
        identify_language(_wrap_rows_in_struct(docs), identifier)
        .filter(~col("rejected"))
        .select("row.*")
    )


def drop_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row per group of near-duplicate documents, choosing the smallest id (nulls last)."""
    return drop_near_duplicates(docs)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign every document chunk to a training sequence. Null text is treated as empty."""
    return packing_plan(
        docs, DocumentTokenizer.from_file(vocabulary_path(TOKENIZER_FILE))
    )


STAGES = [
    ("toxicity", drop_toxic),
    ("language", drop_unknown_languages),
    ("near_duplicates", drop_duplicates),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each stage's output to shared storage."""
    return _apply_stages(read_table(spark, sf_dir, "documents"), sf_dir)


@stored_result
def _apply_stages(docs: DataFrame, sf_dir: str) -> DataFrame:
    for name, stage in STAGES:
        docs = materialize(stage(docs.sparkSession, docs, sf_dir), name)
    return docs


def _wrap_rows_in_struct(docs: DataFrame) -> DataFrame:
    """Select ``text`` and the full row as a struct, so columns added by operators cannot overwrite input columns."""
    return docs.select("text", struct("*").alias("row"))
