"""Score documents for toxicity with a recurrent network trained on a bounded sample of labelled documents."""

from __future__ import annotations

import pickle
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, lit, octet_length, xxhash64

from scorebox.llm.arrays import release_memory
from scorebox.llm.tasks import annotate, text_column
from scorebox.llm.toxicity_model import ToxicityModel, fit_model
from scorebox.operators.frames import from_rows, union_by_name
from scorebox.operators.joins import join_lookup
from scorebox.storage import materialize, temporary_tables

THRESHOLD = 0.7


def train_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    text_col: str = "text",
    max_texts: int = 2500,
    max_bytes: int = 6 << 20,
    seed: int = 0,
) -> ToxicityModel | None:
    """Train on the full text of documents whose ``doc_id`` has a ``toxic`` value of 0 or 1 in ``labels``.

    The sample is selected by text hash and has at most ``max_texts`` distinct texts and ``max_bytes`` per class.
    Null ids and labels are ignored, and a text with conflicting labels is treated as toxic. Returns None unless
    both classes have examples.
    """
    keyed_docs = docs.select("doc_id", text_column(text_col).alias("text")).withColumn(
        "key", xxhash64(lit(seed), "text")
    )
    valid_labels = labels.select("doc_id", col("toxic").cast("int")).filter(
        col("toxic").isin(0, 1)
    )
    with temporary_tables(docs.sparkSession):
        sizes = materialize(
            keyed_docs.select("doc_id", "key", octet_length("text").alias("size")),
            "sizes",
        )
        valid_labels = valid_labels.groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
        labelled = join_lookup(
            sizes.filter(col("size") <= max_bytes),
            valid_labels,
            "doc_id",
            skewed_like=sizes,
        )
        deduplicated = labelled.groupBy("key", "size").agg(
            F.max("toxic").alias("toxic")
        )
        candidates = union_by_name(
            deduplicated.filter(col("toxic") == label).orderBy("key").limit(max_texts)
            for label in (0, 1)
        )
        candidates = sorted(candidates.collect())

    remaining_bytes = [max_bytes, max_bytes]
    selected = []
    for key, size, label in candidates:
        if size <= remaining_bytes[label]:
            remaining_bytes[label] -= size
            selected.append((key, bool(label)))
    sample_keys = broadcast(
        from_rows(docs.sparkSession, selected, "key long, toxic boolean")
    )
    sample = (
        keyed_docs.join(sample_keys, "key").select("key", "text", "toxic").distinct()
    )
    model_rows = (
        sample.repartition(1)
        .mapInArrow(lambda batches: _fit_in_task(batches, seed), "model binary")
        .collect()
    )
    return pickle.loads(model_rows[0].model) if model_rows else None


def score_toxicity(
    docs: DataFrame,
    model: ToxicityModel | None,
    text_col: str = "text",
    threshold: float = THRESHOLD,
) -> DataFrame:
    """Add ``score``, from 0 to 1, and ``predicted``: 1 if the score is at least ``threshold`` and 0 otherwise.

    Every overlapping window is scored regardless of text length, and the most toxic windows get the most weight.
    The score is 0 for a text that is null or has no words, and for all texts if ``model`` is None. No shuffle is
    needed. Duplicate rows and other columns, including nulls, are preserved, except that existing ``score`` and
    ``predicted`` columns are replaced.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)

    def score_batch(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        scores = (
            broadcast_model.value.score(texts)
            if broadcast_model.value
            else np.zeros(len(texts))
        )
        return scores, (scores >= threshold).astype(np.int32)

    return annotate(docs, text_col, "score double, predicted int", score_batch)


def _fit_in_task(
    sample: Iterator[pa.RecordBatch], seed: int
) -> Iterator[pa.RecordBatch]:
    """Train on the bounded sample on an executor, which has more spare memory than the driver."""
    if batches := list(sample):
        table = pa.Table.from_batches(batches).sort_by("key")
        model = fit_model(
            table["text"].combine_chunks(), table["toxic"].to_numpy(), seed
        )
        release_memory()
        yield pa.record_batch({"model": [pickle.dumps(model)]})
