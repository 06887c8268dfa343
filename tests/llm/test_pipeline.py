"""Tests for each stage of the corpus pipeline."""

from __future__ import annotations

from collections import Counter

import corpus_pipeline
from scorebox.operators.frames import from_rows, union_by_name
from scorebox.sources.dataset import read_table
from scorebox.storage import materialize
from tests.compare import data_dir
from tests.llm.corpus import add_conflicting_columns
from tests.llm.test_jaccard import (
    brute_force_similar_pairs,
    shingle_set,
    reference_connected_components,
)
from tests.rows import rows


def test_each_stage_processes_previous_stage_output(spark):
    dataset_dir = data_dir("sf0.01")
    source_df = read_table(spark, dataset_dir, "documents")
    labels_df = read_table(spark, dataset_dir, "labels")
    toxic_ids, clean_ids = (
        {doc_id for (doc_id,) in rows(labels_df.filter(f"toxic = {label}"), "doc_id")}
        for label in (1, 0)
    )
    # Synthetic edge cases: null text, no letters, an unknown language, and a null ID.
    records = [(-1, None), (-2, "1 2 3"), (-3, "雨が降る" * 50), (None, "the")]
    edge_cases_df = from_rows(spark, records, "doc_id long, text string")
    docs_df = add_conflicting_columns(
        union_by_name([source_df, source_df.filter("doc_id < 20"), edge_cases_df])
    )
    stage_outputs = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        input_df = docs_df
        docs_df = materialize(stage(spark, docs_df, dataset_dir), name)
        assert (
            docs_df.dtypes == input_df.dtypes and docs_df.exceptAll(input_df).isEmpty()
        )
        stage_outputs[name] = dict(rows(docs_df, "doc_id", "text"))

    assert (
        len(toxic_ids & stage_outputs["toxicity"].keys()) < 0.1 * len(toxic_ids)
        and {-1, -2, -3} <= stage_outputs["toxicity"].keys()
    )
    assert (
        len(clean_ids & stage_outputs["language"].keys()) > 0.97 * len(clean_ids)
        and not {-1, -2, -3} & stage_outputs["language"].keys()
    )
    doc_ids = sorted(stage_outputs["language"], key=lambda doc_id: doc_id is None)
    component_ids = reference_connected_components(
        len(doc_ids),
        brute_force_similar_pairs(
            [shingle_set(stage_outputs["language"][doc_id]) for doc_id in doc_ids], 75
        ),
    )
    assert Counter(rows(docs_df, "doc_id")) == {
        (doc_ids[component_id],): 1 for component_id in component_ids
    }
    assert rows(
        corpus_pipeline.pack(spark, docs_df, dataset_dir).filter("piece = 0"), "doc_id"
    ) == rows(docs_df, "doc_id")


def test_pipeline_handles_empty_corpus(spark, tmp_path):
    for name in ("documents", "labels"):
        read_table(spark, data_dir("sf0.001"), name).limit(0).write.parquet(
            str(tmp_path / f"{name}.parquet")
        )
    plan_df = corpus_pipeline.run(spark, str(tmp_path))
    assert plan_df.isEmpty() and {"doc_id", "piece", "sequence_id", "offset"} <= set(
        plan_df.columns
    )
