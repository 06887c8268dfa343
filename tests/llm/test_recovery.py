"""Tests that results are unchanged when tasks fail midway and are retried, as after executor loss."""

from __future__ import annotations

from concurrent.futures import ProcessPoolExecutor
from multiprocessing import get_context
from pathlib import Path
from uuid import uuid4

from pyspark import TaskContext
from pyspark.sql import SparkSession

from scorebox.llm import queries
from scorebox.session import build_session
from tests.compare import data_dir
from tests.rows import rows

QUERIES = (queries.stored_tokens, queries.packed_pieces, queries.duplicate_texts)


def results(spark: SparkSession) -> list:
    return [rows(query(spark, data_dir("sf0.001"))) for query in QUERIES]


def results_despite_failures(casualties: Path) -> list:
    """Run the queries with injected task failures, writing one marker file per failure to `casualties`.

    Call this in a separate process, since it needs its own session with task retries enabled.
    """
    spark = build_session(
        "local[4,2]",
        {"spark.sql.shuffle.partitions": "4", "spark.ui.showConsoleProgress": "false"},
    )
    spark.sparkContext.setLogLevel("OFF")
    dataframe_cls = type(spark.range(1))
    original_map_in_arrow = dataframe_cls.mapInArrow

    def flaky_map_in_arrow(df, func, schema):
        def fail_first_attempt(batches):
            for batch in func(batches):
                yield batch
                if TaskContext.get().attemptNumber() == 0:
                    (casualties / uuid4().hex).touch()
                    raise OSError("A failure made up for the test.")

        return original_map_in_arrow(df, fail_first_attempt, schema)

    dataframe_cls.mapInArrow = flaky_map_in_arrow
    with spark:
        return results(spark)


def test_task_retries_after_partial_output_preserve_results(spark, tmp_path):
    with ProcessPoolExecutor(1, get_context("spawn")) as pool:
        future = pool.submit(results_despite_failures, tmp_path)
        assert results(spark) == future.result()
    assert len(list(tmp_path.iterdir())) >= 10
