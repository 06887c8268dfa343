"""End-to-end tests for the corpus CLI, chaining the output of one command into the next."""

from __future__ import annotations

import pytest
from pyspark.errors import AnalysisException

from scorebox.llm.cli import main
from scorebox.llm.queries import RANK_FILE, TOKENIZER_FILE
from scorebox.llm.token_files import read_token_files
from scorebox.llm.tokenizing import vocabulary_path
from scorebox.operators.frames import from_rows
from tests.llm.corpus import embeddings
from tests.rows import rows


@pytest.fixture
def run(spark, tmp_path):
    """Return a helper that runs a CLI command under ``tmp_path``, naming the output directory after the command."""

    def run_command(command: str, source: str, *options: str) -> str:
        main(
            [
                command,
                str(tmp_path / source),
                str(tmp_path / command),
                *map(str, options),
            ],
            spark,
        )
        return str(tmp_path / command)

    return run_command


def test_pipeline_converts_pages_to_training_sequences(spark, tmp_path, run):
    # The pages and their labels are synthetic.
    texts = [
        "Released under the MIT License.",
        "Released under the MIT License.",
        "Rain stopped play.",
    ]
    pages = [
        (doc_id, f"<nav>Home</nav><p>{text}", "en", 0)
        for doc_id, text in enumerate(texts)
    ]
    from_rows(
        spark, pages, "doc_id long, html string, lang string, toxic int"
    ).write.parquet(str(tmp_path / "pages"))
    extracted_path = run("extract", "pages")
    run("toxicity", "extract", "--labels", extracted_path)
    run("language", "toxicity", "--examples", extracted_path)
    run("licenses", "language")
    run("dedup", "licenses")
    encoded_df = spark.read.parquet(
        run("encode", "dedup", "--ranks", vocabulary_path(RANK_FILE))
    )
    assert rows(
        encoded_df.filter("n_tokens > 0"),
        "doc_id",
        "text",
        "predicted",
        "lang_pred",
        "license",
    ) == [(0, texts[0], 0, "en", "MIT"), (2, texts[2], 0, "en", None)]

    tokenizer_args = "--tokenizer", vocabulary_path(TOKENIZER_FILE)
    token_ids_by_doc = dict(
        rows(
            read_token_files(spark, run("token-files", "dedup", *tokenizer_args)),
            "doc_id",
            "ids",
        )
    )
    [sequence] = spark.read.parquet(run("pack", "dedup", *tokenizer_args)).collect()
    assert (
        sequence.ids
        == b"".join(token_ids_by_doc[doc_id] for doc_id in sequence.doc_ids)
        and len(token_ids_by_doc) == 2
    )
    with pytest.raises(AnalysisException, match="already exists"):
        run("extract", "pages")


def test_searches_and_deduplicates_vectors(spark, tmp_path, run):
    records = [(1, [1.0, 0.0], 0), (2, [1.0, 0.5], 0), (3, [0.0, 1.0], 0)]
    embeddings(spark, records).write.parquet(str(tmp_path / "vectors"))
    neighbors_df = spark.read.parquet(
        run("search", "vectors", "--queries", tmp_path / "vectors", "--nearest", 1)
    )
    assert rows(neighbors_df, "query_id", "vec_id") == [(1, 2), (2, 1), (3, 2)]
    components_df = spark.read.parquet(
        run("dedup-vectors", "vectors", "--cosine", 0.85)
    )
    assert rows(components_df, "vec_id", "component_id") == [(1, 1), (2, 1), (3, 3)]
