"""Small test corpora. All texts, insults, licence holders and vectors are synthetic."""

from __future__ import annotations

import random
from collections.abc import Iterable, Sequence

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from scorebox.operators.frames import from_rows

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n\n",
    "a",
    "It's  we'll 'tis\tdone.\r\n",
    "trailing space ",
    "naïve café   wide　雨が降る 🏏🏏 \u0085next",
    "\x00\x1c \x1f control",
    "12345 3.14 a1b2",
    "x" * 3000,
    "same again",
    "same again",
    "before<|endoftext|>after",
    "a  ",
    "b",
    " two  spaces   three\n\n\nbreaks \n x",
]
# Names that the operators use for output or intermediate columns.
CONFLICTING_COLUMNS = (
    "node",
    "row",
    "size",
    "score",
    "predicted",
    "ids",
    "piece",
    "length",
    "component",
    "component_id",
    "n_shingles",
    "bucket",
    "count",
    "key",
    "toxic",
    "fold",
    "rejected",
    "lang_pred",
    "license",
    "licenses",
    "part",
    "rank",
    "a.b",
)


def documents(
    spark: SparkSession,
    texts: Iterable[str | None],
    ids: Sequence[int | None] | None = None,
) -> DataFrame:
    """Build a DataFrame of ``doc_id`` and ``text``, plus extra columns with conflicting names."""
    texts = list(texts)
    return add_conflicting_columns(
        from_rows(
            spark, zip(ids or range(len(texts)), texts), "doc_id long, text string"
        )
    )


def embeddings(spark: SparkSession, records: Iterable[tuple]) -> DataFrame:
    """Build a DataFrame of ``vec_id``, ``embedding`` and ``label``, plus extra columns with conflicting names."""
    return add_conflicting_columns(
        from_rows(spark, records, "vec_id long, embedding array<float>, label int")
    )


def add_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: lit("extra") for name in CONFLICTING_COLUMNS})


def random_text(
    rng: random.Random,
    num_words: int,
    syllables: Sequence[str] = ("ka", "lo", "mi", "ne", "ru", "ta"),
) -> str:
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(num_words)
    )


def make_invalid_vectors(dimensions: int) -> list:
    ones = [1.0] * (dimensions - 1)
    return [
        None,
        [],
        [0.0] * dimensions,
        [None, *ones],
        [np.nan, *ones],
        [-np.inf, *ones],
        ones,
    ]


def ids_in(packed: bytes) -> list[int]:
    return np.frombuffer(packed, "<u4").tolist()
