"""Tests for language identification on synthetic languages and the dataset documents."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import avg, expr

from scorebox.llm import kneser_ney, queries
from scorebox.llm.language import identify_language, train_identifier
from scorebox.llm.tasks import ship_library
from scorebox.operators.frames import from_rows
from scorebox.sources.dataset import read_table
from tests.compare import data_dir
from tests.llm.corpus import add_conflicting_columns, documents, random_text
from tests.rows import rows

SYLLABLES = {
    "open": ("ka", "lo", "mi", "ne", "ru", "ta"),
    "shut": ("ark", "olm", "int", "enk", "urt", "äsch"),
}


def fit_character_models(
    spark, text: str, max_ngrams: int
) -> kneser_ney.CharacterModels:
    ship_library(spark)
    counts = kneser_ney.count_ngrams(
        from_rows(spark, [("one", 0, text)], "lang string, fold int, text string")
    )
    return kneser_ney.estimate_models(counts, max_ngrams)


def reference_probability(counts: Counter, ngram: str) -> float:
    if not ngram:
        return 2**-16
    n1, n2 = (list(counts.values()).count(frequency) for frequency in (1, 2))
    discount = (n1 + 1) / (n1 + 2 * n2 + 2)
    successor_counts = [
        count for observed, count in counts.items() if observed[:-1] == ngram[:-1]
    ]
    lower_order_prob = reference_probability(
        Counter(observed[1:] for observed in counts), ngram[1:]
    )
    if not successor_counts:
        return lower_order_prob
    return (
        max(counts[ngram] - discount, 0)
        + discount * len(successor_counts) * lower_order_prob
    ) / sum(successor_counts)


def test_cross_entropy_matches_kneser_ney_recursion(spark):
    def extract_char_ngrams(text: str) -> list[str]:
        return [f"   {text} "[start : start + 4] for start in range(len(text) + 1)]

    training_text = random_text(random.Random(1), 80)
    expected = -np.mean(
        [
            np.log2(
                reference_probability(
                    Counter(extract_char_ngrams(training_text)), ngram
                )
            )
            for ngram in extract_char_ngrams("kalo zz tami")
        ]
    )
    entropies, ngram_counts = fit_character_models(
        spark, training_text, 10**6
    ).cross_entropies(pa.array(["7", " Kalo, ZZ--tami!"]))
    assert ngram_counts.tolist() == [0, 13] and entropies[1, 0] == pytest.approx(
        expected, rel=1e-5
    )


def test_pruned_model_respects_size_limit_and_sums_to_one(spark):
    models = fit_character_models(spark, random_text(random.Random(2), 300), 200)
    context = kneser_ney.extract_ngrams(pa.array(["kal"]))[0][2] & np.uint64(2**48 - 1)
    (probabilities,) = models.probabilities(
        context | np.arange(2**16, dtype=np.uint64) << np.uint64(48)
    )
    assert len(
        models.weights[0].hashes
    ) <= 200 and probabilities.sum() == pytest.approx(1, rel=1e-5)


def test_identifies_known_languages_and_rejects_unknown(spark):
    rng = random.Random(3)
    training_rows = [
        (random_text(rng, 60, syllables), lang)
        for lang, syllables in SYLLABLES.items()
        for _ in range(80)
    ]
    edge_case_rows = [
        (None, "open"),
        ("", "mute"),
        ("zzz qqq " * 500, None),
        *[training_rows[0]] * 60,
    ]
    identifier = train_identifier(
        add_conflicting_columns(
            from_rows(spark, training_rows + edge_case_rows, "text string, lang string")
        )
    )

    mixed_text = (
        f"{random_text(rng, 2000)} {random_text(rng, 200_000, SYLLABLES['shut'])}"
    )
    unknown_texts = [random_text(rng, 50, ("zyx", "qow", "vub")), "雨が降る" * 20]
    texts = [
        random_text(rng, 3).upper(),
        mixed_text,
        *unknown_texts,
        None,
        "",
        "12 + 3 🏏",
    ]
    predictions = rows(
        identify_language(documents(spark, texts), identifier),
        "doc_id",
        "lang_pred",
        "rejected",
        "score",
    )
    assert [row[1:3] for row in predictions[:2]] == [("open", False), ("shut", False)]
    assert all(
        lang in SYLLABLES and rejected and score < 0.05
        for _, lang, rejected, score in predictions[2:4]
    )
    assert [row[1:] for row in predictions[4:]] == [("und", True, 0)] * 3
    assert identify_language(documents(spark, []), identifier).isEmpty()


@pytest.mark.parametrize(
    ("taught", "named"),
    [([], "und"), ([("same words", "b"), ("same words", "a")], "a")],
)
def test_handles_empty_training_set_and_tied_languages(spark, taught, named):
    identifier = train_identifier(from_rows(spark, taught, "text string, lang string"))
    assert rows(
        identify_language(documents(spark, ["same words"]), identifier), "lang_pred"
    ) == [(named,)]


def test_identifies_languages_of_held_out_documents(spark):
    dataset_dir = data_dir("sf0.01")
    predictions_df = queries.document_languages(spark, dataset_dir).join(
        read_table(spark, dataset_dir, "documents"), "doc_id"
    )
    rate_exprs = (
        avg(expr(condition).cast("int"))
        for condition in ("lang_pred = lang", "rejected")
    )
    accuracy, rejection_rate = (
        predictions_df.filter("held_out").agg(*rate_exprs).first()
    )
    assert accuracy > 0.97 and rejection_rate < 0.02
