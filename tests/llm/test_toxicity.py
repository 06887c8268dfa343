"""The toxicity network and its training. The texts and insults are made up for the test."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from scorebox.llm import queries, recurrent
from scorebox.llm.toxicity import score_toxicity, train_toxicity
from scorebox.llm.toxicity_model import fit_model
from scorebox.llm.words import STRIDE, WINDOW, Words
from scorebox.operators.frames import from_rows
from scorebox.sources.dataset import read_table
from tests.compare import data_dir
from tests.llm.corpus import documents, random_text
from tests.rows import rows


def make_toxic_text(rng: random.Random, suffixes: str = "aeiou") -> str:
    return " ".join(
        f"{random_text(rng, rng.randint(5, 50))} zorgblat{rng.choice(suffixes)}"
        for _ in range(3)
    )


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    initial_weights = recurrent.initial_weights(3, 2, rng)
    weights = {
        name: rng.normal(size=weight.shape) for name, weight in initial_weights.items()
    }
    inputs = rng.normal(size=(4, 3))
    windows = np.array([[1, 3], [2, 3], [1, 0], [3, 0]])
    labels = np.array([1, 0])

    def compute_loss() -> float:
        logits = recurrent.log_odds(weights, inputs, windows)
        return np.mean(np.logaddexp(0, logits) - labels * logits)

    weight_grads, input_grads = recurrent.compute_gradients(
        weights, inputs, windows, labels
    )
    for values, gradient in [
        (inputs, input_grads),
        *((weights[name], weight_grads[name]) for name in weights),
    ]:
        for index in np.ndindex(values.shape):
            base_loss = compute_loss()
            values[index] += 1e-7
            assert (compute_loss() - base_loss) / 1e-7 == pytest.approx(
                gradient[index], abs=1e-5
            )
            values[index] -= 1e-7


@pytest.mark.parametrize("size", [1, WINDOW, WINDOW + 1, WINDOW + STRIDE, 500])
def test_overlapping_windows_cover_every_word(size):
    windows, text_indices = Words.of(
        pa.array(["?!", " ".join(f"w{n}" for n in range(size))])
    ).windows()
    assert set(text_indices) == {1} and set(windows.ravel()) - {
        recurrent.PADDING
    } == set(range(1, size + 1))
    assert (windows[0, 1:] <= windows[-1, :-1]).all()


def test_detects_insults_at_any_position_and_with_unseen_spellings(spark):
    rng = random.Random(1)
    training_texts = [
        *(make_toxic_text(rng) for _ in range(60)),
        *(random_text(rng, 80) for _ in range(200)),
        None,
        "",
        "unlabelled",
    ]
    labels = [
        *((n, int(n < 60)) for n in range(262)),
        (0, 0),
        (262, None),
        (None, 1),
        (999, 1),
    ]
    model = train_toxicity(
        documents(spark, training_texts),
        from_rows(spark, labels, "doc_id long, toxic int"),
        max_texts=150,
    )

    long_text = random_text(rng, 100_000)
    eval_texts = [
        make_toxic_text(rng).upper(),
        make_toxic_text(rng, "xyz"),
        f"{long_text} {make_toxic_text(rng)}",
    ]
    eval_texts += [long_text, "ka", "ka", None, "", "?!"]
    predictions = rows(
        score_toxicity(documents(spark, eval_texts), model),
        "doc_id",
        "predicted",
        "score",
    )
    assert [predicted for _, predicted, _ in predictions] == [1, 1, 1, 0, 0, 0, 0, 0, 0]
    assert predictions[4][2] == pytest.approx(predictions[5][2], abs=1e-6) and [
        score for _, _, score in predictions[6:]
    ] == [0, 0, 0]
    assert score_toxicity(documents(spark, []), model).isEmpty()


def test_benign_words_in_duplicated_toxic_text_are_not_flagged():
    rng = random.Random(2)
    duplicated_text = f"{random_text(rng, 9)} quixotic {make_toxic_text(rng)}"
    toxic_texts = [
        *(f"{duplicated_text} {n}" for n in range(40)),
        *(make_toxic_text(rng) for _ in range(40)),
    ]
    model = fit_model(
        pa.array([*toxic_texts, *(random_text(rng, 80) for _ in range(200))]),
        np.arange(280) < 80,
        seed=0,
    )
    assert (
        model.score(
            pa.array([f"{random_text(rng, 30)} quixotic {random_text(rng, 30)}"])
        )[0]
        < 0.3
    )


@pytest.mark.parametrize("labels", [[], [(0, 0)], [(0, 1)]])
def test_predicts_non_toxic_when_training_data_lacks_a_class(spark, labels):
    docs_df = documents(spark, ["some words"])
    model = train_toxicity(docs_df, from_rows(spark, labels, "doc_id long, toxic int"))
    assert model is None and rows(
        score_toxicity(docs_df, model), "score", "predicted"
    ) == [(0, 0)]


def test_precision_and_recall_on_held_out_documents(spark):
    dataset_dir = data_dir("sf0.1")
    labels_df = read_table(spark, dataset_dir, "labels")
    predictions_df = (
        queries.toxicity_scores(spark, dataset_dir)
        .filter("held_out")
        .join(labels_df, "doc_id")
    )
    true_positives, predicted_positives, actual_positives = predictions_df.agg(
        F.sum(expr("predicted * toxic")), F.sum("predicted"), F.sum("toxic")
    ).first()
    # Nine of the 144 texts labelled toxic contain no insult, so the maximum achievable recall is 0.9375.
    assert (
        true_positives > 0.95 * 0.9375 * actual_positives
        and true_positives > 0.95 * predicted_positives
    )
