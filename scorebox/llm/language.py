"""Language identification: predict the language whose character model has the lowest cross-entropy per symbol.

The best-scoring known language may still be wrong, so its cross-entropy is converted to a probability, calibrated
on held-out documents. Scoring a document with its own language's model gives a positive example. Scoring it with
the best other model gives a negative example, which simulates a language absent from the training data.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, log2, when, xxhash64

from scorebox.llm.arrays import sigmoid, iter_slices, softmax
from scorebox.llm.kneser_ney import CharacterModels, count_ngrams, estimate_models
from scorebox.llm.logistic import fit_logistic
from scorebox.llm.tasks import annotate, ship_library, text_column
from scorebox.operators.frames import column
from scorebox.storage import materialize, temporary_tables

UNDETERMINED = "und"

# Calibration priors: the baseline bits per symbol of a text in its own language, the log odds at that baseline,
# and their slope per extra bit. The log odds are halved for a text of _HALF_TRUST symbols.
_USUAL_BITS = 3.0
_PRIOR_ODDS = (6.0, -2.0)
_HALF_TRUST = 20
# Resolution of the calibration histogram: bins per bit, and bins per doubling of the text length.
_CELLS_PER_BIT, _CELLS_PER_DOUBLING = 16, 2
_ESTIMATING, _CALIBRATING = 0, 1


@dataclass(frozen=True)
class LanguageIdentifier:
    """Character models, their baseline bits per symbol (``usual``) and two calibration coefficients (``odds``)."""

    models: CharacterModels
    usual: np.ndarray
    odds: np.ndarray

    def predict(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each text's predicted language, calibrated probability and bits per symbol (NaN if undetermined)."""
        bits, lengths = self.models.cross_entropies(texts)
        if not self.models.languages:
            return (
                np.full(len(texts), UNDETERMINED),
                np.zeros(len(texts)),
                np.full(len(texts), np.nan),
            )
        best = bits.argmin(1)
        min_bits = bits.min(1)
        has_text = lengths > 0
        probs = sigmoid(
            (
                _calibration_features(min_bits - self.usual[best], lengths) * self.odds
            ).sum(1)
        )
        # Split the probability among languages with a similar fit, in proportion to the text's likelihood.
        scores = probs * softmax(-np.log(2) * bits * lengths[:, None], axis=1).max(1)
        languages = np.array(self.models.languages, object)[best]
        return (
            np.where(has_text, languages, UNDETERMINED),
            scores * has_text,
            np.where(has_text, min_bits, np.nan),
        )


def train_identifier(
    docs: DataFrame,
    text_col: str = "text",
    lang_col: str = "lang",
    max_grams: int = 4_000_000,
    n_folds: int = 8,
) -> LanguageIdentifier:
    """Train an identifier on the full text of every row with a non-null language. Rows are not deduplicated.

    ``max_grams`` caps the stored n-grams across all languages, at 24 bytes each. One of ``n_folds`` folds is held
    out to calibrate models trained on the rest. Folds are assigned by text hash, so duplicates share a fold.
    The final models are trained on all folds.
    """
    spark = docs.sparkSession
    ship_library(spark)
    labelled = docs.select(
        column(lang_col).cast("string").alias("lang"),
        text_column(text_col).alias("text"),
    ).dropna()
    fold = when(xxhash64("text") % n_folds == 0, _CALIBRATING).otherwise(_ESTIMATING)
    with temporary_tables(spark):
        counts = materialize(count_ngrams(labelled.withColumn("fold", fold)), "grams")
        fold_models = estimate_models(
            counts.where(col("fold") == _ESTIMATING), max_grams
        )
        models = estimate_models(counts, max_grams)
    return LanguageIdentifier(
        models,
        *_calibrate(
            _calibration_counts(labelled.where(fold == _CALIBRATING), fold_models),
            models,
        ),
    )


def identify_language(
    docs: DataFrame,
    identifier: LanguageIdentifier,
    text_col: str = "text",
    min_score: float = 0.05,
) -> DataFrame:
    """Add ``lang_pred``, ``score`` (0 to 1), ``cross_entropy`` and ``rejected``, based on each row's full text.

    Texts scoring below ``min_score`` are rejected but keep their predicted language. Texts that are null or have no
    letters get ``und``, score 0 and a null cross-entropy, as do all texts if the identifier has no languages. Ties
    go to the language that sorts first. No shuffle is needed. Duplicate rows and all other columns are preserved,
    including nulls, but existing columns with the output names are replaced.
    """
    broadcast_identifier = docs.sparkSession.sparkContext.broadcast(identifier)

    def predict_batch(texts: pa.Array) -> tuple:
        languages, scores, bits = broadcast_identifier.value.predict(texts)
        return (
            languages,
            scores,
            pa.array(bits, from_pandas=True),
            (scores < min_score) | np.isnan(bits),
        )

    return annotate(
        docs,
        text_col,
        "lang_pred string, score double, cross_entropy double, rejected boolean",
        predict_batch,
    )


def _calibration_counts(holdout: DataFrame, models: CharacterModels) -> pd.DataFrame:
    """Count documents per ``size`` and ``bits`` bin, for the true ``lang`` (``right``) and the best other language."""
    broadcast_models = holdout.sparkSession.sparkContext.broadcast(models)

    def score_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        languages = pa.array(broadcast_models.value.languages, pa.string())
        filtered_batches = (
            batch.filter(pc.is_in(batch["lang"], languages)) for batch in batches
        )
        for docs in (
            batch[chunk]
            for batch in filtered_batches
            for chunk in iter_slices(batch["text"])
        ):
            bits, lengths = broadcast_models.value.cross_entropies(docs["text"])
            is_true_lang = pc.index_in(docs["lang"], languages).to_numpy()[
                :, None
            ] == np.arange(len(languages))
            for label in (True, False):
                masked_bits = np.where(is_true_lang == label, bits, np.inf)
                columns = [
                    languages.take(masked_bits.argmin(1)),
                    np.full(len(docs), label),
                    masked_bits.min(1),
                    lengths,
                ]
                examples = pa.record_batch(columns, ["lang", "right", "bits", "size"])
                yield examples.filter(np.isfinite(masked_bits).any(1) & (lengths > 0))

    bits_bin = F.round(col("bits") * _CELLS_PER_BIT) / _CELLS_PER_BIT
    size_bin = F.pow(
        2.0, F.round(log2("size") * _CELLS_PER_DOUBLING) / _CELLS_PER_DOUBLING
    )
    examples = holdout.mapInArrow(
        score_partition, "lang string, right boolean, bits double, size long"
    )
    bins = (
        examples.groupBy(
            "lang", "right", bits_bin.alias("bits"), size_bin.alias("size")
        )
        .count()
        .toArrow()
        .to_pandas()
    )
    return bins.sort_values(["lang", "right", "bits", "size"])


def _calibrate(
    bins: pd.DataFrame, models: CharacterModels
) -> tuple[np.ndarray, np.ndarray]:
    """Compute each language's median bits per symbol and fit a logistic regression of correctness on excess bits."""
    medians = {
        language: np.quantile(
            group["bits"], 0.5, weights=group["count"], method="inverted_cdf"
        )
        for language, group in bins[bins["right"]].groupby("lang")
    }
    default_bits = max(medians.values(), default=_USUAL_BITS)
    baseline_bits = np.array(
        [medians.get(language, default_bits) for language in bins["lang"]]
    )
    features = _calibration_features(
        bins["bits"].to_numpy() - baseline_bits, bins["size"].to_numpy()
    )
    coefficients = fit_logistic(
        features, bins["right"].to_numpy(), bins["count"].to_numpy(), _PRIOR_ODDS
    )
    return (
        np.array(
            [medians.get(language, default_bits) for language in models.languages]
        ),
        coefficients,
    )


def _calibration_features(excess_bits: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    length_weight = lengths / (lengths + _HALF_TRUST)
    return np.column_stack([length_weight, length_weight * excess_bits])
