"""The toxicity classifier and its training loop: word and character embeddings feeding :mod:`.recurrent`.

The network scores every window of a text, and the text's score depends mainly on its top-scoring windows. Labels
apply to whole texts, so training alternates between finding each text's top window and training on those windows.
"""

from __future__ import annotations

from dataclasses import dataclass, replace
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa

from scorebox.llm import recurrent
from scorebox.llm.adam import Adam
from scorebox.llm.arrays import sizes_to_offsets, sum_segments, sigmoid
from scorebox.llm.logistic import fit_logistic
from scorebox.llm.recurrent import PADDING, Weights
from scorebox.llm.words import Words

_EMBEDDING, _UNITS = 4, 8
# Minimum occurrences to get an embedding, and vocabulary size limits for words and for n-grams of each length.
_LEAST_SIGHTINGS = 3
_MOST_WORDS = 100_000
_MOST_GRAMS = 40_000
_HASH_MULTIPLIER = 0x9E3779B1
# Initial embeddings saturate at this value so that toxic terms in the most common language do not dominate.
_MAX_ASSOCIATION = 2.5
_WINDOW_BATCH_SIZE = 1024
_ROUNDS, _STEPS, _BATCH, _RATE = 3, 100, 64, 0.03
# Embeddings use plain SGD, so a word's update scales with the attention it receives. Together with input noise,
# this prevents overfitting to rare words from individual texts.
_EMBEDDING_RATE, _NOISE = 1.5, 0.3
# The text-level classifier uses the top-k window scores, the mean score, the inverse window count and an intercept.
# Its prior relies on the top window alone, unless the labels support other weights.
_WORST = 3
_PLAIN_VERDICT = (10.0, 0.0, 0.0, 0.0, 0.0, -5.0)
_VERDICT_SPREAD = 3.0


@dataclass(frozen=True)
class ToxicityModel:
    """Word and character n-gram vocabularies, and all weights. Embedding row 0 is for out-of-vocabulary entries."""

    known_words: pd.Index
    known_grams: pd.Index
    embeddings: Weights
    network: Weights
    verdict: np.ndarray

    def score(self, texts: pa.Array) -> np.ndarray:
        """Return the probability that each text is toxic, or 0 for a text without words."""
        words = Words.of(texts)
        windows, text_ids = words.windows()
        scores = np.zeros(len(texts))
        features = _summary_features(
            self.log_odds(self.spell(words), windows), text_ids
        )
        scores[np.unique(text_ids)] = sigmoid((features * self.verdict).sum(1))
        return scores

    def spell(self, words: Words) -> np.ndarray:
        """Return embedding ids, one column for padding and one per distinct word: its word id, then its n-gram ids."""
        rows = [
            self.known_words.get_indexer(words.hashes),
            *map(self.known_grams.get_indexer, words.grams),
        ]
        return np.insert(np.array(rows, np.int32) + 1, PADDING, 0, axis=1)

    def inputs(self, embedding_ids: np.ndarray) -> np.ndarray:
        """Concatenate each word's embedding with its max-pooled n-gram embeddings."""
        pooled_grams = reduce(
            np.maximum,
            (self.embeddings["gram"].take(rows, axis=0) for rows in embedding_ids[1:]),
        )
        return np.hstack(
            [self.embeddings["word"].take(embedding_ids[0], axis=0), pooled_grams]
        )

    def log_odds(self, embedding_ids: np.ndarray, windows: np.ndarray) -> np.ndarray:
        """Compute the network's log-odds for any number of windows, in batches."""
        inputs = self.inputs(embedding_ids)
        batches = np.array_split(
            windows, windows.shape[1] // _WINDOW_BATCH_SIZE + 1, axis=1
        )
        return np.concatenate(
            [recurrent.log_odds(self.network, inputs, batch) for batch in batches]
        )


def fit_model(texts: pa.Array, is_toxic: np.ndarray, seed: int) -> ToxicityModel | None:
    """Train on labelled texts. Return None unless both classes have texts that contain words."""
    rng = np.random.default_rng(seed)
    words = Words.of(texts)
    windows, text_ids = words.windows()
    if len(np.unique(is_toxic[text_ids])) < 2:
        return None
    model = _initial_model(words, is_toxic, rng)
    embedding_ids = model.spell(words)
    optimiser = Adam(model.network)
    labels = np.repeat(np.float32([1, 0]), _BATCH // 2)
    window_scores = (
        model.inputs(embedding_ids)[:, [0, _EMBEDDING]].sum(1)[windows].max(0)
    )
    for round_idx in range(_ROUNDS):
        for step, window_ids in enumerate(
            _training_batches(window_scores, text_ids, is_toxic, rng),
            round_idx * _STEPS,
        ):
            word_ids, local_ids = np.unique(
                np.append(windows[:, window_ids], PADDING), return_inverse=True
            )
            batch = embedding_ids[:, word_ids]
            local_ids = local_ids[:-1].reshape(len(windows), -1)
            inputs = model.inputs(batch) + _NOISE * rng.standard_normal(
                (len(word_ids), 2 * _EMBEDDING), np.float32
            )
            network_grads, input_grads = recurrent.compute_gradients(
                model.network, inputs, local_ids, labels
            )
            lr_scale = 1 - step / (_ROUNDS * _STEPS)
            optimiser.step(network_grads, _RATE * lr_scale)
            _update_embeddings(
                model.embeddings, batch, -_EMBEDDING_RATE * lr_scale * input_grads
            )
        window_scores = model.log_odds(embedding_ids, windows)
    text_labels = is_toxic[np.unique(text_ids)]
    # Upweight the minority class, using the square root of the balanced class weights.
    sample_weights = np.sqrt(
        0.5 / np.where(text_labels, text_labels.mean(), 1 - text_labels.mean())
    )
    coefficients = fit_logistic(
        _summary_features(window_scores, text_ids),
        text_labels,
        sample_weights,
        model.verdict,
        _VERDICT_SPREAD,
    )
    return replace(model, verdict=coefficients)


def _summary_features(log_odds: np.ndarray, text_ids: np.ndarray) -> np.ndarray:
    """Build classifier features for each text that has windows. Short texts pad the top k with their lowest score."""
    probabilities = sigmoid(log_odds[np.lexsort((-log_odds, text_ids))].astype(float))
    sizes = np.unique(text_ids, return_counts=True)[1]
    offsets = sizes_to_offsets(sizes)
    top_k = probabilities[
        offsets[:-1, None] + np.minimum(np.arange(_WORST), sizes[:, None] - 1)
    ]
    return np.sqrt(
        np.column_stack(
            [
                top_k,
                sum_segments(probabilities, offsets) / sizes,
                1 / sizes,
                np.ones(len(sizes)),
            ]
        )
    )


def _training_batches(
    window_scores: np.ndarray,
    text_ids: np.ndarray,
    is_toxic: np.ndarray,
    rng: np.random.Generator,
) -> np.ndarray:
    """Sample one round of batches: top windows of toxic texts, then top and random windows of clean texts."""
    top_windows = pd.Series(window_scores).groupby(text_ids).idxmax().to_numpy()
    pools = [top_windows[is_toxic[text_ids[top_windows]]]] * 2 + [
        top_windows[~is_toxic[text_ids[top_windows]]],
        np.flatnonzero(~is_toxic[text_ids]),
    ]
    return np.hstack([rng.choice(pool, (_STEPS, _BATCH // 4)) for pool in pools])


def _update_embeddings(
    embeddings: Weights, embedding_ids: np.ndarray, updates: np.ndarray
) -> None:
    """Apply input updates to each word's embedding and to the n-gram embeddings selected by max pooling."""
    word_updates, gram_updates = np.hsplit(updates, 2)
    argmax_grams = np.take_along_axis(
        embedding_ids[1:].T, embeddings["gram"][embedding_ids[1:]].argmax(0), axis=1
    )
    np.add.at(embeddings["word"], embedding_ids[0], word_updates)
    np.add.at(embeddings["gram"], (argmax_grams, np.arange(_EMBEDDING)), gram_updates)


def _initial_model(
    words: Words, is_toxic: np.ndarray, rng: np.random.Generator
) -> ToxicityModel:
    """Create a model with random weights, adding each embedding's toxicity association to its first dimension."""
    word_counts = _count_word_occurrences(words, is_toxic)
    frequent_grams = [
        _frequent_keys(grams[grams != 0], word_counts[:, grams != 0], _MOST_GRAMS)
        for grams in words.grams
    ]
    tables = {
        "word": _frequent_keys(words.hashes, word_counts, _MOST_WORDS),
        "gram": _frequent_keys(*map(np.hstack, zip(*frequent_grams))),
    }
    vocabularies, embeddings = [], {}
    for name, (keys, counts) in tables.items():
        vocabularies.append(pd.Index(keys))
        embeddings[name] = rng.normal(0, 0.01, (len(keys) + 1, _EMBEDDING)).astype(
            np.float32
        )
        embeddings[name][1:, 0] += _association(*counts)
    network = recurrent.initial_weights(2 * _EMBEDDING, _UNITS, rng)
    return ToxicityModel(*vocabularies, embeddings, network, np.array(_PLAIN_VERDICT))


def _count_word_occurrences(words: Words, is_toxic: np.ndarray) -> np.ndarray:
    """Count each distinct word's occurrences in clean texts (row 0) and toxic texts (row 1).

    A word counts once per distinct context (previous and next word), so near duplicates and shared passages do
    not inflate the counts.
    """
    sequence = words.sequence.view(np.uint32)
    context_hashes = np.roll(sequence, 1) * np.uint32(_HASH_MULTIPLIER) + np.roll(
        sequence, -1
    )
    occurrences = np.column_stack(
        [
            context_hashes,
            2 * (sequence - 1) + np.repeat(is_toxic, np.diff(words.bounds)),
        ]
    )
    packed_keys = occurrences.view(np.uint64).ravel()
    packed_keys.sort()
    is_first = np.insert(packed_keys[1:] != packed_keys[:-1], 0, True)
    return (
        np.bincount(occurrences[is_first, 1], minlength=2 * len(words.hashes))
        .reshape(-1, 2)
        .T
    )


def _frequent_keys(
    keys: np.ndarray, counts: np.ndarray, max_keys: int | None = None
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct keys that meet the minimum count, most frequent first, with their summed counts."""
    codes, unique_keys = pd.factorize(keys)
    totals = np.array([np.bincount(codes, row) for row in counts])
    top_indices = np.argsort(-totals.sum(0), kind="stable")[
        : (totals.sum(0) >= _LEAST_SIGHTINGS).sum()
    ][:max_keys]
    return unique_keys[top_indices], totals[:, top_indices]


def _association(n_clean: np.ndarray, n_toxic: np.ndarray) -> np.ndarray:
    """Score how far the Wilson lower bound of each feature's toxic rate exceeds the base rate."""
    total = n_clean + n_toxic
    base_rate = (n_toxic.sum() + 1) / (n_toxic.sum() + n_clean.sum() + 2)
    z = 2.5
    lower_bound = (
        n_toxic + z * z / 2 - z * np.sqrt(n_toxic * n_clean / total + z * z / 4)
    ) / (total + z * z)
    return _MAX_ASSOCIATION * np.tanh(
        4 * np.maximum((lower_bound - base_rate) / (1 - base_rate), 0) ** 2
    )
