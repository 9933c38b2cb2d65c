"""Document quality classifier trained with positive-unlabelled (PU) learning, using trusted documents as positives.

The class prior (the fraction of good documents in the corpus) comes from best-bin estimation (Garg et al., 2021).
The negative-class risk is then the loss on the corpus minus the prior-weighted loss on the positives. Training
minimises this unbiased risk estimate, constrained to be non-negative to prevent overfitting (Kiryo et al., 2017).
"""

import string
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wayfold.llm.arrays import ngram_hashes, sigmoid
from wayfold.llm.batches import text_udf
from wayfold.llm.documents import key_columns, store
from wayfold.llm.training import Adam, as_matrix, bounded_sample
from wayfold.llm.words import Words, byte_counts, byte_set

_PROSE_PUNCTUATION = ".,;:'\"()-"
_BYTE_CLASSES = np.column_stack(
    [
        byte_set(string.ascii_lowercase, non_ascii=True),
        byte_set(string.ascii_uppercase),
        byte_set(string.digits),
        byte_set(_PROSE_PUNCTUATION),
        byte_set(
            "".join(
                char for char in string.punctuation if char not in _PROSE_PUNCTUATION
            )
        ),
        byte_set(" \t"),
        byte_set("\n"),
    ]
)
_N_FEATURES = _BYTE_CLASSES.shape[1] + 7
_MIN_SPREAD = 0.01
_TRAINING_STEPS = 400
_N_THRESHOLDS = 100


class QualityModel(NamedTuple):
    """Logistic regression on each feature's deviation from the typical range of trusted documents."""

    center: np.ndarray
    spread: np.ndarray
    weights: np.ndarray
    prior: float

    def score(self, features: Column | str = "features") -> Column:
        """Return the probability that a document is good, given its features. Documents with no words score 0."""

        def score_batch(vectors: pa.Array) -> pa.Array:
            return pa.array(self.probabilities(as_matrix(vectors, _N_FEATURES)))

        return F.arrow_udf(score_batch, "double")(features)

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        return np.where(
            features[:, 0] > 0, sigmoid(self.deviations(features) @ self.weights), 0.0
        )

    def deviations(self, features: np.ndarray) -> np.ndarray:
        scaled = (features - self.center) / self.spread
        return np.column_stack(
            [
                np.ones(len(features)),
                np.log(np.maximum(np.hstack([scaled, -scaled]), 1)),
            ]
        )


def extract_quality_features(docs: DataFrame) -> DataFrame:
    """Materialise ``doc_id``, the document key and full-text ``features`` for training and scoring.

    Returns one row per input row, including rows with null or duplicate ids. Null text is treated as empty, other
    columns are ignored, and empty input gives an empty result. A very long text needs about 15 times its size in
    memory. Length is an ordinary feature, so any penalty for long texts is learned from the labels.
    """
    features = text_udf(lambda texts: quality_features(texts).tolist(), "array<float>")
    return store(docs.select("doc_id", *key_columns(), features.alias("features"))).df


def fit_quality_model(
    features_df: DataFrame, trusted_df: DataFrame, max_rows: int = 20_000
) -> QualityModel:
    """Fit a model on the output of :func:`extract_quality_features`, with the ids in ``trusted_df`` as positives.

    The weights are fitted on at most ``max_rows`` positive and ``max_rows`` unlabelled rows. The class prior is
    estimated over all rows. A null ``doc_id`` is never trusted, and duplicate rows are sampled once. With fewer
    than two trusted documents, returns an untrained model that scores every text containing a word as 0.5.
    """
    corpus_df = features_df.select("doc_id", "features")
    trusted_ids = F.broadcast(
        bounded_sample(trusted_df.select("doc_id").dropna(), max_rows)
    )
    positive, unlabelled = (
        as_matrix(bounded_sample(df, max_rows).toArrow()["features"], _N_FEATURES)
        for df in (corpus_df.join(trusted_ids, "doc_id", "semi"), corpus_df)
    )
    initial_model = QualityModel(
        np.zeros(_N_FEATURES), np.ones(_N_FEATURES), np.zeros(2 * _N_FEATURES + 1), 0.5
    )
    if len(positive) < 2:
        return initial_model
    low, center, high = np.quantile(positive, [0.1, 0.5, 0.9], axis=0)
    initial_model = initial_model._replace(
        center=center, spread=np.maximum((high - low) / 2, _MIN_SPREAD)
    )
    prior = _estimate_prior(
        _minimise_risk(initial_model, positive[::2], unlabelled),
        positive[1::2],
        corpus_df,
    )
    return _minimise_risk(initial_model._replace(prior=prior), positive, unlabelled)


def quality_features(texts: list[bytes]) -> np.ndarray:
    """Compute word count, word length, repetition, byte entropy and byte-class frequency features for each text."""
    words, counts = Words(texts), byte_counts(texts)
    hashes = words.hashes()
    n_words = np.maximum(words.counts, 1)
    byte_freqs = counts / np.maximum(counts.sum(axis=1, keepdims=True), 1)
    adjacent_duplicates = np.flatnonzero(
        (hashes[1:] == hashes[:-1]) & (words.owner[1:] == words.owner[:-1])
    )
    trigram_idx = np.flatnonzero(words.owner[2:] == words.owner[:-2])
    n_dup_trigrams = words.count(trigram_idx) - words.count_distinct(
        trigram_idx, ngram_hashes(hashes, 3)[trigram_idx]
    )
    return np.column_stack(
        [
            np.log1p(words.counts),
            np.log1p(np.bincount(words.owner, words.sizes, len(texts)) / n_words),
            words.count(words.sizes <= 3) / n_words,
            np.log1p(words.count_distinct(slice(None), hashes)) / np.log1p(n_words),
            words.count(adjacent_duplicates) / n_words,
            n_dup_trigrams / n_words,
            -(byte_freqs * np.log(np.maximum(byte_freqs, 1e-12))).sum(axis=1),
            byte_freqs @ _BYTE_CLASSES,
        ]
    )


def _minimise_risk(
    model: QualityModel, positive: np.ndarray, unlabelled: np.ndarray
) -> QualityModel:
    """Fit the weights by minimising the non-negative PU risk, using logistic loss and the model's class prior."""
    x_pos = model.deviations(positive)
    x_unl = model.deviations(unlabelled)
    weights = np.zeros_like(model.weights)
    decay = np.full(len(weights), 1e-4 + 1 / len(x_pos))
    decay[0] = 0
    optimiser = Adam([weights], 0.1, _TRAINING_STEPS)
    for _ in range(_TRAINING_STEPS):
        logits_pos = x_pos @ weights
        logits_unl = x_unl @ weights
        risk_neg = (
            np.logaddexp(0, logits_unl).mean()
            - model.prior * np.logaddexp(0, logits_pos).mean()
        )
        grad_neg = sigmoid(logits_unl) @ x_unl / len(x_unl) - model.prior * sigmoid(
            logits_pos
        ) @ x_pos / len(x_pos)
        grad_pos = -model.prior * sigmoid(-logits_pos) @ x_pos / len(x_pos)
        optimiser.step(
            [grad_pos + grad_neg + decay * weights if risk_neg >= 0 else -grad_neg]
        )
        # Keep feature weights non-positive: deviating from the trusted documents must never raise the score.
        np.minimum(weights[1:], 0, out=weights[1:])
    return model._replace(weights=weights)


def _estimate_prior(
    model: QualityModel, held_out_positive: np.ndarray, corpus_df: DataFrame
) -> float:
    """Estimate the class prior as the fraction of all rows above a threshold, divided by that of trusted rows.

    This ratio is an upper bound on the prior, and equals it when no negative scores above the threshold. The
    threshold is chosen to minimise the ratio's upper confidence bound.
    """
    trusted_scores = model.probabilities(held_out_positive)
    thresholds = (
        np.unique(
            np.quantile(
                trusted_scores, np.linspace(0, 0.9, _N_THRESHOLDS), method="lower"
            )
        )
        - 1e-9
    )
    pass_rates = F.array(
        *(
            F.avg((F.col("score") >= threshold).cast("double"))
            for threshold in thresholds.tolist()
        )
    )
    corpus_pass_rates, n_rows = (
        corpus_df.select(model.score().alias("score"))
        .agg(pass_rates, F.count("*"))
        .first()
    )
    trusted_pass_rates = (trusted_scores >= thresholds[:, None]).mean(axis=1)
    confidence_margin = 1.4 * (n_rows**-0.5 + len(trusted_scores) ** -0.5)
    best_idx = np.argmin(
        (np.array(corpus_pass_rates) + confidence_margin) / trusted_pass_rates
    )
    return float(
        np.clip(
            corpus_pass_rates[best_idx] / trusted_pass_rates[best_idx], 0.001, 0.999
        )
    )
