"""Language identification with a byte-level convolutional network (based on Kim, 2014).

Each text is split into fixed-length windows. Each window passes through an embedding, convolutions of several
widths, max pooling and a softmax. The prediction for a text is the length-weighted mean over its windows.
"""

import math
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wayfold.llm.arrays import sizes_to_offsets, indices_within_groups, softmax
from wayfold.llm.batches import text_udf, encode_utf8
from wayfold.llm.documents import store
from wayfold.llm.training import Adam, bounded_sample

UNDETERMINED = "und"

_WINDOW_BYTES = 64
_EMBEDDING_SIZE = 8
_WIDTHS = (1, 2, 3, 5)
_FILTERS_PER_WIDTH = 12
_WINDOW_BATCH_SIZE = 64


class ByteNetwork(NamedTuple):
    """Byte-level CNN. Filters of all widths share one matrix, each zero-padded beyond its own width."""

    embedding: np.ndarray
    filters: np.ndarray
    filter_bias: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray

    @classmethod
    def random(cls, n_classes: int, rng: np.random.Generator) -> "ByteNetwork":
        n_filters = len(_WIDTHS) * max(_FILTERS_PER_WIDTH, 6 * math.isqrt(n_classes))
        mask = _filter_mask(n_filters)
        embedding = rng.normal(0, 0.5, (256, _EMBEDDING_SIZE))
        filters = mask * rng.normal(0, 1, mask.shape) / np.sqrt(mask.sum(axis=0))
        params = (
            embedding,
            filters,
            np.zeros(n_filters),
            rng.normal(0, 0.1, (n_filters, n_classes)),
            np.zeros(n_classes),
        )
        return cls(*(param.astype(np.float32) for param in params))

    def probabilities(self, windows: np.ndarray) -> np.ndarray:
        batches = (
            windows[start : start + _WINDOW_BATCH_SIZE]
            for start in range(0, len(windows), _WINDOW_BATCH_SIZE)
        )
        pooled = np.concatenate(
            [self._convolve(_extract_patches(batch)).max(axis=0) for batch in batches]
        )
        return softmax(
            np.maximum(pooled + self.filter_bias, 0) @ self.output + self.output_bias
        )

    def gradients(self, windows: np.ndarray, labels: np.ndarray) -> "ByteNetwork":
        """Compute gradients of the mean cross-entropy. Max pooling backpropagates only to each filter's argmax."""
        patches = _extract_patches(windows)
        rows = np.arange(len(windows))
        feature_maps = self._convolve(patches)
        pooled = np.maximum(feature_maps.max(axis=0) + self.filter_bias, 0)
        d_logits = softmax(pooled @ self.output + self.output_bias)
        d_logits[rows, labels] -= 1
        d_logits /= len(windows)

        d_max = d_logits @ self.output.T * (pooled > 0)
        argmax_bytes = patches[feature_maps.argmax(axis=0), rows[:, None]]
        inputs = self.embedding[argmax_bytes].reshape(*d_max.shape, -1)
        d_filters = np.einsum("nfi,nf->if", inputs, d_max) * _filter_mask(
            len(self.filter_bias)
        )
        d_inputs = (d_max[:, :, None] * self.filters.T).reshape(-1, _EMBEDDING_SIZE)
        d_embedding = np.column_stack(
            [np.bincount(argmax_bytes.ravel(), column, 256) for column in d_inputs.T]
        )
        return ByteNetwork(
            d_embedding,
            d_filters,
            d_max.sum(axis=0),
            pooled.T @ d_logits,
            d_logits.sum(axis=0),
        )

    def _convolve(self, patches: np.ndarray) -> np.ndarray:
        inputs = self.embedding.take(patches, axis=0).reshape(-1, len(self.filters))
        return (inputs @ self.filters).reshape(*patches.shape[:2], -1)


class LanguageModel(NamedTuple):
    languages: list[str]
    network: ByteNetwork

    def predict(self, text: Column | str = "text") -> Column:
        """Return a struct of the most likely ``lang`` and its probability ``score``, based only on the full text.

        The result is ``und`` with score 0 if the text is null or has no letters, or if the model has no languages.
        Ties are broken alphabetically. A very long text needs about ten times its size in memory, plus a small
        amount per language.
        """
        undetermined = F.struct(
            F.lit(UNDETERMINED).alias("lang"), F.lit(0.0).alias("score")
        )
        if not self.languages:
            return undetermined
        prediction = text_udf(self._best, "lang string, score double", text)
        return F.when(_has_letter(text), prediction).otherwise(undetermined)

    def _best(self, texts: list[bytes]) -> list[tuple[str, float]]:
        windows, lengths, counts = _split_into_windows(texts)
        votes = np.add.reduceat(
            self.network.probabilities(windows) * lengths[:, None],
            sizes_to_offsets(counts)[:-1],
        )
        scores = votes.max(axis=1) / votes.sum(axis=1)
        return [
            (self.languages[label], score)
            for label, score in zip(votes.argmax(axis=1), scores.tolist())
        ]


def fit_language_model(
    docs: DataFrame,
    docs_per_language: int = 2000,
    max_windows: int = 200_000,
    seed: int = 0,
) -> LanguageModel:
    """Train a model on ``text`` and ``lang``, using the sample from :func:`sample_training_windows`."""
    examples = sample_training_windows(docs, docs_per_language, max_windows).toArrow()
    examples = examples.sort_by([("lang", "ascending"), ("window", "ascending")])
    languages, class_sizes = np.unique(examples["lang"].to_numpy(), return_counts=True)
    windows = _split_into_windows(examples["window"].to_pylist())[0]

    rng = np.random.default_rng(seed)
    network = ByteNetwork.random(len(languages), rng)
    n_steps = 300 + 50 * len(languages) if len(languages) > 1 else 0
    optimiser = Adam(network, 0.01, n_steps)
    for _ in range(n_steps):
        labels = rng.integers(len(languages), size=_WINDOW_BATCH_SIZE)
        batch = windows[
            sizes_to_offsets(class_sizes)[labels] + rng.integers(class_sizes[labels])
        ]
        # Truncate about half of the windows to simulate short texts.
        batch[
            np.arange(_WINDOW_BYTES)
            >= rng.integers(3, 2 * _WINDOW_BYTES, (len(batch), 1))
        ] = 0
        optimiser.step(network.gradients(batch, labels))
    return LanguageModel(languages.tolist(), network)


def sample_training_windows(
    docs: DataFrame, docs_per_language: int, max_windows: int
) -> DataFrame:
    """Sample up to ``max_windows`` (``lang``, ``window``) rows from ``docs_per_language`` distinct texts per language.

    Every language gets the same window quota, regardless of its frequency or of duplicate texts. A text contributes
    all its windows if its share of the quota allows, and otherwise as many as allowed, evenly spaced across the text.

    Rows with a null ``lang`` or no letters are skipped, and other columns are ignored. Raises ``ValueError`` if there
    are more languages than ``max_windows``, since some would be dropped.
    """
    labelled = docs.select(F.col("lang").cast("string"), "text").where(
        "lang IS NOT NULL"
    )
    quota = max_windows // max(1, labelled.select("lang").distinct().count())
    if not quota:
        raise ValueError("max_windows must be at least the number of languages")
    sample = store(
        bounded_sample(
            labelled.where(_has_letter("text")),
            min(docs_per_language, quota),
            per=["lang"],
        )
    )
    texts = sample.df.join(
        store(sample.df.groupBy("lang").count()).lookup(), "lang"
    ).withColumn("text", encode_utf8("text"))

    last_start = F.greatest(F.length("text") - _WINDOW_BYTES, F.lit(0))
    n_steps = F.least(
        F.ceil(last_start / _WINDOW_BYTES), F.floor(quota / F.col("count")) - 1
    )
    starts = F.transform(
        F.sequence(F.lit(0), n_steps),
        lambda step: step * last_start / F.greatest(n_steps, F.lit(1)),
    )

    def slice_windows(encoded_texts: pa.Array, window_starts: pa.Array) -> pa.Array:
        rows = zip(encoded_texts.to_pylist(), window_starts.to_pylist())
        return pa.array(
            [[text[i : i + _WINDOW_BYTES] for i in offsets] for text, offsets in rows],
            pa.list_(pa.binary()),
        )

    windows = F.arrow_udf(slice_windows, "array<binary>")(
        "text", starts.cast("array<int>")
    )
    return texts.select("lang", F.explode(windows).alias("window"))


def _has_letter(text: Column | str) -> Column:
    return F.regexp_like(text, F.lit(r"\p{L}"))


def _split_into_windows(
    texts: list[bytes],
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return zero-padded, ASCII-lowercased windows, their unpadded lengths, and the window count per text."""
    sizes = np.array([max(1, len(text)) for text in texts], np.int64)
    counts = -(-sizes // _WINDOW_BYTES)
    padded = b"".join(
        text.ljust(count * _WINDOW_BYTES, b"\0")
        for text, count in zip(texts, counts.tolist())
    )
    lengths = np.minimum(
        np.repeat(sizes, counts) - _WINDOW_BYTES * indices_within_groups(counts),
        _WINDOW_BYTES,
    )
    return (
        np.frombuffer(padded.lower(), np.uint8).reshape(-1, _WINDOW_BYTES),
        lengths,
        counts,
    )


def _extract_patches(windows: np.ndarray) -> np.ndarray:
    """Return the bytes in the widest filter's receptive field, indexed by position and window."""
    padded = np.zeros((_WINDOW_BYTES + max(_WIDTHS) - 1, len(windows)), np.intp)
    padded[:_WINDOW_BYTES] = windows.T
    return sliding_window_view(padded, max(_WIDTHS), axis=0)


def _filter_mask(n_filters: int) -> np.ndarray:
    """Return a boolean mask of the inputs within each filter's width."""
    widths = np.repeat(_WIDTHS, n_filters // len(_WIDTHS))
    return np.arange(max(_WIDTHS) * _EMBEDDING_SIZE)[:, None] < widths * _EMBEDDING_SIZE
