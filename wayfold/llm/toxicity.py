"""Toxicity scores from gradient-boosted trees over dense features, calibrated by isotonic regression.

The lexicon is learned from the labelled data, so it covers the same languages. Training is cross-fitted:
features come from out-of-fold lexicons, and calibration uses out-of-fold predictions.
Each near-duplicate cluster is assigned to one fold and weighted as a single row. Otherwise, every word in a large
toxic cluster would appear toxic.
"""

import re
import string
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wayfold.llm.arrays import hash_columns
from wayfold.llm.batches import map_slices, text_udf, encode_utf8
from wayfold.llm.boosting import (
    BoostedTrees,
    Calibration,
    average_models,
    fit_isotonic,
    fit_trees,
)
from wayfold.llm.documents import store
from wayfold.llm.families import (
    SIGNATURE_SIZE,
    cluster_near_duplicates,
    minhash_signatures,
)
from wayfold.llm.training import as_matrix, bounded_sample
from wayfold.llm.words import Vocabulary, Words, byte_counts, byte_set
from wayfold.sources.literals import create_literal_df

# Common English insults, which are counted even if absent from the training data.
_INSULTS = Vocabulary.of(
    "asshole bastard bitch clown cretin disgusting dumb fool idiot imbecile jerk loser moron pathetic scum stupid "
    "trash worthless".split()
)
# Second-person pronouns of English, German, French and Spanish.
_SECOND_PERSON = Vocabulary.of(
    "you your yours yourself ur du dich dir dein deine euch tu toi ton vous votre tú usted ustedes vosotros".split()
)
_LEETSPEAK_TABLE = bytes.maketrans(b"013457", b"oieast")
_OBFUSCATED_LETTER = re.compile(rb"[@$](?=[A-Za-z])")
_LETTERS = byte_set(string.ascii_letters)
_CAPITALS = byte_set(string.ascii_uppercase)
_PUNCTUATION = byte_set(string.punctuation)
_OUTCRIES = byte_set("!?")
_STAND_INS = byte_set("013457@$*!")

_N_FOLDS = 4
_STEM_BYTES = (5, 7)
_PASSAGE_WORDS = 200
_PROXIMITY_WORDS = 5
# Lexicon tier thresholds, as the log-likelihood ratio of a term's association with toxic texts.
_EVIDENCE_TIERS = (4.0, 6.5, 10.0, 25.0)
_N_FEATURES = 4 * len(_EVIDENCE_TIERS) + 9


class Lexicon(NamedTuple):
    """Word and stem hashes with their toxicity evidence (log-likelihood ratios)."""

    terms: Vocabulary
    evidence: np.ndarray

    def weigh(self, hashes: np.ndarray) -> np.ndarray:
        match_idx, term_idx = self.terms.find(hashes)
        weights = np.zeros(len(hashes), np.float32)
        weights[match_idx] = self.evidence[term_idx]
        return weights


class ToxicityModel(NamedTuple):
    lexicon: Lexicon
    trees: BoostedTrees
    calibration: Calibration

    def score(self, text: Column | str = "text") -> Column:
        """Return the probability that a text is toxic, based only on its full content. Null is scored as empty.

        A very long text is scored by its most toxic passage and needs about twenty times its size in memory.
        """
        return text_udf(self.probabilities, "double", text)

    def probabilities(self, texts: list[bytes]) -> np.ndarray:
        return self.calibration.apply(
            self.trees.margins(toxicity_features(texts, self.lexicon))
        )


def fit_toxicity_model(
    docs: DataFrame, labels: DataFrame, max_rows: int = 20_000
) -> ToxicityModel:
    """Train on at most ``max_rows`` documents that have an entry in ``labels`` (``doc_id``, ``toxic`` 0 or 1).

    Null ids and null labels are dropped, ids with conflicting labels count as toxic, and duplicate ids use the
    lexicographically smallest text. Other columns are ignored. If the training data has only one class, every text
    gets that label as its score. With no training data, every score is 0.
    """
    examples_df = sample_training_examples(docs, labels, max_rows)
    *out_of_fold_lexicons, full_lexicon = learn_lexicons(examples_df)

    def extract_features(batch: pa.RecordBatch) -> Iterator[list]:
        for fold in np.unique(batch["fold"]):
            rows = batch.filter(batch["fold"].to_numpy() == fold)
            features = toxicity_features(
                rows["text"].to_pylist(), out_of_fold_lexicons[fold]
            )
            yield [
                rows["doc_id"],
                rows["label"],
                rows["weight"],
                rows["fold"],
                features.tolist(),
            ]

    table = map_slices(
        examples_df,
        extract_features,
        "doc_id long, label int, weight double, fold int, features array<double>",
    )
    table = table.toArrow().sort_by("doc_id")
    label, weight, fold = (
        table[name].to_numpy() for name in ("label", "weight", "fold")
    )
    return ToxicityModel(
        full_lexicon,
        *_cross_fit(as_matrix(table["features"], _N_FEATURES), label, weight, fold),
    )


def sample_training_examples(
    docs: DataFrame, labels: DataFrame, max_rows: int
) -> DataFrame:
    """Return a sample with ``doc_id``, ``text``, ``label``, ``fold`` and ``weight``.

    Near duplicates are down-weighted rather than dropped.
    """
    labels_df = labels.select(
        "doc_id", (F.col("toxic").cast("int") > 0).cast("int").alias("label")
    ).dropna()
    labels_df = (
        labels_df.groupBy("doc_id")
        .agg(F.max("label").alias("label"))
        .join(docs.select("doc_id").distinct(), "doc_id")
    )
    sample = store(bounded_sample(store(labels_df).df, max_rows))
    texts_df = docs.select(
        F.col("doc_id").cast("long"), encode_utf8("text").alias("text")
    ).join(sample.lookup(), "doc_id")
    texts_df = store(
        texts_df.groupBy("doc_id", "label").agg(F.min("text").alias("text"))
    ).df

    signature = text_udf(
        lambda texts: list(minhash_signatures(texts)),
        "array<long>",
        F.col("text").cast("string"),
    )
    signatures = (
        texts_df.select("doc_id", "label", signature.alias("signature"))
        .toArrow()
        .sort_by("doc_id")
    )
    doc_id = signatures["doc_id"].to_numpy()
    label = signatures["label"].to_numpy()
    cluster = cluster_near_duplicates(
        as_matrix(signatures["signature"], SIGNATURE_SIZE), label
    )
    weight = 1 / np.bincount(2 * cluster + label)[2 * cluster + label]
    fold = hash_columns(doc_id[cluster].view(np.uint64)) % _N_FOLDS
    rows = zip(doc_id.tolist(), fold.tolist(), weight.tolist())
    assignments_df = create_literal_df(
        docs.sparkSession, rows, "doc_id long, fold int, weight double"
    )
    return texts_df.join(F.broadcast(assignments_df), "doc_id")


def learn_lexicons(examples_df: DataFrame) -> list[Lexicon]:
    """Return an out-of-fold lexicon for each fold, followed by one trained on all folds.

    A lexicon contains every term that is significantly more frequent in toxic texts than in clean ones.
    """

    def explode_terms(batch: pa.RecordBatch) -> Iterator[list]:
        terms, doc_idx = _extract_terms(batch["text"].to_pylist())
        yield [
            terms.view(np.int64),
            *(batch[name].take(doc_idx) for name in ("fold", "label", "weight")),
        ]

    weight_sums = [
        F.expr(
            f"sum(if(fold != {held_out} AND label = {label}, weight, 0)) AS {name}_{held_out}"
        )
        for held_out in range(_N_FOLDS + 1)
        for label, name in enumerate(("clean", "toxic"))
    ]
    totals = np.reshape(
        examples_df.agg(*weight_sums).fillna(0).first(), (_N_FOLDS + 1, 2)
    )
    toxic_priors = ((totals[:, 1] + 0.5) / (totals.sum(axis=1) + 1)).tolist()
    evidence = (
        _log_likelihood_ratio(F.col(f"clean_{n}"), F.col(f"toxic_{n}"), prior)
        for n, prior in enumerate(toxic_priors)
    )
    grouped_terms = map_slices(
        examples_df, explode_terms, "term long, fold int, label int, weight double"
    ).groupBy("term")
    evidence_df = grouped_terms.agg(*weight_sums).select(
        "term", F.array(*evidence).alias("evidence")
    )
    table = evidence_df.where(F.array_max("evidence") >= _EVIDENCE_TIERS[0]).toArrow()
    terms = table["term"].to_numpy().view(np.uint64)
    scores_by_fold = as_matrix(table["evidence"], _N_FOLDS + 1).T
    return [
        Lexicon(
            Vocabulary(terms[scores >= _EVIDENCE_TIERS[0]]),
            scores[scores >= _EVIDENCE_TIERS[0]],
        )
        for scores in scores_by_fold
    ]


def _log_likelihood_ratio(clean: Column, toxic: Column, toxic_prior: float) -> Column:
    """Return the log-likelihood ratio of a term overrepresented in toxic texts and seen in multiple toxic clusters, else 0."""

    def class_log_ratio(observed: Column, prior: float) -> Column:
        return F.when(
            observed > 0, observed * F.log(observed / ((clean + toxic) * prior))
        ).otherwise(0.0)

    is_toxic_term = toxic > F.greatest(F.lit(1.5), (clean + toxic) * toxic_prior)
    return F.when(
        is_toxic_term,
        class_log_ratio(clean, 1 - toxic_prior) + class_log_ratio(toxic, toxic_prior),
    ).otherwise(0.0)


def _cross_fit(
    features: np.ndarray, label: np.ndarray, weight: np.ndarray, fold: np.ndarray
) -> tuple[BoostedTrees, Calibration]:
    models = [
        fit_trees(features[is_train], label[is_train], weight[is_train])
        for is_train in fold != np.arange(_N_FOLDS)[:, None]
    ]
    return average_models(models), fit_isotonic(
        np.choose(fold, [model.margins(features) for model in models]), label, weight
    )


def toxicity_features(texts: list[bytes], lexicon: Lexicon) -> np.ndarray:
    """Compute lexicon counts and densities, second-person proximity, and uppercase, punctuation and obfuscation rates.

    All features are monotonic: a higher value can only make a text more likely to be toxic.
    """
    words = _deobfuscate_words(texts)
    hashes = words.hashes()
    n_words = np.maximum(words.counts, 1)
    word_evidence = lexicon.weigh(hashes)
    word_evidence[_INSULTS.find(hashes)[0]] = _EVIDENCE_TIERS[-1]
    max_evidence = np.max(
        [
            word_evidence,
            *(lexicon.weigh(words.stem_hashes(size)) for size in _STEM_BYTES),
        ],
        axis=0,
    )

    columns = []
    for evidence in (word_evidence, max_evidence):
        for threshold in _EVIDENCE_TIERS:
            hits = np.flatnonzero(evidence >= threshold)
            columns += [
                words.count_distinct(hits, hashes[hits]),
                _peak_density(words, hits, np.ones(len(hits))),
            ]
    # Combining all tiers into one weighted feature needs far fewer labels than learning each tier separately.
    hits = np.flatnonzero(max_evidence)
    columns.append(_peak_density(words, hits, max_evidence[hits] - _EVIDENCE_TIERS[0]))

    pronouns = _SECOND_PERSON.find(hashes)[0]
    hits = np.flatnonzero(max_evidence >= _EVIDENCE_TIERS[2])
    distances = _nearest_target_distances(words, hits, pronouns)
    proximity = np.zeros(len(texts))
    np.maximum.at(proximity, words.owner[hits], 1 / (1 + distances))
    columns += [
        words.count(pronouns) / n_words,
        words.count(hits[distances <= _PROXIMITY_WORDS]),
        proximity,
    ]
    return np.column_stack(columns + _style_rates(texts, n_words))


def _deobfuscate_words(texts: list[bytes]) -> Words:
    """Split texts into words after replacing leetspeak digits and symbols with letters."""
    normalized = (
        _OBFUSCATED_LETTER.sub(lambda match: b"a" if match[0] == b"@" else b"s", text)
        for text in texts
    )
    return Words([text.translate(_LEETSPEAK_TABLE) for text in normalized])


def _peak_density(words: Words, hits: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Return each text's maximum weight per word over a fixed-length sliding window.

    Using a window prevents the surrounding text from diluting a toxic passage.
    """
    passage_ends = np.minimum(hits + _PASSAGE_WORDS, words.first[words.owner[hits] + 1])
    peaks = np.zeros(len(words.counts))
    prefix_sums = np.append(0, np.cumsum(weights, dtype=float))
    np.maximum.at(
        peaks,
        words.owner[hits],
        prefix_sums[np.searchsorted(hits, passage_ends)] - prefix_sums[:-1],
    )
    return peaks / _PASSAGE_WORDS


def _nearest_target_distances(
    words: Words, positions: np.ndarray, targets: np.ndarray
) -> np.ndarray:
    """Return the distance in words from each position to the nearest target in the same text, or infinity if none."""
    if not len(targets):
        return np.full(len(positions), np.inf)
    adjacent = targets.take(
        np.searchsorted(targets, positions) - [[1], [0]], mode="clip"
    )
    return np.where(
        words.owner[adjacent] == words.owner[positions],
        np.abs(adjacent - positions),
        np.inf,
    ).min(axis=0)


def _style_rates(texts: list[bytes], n_words: np.ndarray) -> list[np.ndarray]:
    counts = byte_counts(texts)
    joined = b"\n".join(texts)
    ends = np.cumsum([len(text) + 1 for text in texts])
    data = np.frombuffer(joined, np.uint8)
    is_letter, is_substitute = (
        np.frombuffer(joined.translate(char_class.tobytes()), bool)
        for char_class in (_LETTERS, _STAND_INS)
    )
    is_obfuscated = is_letter[:-2] & is_substitute[1:-1] & is_letter[2:]
    is_elongated = is_letter[:-2] & (data[:-2] == data[1:-1]) & (data[:-2] == data[2:])
    return [
        counts @ _CAPITALS / np.maximum(counts @ _LETTERS, 1),
        counts @ _PUNCTUATION / n_words,
        counts @ _OUTCRIES / n_words,
        *(
            np.diff(np.flatnonzero(mask).searchsorted(ends), prepend=0) / n_words
            for mask in (is_obfuscated, is_elongated)
        ),
    ]


def _extract_terms(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct word and stem hashes of each text, with the corresponding text indices."""
    words = _deobfuscate_words(texts)
    terms = np.concatenate(
        [
            words.hashes(),
            *(words.stem_hashes(size)[words.sizes >= size] for size in _STEM_BYTES),
        ]
    )
    doc_idx = np.concatenate(
        [words.owner, *(words.owner[words.sizes >= size] for size in _STEM_BYTES)]
    )
    distinct_idx = np.unique(
        hash_columns(terms, doc_idx.view(np.uint64)), return_index=True
    )[1]
    return terms[distinct_idx], doc_idx[distinct_idx]
