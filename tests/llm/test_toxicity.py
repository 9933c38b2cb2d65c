"""Tests for toxicity scoring. All insults are synthetic test data."""

import os
import random
import re
import string

import numpy as np
import pytest

from tests.helpers import assert_rows_equal, collect_rows, table
from tests.llm.corpus import (
    make_documents_df,
    edge_case_documents,
    make_prose,
    with_held_out_labels_flipped,
)
from wayfold.llm import queries
from wayfold.llm.boosting import fit_isotonic, fit_trees
from wayfold.llm.toxicity import (
    Lexicon,
    fit_toxicity_model,
    learn_lexicons,
    toxicity_features,
    sample_training_examples,
)
from wayfold.llm.words import Vocabulary, Words

LABEL_SCHEMA = "doc_id bigint, toxic int"
SLURS = ["zorblat", "fnarg", "wuxquib", "grobnik"]


def make_toxic_text(seed, n_words=80):
    rng = random.Random(seed)
    words = make_prose(seed, n_words).split(" ")
    for slur in rng.choices(SLURS, k=3):
        words.insert(rng.randrange(len(words)), slur)
    return " ".join(words)


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (n, make_toxic_text(n) if n % 5 == 0 else make_prose(n, 80)) for n in range(400)
    ]
    near_duplicates = [(n, f"{make_toxic_text(0, 400)} {n}") for n in range(1000, 1400)]
    labels = [(n, int(n % 5 == 0 or n >= 1000)) for n, _ in rows + near_duplicates]
    labels += [
        (0, 0),
        (1, None),
        (None, 1),
        (9001, 0),
        (9002, 0),
        (9004, 0),
        (9004, 0),
        (9005, 0),
        (9006, 0),
        (-1, 1),
    ]
    return fit_toxicity_model(
        make_documents_df(spark, rows + near_duplicates + edge_case_documents()),
        make_documents_df(spark, labels, LABEL_SCHEMA),
    )


def test_trees_learn_feature_interaction():
    features = np.random.default_rng(0).random((3000, 4))
    labels = (
        (features[:, 0] > 0.3) & (features[:, 2] > 0.6) | (features[:, 1] > 0.8)
    ).astype(int)
    assert (
        np.mean(
            (fit_trees(features[:2000], labels[:2000]).margins(features[2000:]) > 0)
            == labels[2000:]
        )
        > 0.95
    )


def test_isotonic_calibration_pools_adjacent_violators_and_ties():
    curve = fit_isotonic(np.array([1.0, 2, 3, 4, 4, 5]), np.array([0, 1, 0, 1, 0, 1]))
    assert curve.apply(np.array([-9, 1, 2, 3, 4, 4.5, 9])).tolist() == [
        0,
        0,
        0.5,
        0.5,
        0.5,
        0.75,
        1,
    ]


def test_features_detect_obfuscated_terms_and_do_not_leak_across_documents():
    empty_lexicon = Lexicon(Vocabulary.of([]), np.zeros(0))
    texts = [b"well you", b"idiot", b"", b"YOU $tup1d m0r0n!!!"]
    batch_features = toxicity_features(texts, empty_lexicon)
    assert np.array_equal(
        batch_features,
        np.vstack([toxicity_features([text], empty_lexicon) for text in texts]),
    )
    assert batch_features[:, 0].tolist() == [0, 1, 0, 2]


def reference_features(text, lexicon):
    """Compute features word by word. Assumes "idiot", "you" and "tu" are the only built-in terms in the text."""
    raw = text.encode()
    normalized = re.sub(
        rb"\$(?=[a-z])", b"s", re.sub(rb"@(?=[a-z])", b"a", raw.lower())
    )
    words = re.findall(
        rb"[a-z0-9\x80-\xff]+",
        normalized.translate(bytes.maketrans(b"013457", b"oieast")),
    )
    word_weights = [
        25 if word == b"idiot" else lexicon.weigh(Words([word]).hashes())[0]
        for word in words
    ]
    stem_weights = [
        max(lexicon.weigh(Words([word]).stem_hashes(size))[0] for size in (5, 7))
        for word in words
    ]
    max_weights = list(map(max, word_weights, stem_weights))
    n_words = max(1, len(words))
    features = []
    for weights in (word_weights, max_weights):
        for threshold in (4, 6.5, 10, 25):
            hits = [
                position
                for position, weight in enumerate(weights)
                if weight >= threshold
            ]
            max_window_hits = max(
                (sum(hit <= other < hit + 200 for other in hits) for hit in hits),
                default=0,
            )
            features += [len({words[hit] for hit in hits}), max_window_hits / 200]
    excess_weights = [max(0, float(weight) - 4) for weight in max_weights]
    features.append(
        max(
            (sum(excess_weights[start : start + 200]) for start in range(len(words))),
            default=0,
        )
        / 200
    )
    pronouns = [
        position for position, word in enumerate(words) if word in (b"you", b"tu")
    ]
    strong_hits = [
        position for position, weight in enumerate(max_weights) if weight >= 10
    ]
    gaps = [
        min(abs(hit - pronoun) for pronoun in pronouns)
        for hit in strong_hits
        if pronouns
    ]
    features += [
        len(pronouns) / n_words,
        sum(gap <= 5 for gap in gaps),
        1 / (1 + min(gaps)) if gaps else 0,
    ]
    features.append(
        len(re.findall("[A-Z]", text)) / max(1, len(re.findall("[A-Za-z]", text)))
    )
    patterns = (
        f"[{re.escape(string.punctuation)}]",
        "[!?]",
        "(?=[A-Za-z][013457@$*!][A-Za-z])",
        r"(?=([A-Za-z])\1\1)",
    )
    return features + [len(re.findall(pattern, text)) / n_words for pattern in patterns]


def reference_score(model, features):
    margin = 0
    for split_features, thresholds, leaf_values in zip(*model.trees):
        node = 0
        while node < len(split_features):
            node = 2 * node + (
                2 if features[split_features[node]] > thresholds[node] else 1
            )
        margin += leaf_values[node - len(split_features)]
    return float(np.interp(margin, *model.calibration))


def test_features_and_scores_match_reference_implementation(spark, model):
    texts = [
        "",
        "YOU 1d10t, z0rbl@ts!!! sooo f*ne é",
        f"you {make_toxic_text(7, 500)} fnarg you",
        make_toxic_text(8),
        make_prose(9, 60),
    ]
    features = [reference_features(text, model.lexicon) for text in texts]
    assert toxicity_features(
        [text.encode() for text in texts], model.lexicon
    ) == pytest.approx(np.array(features))
    scored_df = make_documents_df(spark, enumerate(texts)).select(
        "doc_id", model.score()
    )
    assert_rows_equal(
        scored_df, enumerate(reference_score(model, row) for row in features)
    )


def test_sampling_downweights_near_duplicates_but_ignores_shared_footer(spark):
    texts = [
        make_toxic_text(n, 30 + n % 90) if n % 5 == 0 else make_prose(n, 30 + n % 90)
        for n in range(400)
    ]
    texts += [f"{make_toxic_text('family', 400)} {n}" for n in range(100)]
    docs_df = make_documents_df(
        spark, enumerate(f"{text}\n{make_prose('footer', 300)}" for text in texts)
    )
    labels_df = table(
        spark, [(n, int(n % 5 == 0 or n >= 400)) for n in range(900)], LABEL_SCHEMA
    )
    examples_df = sample_training_examples(docs_df, labels_df, max_rows=500)
    assert_rows_equal(
        examples_df.select("doc_id", "weight"),
        [(n, 1.0 if n < 400 else 0.01) for n in range(500)],
    )
    assert examples_df.where("doc_id >= 400").select("fold").distinct().count() == 1


def test_lexicon_terms_are_selected_by_out_of_fold_rates(spark):
    rows = [
        (b"leaning" * (n % 8 < 4) + b" local" * (n % 4 == 0), 1, n % 4, 1.0)
        for n in range(80)
    ]
    rows += [(b"leaning" * (n < 60), 0, n % 4, 1.0) for n in range(1200)]
    lexicons = learn_lexicons(
        table(spark, rows, "text binary, label int, fold int, weight double")
    )
    in_lexicon = [
        (lexicon.weigh(Words([b"leaning local"]).hashes()) > 0).tolist()
        for lexicon in lexicons
    ]
    assert in_lexicon == [[True, False]] + [[True, True]] * 4


def test_learns_lexicon_despite_large_toxic_near_duplicate_group(model):
    assert (
        model.probabilities(
            [make_toxic_text(n).encode() for n in range(500, 600)]
        ).min()
        >= 0.7
    )
    assert (
        model.probabilities([make_prose(n, 80).encode() for n in range(600, 700)]).max()
        < 0.3
    )


def test_detects_toxicity_at_end_of_long_document(model):
    assert (
        model.probabilities([f"{make_prose(1, 60_000)} {' '.join(SLURS)}".encode()])[0]
        >= 0.7
    )


def test_edge_case_documents_score_as_non_toxic(spark, model):
    scored_df = make_documents_df(spark, edge_case_documents()).select(
        "doc_id", model.score().between(0, 0.3)
    )
    assert_rows_equal(
        scored_df, [(doc_id, True) for doc_id, _ in edge_case_documents()]
    )


@pytest.mark.parametrize(
    ("rows", "labels", "score"),
    [([], [], 0), ([(1, "a")], [], 0), ([(1, None)], [(1, 1)], 1)],
)
def test_fits_on_empty_or_minimal_training_data(spark, rows, labels, score):
    model = fit_toxicity_model(
        make_documents_df(spark, rows), table(spark, labels, LABEL_SCHEMA)
    )
    assert model.probabilities([b"any"]).tolist() == [score]


def test_query_is_accurate_on_held_out_data_without_label_leakage(spark, tmp_path):
    # At the smallest scale factor, two of the four languages have no toxic training examples.
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    scored_df = queries.toxicity_scores(spark, data_dir)
    held_out_df = scored_df.where("held_out").join(
        queries.read_table(spark, data_dir, "labels"), "doc_id"
    )
    assert held_out_df.selectExpr("avg(int(predicted = toxic))").first()[0] > 0.9
    assert held_out_df.where("toxic = 1").selectExpr("avg(predicted)").first()[0] > 0.75
    flipped_dir = with_held_out_labels_flipped(data_dir, tmp_path, "toxic", 3, 1)
    assert_rows_equal(
        queries.toxicity_scores(spark, flipped_dir), collect_rows(scored_df)
    )
