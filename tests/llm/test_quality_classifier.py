import math
import re
from collections import Counter

import pytest

from tests.helpers import assert_rows_equal, collect_rows, table
from tests.llm.corpus import (
    make_documents_df,
    make_low_quality_text,
    edge_case_documents,
    make_prose,
    with_held_out_labels_flipped,
)
from wayfold.llm import queries
from wayfold.llm.quality_classifier import (
    fit_quality_model,
    extract_quality_features,
    quality_features,
)


def make_trusted_ids_df(spark, ids):
    return table(spark, [(doc_id,) for doc_id in ids], "doc_id bigint")


@pytest.mark.parametrize("n_good", [400, 900])
def test_estimates_prior_and_detects_low_quality_without_negative_labels(spark, n_good):
    rows = [
        (n, make_prose(n, 60 + n % 200) if n < n_good else make_low_quality_text(n))
        for n in range(1000)
    ]
    features_df = extract_quality_features(make_documents_df(spark, rows))
    model = fit_quality_model(
        features_df, make_trusted_ids_df(spark, range(0, n_good, 2))
    )
    assert model.prior == pytest.approx(n_good / 1000, abs=0.04)
    scores = collect_rows(features_df.select("doc_id", model.score()))
    assert sum((score >= 0.3) == (doc_id < n_good) for doc_id, score in scores) >= 990


def test_features_are_independent_of_other_texts_in_batch():
    texts = [b"go go", b"go go go", b"", b"go"]
    assert quality_features(texts).tolist() == [
        pytest.approx(quality_features([text])[0]) for text in texts
    ]


def reference_features(text):
    text_bytes = (text or "").encode()
    words = re.findall(rb"[a-z0-9\x80-\xff]+", text_bytes.lower())
    n_words = max(1, len(words))
    n_bytes = max(1, len(text_bytes))
    trigrams = list(zip(words, words[1:], words[2:]))
    char_classes = (
        rb"a-z\x80-\xff",
        b"A-Z",
        b"0-9",
        b".,;:'\"()-",
        rb"!#$%&*+/<=>?@\[\\\]^_`{|}~",
        b" \t",
        b"\n",
    )
    return [
        math.log1p(len(words)),
        math.log1p(sum(map(len, words)) / n_words),
        sum(len(word) <= 3 for word in words) / n_words,
        math.log1p(len(set(words))) / math.log1p(n_words),
        sum(word == next_word for word, next_word in zip(words, words[1:])) / n_words,
        (len(trigrams) - len(set(trigrams))) / n_words,
        -sum(
            count / n_bytes * math.log(count / n_bytes)
            for count in Counter(text_bytes).values()
        ),
        *(
            len(re.findall(b"[%b]" % char_class, text_bytes)) / n_bytes
            for char_class in char_classes
        ),
    ]


def reference_score(model, features):
    standardized = [
        (value - center) / spread
        for value, center, spread in zip(features, model.center, model.spread)
    ]
    deviations = [
        1,
        *(math.log(max(1, sign * value)) for sign in (1, -1) for value in standardized),
    ]
    return (
        1 / (1 + math.exp(-math.sumprod(deviations, model.weights)))
        if features[0]
        else 0
    )


def test_features_and_scores_match_reference_implementation(spark):
    shared_affix_text = " ".join(
        f"abcdefgh{'x' * size}{n}stuvwxyz" for n in range(5) for size in (0, 7, 8, 30)
    )
    texts = [
        *(make_prose(n, 100) for n in range(60)),
        *map(make_low_quality_text, range(12)),
        shared_affix_text,
    ]
    texts += [text for _, text in edge_case_documents()]
    features_df = extract_quality_features(make_documents_df(spark, enumerate(texts)))
    model = fit_quality_model(features_df, make_trusted_ids_df(spark, range(40)))
    for doc_id, features, score in collect_rows(
        features_df.select("doc_id", "features", model.score())
    ):
        assert features == pytest.approx(reference_features(texts[doc_id]), abs=1e-5)
        assert score == pytest.approx(
            reference_score(model, reference_features(texts[doc_id])), abs=1e-3
        )


def test_scores_all_edge_case_documents(spark):
    rows = [(n, make_prose(n, 100)) for n in range(50)] + edge_case_documents()
    features_df = extract_quality_features(make_documents_df(spark, rows))
    model = fit_quality_model(
        features_df,
        make_trusted_ids_df(spark, [*range(30), 0, None, 9001, 9004, 12345]),
        max_rows=20,
    )
    assert_rows_equal(
        features_df.select("doc_id", model.score().between(0, 1)),
        [(doc_id, True) for doc_id, _ in rows],
    )
    assert (
        collect_rows(
            features_df.where("doc_id IN (9001, 9002, 9003)").select(model.score())
        )
        == [(0,)] * 3
    )


@pytest.mark.parametrize(
    ("rows", "expected"), [([], []), ([(1, "word"), (2, None)], [(1, 0.5), (2, 0.0)])]
)
def test_default_scores_without_training_labels(spark, rows, expected):
    features_df = extract_quality_features(make_documents_df(spark, rows))
    assert_rows_equal(
        features_df.select(
            "doc_id",
            fit_quality_model(features_df, make_trusted_ids_df(spark, [])).score(),
        ),
        expected,
    )


def test_query_is_accurate_on_held_out_set_without_label_leakage(
    spark, data_dir, tmp_path
):
    scored_df = queries.quality_scores(spark, data_dir)
    labeled_df = scored_df.where("held_out").join(
        queries.read_table(spark, data_dir, "labels"), "doc_id"
    )
    assert labeled_df.selectExpr("avg(int(predicted = quality))").first()[0] > 0.94
    flipped_data_dir = with_held_out_labels_flipped(data_dir, tmp_path, "quality", 5, 0)
    assert_rows_equal(
        queries.quality_scores(spark, flipped_data_dir), collect_rows(scored_df)
    )
