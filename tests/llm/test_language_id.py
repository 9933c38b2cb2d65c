import math
import zlib

import numpy as np
import pandas as pd
import pytest

from tests.helpers import assert_rows_equal, collect_rows
from tests.llm.corpus import make_documents_df, edge_case_documents, make_prose
from wayfold.llm import queries
from wayfold.llm.language_id import (
    ByteNetwork,
    fit_language_model,
    sample_training_windows,
)

LABELLED_SCHEMA = "doc_id bigint, text string, lang string"

# Synthetic languages. The first two have the same letter frequencies and differ only in letter order.
LANGUAGES = {
    "aa": ["tak", "mor", "lis"],
    "bb": ["kat", "rom", "sil"],
    "cc": ["да", "нет", "ми"],
}


def predict_languages(model, docs):
    return docs.select("doc_id", model.predict().alias("best")).select(
        "doc_id", "best.*"
    )


@pytest.fixture(scope="module")
def model(spark):
    doc_counts = {"aa": 900, "bb": 60, "cc": 5}
    rows = [
        (None, make_prose(n, 40, LANGUAGES[lang]), lang)
        for lang, count in doc_counts.items()
        for n in range(count)
    ]
    rows += [
        (1, None, "xx"),
        (2, "12 34", "yy"),
        (3, "unlabelled", None),
        *rows[:1] * 50,
    ]
    return fit_language_model(
        make_documents_df(spark, rows, LABELLED_SCHEMA), docs_per_language=100
    )


def test_cross_entropy_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    network = ByteNetwork(
        *(param.astype(float) for param in ByteNetwork.random(3, rng))
    )
    windows = rng.integers(256, size=(6, 64))
    labels = rng.integers(3, size=6)

    def loss():
        return -np.log(network.probabilities(windows)[np.arange(6), labels]).mean()

    for param, gradient in zip(network, network.gradients(windows, labels)):
        initial_loss = loss()
        direction = rng.normal(size=param.shape) * (gradient != 0)
        param += 1e-8 * direction
        assert (loss() - initial_loss) / 1e-8 == pytest.approx(
            (gradient * direction).sum(), abs=1e-4
        )


def reference_prediction(model, text):
    """Run the forward pass in pure Python, applying every filter at every position of every window."""
    embedding, filters, filter_bias, output, output_bias = (
        param.tolist() for param in model.network
    )
    data, scores = text.encode().lower(), [0.0] * len(model.languages)
    for window in (data[start : start + 64] for start in range(0, len(data), 64)):
        inputs = [
            value for byte in window.ljust(68, b"\0") for value in embedding[byte]
        ]
        patches = [inputs[8 * position : 8 * position + 40] for position in range(64)]
        max_activations = [
            max(math.sumprod(patch, kernel) for patch in patches)
            for kernel in zip(*filters)
        ]
        pooled = [
            max(0, activation + bias)
            for activation, bias in zip(max_activations, filter_bias)
        ]
        exp_logits = [
            math.exp(math.sumprod(pooled, column) + bias)
            for column, bias in zip(zip(*output), output_bias)
        ]
        scores = [
            score + len(window) * value / sum(exp_logits)
            for score, value in zip(scores, exp_logits)
        ]
    return model.languages[scores.index(max(scores))], max(scores) / len(data)


def test_predictions_match_reference_implementation(spark, model):
    texts = [
        "t",
        "Tak " * 16,
        make_prose(1, 30, LANGUAGES["cc"]) + make_prose(2, 30, LANGUAGES["bb"]),
        make_prose(3, 25),
    ]
    predictions = predict_languages(
        model, make_documents_df(spark, enumerate(texts))
    ).collect()
    assert len(predictions) == len(texts)
    for doc_id, lang, score in predictions:
        assert reference_prediction(model, texts[doc_id]) == (
            lang,
            pytest.approx(score, abs=1e-4),
        )


def test_ties_resolve_to_first_language(spark, model):
    tied_network = model.network._replace(
        output=0 * model.network.output, output_bias=np.log([0.2, 0.4, 0.4])
    )
    predictions = predict_languages(
        model._replace(network=tied_network),
        make_documents_df(spark, [(1, make_prose(1, 50))]),
    )
    assert collect_rows(predictions) == [(1, "bb", pytest.approx(0.4))]


def test_duplicates_do_not_skew_training_sample(spark):
    rows = [
        (n, make_prose(n, 40, LANGUAGES[lang]), lang)
        for lang, count in [("aa", 300), ("cc", 20)]
        for n in range(count)
    ]
    distinct = make_documents_df(spark, rows, LABELLED_SCHEMA).select("text", "lang")
    duplicates = (
        distinct.where(distinct.text == rows[-1][1])
        .selectExpr("*", "explode(sequence(1, 200000))")
        .drop("col")
    )
    windows = collect_rows(sample_training_windows(distinct, 100, 2000))
    assert_rows_equal(
        sample_training_windows(distinct.union(duplicates), 100, 2000), windows
    )
    for _, text, _ in rows[300:]:
        assert ("cc", text.encode()[:64]) in windows and (
            "cc",
            text.encode()[-64:],
        ) in windows
    assert (
        sum(("aa", text.encode()[:64]) in windows for _, text, _ in rows) == 100
        and len(windows) <= 2000
    )


def test_samples_every_language_at_high_cardinality(spark):
    docs = spark.range(6000).selectExpr(
        "repeat('word ' || id, 40) AS text", "id % 1500 AS lang"
    )
    assert sorted(
        int(lang) for lang, _ in collect_rows(sample_training_windows(docs, 2000, 3000))
    ) == sorted([*range(1500)] * 2)
    with pytest.raises(ValueError, match="number of languages"):
        sample_training_windows(docs, 2000, 1499)


def test_learns_rare_languages_and_letter_order(spark, model):
    rows = [
        (n, make_prose(-n, 12, LANGUAGES[lang]), lang)
        for n, lang in enumerate([*LANGUAGES] * 20, 1000)
    ]
    predictions = predict_languages(
        model, make_documents_df(spark, [row[:2] for row in rows])
    )
    assert model.languages == list(LANGUAGES)
    assert_rows_equal(predictions.drop("score"), [(n, lang) for n, _, lang in rows])


def test_prediction_uses_full_text_not_just_prefix(spark, model):
    mixed_text = make_prose(1, 20_000, LANGUAGES["aa"]) + make_prose(
        2, 40_000, LANGUAGES["bb"]
    )
    assert collect_rows(
        predict_languages(model, make_documents_df(spark, [(1, mixed_text)]))
    ) == [(1, "bb", pytest.approx(2 / 3, abs=0.03))]


def test_only_documents_without_letters_are_undetermined(spark, model):
    rows = [*edge_case_documents(), (1, "12, 34! 😀"), (2, "漢")]
    actual = predict_languages(model, make_documents_df(spark, rows)).selectExpr(
        "doc_id", "lang = 'und'", "score BETWEEN 0 AND 1"
    )
    assert_rows_equal(
        actual,
        [
            (doc_id, not any(map(str.isalpha, text or "")), True)
            for doc_id, text in rows
        ],
    )


@pytest.mark.parametrize(
    ("rows", "expected"), [([], ("und", 0.0)), ([(1, "only", "en")], ("en", 1.0))]
)
def test_handles_empty_or_single_row_training_set(spark, rows, expected):
    model = fit_language_model(make_documents_df(spark, rows, LABELLED_SCHEMA))
    assert collect_rows(
        predict_languages(model, make_documents_df(spark, [(7, "text")]))
    ) == [(7, *expected)]


def test_query_is_accurate_on_held_out_data_without_label_leakage(
    spark, data_dir, tmp_path
):
    docs = queries.read_table(spark, data_dir, "documents")
    predictions = queries.language_predictions(spark, data_dir)
    rows = collect_rows(
        predictions.join(docs, "doc_id")
        .dropna()
        .select("doc_id", "held_out", "lang_pred", "lang")
    )
    assert all(
        held_out == (zlib.crc32(str(doc_id).encode()) % 3 == 1)
        for doc_id, held_out, *_ in rows
    )
    assert (
        np.mean(
            [predicted == lang for _, held_out, predicted, lang in rows if held_out]
        )
        > 0.97
    )

    mislabelled = pd.read_parquet(f"{data_dir}/documents.parquet")
    mislabelled.loc[
        mislabelled["doc_id"].map(
            lambda doc_id: zlib.crc32(str(doc_id).encode()) % 3 == 1
        ),
        "lang",
    ] = "xx"
    mislabelled.to_parquet(tmp_path / "documents.parquet")
    expected = {
        row[0]: (*row[1:3], pytest.approx(row[3], abs=1e-5))
        for row in collect_rows(predictions)
    }
    assert {
        row[0]: row[1:]
        for row in collect_rows(queries.language_predictions(spark, str(tmp_path)))
    } == expected
