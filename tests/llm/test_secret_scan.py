"""Tests for secret scanning. All credentials are fake."""

import base64
import hashlib
import itertools
import json
import random
import re
import sysconfig
import tracemalloc
from pathlib import Path

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.helpers import assert_rows_equal, run_duckdb_query, collect_rows
from tests.llm.corpus import make_documents_df, edge_case_documents, make_prose
from tests.llm.credentials import make_fake_credential
from wayfold.llm import queries
from wayfold.llm.crf import ChainCrf, Lattice, Message
from wayfold.llm.secret_examples import generate_training_texts
from wayfold.llm.secret_scan import (
    REDACTED,
    find_pattern_spans,
    fit_secret_scanner,
    train_scanner,
)

ASSIGNMENT_PATTERN = r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
BASELINE_RULES = [
    ("assign", re.compile(ASSIGNMENT_PATTERN, re.I | re.A), 2, 12),
    ("access", re.compile("AKIA[A-Z0-9]+"), 0, 18),
]
BASELINE_RULES.append(("hex", re.compile("[0-9a-f]+"), 0, 16))

PATTERN_TEST_TEXTS = [
    '😀 é token = "00112233445566778899aabbccddeeff" and AKIAMADEUPFORTESTS1',
    "PASSWORD: elevenchars, ApiKey='twelve_chars'",
    "secret=token : not_reached_by_leftmost",
    "paſſword=not_ascii_case_folding AKIATOOSHORT12345 0123456789abcde",
]
SECRETS_WITHOUT_PATTERN = {
    "Authorization: Bearer {}": "Zk3Qx9LmT2vB8nRw5YcD7hJs1PfA6gUe",
    "use postgres://reader:{}@db.example.net/shop now": "h7Kq2LmZx9Tb",
    "oops I pasted {} here": "demo_9fQ2xLk7Vb3NzT8mWc1RyH5sJd4PaG6e",
    "the password is {} until Monday": "Marmalade2041",
}


def brute_force_secret_spans(text, whole_matches=False):
    spans = [
        {
            "kind": kind,
            "start": match.start(0 if whole_matches else group),
            "end": match.end(group),
        }
        for kind, pattern, group, min_length in BASELINE_RULES
        for match in pattern.finditer(text or "")
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span["start"])


def path_score(emissions, transitions, tags):
    return (
        emissions[np.arange(len(tags)), tags].sum()
        + transitions[tags[:-1], tags[1:]].sum()
    )


@pytest.fixture(scope="module")
def scanner():
    return train_scanner([make_prose(seed, 40).encode() for seed in range(300)])


@pytest.fixture(scope="module")
def source_files():
    """Load Python standard library modules as real source code that is not in the training data."""
    return [
        path.read_bytes()
        for path in sorted(Path(sysconfig.get_path("stdlib")).glob("*.py"))
    ]


@pytest.mark.parametrize("block_size", [1, 3, 7])
@pytest.mark.parametrize("length", range(1, 8))
def test_blockwise_decoding_matches_brute_force(length, block_size):
    rng = np.random.default_rng(length)
    emissions = rng.normal(size=(length, 3))
    transitions = 2 * rng.normal(size=(3, 3))
    paths = np.array(list(itertools.product(range(3), repeat=length)))
    weights = np.exp(
        [
            transitions[0, tags[0]] + path_score(emissions, transitions, tags)
            for tags in paths
        ]
    )

    blocks = [
        Lattice(emissions[start : start + block_size], transitions)
        for start in range(0, length, block_size)
    ]
    backward_messages = [Message.indifferent(3)]
    forward_message = Message.certain(0, 3)
    decoded = []
    for block in blocks[:0:-1]:
        backward_messages.append(block.message_back(backward_messages[-1]))
    for block in blocks:
        *results, forward_message = block.decode(
            forward_message, backward_messages.pop()
        )
        decoded.append(results)
    tags, marginals = map(np.concatenate, zip(*decoded))
    assert tags.tolist() == paths[weights.argmax()].tolist()
    assert marginals == pytest.approx(
        np.average(np.eye(3)[paths], axis=0, weights=weights)
    )


def test_loss_gradient_matches_finite_differences():
    rng = np.random.default_rng(0)
    model = ChainCrf(*rng.normal(size=(2, 3, 3)))
    features = rng.integers(3, size=(2, 4))
    tags = [0, 1, 2, 2]

    def compute_loss():
        emissions = model.emissions(features)
        scores = [
            path_score(emissions, model.transitions, path)
            for path in itertools.product(range(3), repeat=4)
        ]
        return np.logaddexp.reduce(scores) - path_score(
            emissions, model.transitions, tags
        )

    for params, gradients in zip(
        model, model.gradients(features[:, :, None], np.array(tags)[:, None])
    ):
        for index in np.ndindex(3, 3):
            base_loss = compute_loss()
            params[index] += 1e-7
            assert (compute_loss() - base_loss) / 1e-7 == pytest.approx(
                gradients[index], abs=1e-4
            )


@settings(database=None, deadline=None)
@given(
    st.lists(
        st.sampled_from(
            [
                "Token",
                "api_key",
                "=",
                ":",
                " ",
                "'",
                "\n",
                "AKIA",
                "0123456",
                "abcdef",
                "Z",
            ]
        )
    )
)
def test_pattern_spans_match_brute_force(parts):
    (spans,) = find_pattern_spans(["".join(parts).encode()])
    assert sorted(
        (span._asdict() for span in spans), key=lambda span: span["start"]
    ) == brute_force_secret_spans("".join(parts))


def test_tagger_detects_secrets_missed_by_patterns(scanner):
    for template, secret in SECRETS_WITHOUT_PATTERN.items():
        text = f"{make_prose(1, 200)} {template.format(secret)} {make_prose(2, 200)}"
        assert scanner.scan([text.encode()]) == [
            [("tagged", text.index(secret), text.index(secret) + len(secret))]
        ]


def test_tagger_ignores_benign_text(scanner):
    texts = [make_prose(seed, 300) for seed in range(500, 700)]
    texts += [
        "Call +1 (555) 555-0100 or jo.81@mail7.example.com, host 10.20.30.40.",
        "The password is required.",
    ]
    texts += [
        "See https://docs.example.com/en/7817.html for getUserAccountName2 in version 3.11.4."
    ]
    texts += [f"token = {REDACTED}"]
    assert not any(scanner.scan([text.encode() for text in texts]))


def test_tagger_ignores_plain_words_regardless_of_confidence(scanner):
    biased_scanner = scanner._replace(
        tagger=scanner.tagger._replace(weights=scanner.tagger.weights + [0, 3, 3])
    )
    text = "Thorlysh STRENGTHS!! größtenteils ---------- Thorlysh77".encode()
    assert [text[span.start : span.end] for span in biased_scanner.tag([text])[0]] == [
        b"Thorlysh77"
    ]


def test_unseen_examples_are_tagged_accurately(scanner):
    examples = list(
        generate_training_texts(
            [make_prose(seed, 30) for seed in range(900, 950)], 1000, seed=99
        )
    )
    texts = ["".join(part for part, _ in parts) for parts in examples]
    expected = {
        (row, part)
        for row, parts in enumerate(examples)
        for part, is_secret in parts
        if is_secret
    }
    predictions = scanner.tag([text.encode() for text in texts])
    detected = {
        (row, texts[row][span.start : span.end])
        for row, spans in enumerate(predictions)
        for span in spans
    }
    assert len(expected & detected) > 0.95 * max(len(expected), len(detected))


def test_low_false_positive_rate_on_real_source_files(scanner, source_files):
    assert len(source_files) > 100
    assert sum(bool(scanner.tag([source])[0]) for source in source_files) <= 0.02 * len(
        source_files
    )


def test_detects_exact_spans_of_credentials_injected_into_source_files(
    scanner, source_files
):
    injected, detected = set(), set()
    for seed, source in enumerate(source_files * 2):
        lines, (template, secret) = source.split(b"\n")[:300], make_fake_credential(
            seed
        )
        lines.insert(
            random.Random(seed).randrange(len(lines)),
            template.replace("{}", secret).encode(),
        )
        text = b"\n".join(lines)
        injected.add((seed, secret.encode()))
        detected |= {
            (seed, text[span.start : span.end]) for span in scanner.tag([text])[0]
        }
    assert len(injected & detected) >= 0.9 * len(injected) and len(
        injected & detected
    ) >= 0.97 * len(detected)


def test_raising_confidence_threshold_only_removes_spans(scanner):
    texts = [
        "".join(part for part, _ in parts).encode()
        for parts in generate_training_texts([], 600, seed=5)
    ]
    results = (
        scanner._replace(min_confidence=threshold).tag(texts)
        for threshold in (0, 0.8, 0.999)
    )
    all_spans, medium_conf, high_conf = (
        {(row, span) for row, spans in enumerate(result) for span in spans}
        for result in results
    )
    assert all_spans > medium_conf > high_conf > set()


@pytest.mark.parametrize("block_bytes", [997, 20_000])
def test_spans_are_independent_of_block_size(scanner, block_bytes):
    examples = [
        "".join(part for part, _ in parts).encode()
        for parts in generate_training_texts([make_prose(1, 30)], 200, seed=7)
    ]
    base64_blob = base64.b64encode(random.Random(0).randbytes(9000))
    long_word = re.sub(b"[+/]", b"", base64_blob)
    text = b"".join(
        [
            b" " * 3000,
            *examples[:99],
            b"key: ",
            long_word,
            b"\n",
            *examples[99:],
            base64_blob,
        ]
    )
    expected = scanner._replace(block_bytes=len(text)).tag([text])
    assert (
        len(expected[0]) > 100
        and sum(span.end - span.start > 10_000 for span in expected[0]) == 2
    )
    assert scanner._replace(block_bytes=block_bytes).tag([b"before", text, b""]) == [
        [],
        *expected,
        [],
    ]


def test_long_text_peak_memory_does_not_scale_with_token_count(scanner):
    secret = SECRETS_WITHOUT_PATTERN["Authorization: Bearer {}"]
    records = [{"id": n, "tags": ["a", n % 7], "username": "x"} for n in range(90_000)]
    text = json.dumps([*records, {"signingKey": secret}]).encode()
    tracemalloc.start()
    (spans,), peak_bytes = scanner.scan([text]), tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert [text[span.start : span.end].decode() for span in spans] == [secret]
    assert peak_bytes < 30e6 + 3 * len(text)


def test_edge_case_documents_retain_all_pattern_spans(spark):
    rows = [
        *enumerate(PATTERN_TEST_TEXTS),
        *edge_case_documents(),
        (99, f"{make_prose(3, 60_000)} {PATTERN_TEST_TEXTS[0]}"),
    ]
    docs_df = make_documents_df(spark, rows)
    spans_df = docs_df.select(
        "doc_id", fit_secret_scanner(docs_df).spans().alias("spans")
    )
    pattern_spans_df = spans_df.selectExpr(
        "doc_id", "filter(spans, span -> span.kind != 'tagged')"
    )
    assert_rows_equal(
        pattern_spans_df,
        [(doc_id, brute_force_secret_spans(text)) for doc_id, text in rows],
    )


def test_redaction_replaces_only_secrets(spark, scanner):
    docs_df = make_documents_df(
        spark, enumerate([PATTERN_TEST_TEXTS[0], None, "", make_prose(4, 50)])
    )
    expected = [
        f'😀 é token = "{REDACTED}" and {REDACTED}',
        None,
        "",
        make_prose(4, 50),
    ]
    assert_rows_equal(docs_df.select("doc_id", scanner.redacted()), enumerate(expected))


def test_empty_input(spark):
    docs_df = make_documents_df(spark, [])
    assert collect_rows(docs_df.select(fit_secret_scanner(docs_df).spans())) == []


def test_query_includes_span_detected_only_by_tagger(spark, tmp_path):
    template, secret = next(iter(SECRETS_WITHOUT_PATTERN.items()))
    text = f"{PATTERN_TEST_TEXTS[0]}\n{template.format(secret)}"
    make_documents_df(spark, [(1, text)]).write.parquet(f"{tmp_path}/documents.parquet")
    pattern_spans = ",".join(
        "{kind}:{start}:{end}".format(**span)
        for span in brute_force_secret_spans(text, whole_matches=True)
    )
    digest = hashlib.sha256(pattern_spans.encode()).hexdigest()
    spans = f"{pattern_spans},tagged:{text.index(secret)}:{len(text)}"
    assert_rows_equal(
        queries.secret_scan(spark, str(tmp_path)), [(1, 1, 1, 1, digest, spans)]
    )


def test_query_matches_brute_force(spark, data_dir):
    expected = []
    for doc_id, text in run_duckdb_query(
        data_dir, "SELECT doc_id, text FROM documents"
    )[1]:
        spans_csv = ",".join(
            "{kind}:{start}:{end}".format(**span)
            for span in brute_force_secret_spans(text, whole_matches=True)
        )
        counts = (spans_csv.count(kind) for kind, *_ in BASELINE_RULES)
        expected.append(
            (doc_id, *counts, hashlib.sha256(spans_csv.encode()).hexdigest(), spans_csv)
        )
    assert_rows_equal(queries.secret_scan(spark, data_dir), expected)


def test_query_includes_key_name_in_assignment_span(spark, tmp_path):
    texts = ['é Token = "0123456789abcdef"', "password = elevenchars", None]
    make_documents_df(spark, enumerate(texts)).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    digest, empty_digest = (
        hashlib.sha256(spans_csv).hexdigest()
        for spans_csv in (b"assign:2:27,hex:11:27", b"")
    )
    expected = [
        (0, 1, 0, 1, digest),
        (1, 0, 0, 0, empty_digest),
        (2, 0, 0, 0, empty_digest),
    ]
    assert_rows_equal(queries.secret_scan(spark, str(tmp_path)).drop("spans"), expected)
