"""Credential detection and redaction.

Three regular expressions produce the *pattern* spans. A conditional random field (CRF) assigns each token a
BIO (begin, inside, outside) tag and adds the secrets that the patterns miss: bearer tokens, passwords in
connection strings and bare keys. It never removes a pattern span.

Redaction is destructive, so the tagger favours precision. It is trained on hard negatives (source code that
resembles credentials), and a span on the Viterbi path is accepted only if its marginal probability is also high.
"""

import re
from collections.abc import Iterator
from itertools import accumulate, groupby, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wayfold.llm.batches import text_udf
from wayfold.llm.crf import ChainCrf, Lattice, Message, fit_crf
from wayfold.llm.secret_examples import LabelledParts, generate_training_texts
from wayfold.llm.secret_tokens import MIN_SECRET_BYTES, N_FEATURES, Stream, Tokens
from wayfold.llm.training import bounded_sample

# Maps each span kind to (regex, minimum secret length in characters). The last capture group is the secret.
BASE_PATTERNS = {
    "assign": (
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        12,
    ),
    "access": (r"(AKIA[A-Z0-9]+)", 18),
    "hex": (r"([0-9a-f]{16,})", 16),
}
TAGGED = "tagged"
REDACTED = "[SECRET]"

_KINDS = [*BASE_PATTERNS, TAGGED]
_N_TAGS = 3
_OUTSIDE, _BEGIN, _INSIDE = range(_N_TAGS)
_EXAMPLES_PER_STEP = 15
# Unusual context can give an ordinary word a high score, even though none is labelled as a secret in training.
_PLAIN_WORD = re.compile(rb"\W*+(?:[A-Z]?[a-z\x80-\xff]*+|[A-Z\x80-\xff]*+)\W*+")


class Span(NamedTuple):
    kind: str
    start: int
    end: int


class SecretScanner(NamedTuple):
    """Scans each text for secrets independently, ignoring ids and other columns.

    A tagged span is kept if its mean per-byte secret probability is at least ``min_confidence`` and it is not a plain
    word. Very long texts are decoded in blocks of ``block_bytes``, which limits memory use to a few copies of the text.
    """

    tagger: ChainCrf
    min_confidence: float = 0.8
    block_bytes: int = 2**17

    def spans(self, text: Column | str = "text", whole_matches: bool = False) -> Column:
        """Return the ``kind``, ``start`` and exclusive ``end`` of every secret, with code point offsets.

        Spans are sorted by start, then by kind: assign, access, hex, tagged. Spans of different kinds may
        overlap. Null and empty texts have no spans. For ``whole_matches``, see :func:`find_pattern_spans`.
        """

        def find_spans(texts: list[bytes]) -> list[list[Span]]:
            return [
                _to_code_point_spans(text, spans)
                for text, spans in zip(texts, self.scan(texts, whole_matches))
            ]

        return text_udf(
            find_spans, "array<struct<kind: string, start: long, end: long>>", text
        )

    def redacted(self, text: Column | str = "text") -> Column:
        """Replace each run of overlapping spans with ``REDACTED``. Nulls and texts without secrets are unchanged."""

        def redact(texts: list[bytes]) -> list[bytes]:
            split_texts = map(_split_by_spans, texts, self.scan(texts))
            return [
                b"".join(
                    REDACTED.encode() if is_secret else part
                    for part, is_secret in parts
                )
                for parts in split_texts
            ]

        return F.when(
            F.isnotnull(text), text_udf(redact, "binary", text).cast("string")
        )

    def scan(self, texts: list[bytes], whole_matches: bool = False) -> list[list[Span]]:
        """Return each text's pattern spans, plus any tagged spans not contained in one, with byte offsets."""
        spans_by_text = find_pattern_spans(texts, whole_matches)
        for spans, tagged_spans in zip(spans_by_text, self.tag(texts)):
            spans += list(_drop_contained_spans(tagged_spans, spans))
            spans.sort(key=lambda span: (span.start, _KINDS.index(span.kind)))
        return spans_by_text

    def tag(self, texts: list[bytes]) -> list[list[Span]]:
        """Return the byte spans found by the CRF alone. They never contain whitespace, quotes or brackets."""
        spans_by_text = []
        for is_long, group in groupby(texts, lambda text: len(text) > self.block_bytes):
            # Short texts share one block and each long text has its own stream, so splits never depend on other texts.
            for stream in map(
                Stream, ([text] for text in group) if is_long else [list(group)]
            ):
                spans_by_text += self._tag_stream(
                    stream, self.block_bytes if is_long else len(stream.data)
                )
        return spans_by_text

    def _tag_stream(self, stream: Stream, block_bytes: int) -> list[list[Span]]:
        candidates = []
        spans_by_text = [[] for _ in stream.text_starts]
        for is_continuation, start, end, prob_sum in self._decode(stream, block_bytes):
            if is_continuation and candidates and candidates[-1][1] == start:
                start, _, prev_prob_sum = candidates.pop()
                prob_sum += prev_prob_sum
            candidates.append((start, end, prob_sum))
        for start, end, prob_sum in candidates:
            could_be_secret = (
                end - start >= MIN_SECRET_BYTES
                and not _PLAIN_WORD.fullmatch(stream.data, start, end)
            )
            if could_be_secret and prob_sum >= self.min_confidence * (end - start):
                text_idx = stream.text_starts.searchsorted(start, "right") - 1
                spans_by_text[text_idx].append(
                    Span(
                        TAGGED,
                        *(
                            pos - int(stream.text_starts[text_idx])
                            for pos in (start, end)
                        ),
                    )
                )
        return spans_by_text

    def _decode(
        self, stream: Stream, block_bytes: int
    ) -> Iterator[tuple[bool, int, int, float]]:
        """Yield each block's candidate spans as (starts with an inside tag, start, end, expected secret bytes)."""

        def iter_lattices(block_starts: range) -> Iterator[tuple[int, Tokens, Lattice]]:
            for block_start in block_starts:
                if len(
                    (
                        tokens := stream.tokens(block_start, block_start + block_bytes)
                    ).starts
                ):
                    emissions = self.tagger.emissions(tokens.features)
                    emissions[~tokens.eligible, _BEGIN:] = -np.inf
                    yield block_start, tokens, Lattice(
                        emissions, self.tagger.transitions
                    )

        block_starts = range(0, len(stream.data), block_bytes)
        backward_messages = [Message.indifferent(_N_TAGS)]
        for _, _, lattice in iter_lattices(block_starts[:0:-1]):
            backward_messages.append(lattice.message_back(backward_messages[-1]))
        forward_message = Message.certain(_OUTSIDE, _N_TAGS)
        for block_start, tokens, lattice in iter_lattices(block_starts):
            if block_start:
                backward_messages.pop()
            tags, marginals, forward_message = lattice.decode(
                forward_message, backward_messages[-1]
            )
            secret_idx = np.flatnonzero(tags != _OUTSIDE)
            starts = tokens.starts[secret_idx]
            ends = tokens.ends[secret_idx]
            is_inside = tags[secret_idx] == _INSIDE
            cum_probs = np.append(
                0, np.cumsum((ends - starts) * (1 - marginals[secret_idx, _OUTSIDE]))
            )
            first_tokens = np.flatnonzero(~is_inside | (starts != np.roll(ends, 1)))
            for first, stop in pairwise([*first_tokens.tolist(), len(secret_idx)]):
                yield is_inside[first], int(starts[first]), int(
                    ends[stop - 1]
                ), cum_probs[stop] - cum_probs[first]


def fit_secret_scanner(
    docs: DataFrame,
    max_passages: int = 4000,
    passage_chars: int = 300,
    n_examples: int = 9000,
    seed: int = 0,
) -> SecretScanner:
    """Train the tagger on ``n_examples`` synthetic texts, using a corpus sample as background text.

    The sample takes ``passage_chars`` characters at a hash-based offset from each of up to ``max_passages`` texts.
    Null texts and other columns are ignored, and passages are deduplicated. If there is no text, as in an empty
    table, the tagger is trained on synthetic examples only.
    """
    start = 1 + F.pmod(
        F.xxhash64("text"), F.greatest(F.length("text") - passage_chars, F.lit(1))
    ).cast("int")
    sample_df = bounded_sample(docs.select("text").dropna(), max_passages)
    passages = {
        row[0].encode()
        for row in sample_df.select(F.substring("text", start, passage_chars)).collect()
    }
    return train_scanner(sorted(passages), n_examples, seed)


def train_scanner(
    passages: list[bytes], n_examples: int = 9000, seed: int = 0
) -> SecretScanner:
    """Train on synthetic statements mixed with ``passages``, which serve as corpus-specific negative examples.

    Real credentials in the passages must not be learned as negatives, so non-hex pattern matches are removed first,
    along with high-confidence spans from a bootstrap tagger trained on synthetic text only.
    """
    bootstrap_scanner = _train([], n_examples // 3, seed)._replace(min_confidence=0.95)
    secret_spans = (
        [span for span in spans if span.kind != "hex"]
        for spans in bootstrap_scanner.scan(passages)
    )
    background = [
        b" ".join(part for part, is_secret in parts if not is_secret)
        for parts in map(_split_by_spans, passages, secret_spans)
    ]
    return _train([passage.decode() for passage in background], n_examples, seed)


def _train(background: list[str], n_examples: int, seed: int) -> SecretScanner:
    examples = list(generate_training_texts(background, n_examples, seed))
    stream = Stream(["".join(part for part, _ in parts).encode() for parts in examples])
    tokens = stream.tokens(0, len(stream.data))
    tags = _ground_truth_tags(tokens, stream.text_starts, examples) * tokens.eligible
    model = fit_crf(
        np.array(tokens.features, np.int32),
        tags,
        N_FEATURES,
        n_examples // _EXAMPLES_PER_STEP,
        seed,
    )
    # Make scores relative to the outside tag. Decoded paths are unchanged, and sums stay small even on long texts.
    weights = model.weights - model.weights[:, :1]
    transitions = model.transitions - model.transitions[0, 0]
    return SecretScanner(ChainCrf(weights, transitions))


def find_pattern_spans(
    texts: list[bytes], whole_matches: bool = False
) -> list[list[Span]]:
    """Return byte spans for each pattern's leftmost non-overlapping matches that meet its minimum secret length.

    By default a span covers only the secret, which is what redaction removes. With ``whole_matches`` it covers the
    full match, so an assignment's span starts at the key name.
    """
    spans_by_text = [[] for _ in texts]
    text_array = pa.array(texts, pa.binary())
    for kind, (pattern, min_length) in BASE_PATTERNS.items():
        for text_idx in pc.indices_nonzero(
            pc.match_substring_regex(text_array, pattern)
        ).to_pylist():
            for match in re.finditer(pattern.encode(), texts[text_idx]):
                start, end = match.span(match.lastindex)
                if end - start >= min_length:
                    spans_by_text[text_idx].append(
                        Span(kind, match.start() if whole_matches else start, end)
                    )
    return spans_by_text


def _ground_truth_tags(
    tokens: Tokens, text_starts: np.ndarray, examples: list[LabelledParts]
) -> np.ndarray:
    tags = np.full(len(tokens.starts), _OUTSIDE)
    for text_start, parts in zip(text_starts, examples):
        bounds = accumulate(
            (len(part.encode()) for part, _ in parts), initial=text_start
        )
        for (first, stop), (_, is_secret) in zip(
            pairwise(np.searchsorted(tokens.starts, list(bounds))), parts
        ):
            if is_secret and first < stop:
                tags[first], tags[first + 1 : stop] = _BEGIN, _INSIDE
    return tags


def _drop_contained_spans(spans: list[Span], other_spans: list[Span]) -> Iterator[Span]:
    """Yield the ``spans`` not contained in any of ``other_spans``. ``spans`` must be sorted by start."""
    pending = sorted(other_spans, key=lambda other: -other.start)
    max_end = 0
    for span in spans:
        while pending and pending[-1].start <= span.start:
            max_end = max(max_end, pending.pop().end)
        if span.end > max_end:
            yield span


def _split_by_spans(text: bytes, spans: list[Span]) -> list[tuple[bytes, bool]]:
    """Split the text into alternating ``(part, is_secret)`` pairs, merging overlapping or adjacent spans."""
    bounds = [0]
    for _, start, end in sorted(spans, key=lambda span: span.start):
        if len(bounds) > 1 and start <= bounds[-1]:
            bounds[-1] = max(bounds[-1], end)
        else:
            bounds += [start, end]
    return [
        (text[low:high], i % 2 == 1)
        for i, (low, high) in enumerate(pairwise([*bounds, len(text)]))
    ]


def _to_code_point_spans(text: bytes, spans: list[Span]) -> list[Span]:
    if not spans:
        return spans
    continuation_offsets = np.flatnonzero(np.frombuffer(text, np.uint8) & 0xC0 == 0x80)
    return [
        Span(
            kind, *(pos - int(continuation_offsets.searchsorted(pos)) for pos in bounds)
        )
        for kind, *bounds in spans
    ]
