"""Tokenization and feature extraction for the secret tagger.

A token is an alphanumeric run, any other single visible character, or a line break. Tokens joined by the
punctuation used inside keys form a *chunk*, such as a complete base64 string or a dotted name.

A token is *eligible* if it is part of a contiguous run long enough to be a secret. Ineligible tokens have the
outside tag on every path, so only the first of several consecutive ineligible tokens is emitted.
"""

import re
import string
from typing import NamedTuple

import numpy as np

from wayfold.llm.arrays import (
    LOW_BYTE_MASKS,
    sliding_uint64,
    hash_columns,
    sizes_to_offsets,
)
from wayfold.llm.words import ALPHANUMERIC, Vocabulary, Words, byte_set

MIN_SECRET_BYTES = 8

# Cue words that indicate a credential, a possible credential and a benign identifier, respectively.
STRONG_CUES = (
    "apikey bearer credential credentials passphrase passwd password pwd secret".split()
)
WEAK_CUES = "auth authorization basic key pass token".split()
BENIGN_CUES = "build checksum commit digest etag hash id md5 order revision sha1 sha256 uuid version".split()
_LINK_WORDS = "b is r to was".split()
_STRONG, _WEAK, _HARMLESS, _LINK = range(1, 5)
_CUE_LISTS = STRONG_CUES, WEAK_CUES, BENIGN_CUES, _LINK_WORDS
_CUE_KINDS = np.repeat([_STRONG, _WEAK, _HARMLESS, _LINK], list(map(len, _CUE_LISTS)))

_LOWER = 1
_UPPER = 2
_DIGIT = 4
_BEYOND_HEX = 8
_NON_ASCII = 16
_CHAR_CLASS_MASK = _LOWER | _UPPER | _DIGIT
_BYTE_FLAGS = (
    _LOWER * byte_set(string.ascii_lowercase)
    + _UPPER * byte_set(string.ascii_uppercase)
    + _DIGIT * byte_set(string.digits)
    + _BEYOND_HEX * (byte_set(string.ascii_letters) & ~byte_set(string.hexdigits))
    + _NON_ASCII * byte_set("", non_ascii=True)
).astype(np.uint8)
_SYMBOLS = ~(ALPHANUMERIC | byte_set(" \t\v\f\r"))
_IN_CHUNKS, _IN_SECRETS = ALPHANUMERIC | byte_set("+/_.-"), ALPHANUMERIC | byte_set(
    "+/_.-=!#$%&*?@^~"
)
_LINK_SIGNS = byte_set("=:>]\"'`")
_VOWELS = byte_set("aeiouAEIOU")
# Kinds of character that can be adjacent to a chunk. Unlisted characters share one extra kind; whitespace is kind 0.
_ADJACENT_CHARS = ["\"'`", ":", "@", "=", "([", "\\%$&#?", ",;)]}", "\n"]
_QUOTE, _COLON, _AT = 1, 2, 3
_ADJACENT_CHAR_KINDS = np.select(
    [byte_set(chars) for chars in _ADJACENT_CHARS],
    [*range(1, len(_ADJACENT_CHARS)), 0],
    len(_ADJACENT_CHARS),
)
_SIZE_CLASS = np.searchsorted([2, 5, 8, 12, 16, 24, 32], np.arange(33), "right")
_REST_OF_WORD = re.compile(rb"[0-9A-Za-z\x80-\xff]*")

_NEIGHBOUR_OFFSETS = (-3, -2, -1, 1, 2)
_MAX_CUE_DISTANCE = 6
# Enough line breaks to prevent features from leaking between adjacent texts.
_SEPARATOR = b"\n" * _MAX_CUE_DISTANCE
# Feature context on each side of a block. Only chunks longer than this can be truncated during feature extraction.
_MARGIN_BYTES = 4096
_TEMPLATE_VALUES = 2**12
N_FEATURES = (len(_NEIGHBOUR_OFFSETS) + 9) * _TEMPLATE_VALUES


def _suffix_hashes(data: bytes, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash each word's length and last eight bytes, which is enough to distinguish cue words."""
    last_bytes = (
        sliding_uint64(data)[np.maximum(starts, ends - 8)]
        & LOW_BYTE_MASKS[np.minimum(ends - starts, 8)]
    )
    return hash_columns(last_bytes, (ends - starts).view(np.uint64))


_CUE_WORDS = Words([cue.encode() for cues in _CUE_LISTS for cue in cues])
_CUES = Vocabulary(_suffix_hashes(_CUE_WORDS.data, _CUE_WORDS.starts, _CUE_WORDS.ends))


class Tokens(NamedTuple):
    """Token offsets and features. ``features`` holds one array per template, with one feature id per token."""

    starts: np.ndarray
    ends: np.ndarray
    eligible: np.ndarray
    features: list[np.ndarray]


class Stream:
    """A batch of texts concatenated into ``data``, with their byte offsets in ``text_starts``."""

    def __init__(self, texts: list[bytes]):
        self.data = _SEPARATOR.join([b"", *texts, b""])
        self.text_starts = (
            len(_SEPARATOR)
            + sizes_to_offsets([len(text) + len(_SEPARATOR) for text in texts])[:-1]
        )
        self._file_kinds = np.array(
            [
                2 * _has_high_symbol_density(text, b"=:")
                + _has_high_symbol_density(text, b"{}[]();")
                for text in texts
            ]
        )

    def tokens(self, block_start: int, block_end: int) -> Tokens:
        """Return the tokens to tag that start in the byte range ``[block_start, block_end)``."""
        context_start = max(0, block_start - _MARGIN_BYTES)
        context_end = block_end + _MARGIN_BYTES
        block = _TokenBlock(
            _SEPARATOR + self.data[context_start:context_end] + _SEPARATOR
        )
        offset = context_start - len(_SEPARATOR)
        starts = block.starts + offset
        token_idx = np.flatnonzero(
            (block.eligible | np.roll(block.eligible, 1))
            & (starts >= block_start)
            & (starts < block_end)
        )
        starts = starts[token_idx]
        ends = block.ends[token_idx] + offset
        if len(ends) and ends[-1] == context_end:
            ends[-1] = _REST_OF_WORD.match(self.data, context_end).end()
        file_kinds = self._file_kinds[
            self.text_starts.searchsorted(starts, "right") - 1
        ]
        return Tokens(
            starts,
            ends,
            block.eligible[token_idx],
            block.features(token_idx, file_kinds),
        )


def _has_high_symbol_density(text: bytes, symbols: bytes) -> bool:
    return 60 * (len(text) - len(text.translate(None, symbols))) > len(text)


class _TokenBlock:
    """All tokens in a byte buffer that begins and ends with a separator."""

    def __init__(self, data: bytes):
        self._data, words = data, Words([data[1:]])
        is_token_start = self._translated(_SYMBOLS).copy()
        is_token_start[words.starts] = True
        self.starts = np.flatnonzero(is_token_start)
        self._initial = np.frombuffer(data, np.uint8)[self.starts]
        word_token_idx = np.flatnonzero(ALPHANUMERIC[self._initial])
        self.ends = self.starts + 1
        self.ends[word_token_idx] = words.ends
        self._glued = self.starts == np.roll(self.ends, 1)
        self._byte_flags = self._translated(_BYTE_FLAGS)

        first_tokens, last_tokens, run_ids = self._joined(_IN_SECRETS)
        self.eligible = (
            self.ends[last_tokens] - self.starts[first_tokens] >= MIN_SECRET_BYTES
        )[run_ids]
        # A cue may also be the last part of a camelCase identifier.
        camel_boundaries = 1 + np.flatnonzero(
            self._byte_flags[:-1] & self._byte_flags[1:] // _UPPER & _LOWER
        )
        suffix_starts = words.starts.copy()
        np.maximum.at(
            suffix_starts,
            words.starts.searchsorted(camel_boundaries) - 1,
            camel_boundaries,
        )
        word_idx, cue_idx = _CUES.find(
            _suffix_hashes(words.data, suffix_starts, words.ends)
        )
        self._cues = _LINK * _LINK_SIGNS[self._initial]
        self._cues[word_token_idx[word_idx]] = _CUE_KINDS[cue_idx]

    def features(
        self, token_idx: np.ndarray, file_kinds: np.ndarray
    ) -> list[np.ndarray]:
        """Extract features for token shape, neighbouring tokens, and chunk shape crossed with context and file kind."""
        flags = np.bitwise_or.reduceat(self._byte_flags, self.starts).astype(np.int64)
        size_bin = _SIZE_CLASS.take(self.ends - self.starts, mode="clip")
        is_word = flags > 0
        shape = np.where(is_word, 128 + 8 * flags + size_bin, self._initial)[token_idx]
        coarse_shape = np.where(
            self._cues > 0,
            32 + self._cues,
            4 * (flags & _CHAR_CLASS_MASK) + size_bin // 2,
        )
        coarse_shape = np.where(is_word, 128 + coarse_shape, self._initial)

        first_tokens, last_tokens, chunk_ids = self._joined(_IN_CHUNKS)
        char_classes = np.bitwise_or.reduceat(flags, first_tokens)[chunk_ids[token_idx]]
        max_size_bin = np.maximum.reduceat(size_bin, first_tokens)[chunk_ids[token_idx]]
        first = first_tokens[chunk_ids[token_idx]]
        last = last_tokens[chunk_ids[token_idx]]
        start, end = self.starts[first], self.ends[last]
        char_classes = np.minimum(char_classes, _NON_ASCII)
        chunk_size_bin = _SIZE_CLASS.take(end - start, mode="clip")
        randomness = self._textures(start, end)
        cue_kind = self._announcements(first)
        prev_kind = _ADJACENT_CHAR_KINDS[self._initial[first - 1]] * self._glued[first]
        next_kind = _ADJACENT_CHAR_KINDS[
            self._initial.take(last + 1, mode="clip")
        ] * self._glued.take(last + 1, mode="clip")
        # Nine contexts: each cue kind (or no cue) with and without quotes, plus the password position in a URL.
        context = np.where(
            (prev_kind == _COLON) & (next_kind == _AT),
            8,
            2 * cue_kind + (prev_kind == _QUOTE),
        )
        is_single_word_with_digits = (last == first) & (char_classes & _DIGIT > 0)
        chunk_structure = np.where(
            is_single_word_with_digits, 8, np.minimum(last - first, 7)
        )

        templates = [
            4 * shape
            + 2 * self._glued[token_idx]
            + self._glued.take(token_idx + 1, mode="clip"),
            self.eligible[token_idx]
            + 2 * (token_idx == first)
            + 4 * (token_idx == last),
            *(
                coarse_shape.take(token_idx + offset, mode="clip")
                for offset in _NEIGHBOUR_OFFSETS
            ),
            2 * (8 * char_classes + chunk_size_bin) + (token_idx == first),
            9 * (8 * char_classes + chunk_size_bin) + context,
            4 * (8 * char_classes + chunk_size_bin) + file_kinds,
            17 * randomness + char_classes,
            9 * (8 * randomness + max_size_bin) + context,
            4 * (9 * prev_kind + next_kind) + cue_kind,
            9 * (8 * chunk_structure + max_size_bin) + context,
        ]
        return [
            values + template_idx * _TEMPLATE_VALUES
            for template_idx, values in enumerate(templates)
        ]

    def _joined(self, charset: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the first and last index of each run of adjacent ``charset`` tokens, and each token's run id."""
        in_charset = charset[self._initial]
        is_start = ~(self._glued & in_charset & np.roll(in_charset, 1))
        first_tokens = np.flatnonzero(is_start)
        return (
            first_tokens,
            np.append(first_tokens[1:], len(is_start)) - 1,
            np.cumsum(is_start) - 1,
        )

    def _textures(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """Encode how random each byte range looks as a categorical value below 50.

        The value combines the frequencies of case changes, letter-digit transitions and vowels. Hexadecimal literals
        have a dedicated value, as do sequential or repeated characters (alphabets, digit sequences, divider lines).
        """
        data = np.frombuffer(self._data, np.uint8)
        char_classes = self._byte_flags & _CHAR_CLASS_MASK
        is_letter = char_classes & (_LOWER | _UPPER) > 0
        is_digit_boundary = (char_classes[:-1] | char_classes[1:]) > _DIGIT
        is_camel_boundary = (char_classes[:-1] == _LOWER) & (char_classes[1:] == _UPPER)

        def count_per_range(mask: np.ndarray) -> np.ndarray:
            prefix_sums = np.cumsum(mask, dtype=np.int32)
            return (
                prefix_sums[end - 1 - (len(data) - len(mask))] - prefix_sums[start - 1]
            )

        n_digit_boundaries = count_per_range(is_digit_boundary)
        size = end - start
        transition_bin = np.minimum(
            3, 10 * (count_per_range(is_camel_boundary) + n_digit_boundaries) // size
        )
        vowel_bin = np.clip(
            10
            * count_per_range(self._translated(_VOWELS))
            // np.maximum(1, count_per_range(is_letter))
            - 1,
            0,
            2,
        )
        is_sequential = 2 * count_per_range(data[1:] - data[:-1] <= 1) >= size
        is_hex_literal = (data[start] == ord("0")) & (
            data.take(start + 1, mode="clip") | 0x20 == ord("x")
        )
        return np.select(
            [is_hex_literal, is_sequential],
            [48, 49],
            12 * transition_bin
            + 3 * np.minimum(3, (n_digit_boundaries + 1) // 2)
            + vowel_bin,
        )

    def _announcements(self, token_idx: np.ndarray) -> np.ndarray:
        """Return the kind of cue preceding each token, skipping link tokens such as ``":`` or ``is``."""
        cue_kinds = self._cues[token_idx - 1]
        for distance in range(2, _MAX_CUE_DISTANCE + 1):
            link_idx = np.flatnonzero(cue_kinds == _LINK)
            cue_kinds[link_idx] = self._cues[token_idx[link_idx] - distance]
        return cue_kinds % _LINK

    def _translated(self, lookup_table: np.ndarray) -> np.ndarray:
        return np.frombuffer(
            self._data.translate(lookup_table.tobytes()), lookup_table.dtype
        )
