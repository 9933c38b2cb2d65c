"""Vectorized word tokenization and byte counting for batches of texts."""

import string
from collections.abc import Iterable

import numpy as np

from wayfold.llm.arrays import (
    LOW_BYTE_MASKS,
    sliding_uint64,
    hash_columns,
    sizes_to_offsets,
    is_run_start,
    indices_within_groups,
)


def byte_set(characters: str, non_ascii: bool = False) -> np.ndarray:
    """Build a 256-entry lookup table marking the ASCII ``characters`` and, optionally, all non-ASCII bytes."""
    is_member = np.zeros(256, bool)
    is_member[list(characters.encode())] = True
    is_member[128:] = non_ascii
    return is_member


ALPHANUMERIC = byte_set(string.ascii_letters + string.digits, non_ascii=True)
NOT_SPACE = ~byte_set(string.whitespace)


class Words:
    """Words (maximal runs of ``word_bytes``) indexed across a batch of texts. ``fold_case`` lowercases A-Z only."""

    def __init__(
        self,
        texts: list[bytes],
        word_bytes: np.ndarray = ALPHANUMERIC,
        fold_case: bool = True,
    ):
        joined = b"\n".join([b"", *texts, b""])
        self.data = joined.lower() if fold_case else joined
        is_word_byte = np.frombuffer(self.data.translate(word_bytes.tobytes()), bool)
        boundaries = np.flatnonzero(is_word_byte[1:] != is_word_byte[:-1]) + 1
        self.starts = boundaries[::2]
        self.ends = boundaries[1::2]
        self.sizes = self.ends - self.starts
        self.first = np.searchsorted(
            self.starts, sizes_to_offsets([len(text) + 1 for text in texts])
        )
        self.counts = np.diff(self.first)
        self.owner = np.repeat(np.arange(len(texts)), self.counts)

    def hashes(self) -> np.ndarray:
        """Hash all bytes of each word. The first and last eight bytes are enough to cover most words."""
        view = sliding_uint64(self.data)
        mask = LOW_BYTE_MASKS[np.minimum(self.sizes, 8)]
        suffix_starts = np.maximum(self.starts, self.ends - 8)
        hashes = hash_columns(
            view[self.starts] & mask,
            view[suffix_starts] & mask,
            self.sizes.view(np.uint64),
        )
        long_indices = np.flatnonzero(self.sizes > 16)
        n_middle_blocks = (self.sizes[long_indices] - 9) // 8
        offsets = 8 * (indices_within_groups(n_middle_blocks) + 1)
        middle_hashes = hash_columns(
            view[np.repeat(self.starts[long_indices], n_middle_blocks) + offsets],
            offsets.view(np.uint64),
        )
        hashes[long_indices] ^= np.add.reduceat(
            middle_hashes, sizes_to_offsets(n_middle_blocks)[:-1]
        )
        return hashes

    def stem_hashes(self, n_bytes: int) -> np.ndarray:
        """Hash the first ``n_bytes`` bytes of each word. ``n_bytes`` must be at most eight."""
        return hash_columns(
            sliding_uint64(self.data)[self.starts]
            & LOW_BYTE_MASKS[np.minimum(self.sizes, n_bytes)]
        )

    def spelled(self, start: int, stop: int) -> list[bytes]:
        spans = zip(self.starts[start:stop].tolist(), self.ends[start:stop].tolist())
        return [self.data[begin:end] for begin, end in spans]

    def count(self, selection: np.ndarray) -> np.ndarray:
        """Count the selected words in each text. ``selection`` is a boolean mask or an index array."""
        return np.bincount(self.owner[selection], minlength=len(self.counts))

    def count_distinct(
        self, selection: np.ndarray | slice, hashes: np.ndarray
    ) -> np.ndarray:
        """Count the distinct hashes among the selected words in each text."""
        shift = np.uint64(len(self.counts).bit_length())
        keys = np.sort(
            self.owner[selection].view(np.uint64) << (64 - shift) | hashes >> shift
        )
        return np.bincount(
            (keys[is_run_start(keys)] >> (64 - shift)).view(np.int64),
            minlength=len(self.counts),
        )


class Vocabulary:
    """A set of hashes optimized for lookups that mostly miss."""

    _SLOT_BITS = 16

    def __init__(self, hashes: np.ndarray):
        self._order = np.argsort(hashes)
        self._sorted = hashes[self._order]
        self._occupied = np.zeros(2**self._SLOT_BITS, bool)
        self._occupied[self._slots(hashes)] = True

    @classmethod
    def of(cls, words: Iterable[str]) -> "Vocabulary":
        return cls(Words([word.encode() for word in words]).hashes())

    def find(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices in ``hashes`` that match the vocabulary, and the vocabulary index of each match."""
        candidate_indices = np.flatnonzero(self._occupied[self._slots(hashes)])
        insertion_points = np.searchsorted(self._sorted[:-1], hashes[candidate_indices])
        is_match = self._sorted[insertion_points] == hashes[candidate_indices]
        return candidate_indices[is_match], self._order[insertion_points[is_match]]

    def _slots(self, hashes: np.ndarray) -> np.ndarray:
        return (hashes >> np.uint64(64 - self._SLOT_BITS)).view(np.int64)


def byte_counts(texts: list[bytes]) -> np.ndarray:
    """Return a histogram of the 256 byte values for each text."""
    return np.array(
        [np.bincount(np.frombuffer(text, np.uint8), minlength=256) for text in texts]
    )
