"""Near-duplicate clustering of a bounded sample of labelled texts, using MinHash (Broder, 1997)."""

import numpy as np

from wayfold.llm.arrays import hash_columns, find_roots, union_sets
from wayfold.llm.words import Words

SIGNATURE_SIZE = 96
_BAND_SIZE = 4
_SHINGLE_WORDS = 5
_SIMILARITY_THRESHOLD = 0.8
# A shingle is boilerplate if its frequencies under the two labels differ by at most this factor.
_BOILERPLATE_RATIO = 4
_MULTIPLIERS = hash_columns(np.arange(SIGNATURE_SIZE, dtype=np.uint64)) | np.uint64(1)


def minhash_signatures(texts: list[bytes]) -> np.ndarray:
    """Compute MinHash signatures over five-word shingles. A shorter text is one shingle; one with no words gets zeros."""
    words = Words(texts)
    hashes = words.hashes()
    text_ends = words.first[words.owner + 1]
    starts = np.arange(len(hashes))
    starts = starts[
        (starts + _SHINGLE_WORDS <= text_ends) | (starts == words.first[words.owner])
    ]
    word_indices = (starts + shift for shift in range(_SHINGLE_WORDS))
    shingles = hash_columns(
        *(
            hashes.take(indices, mode="clip") * (indices < text_ends[starts])
            for indices in word_indices
        )
    )
    text_offsets = starts.searchsorted(words.first[:-1][words.counts > 0])
    signatures = np.zeros((len(texts), SIGNATURE_SIZE), np.uint64)
    for column, multiplier in zip(signatures.T, _MULTIPLIERS):
        column[words.counts > 0] = np.minimum.reduceat(
            shingles * multiplier, text_offsets
        )
    return signatures.view(np.int64)


def cluster_near_duplicates(signatures: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Return the first row index of each signature's connected component, linking texts with similarity of 0.8 or more.

    LSH bands only generate candidate pairs, which are verified against the full signature. Boilerplate, such as a
    footer common to both ``labels``, is excluded from the comparison because it would make any two short texts similar.
    """
    is_boilerplate = np.column_stack(
        [_is_common_to_both_labels(column, labels) for column in signatures.T]
    )
    parent = np.arange(len(labels))
    row_indices = np.arange(len(labels))
    for band in np.split(signatures.T.view(np.uint64), SIGNATURE_SIZE // _BAND_SIZE):
        _, first_indices, bucket = np.unique(
            hash_columns(*band), return_index=True, return_inverse=True
        )
        representative = first_indices[bucket]
        comparison_mask = ~(is_boilerplate & is_boilerplate[representative])
        is_similar = (comparison_mask & (signatures == signatures[representative])).sum(
            axis=1
        ) >= _SIMILARITY_THRESHOLD * comparison_mask.sum(axis=1)
        union_sets(parent, row_indices[is_similar], representative[is_similar])
    return find_roots(parent, row_indices)


def _is_common_to_both_labels(values: np.ndarray, labels: np.ndarray) -> np.ndarray:
    value_ids = np.unique(values, return_inverse=True)[1]
    rates = np.array(
        [
            np.bincount(value_ids, labels == label) / max(1, (labels == label).sum())
            for label in (0, 1)
        ]
    )
    return (rates.max(axis=0) <= _BOILERPLATE_RATIO * rates.min(axis=0))[value_ids]
