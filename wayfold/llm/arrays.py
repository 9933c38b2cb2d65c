"""NumPy utilities shared by several operators."""

import numpy as np

_ODD_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

# LOW_BYTE_MASKS[n] selects the first n bytes of a little-endian 64-bit integer.
LOW_BYTE_MASKS = np.array([2 ** (8 * n) - 1 for n in range(9)], np.uint64)


def hash_columns(*columns: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash for each row of the given unsigned integer columns."""
    state = np.full(len(columns[0]), _ODD_MULTIPLIER)
    for column in columns:
        state ^= column
        state *= _ODD_MULTIPLIER
        state ^= state >> np.uint64(29)
    return state


def sliding_uint64(data: bytes) -> np.ndarray:
    """Read a little-endian uint64 at every byte offset of ``data``, zero-padding past the end."""
    return np.ndarray(len(data), "<u8", data + bytes(8), strides=1)


def substring_hashes(data: bytes, size: int, starts: np.ndarray) -> np.ndarray:
    """Hash the substring of ``size`` bytes at each offset in ``starts``."""
    chunk_hashes = hash_columns(sliding_uint64(data) & LOW_BYTE_MASKS[min(size, 8)])
    return hash_columns(
        *(
            chunk_hashes[shift:].take(starts)
            for shift in [*range(0, size - 8, 8), max(0, size - 8)]
        )
    )


def ngram_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """Hash each sliding window of ``size`` consecutive hashes."""
    n_ngrams = max(0, len(hashes) - size + 1)
    return hash_columns(*(hashes[shift : shift + n_ngrams] for shift in range(size)))


def sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    """Compute the minimum of each sliding window of ``width`` values in O(log width) passes."""
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = np.minimum(values[:-step], values[step:])
        current_width += step
    return values


def is_run_start(values: np.ndarray) -> np.ndarray:
    """Return a mask of values that differ from their predecessor. The first element is always True."""
    mask = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=mask[1:])
    return mask


def argsort_rows(columns: list[np.ndarray]) -> np.ndarray:
    """Return the indices that stably sort rows of non-negative integers in lexicographic order.

    NumPy's sort is several times faster than its argsort, so each pass sorts packed integer keys: as many trailing
    columns as fit in the high bits, and the row's current position in the low bits.
    """
    indices, columns = np.arange(len(columns[0])), [
        (column, int(column.max(initial=0))) for column in columns
    ]
    order = indices
    index_bits = len(indices).bit_length()
    while columns:
        keys = np.zeros(len(indices), np.int64)
        used_bits = 0
        while columns and used_bits + columns[-1][1].bit_length() + index_bits < 64:
            column, max_value = columns.pop()
            keys |= np.left_shift(column, used_bits + index_bits, dtype=np.int64)
            used_bits += max(1, max_value.bit_length())
        if used_bits:
            keys = (keys if order is indices else keys.take(order)) | indices
            keys.sort()
            permutation = keys & (2**index_bits - 1)
        else:
            permutation = np.argsort(columns.pop()[0][order], kind="stable")
        order = permutation if order is indices else order.take(permutation)
    return order


def fast_divmod(values: np.ndarray, divisor: int) -> tuple[np.ndarray, np.ndarray]:
    """Compute the same result as ``np.divmod`` using the much faster ``//``."""
    quotient = values // divisor
    return quotient, values - quotient * divisor


def sizes_to_offsets(sizes) -> np.ndarray:
    """Return the start offsets of contiguous segments with the given sizes, followed by the total size."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def indices_within_groups(sizes: np.ndarray) -> np.ndarray:
    """Concatenate the indices 0 to ``size - 1`` for each group size."""
    return np.arange(sizes.sum()) - np.repeat(sizes_to_offsets(sizes)[:-1], sizes)


def union_sets(parent: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Merge the sets of each pair in a union-find forest where each root is its set's smallest member."""
    while len(left):
        left = find_roots(parent, left)
        right = find_roots(parent, right)
        roots_differ = left != right
        left, right = (
            np.minimum(left, right)[roots_differ],
            np.maximum(left, right)[roots_differ],
        )
        np.minimum.at(parent, right, left)


def find_roots(parent: np.ndarray, nodes: np.ndarray) -> np.ndarray:
    """Find the root of each node in a union-find forest, applying path halving in place."""
    while (parent[nodes] != nodes).any():
        parent[nodes] = parent[parent[nodes]]
        nodes = parent[nodes]
    return nodes


def sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * values)


def softmax(scores: np.ndarray) -> np.ndarray:
    """Convert scores to probabilities along the last axis."""
    weights = np.exp(scores - scores.max(axis=-1, keepdims=True))
    return weights / weights.sum(axis=-1, keepdims=True)
