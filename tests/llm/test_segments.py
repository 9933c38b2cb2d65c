import numpy as np
import pytest

from wayfold.llm.arrays import argsort_rows
from wayfold.llm.segments import SEGMENT_DTYPE, has_repeated_anchor, assign_buckets


def test_skewed_anchor_is_spread_across_buckets_and_flagged_as_repeated_in_each():
    segments = np.zeros(5000, SEGMENT_DTYPE)
    segments["anchor"][:100] = [*range(1, 99), 97, 98]
    buckets = assign_buckets(segments, 2000, spread=lambda overflow: overflow)
    is_repeated = np.zeros(len(segments), bool)
    for bucket in np.unique(buckets):
        is_repeated[buckets == bucket] = has_repeated_anchor(
            segments[buckets == bucket]
        )
    assert np.bincount(buckets).max() < 25
    assert np.flatnonzero(~is_repeated).tolist() == list(range(96))


@pytest.mark.parametrize("size", [0, 1, 3000])
@pytest.mark.parametrize("widths", [[0], [3, 0, 2], [25, 25, 25, 25], [62, 4, 51, 52]])
def test_argsort_rows_is_stable_for_any_column_bit_width(widths, size):
    rng = np.random.default_rng(size)
    columns = [rng.choice([0, 2**width // 3, 2**width - 1], size) for width in widths]
    assert argsort_rows(columns).tolist() == np.lexsort(columns[::-1]).tolist()
