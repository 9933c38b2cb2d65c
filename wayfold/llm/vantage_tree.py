"""A forest of vantage-point trees (Yianilos, 1993) for finding all close pairs among 64-bit fingerprints.

Each node splits its fingerprints by Hamming distance to a vantage point. Over all 64 bits those distances
concentrate around 32, and the triangle inequality would prune almost nothing, so each level measures distance on
its own bit field. The fields are disjoint, so their lower bounds are additive: a query accumulates distance at
each split boundary it crosses, and a branch is pruned when the total exceeds the search radius (``reach``).

The number of leaves visited in one tree still grows as its depth to the power of the search radius, so the bits
are partitioned across several trees. A pair within 4 bits cannot differ by 2 in the first tree's bits, by 2 in the
second's and by 1 in the third's, so searches with radii 1, 1 and 0 find it. The number of leaves these searches
visit grows only linearly with depth.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from wayfold.llm.arrays import hash_columns, indices_within_groups

LEAF_SIZE = 32
_SEARCHES_AT_ONCE = 512
_LEAF_BATCH_SIZE = 2048
_BIT_MASKS = np.uint64(1) << np.arange(64, dtype=np.uint64)


class Visits(NamedTuple):
    """Traversal state for a batch of queries.

    Each entry holds a query index (``search``), its current ``node`` and its accumulated distance lower bound
    (``spent``). The ``home`` flag is cleared when the query first crosses a split boundary.
    """

    search: np.ndarray
    node: np.ndarray
    spent: np.ndarray
    home: np.ndarray

    def where(self, mask: np.ndarray) -> "Visits":
        rows = np.flatnonzero(mask)
        return Visits(*(column[rows] for column in self))


class BitField(NamedTuple):
    """The bits on which one level measures distance, and the maximum accumulated distance allowed after that level."""

    mask: np.uint64
    reach: int

    def distance(self, points: np.ndarray, vantage: np.ndarray) -> np.ndarray:
        return np.bitwise_count((points ^ vantage) & self.mask).view(np.int8)


class _Level(NamedTuple):
    """The nodes at one depth. ``target`` is the leaf index or the inner child's index (the outer is ``target + 1``)."""

    field: BitField
    is_leaf: np.ndarray
    target: np.ndarray
    vantage: np.ndarray
    radius: np.ndarray


def build_forest(
    points: np.ndarray, max_distance: int, leaf_size: int = LEAF_SIZE
) -> Iterator["VantageTree"]:
    """Build trees over the distinct ``points`` so that at least one finds each pair within ``max_distance`` bits.

    The bits that split the points most evenly are used first. If a branch is still too large after using all its
    tree's assigned bits, e.g. due to many near duplicates, it continues on the other bits with the full search radius.
    """
    n_set = np.array([np.count_nonzero(points & bit) for bit in _BIT_MASKS])
    minority_counts = np.minimum(n_set, len(points) - n_set)
    bits = _BIT_MASKS[
        np.argsort(-minority_counts, kind="stable")[: np.count_nonzero(minority_counts)]
    ]
    search_radii = [1] * ((max_distance + 1) // 2) + [0] * ((max_distance + 1) % 2)
    for tree_idx, search_radius in enumerate(search_radii):
        is_assigned = np.arange(len(bits)) % len(search_radii) == tree_idx
        max_width = max(
            1, is_assigned.sum() // max(1, (len(points) // leaf_size).bit_length())
        )
        # Odd field widths give balanced splits on random bits.
        fields = _fields(
            bits[is_assigned], max_width - 1 + max_width % 2, search_radius
        ) + _fields(bits[~is_assigned], 3, max_distance)
        yield VantageTree(points, fields, leaf_size)


class VantageTree:
    """A vantage-point tree over distinct ``points``, whose levels cycle through ``fields``."""

    def __init__(self, points: np.ndarray, fields: list[BitField], leaf_size: int):
        self._fields = fields or [BitField(np.uint64(0), 0)]
        self._levels = []
        self.n_leaves = 0
        # A node's last point becomes its vantage point, so sort by hash to be independent of input order.
        points = points[np.argsort(hash_columns(points))]
        node, n_nodes = np.zeros(len(points), np.int64), 1
        while n_nodes:
            field = self._fields[len(self._levels) % len(self._fields)]
            is_leaf = np.bincount(node, minlength=n_nodes) <= leaf_size
            if is_leaf.any():
                points = points[~is_leaf[node]]
                node = node[~is_leaf[node]]
            vantage = np.zeros(n_nodes, np.uint64)
            vantage[node] = points
            distance = field.distance(points, vantage[node])
            n_bins = int(field.mask).bit_count() + 1
            counts = np.bincount(n_bins * node + distance, minlength=n_bins * n_nodes)
            counts = counts.reshape(n_nodes, n_bins).cumsum(axis=1)
            radius = np.abs(2 * counts - counts[:, -1:]).argmin(axis=1).astype(np.int8)
            target = np.where(
                is_leaf,
                self.n_leaves + is_leaf.cumsum() - 1,
                2 * ((~is_leaf).cumsum() - 1),
            )
            self._levels.append(_Level(field, is_leaf, target, vantage, radius))
            self.n_leaves += int(is_leaf.sum())
            node = target[node] + (distance > radius[node])
            n_nodes = 2 * int((~is_leaf).sum())

    def leaves_near(self, points: np.ndarray, home: np.ndarray) -> Iterator[Visits]:
        """Yield the candidate leaves to search for each query point.

        At the first node that separates two ``home`` points, only the inner one crosses, to avoid duplicate pairs.
        """
        for start in range(0, len(points), _SEARCHES_AT_ONCE):
            query_idx = np.arange(start, min(start + _SEARCHES_AT_ONCE, len(points)))
            visits = Visits(
                query_idx,
                np.zeros_like(query_idx),
                np.zeros(len(query_idx), np.int8),
                home[query_idx],
            )
            leaf_visits = []
            for depth, level in enumerate(self._levels):
                at_leaf = level.is_leaf[visits.node]
                if at_leaf.any():
                    leaf_visits.append(
                        visits._replace(node=level.target[visits.node]).where(at_leaf)
                    )
                    visits = visits.where(~at_leaf)
                if depth % len(self._fields) == 0:
                    # Deep branches reuse the fields. Bounds on the same bits are not additive, so reset the total.
                    visits.spent[:] = 0
                visits = _descend_level(points, visits, level)
            yield _concatenate(leaf_visits)

    def pairs(
        self,
        members: np.ndarray,
        points: np.ndarray,
        home: np.ndarray,
        max_distance: int,
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield indices into ``points`` and ``members`` (the tree's points) for pairs found within ``max_distance`` bits."""
        slots = self._slots(members)
        is_occupied = slots[:, 0] >= 0
        leaf_points = members[slots]
        for visits in self.leaves_near(points, home):
            visits = visits.where(is_occupied[visits.node])
            for start in range(0, len(visits.node), _LEAF_BATCH_SIZE):
                query_idx = visits.search[start : start + _LEAF_BATCH_SIZE]
                leaf = visits.node[start : start + _LEAF_BATCH_SIZE]
                is_match = (
                    np.bitwise_count(leaf_points[leaf] ^ points[query_idx, None])
                    <= max_distance
                )
                visit_idx, slot = np.divmod(np.flatnonzero(is_match), slots.shape[1])
                member_idx = slots[leaf[visit_idx], slot]
                yield query_idx[visit_idx][member_idx >= 0], member_idx[member_idx >= 0]

    def _slots(self, members: np.ndarray) -> np.ndarray:
        """Return a matrix of member indices with one row per leaf, padded with -1."""
        leaf = np.zeros(len(members), np.int64)
        pending = np.arange(len(members))
        node = np.zeros(len(members), int)
        for level in self._levels:
            leaf[pending] = level.target[node]
            pending = pending[~level.is_leaf[node]]
            node = node[~level.is_leaf[node]]
            is_outside = (
                level.field.distance(members[pending], level.vantage[node])
                > level.radius[node]
            )
            node = level.target[node] + is_outside
        sizes = np.bincount(leaf, minlength=self.n_leaves)
        order = np.argsort(leaf)
        slots = np.full((len(sizes), sizes.max()), -1)
        slots[leaf[order], indices_within_groups(sizes)] = order
        return slots


def _fields(bits: np.ndarray, width: int, max_distance: int) -> list[BitField]:
    return [
        BitField(np.bitwise_or.reduce(bits[start : start + width]), max_distance)
        for start in range(0, len(bits), width)
    ]


def _descend_level(points: np.ndarray, visits: Visits, level: _Level) -> Visits:
    query_idx, node, lower_bound, home = visits
    margin = (
        level.field.distance(points[query_idx], level.vantage[node])
        - level.radius[node]
    )
    is_outside = margin > 0
    inner_child = level.target[node]
    far_visits = Visits(
        query_idx,
        inner_child + ~is_outside,
        lower_bound + np.maximum(margin, 1 - margin),
        np.zeros_like(home),
    )
    may_cross = (far_visits.spent <= level.field.reach) & ~(home & is_outside)
    return _concatenate(
        [
            Visits(query_idx, inner_child + is_outside, lower_bound, home),
            far_visits.where(may_cross),
        ]
    )


def _concatenate(parts: list[Visits]) -> Visits:
    return Visits(*map(np.concatenate, zip(*parts)))
