"""Operators of a grouping genetic algorithm for bin packing (Falkenauer, 1996).

A packing is an array holding each item's bin index. Bins act as genes, so offspring inherit whole bins.
"""

from bisect import bisect_left, insort

import numpy as np

_UNASSIGNED = -1
_MAX_INJECTED_BINS = 12
_MAX_DISSOLVED_BINS = 4


class Island:
    """Evolves packings for items of the given ``lengths``, which must be between 1 and ``capacity``."""

    def __init__(self, lengths: np.ndarray, capacity: int, rng: np.random.Generator):
        self._lengths = lengths.astype(np.int64)
        self._capacity = capacity
        self._rng = rng
        self.fewest_bins = _bin_count_lower_bound(self._lengths, capacity)

    def evolve(
        self, population: list[np.ndarray], population_size: int, n_children: int
    ) -> list[np.ndarray]:
        """Grow the population to ``population_size``, evolve it and return it best first. Stop early if optimal."""
        ranked = [
            (self.cost(bins), bins)
            for bins in population or [self.first_packing(noise=0.0)]
        ]
        for _ in range(population_size + n_children):
            ranked = sorted(ranked, key=lambda entry: entry[0])[:population_size]
            if ranked[0][0][0] == self.fewest_bins:
                return [ranked[0][1]]
            if len(ranked) < population_size:
                child = self.first_packing(noise=0.1)
            else:
                rank_a, rank_b = sorted(
                    self._rng.choice(population_size, 2, replace=False)
                )
                child = self.mutate(self.cross(ranked[rank_a][1], ranked[rank_b][1]))
            ranked.append((self.cost(child), child))
        return [
            bins
            for _, bins in sorted(ranked, key=lambda entry: entry[0])[:population_size]
        ]

    def cost(self, bins: np.ndarray) -> tuple[int, int]:
        """Rank by bin count. Ties favour uneven loads, because a nearly empty bin is easier to eliminate."""
        loads = self._loads(bins)
        return len(loads), -int(loads @ loads)

    def first_packing(self, noise: float) -> np.ndarray:
        """Build an initial packing by best-fit decreasing, perturbing lengths by ``noise`` to vary the order."""
        order = np.argsort(
            -self._lengths * self._rng.lognormal(0, noise, len(self._lengths)),
            kind="stable",
        )
        return self._best_fit(np.full(len(order), _UNASSIGNED), order)

    def cross(self, recipient: np.ndarray, donor: np.ndarray) -> np.ndarray:
        """Apply crossover: inject some well-filled donor bins and dissolve the recipient bins that overlap them."""
        loads = self._loads(donor)
        well_filled = np.flatnonzero(loads >= np.median(loads))
        is_injected = np.isin(
            donor,
            self._rng.choice(
                well_filled, self._rng.integers(1, _MAX_INJECTED_BINS + 1)
            ),
        )
        child = np.where(
            np.isin(recipient, recipient[is_injected]), _UNASSIGNED, recipient
        )
        child[is_injected] = donor[is_injected] + recipient.max() + 1
        return self._repair(child)

    def mutate(self, bins: np.ndarray) -> np.ndarray:
        """Dissolve the emptiest bin and a few others, sampled in proportion to their slack, then repack."""
        slack = self._capacity - self._loads(bins) + 0.01
        sampled_bins = self._rng.choice(
            len(slack), self._rng.integers(_MAX_DISSOLVED_BINS), p=slack / slack.sum()
        )
        return self._repair(
            np.where(np.isin(bins, [slack.argmax(), *sampled_bins]), _UNASSIGNED, bins)
        )

    def _repair(self, bins: np.ndarray) -> np.ndarray:
        """Reinsert unassigned items, first swapping each with a shorter item if that fills a bin better."""
        is_assigned = bins != _UNASSIGNED
        bins[is_assigned] = (np.cumsum(np.bincount(bins[is_assigned]) > 0) - 1)[
            bins[is_assigned]
        ]
        slack = self._capacity - self._loads(bins)
        swappable = np.flatnonzero(is_assigned)[slack[bins[is_assigned]] > 0]
        for item in self._longest_unplaced_first(bins):
            gain = self._lengths[item] - self._lengths[swappable]
            gain[gain > slack[bins[swappable]]] = 0
            if gain.max(initial=0) > 0:
                best_swap = gain.argmax()
                bins[item], bins[swappable[best_swap]] = (
                    bins[swappable[best_swap]],
                    _UNASSIGNED,
                )
                slack[bins[item]] -= gain[best_swap]
                swappable[best_swap] = item
        return self._best_fit(bins, self._longest_unplaced_first(bins))

    def _longest_unplaced_first(self, bins: np.ndarray) -> np.ndarray:
        items = np.flatnonzero(bins == _UNASSIGNED)
        return items[np.argsort(-self._lengths[items], kind="stable")]

    def _best_fit(self, bins: np.ndarray, items: np.ndarray) -> np.ndarray:
        """Assign each item in order to the tightest bin that fits it, opening a new bin if none does."""
        slack = self._capacity - self._loads(bins)
        usable = np.flatnonzero(
            slack >= self._lengths[items].min(initial=self._capacity)
        )
        n_bins = len(slack)
        open_bins = sorted(zip(slack[usable].tolist(), usable.tolist()))
        assignments = []
        for length in self._lengths[items].tolist():
            index = bisect_left(open_bins, (length,))
            bin_slack, bin_id = (
                open_bins.pop(index)
                if index < len(open_bins)
                else (self._capacity, n_bins)
            )
            n_bins += bin_id == n_bins
            assignments.append(bin_id)
            if bin_slack > length:
                insort(open_bins, (bin_slack - length, bin_id))
        bins[items] = assignments
        return bins

    def _loads(self, bins: np.ndarray) -> np.ndarray:
        return np.bincount(bins + 1, self._lengths)[1:].astype(np.int64)


def _bin_count_lower_bound(lengths: np.ndarray, capacity: int) -> int:
    """Compute the Martello and Toth (1990) bound: items of at least a threshold length cannot fill smaller gaps."""
    ordered = np.sort(lengths)
    sums = np.concatenate([[0], ordered.cumsum()])
    cutoffs = np.unique(np.append(ordered[2 * ordered <= capacity], 0))
    low = ordered.searchsorted(cutoffs)
    high = ordered.searchsorted(capacity - cutoffs, "right")
    volume_bounds = len(ordered) - high - (sums[low] - sums[high]) // capacity
    return int(max(volume_bounds.max(), (2 * ordered > capacity).sum()))
