"""One island of a grouping genetic algorithm for bin packing (Falkenauer 1996).

A packing is an array that maps each item to its bin, with bins numbered consecutively from 0. Its genes are whole
bins, not items: crossover copies well-filled bins from one packing to another.
"""

from bisect import bisect_left, insort

import numpy as np

UNPLACED = -1
_INJECTED_BINS = 8
_REMOVED_BINS = 4


def best_fit(
    lengths: np.ndarray, packing: np.ndarray, items: np.ndarray, capacity: int
) -> np.ndarray:
    """Assign each of the unplaced `items`, in order, to the fullest bin that fits it, or to a new bin."""
    is_placed = packing != UNPLACED
    loads = np.bincount(packing[is_placed], lengths[is_placed]).astype(np.int64)
    open_bins = np.flatnonzero(
        (loads > 0) & (loads + lengths[items].min(initial=capacity) <= capacity)
    )
    # Pack each bin's free space and index into one integer key, so a plain sorted list orders bins by free space.
    bin_keys = np.sort((capacity - loads[open_bins]) << 32 | open_bins).tolist()
    num_bins, assignments = len(loads), []
    for required_space in (lengths[items].astype(np.int64) << 32).tolist():
        if (index := bisect_left(bin_keys, required_space)) < len(bin_keys):
            bin_key = bin_keys.pop(index)
        else:
            bin_key = capacity << 32 | num_bins
            num_bins = num_bins + 1
        assignments.append(bin_key & 0xFFFFFFFF)
        if (bin_key - required_space) >> 32:
            insort(bin_keys, bin_key - required_space)
    packing = packing.copy()
    packing[items] = assignments
    return (np.cumsum(np.bincount(packing) > 0, dtype=np.int32) - 1)[packing]


class Island:
    """A population of packings of the same items, sorted by ascending cost."""

    def __init__(
        self, lengths: np.ndarray, capacity: int, size: int, rng: np.random.Generator
    ):
        self.lengths = lengths
        self.capacity = capacity
        self.size = size
        self.random = rng
        self.members: list[tuple[tuple[int, int], np.ndarray]] = []
        self.fewest_possible = max(
            -(-int(lengths.sum()) // capacity), int((2 * lengths > capacity).sum())
        )

    def cost(self, packing: np.ndarray) -> tuple[int, int]:
        """Return a cost that favors fewer bins, then more uneven loads, which bring a bin closer to being emptied."""
        loads = self._fills(packing)
        return len(loads), -int(loads @ loads)

    def admit(self, packing: np.ndarray) -> None:
        """Add a packing unless one with the same cost exists, evicting the worst if the population exceeds `size`."""
        cost = self.cost(packing)
        if all(cost != member_cost for member_cost, _ in self.members):
            insort(self.members, (cost, packing), key=lambda member: member[0])
            del self.members[self.size :]

    def found(self) -> None:
        """Initialize the population with best-fit decreasing, adding progressively more noise to the sort order."""
        empty_packing = np.full(len(self.lengths), UNPLACED, np.int32)
        for sigma in np.linspace(0, 0.1, self.size):
            order = np.argsort(
                -self.lengths * self.random.lognormal(0, sigma, len(self.lengths)),
                kind="stable",
            )
            self.admit(best_fit(self.lengths, empty_packing, order, self.capacity))
            if self.is_optimal:
                break

    def evolve(self, min_patience: int) -> None:
        """Evolve until the best packing is optimal or at least `min_patience` consecutive children fail to improve it.

        Each child changes only a few bins, so the early-stopping patience scales with the number of bins.
        """
        best_cost, stall_count = self.members[0][0], 0
        patience = max(min_patience, best_cost[0] // _INJECTED_BINS)
        while stall_count < patience and not self.is_optimal:
            # Tournament selection: each parent is the better of two random members.
            host, donor = self.random.integers(len(self.members), size=(2, 2)).min(
                axis=1
            )
            self.admit(self.crossover(self.members[host][1], self.members[donor][1]))
            best_cost, stall_count = self.members[0][0], (
                0 if self.members[0][0] < best_cost else stall_count + 1
            )

    def crossover(self, host: np.ndarray, donor: np.ndarray) -> np.ndarray:
        """Inject some of the donor's fullest bins into the host and repair the result.

        Host bins that contain an injected item are removed, along with a few underfilled bins as a mutation.
        The displaced items are reinserted using best-fit decreasing.
        """
        host_loads = self._fills(host)
        donor_loads = self._fills(donor)
        # Prefer donor bins that are well filled and contain an item from an underfilled host bin.
        gains = np.zeros(len(donor_loads), np.int64)
        np.maximum.at(gains, donor, donor_loads[donor] - host_loads[host])
        is_injected = self._draw(
            gains * (donor_loads >= np.median(donor_loads)), _INJECTED_BINS
        )[donor]

        is_removed = self._draw(self.capacity - host_loads, _REMOVED_BINS)
        is_removed[host[is_injected]] = True
        child = np.where(
            is_injected,
            len(host_loads) + donor,
            np.where(is_removed[host], UNPLACED, host),
        )
        displaced = np.flatnonzero(child == UNPLACED)
        longest_first = displaced[np.argsort(-self.lengths[displaced], kind="stable")]
        return best_fit(self.lengths, child, longest_first, self.capacity)

    @property
    def is_optimal(self) -> bool:
        return self.members[0][0][0] == self.fewest_possible

    def _fills(self, packing: np.ndarray) -> np.ndarray:
        return np.bincount(packing, self.lengths).astype(np.int64)

    def _draw(self, weights: np.ndarray, max_bins: int) -> np.ndarray:
        """Sample up to `max_bins` bins in proportion to their weights and return them as a boolean mask."""
        mask = np.zeros(len(weights), bool)
        cum_weights = np.cumsum(weights)
        if cum_weights[-1]:
            samples = self.random.integers(
                cum_weights[-1], size=self.random.integers(max_bins) + 1
            )
            mask[np.searchsorted(cum_weights, samples, "right")] = True
        return mask
