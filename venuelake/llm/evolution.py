"""Per-island operators of a grouping genetic algorithm for bin packing (Falkenauer 1996).

A packing is an array holding the bin ID of each item. Bin IDs are consecutive and start at 0.
"""

from bisect import bisect_left, insort
from dataclasses import dataclass

import numpy as np

BIN_DTYPE = np.dtype("<i4")
MAX_INJECTED_BINS = 16
MAX_MUTATED_BINS = 24


@dataclass(frozen=True)
class Island:
    """One island of the genetic algorithm: item lengths, bin capacity and its own random number generator."""

    lengths: np.ndarray
    capacity: int
    chance: np.random.Generator

    def cost(self, packing: np.ndarray) -> tuple[int, int]:
        """Score a packing by bin count (lower is better). Ties go to uneven loads, being closer to freeing a bin."""
        loads = self._fills(packing)
        return len(loads), -int(loads @ loads)

    def founder(self, disorder: float) -> np.ndarray:
        """Build an initial packing with best-fit decreasing. ``disorder`` adds noise to the item order."""
        return self._best_fit(np.full(len(self.lengths), -1, BIN_DTYPE), disorder)

    def evolve(
        self, population: list[np.ndarray], generations: int
    ) -> list[np.ndarray]:
        """Evolve the population and return it best first. A child replaces the worst packing if it is better."""
        by_cost = {self.cost(packing): packing for packing in population}
        lower_bound = max(
            -(-self.lengths.sum() // self.capacity),
            np.count_nonzero(2 * self.lengths > self.capacity),
        )
        for _ in range(generations):
            costs = sorted(by_cost)
            if costs[0][0] == lower_bound:
                break
            recipient_cost, donor_cost = (
                costs[self.chance.integers(len(costs), size=tournament_size).min()]
                for tournament_size in (3, 1)
            )
            child = self.mutate(
                self.cross(by_cost[recipient_cost], by_cost[donor_cost])
            )
            by_cost.setdefault(self.cost(child), child)
            if len(by_cost) > len(population):
                del by_cost[max(by_cost)]
        return [by_cost[cost] for cost in sorted(by_cost)]

    def cross(self, recipient: np.ndarray, donor: np.ndarray) -> np.ndarray:
        """Apply crossover: inject some of the donor's fuller bins, and repack the recipient's bins that overlap them."""
        loads = self._fills(donor)
        well_filled_bins = np.flatnonzero(loads >= np.median(loads))
        is_injected = np.isin(
            donor,
            self.chance.choice(
                well_filled_bins, self.chance.integers(MAX_INJECTED_BINS) + 1
            ),
        )
        child = np.where(np.isin(recipient, recipient[is_injected]), -1, recipient)
        return self._best_fit(
            np.where(is_injected, donor + len(recipient), child), disorder=0
        )

    def mutate(self, packing: np.ndarray) -> np.ndarray:
        """Remove a few random bins, weighted by free space, and repack their items."""
        weights = self.capacity - self._fills(packing) + 0.1
        removed_bins = self.chance.choice(
            len(weights),
            self.chance.integers(MAX_MUTATED_BINS) + 1,
            p=weights / weights.sum(),
        )
        return self._best_fit(
            np.where(np.isin(packing, removed_bins), -1, packing), disorder=0.1
        )

    def _fills(self, packing: np.ndarray) -> np.ndarray:
        return np.bincount(packing + 1, self.lengths)[1:].astype(np.int64)

    def _best_fit(self, packing: np.ndarray, disorder: float) -> np.ndarray:
        """Place each unassigned item (bin -1), longest first, in the fullest bin that fits it, or in a new bin."""
        loads = self._fills(packing)
        unassigned = np.flatnonzero(packing < 0)
        noisy_lengths = self.lengths[unassigned] * self.chance.lognormal(
            0, disorder, len(unassigned)
        )
        unassigned = unassigned[np.argsort(-noisy_lengths, kind="stable")]
        # Encode each open bin as one integer (free space << 32 | bin ID), so that bins sort by free space.
        bin_ids = np.flatnonzero((loads > 0) & (loads < self.capacity))
        open_bins = np.sort((self.capacity - loads[bin_ids]) << 32 | bin_ids).tolist()
        n_bins = len(loads)
        assignments = []
        for required_space in (self.lengths[unassigned] << 32).tolist():
            best_index = bisect_left(open_bins, required_space)
            if best_index < len(open_bins):
                selected_bin = open_bins.pop(best_index)
            else:
                selected_bin = self.capacity << 32 | n_bins
                n_bins = n_bins + 1
            assignments.append(selected_bin & 0xFFFFFFFF)
            if (selected_bin - required_space) >> 32:
                insort(open_bins, selected_bin - required_space)
        packing[unassigned] = assignments
        return (np.cumsum(np.bincount(packing) > 0) - 1).astype(BIN_DTYPE)[packing]
