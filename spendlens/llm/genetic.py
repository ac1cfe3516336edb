"""Per-island evolution for an island-model grouping genetic algorithm for bin packing.

Genes represent whole bins rather than items (Falkenauer, "A hybrid grouping genetic algorithm for
bin packing", Journal of Heuristics 1996). A packing is an array mapping each item to a bin ID,
with IDs contiguous from 0.
"""

from bisect import bisect_left, insort
from dataclasses import dataclass

import numpy as np

_DISPLACED = -1
_INJECTED_BINS = 6
_MUTATED_BINS = 16


@dataclass(frozen=True)
class Island:
    lengths: np.ndarray
    capacity: int
    random: np.random.Generator

    def cost(self, packing: np.ndarray) -> tuple[int, int]:
        """Return a cost favoring fewer bins, then uneven loads (closer to eliminating a bin)."""
        loads = self._fills(packing)
        return len(loads), -int(loads @ loads)

    def found(self, size: int) -> list[np.ndarray]:
        """Initialize a population from best-fit decreasing, tight filling and mutations of both."""
        unassigned = np.full(len(self.lengths), _DISPLACED, np.int32)
        seed_packings = [self.best_fit(unassigned), self.fill_tightly(unassigned)]
        return seed_packings + [
            self.mutate(seed_packings[i % 2]) for i in range(size - 2)
        ]

    def evolve(
        self, packings: list[np.ndarray], size: int, n_offspring: int
    ) -> list[np.ndarray]:
        """Run up to ``n_offspring`` crossovers and return the top ``size`` packings, best first."""
        population = {self.cost(packing): packing for packing in packings}
        min_bins = self._lower_bound()
        for _ in range(n_offspring):
            ranking = sorted(population)[:size]
            if ranking[0][0] == min_bins:
                break
            rank_a, rank_b, donor_rank = self.random.integers(len(ranking), size=3)
            child = self.cross(
                population[ranking[min(rank_a, rank_b)]],
                population[ranking[donor_rank]],
            )
            population = {cost: population[cost] for cost in ranking}
            population |= {
                self.cost(packing): packing for packing in (child, self.mutate(child))
            }
        return [population[cost] for cost in sorted(population)[:size]]

    def cross(self, parent: np.ndarray, donor: np.ndarray) -> np.ndarray:
        """Perform crossover: inject whole donor bins, remove parent bins that share items with
        them, and reinsert the displaced items using best-fit decreasing.

        A donor bin is eligible if its load exceeds the mean load of its items' bins in the parent.
        """
        parent_loads = self._fills(parent)
        gain = self._fills(donor) - np.bincount(
            donor, parent_loads[parent]
        ) / np.bincount(donor)
        sampled_bins = self._draw(
            np.maximum(gain, 0), self.random.integers(_INJECTED_BINS) + 1
        )
        is_injected = np.isin(donor, sampled_bins[gain[sampled_bins] > 0])
        child = np.where(np.isin(parent, parent[is_injected]), _DISPLACED, parent)
        child[is_injected] = donor[is_injected] + len(parent_loads)
        return self.best_fit(child)

    def mutate(self, packing: np.ndarray) -> np.ndarray:
        """Sample bins weighted by free space and repack their items with ``fill_tightly``."""
        sampled_bins = self._draw(
            self.capacity - self._fills(packing) + 1, _MUTATED_BINS
        )
        return self.fill_tightly(
            np.where(np.isin(packing, sampled_bins), _DISPLACED, packing)
        )

    def best_fit(self, partial: np.ndarray) -> np.ndarray:
        """Assign each displaced item, longest first, to the fullest bin with enough free space."""
        packing, items = self._displaced(partial)
        free_space = self.capacity - self._fills(packing)
        n_bins = len(free_space)
        usable = np.flatnonzero(
            free_space >= self.lengths[items].min(initial=self.capacity)
        )
        open_bins = sorted(zip(free_space[usable].tolist(), usable.tolist()))
        for item, length in zip(items.tolist(), self.lengths[items].tolist()):
            best_index = bisect_left(open_bins, (length, 0))
            if best_index == len(open_bins):
                open_bins.append((self.capacity, n_bins))
                n_bins += 1
            remaining, bin_id = open_bins.pop(best_index)
            packing[item] = bin_id
            if remaining > length:
                insort(open_bins, (remaining - length, bin_id))
        return packing

    def fill_tightly(self, partial: np.ndarray) -> np.ndarray:
        """Start each new bin with the longest displaced item; fill it exactly with one or two more.

        If there is no exact fit, add the longest item that fits and repeat.
        """
        packing, items = self._displaced(partial)
        counts = np.bincount(self.lengths[items], minlength=self.capacity + 1)
        offsets_by_length = len(items) - np.cumsum(counts)
        bin_id, remaining = packing.max(), 0
        for _ in items:
            if not counts[: remaining + 1].any():
                bin_id, remaining = bin_id + 1, self.capacity
            candidates = counts[: remaining + 1].nonzero()[0]
            length = candidates[-1]
            if length < remaining < self.capacity:
                cum_pairs = (
                    counts[candidates]
                    * (counts[remaining - candidates] - (2 * candidates == remaining))
                ).cumsum()
                if cum_pairs[-1]:
                    length = candidates[
                        cum_pairs.searchsorted(
                            self.random.random() * cum_pairs[-1], "right"
                        )
                    ]
            counts[length] -= 1
            packing[items[offsets_by_length[length] + counts[length]]] = bin_id
            remaining -= length
        return packing

    def _displaced(self, partial: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return a copy with contiguous bin IDs, and its displaced items sorted longest first."""
        packing = partial.astype(np.int32)
        assigned = partial != _DISPLACED
        packing[assigned] = (np.cumsum(np.bincount(partial[assigned]) > 0) - 1)[
            partial[assigned]
        ]
        items = np.flatnonzero(~assigned)
        return packing, items[np.argsort(-self.lengths[items], kind="stable")]

    def _fills(self, packing: np.ndarray) -> np.ndarray:
        return np.bincount(packing + 1, self.lengths)[1:].astype(np.int64)

    def _draw(self, weights: np.ndarray, count: int) -> np.ndarray:
        """Return a weighted sample of up to ``count`` indices, without replacement."""
        priority = weights / self.random.exponential(size=len(weights))
        return np.argpartition(-priority, min(count, len(weights)) - 1)[:count]

    def _lower_bound(self) -> int:
        """Return a lower bound on the bin count (Martello and Toth, 1990). Each item over half the
        capacity needs its own bin, whose free space is wasted unless enough smaller items fit.
        """
        sizes = np.arange(self.capacity + 1)
        counts = np.bincount(self.lengths, minlength=self.capacity + 1)
        residual_counts = np.where(2 * sizes < self.capacity, counts[::-1], 0)
        wasted_space = max(np.cumsum((residual_counts - counts) * sizes).max(), 0)
        return int(-(-(self.lengths.sum() + wasted_space) // self.capacity))
