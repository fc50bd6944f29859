"""Bin packing of a length histogram using the configuration linear program (LP).

A configuration is a multiset of lengths that fits into one sequence. The LP minimizes the
fractional number of sequences needed to cover the histogram. Its size depends only on the capacity,
not on the number of pieces.
"""

from bisect import bisect_right
from collections import Counter
from collections.abc import Iterator, Mapping, Sequence

import numpy as np

LENGTH_CLASSES = 128
STEPS_PER_CLASS = 50

# The fraction by which one step lowers the price of a length class.
_LEARNING_RATE = 0.02
# Cached configurations are reused while their value exceeds this fraction of the last optimum.
_REUSE_THRESHOLD = 0.995
_SHORT_PIECE_RATIO = 1 / 16

Layout = tuple[Mapping[int, int], int]


def plan_sequences(histogram: Mapping[int, int], capacity: int) -> list[Layout]:
    """Pack exactly the histogram's pieces into layouts of (piece counts by length, sequence count).

    Adjacent lengths are grouped into classes and rounded up to the longest length in each. The LP
    is solved over those classes, and its fractional solution is rounded to sequences of actual
    pieces. Slots are filled as the LP specifies, unless pooling some of them saves sequences.
    """
    if not all(0 < length <= capacity for length in histogram):
        raise ValueError(f"lengths must be from 1 to {capacity}")
    full_layouts = (
        [({capacity: 1}, histogram[capacity])] if capacity in histogram else []
    )
    remaining = {
        length: count for length, count in histogram.items() if length < capacity
    }
    if not remaining:
        return full_layouts
    solution = solve_covering_lp(*_build_length_classes(remaining), capacity)
    plans = (
        list(_round_solution(solution, _PieceInventory(remaining, capacity), pool))
        for pool in (False, True)
    )
    return full_layouts + min(plans, key=lambda plan: sum(copies for _, copies in plan))


def solve_covering_lp(
    sizes: np.ndarray, demands: np.ndarray, capacity: int
) -> dict[tuple[int, ...], float]:
    """Cover the demand for each size with few configurations, using multiplicative weights.

    Each size has a price that starts at the size and decays exponentially with the covered fraction
    of its demand. Each step solves a knapsack for the most valuable configuration at those prices
    and adds a small amount of it. The price of a fully covered size is zero (Young, "Sequential and
    Parallel Algorithms for Mixed Packing and Covering", 2001).
    """
    coverage = np.zeros(len(sizes))
    cached_configs = np.zeros((1, len(sizes)))
    best_value = 0.0
    amounts: dict[tuple[int, ...], float] = Counter()
    while (is_uncovered := coverage < 1 - 1e-9).any():
        prices = (
            is_uncovered * sizes * np.exp(-_LEARNING_RATE * STEPS_PER_CLASS * coverage)
        )
        if (cached_configs @ prices).max() <= _REUSE_THRESHOLD * best_value:
            cached_configs = find_best_configurations(sizes, prices, capacity)
            best_value = (cached_configs @ prices).max()
        counts = cached_configs[(cached_configs @ prices).argmax()] * is_uncovered
        used = np.flatnonzero(counts)
        step_size = np.minimum(1 / STEPS_PER_CLASS, 1 - coverage[used])
        amount = (step_size * demands[used] / counts[used]).min()
        coverage += amount * counts / demands
        amounts[tuple(np.repeat(sizes, counts.astype(int))[::-1].tolist())] += amount
    return amounts


def find_best_configurations(
    sizes: np.ndarray, prices: np.ndarray, capacity: int
) -> np.ndarray:
    """For each size with a nonzero price, return the counts of the best configuration including it.

    One dynamic program gives the best value for every remaining capacity, so all sizes share it.
    """
    priced_indices = np.flatnonzero(prices)
    best_value = np.zeros(capacity + 1)
    last_bundle = np.zeros(capacity + 1, int)
    # Binary splitting: any count is a sum of bundles of 1, 2, 4, ... copies. Bundle 0 is empty.
    bundles = [(0, 0)]
    for size_idx in priced_indices.tolist():
        size, price = int(sizes[size_idx]), prices[size_idx]
        if best_value[size] >= price:
            continue
        for copies in (2**power for power in range((capacity // size).bit_length())):
            candidate = best_value[: -copies * size] + copies * price
            np.putmask(
                last_bundle[copies * size :],
                candidate > best_value[copies * size :],
                len(bundles),
            )
            np.maximum(
                best_value[copies * size :], candidate, out=best_value[copies * size :]
            )
            bundles.append((size_idx, copies))
    size_indices, copies = np.array(bundles).T
    counts = np.eye(len(sizes))[priced_indices]
    remaining = capacity - sizes[priced_indices]
    while (bundle := last_bundle[remaining]).any():
        counts[np.arange(len(priced_indices)), size_indices[bundle]] += copies[bundle]
        remaining = remaining - copies[bundle] * sizes[size_indices[bundle]]
    return counts


def _build_length_classes(
    histogram: Mapping[int, int],
) -> tuple[np.ndarray, np.ndarray]:
    """Return the maximum length and the piece count of each length class.

    Rounding up wastes least when class density is proportional to the square root of the counts.
    """
    lengths, counts = np.array(sorted(histogram.items())).T
    if len(lengths) <= LENGTH_CLASSES:
        return lengths, counts
    cum_weight = np.sqrt(counts * np.diff(lengths, prepend=0)).cumsum()
    class_ends = np.unique(
        np.searchsorted(
            cum_weight, np.linspace(0, cum_weight[-1], LENGTH_CLASSES + 1)[1:]
        )
    )
    return lengths[class_ends], np.diff(counts.cumsum()[class_ends], prepend=0)


class _PieceInventory:
    """Tracks the pieces not yet assigned to a sequence."""

    def __init__(self, histogram: Mapping[int, int], capacity: int):
        self.capacity = capacity
        self.counts = dict(histogram)
        self.lengths = sorted(histogram)

    def take(self, slots: Sequence[int], max_copies: float) -> Layout:
        """Fill up to ``max_copies`` identical sequences: slots first, then the rest by best fit."""
        layout, remaining = Counter(), self.capacity
        for slot in slots:
            if length := self._longest(slot, layout):
                layout[length] += 1
                remaining -= length
        while length := self._longest(remaining, layout):
            layout[length] += 1
            remaining -= length
        copies = min(
            max_copies,
            *(self.counts[length] // count for length, count in layout.items()),
        )
        for length, count in layout.items():
            self.counts[length] -= copies * count
            if not self.counts[length]:
                self.lengths.remove(length)
        return layout, copies

    def _longest(self, max_length: int, reserved: Counter) -> int:
        for index in reversed(range(bisect_right(self.lengths, max_length))):
            if self.counts[length := self.lengths[index]] > reserved[length]:
                return length
        return 0


def _round_solution(
    solution: Mapping[tuple[int, ...], float], inventory: _PieceInventory, pool: bool
) -> Iterator[Layout]:
    """Round the LP solution with a carry, so that similar configurations combine their fractions.

    Each slot takes the longest piece that fits. With ``pool``, the last slot and very short slots
    are merged into the remaining capacity, which can recover space lost to grouping the lengths.
    """
    carry = 0.5
    for configuration in sorted(solution, reverse=True):
        carry += solution[configuration]
        slots = configuration
        if pool:
            slots = [
                slot
                for slot in configuration[:-1]
                if slot > _SHORT_PIECE_RATIO * inventory.capacity
            ]
        while carry >= 1 and inventory.lengths:
            layout, copies = inventory.take(slots, int(carry))
            carry -= copies
            yield layout, copies
    while inventory.lengths:
        yield inventory.take((), float("inf"))
