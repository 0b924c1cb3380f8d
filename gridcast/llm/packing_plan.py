"""Bin packing by linear grouping (Fernandez de la Vega and Lueker, 1981), on a length histogram.

Sequences that hold the same lengths are planned together, so time and memory depend on the
capacity and the number of groups, never on the number of documents.
"""

from __future__ import annotations

import math
from bisect import bisect_left, insort
from collections import Counter, defaultdict
from collections.abc import Iterable, Mapping
from dataclasses import dataclass, replace

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

_OPTIMALITY_GAP = 1e-4
_PIVOTS_PER_SIZE = 4
_EPSILON = 1e-9


@dataclass(frozen=True)
class SequenceLayout:
    """Layout shared by ``count`` sequences: ``runs`` of (length, piece count), ``free`` tokens."""

    count: int
    free: int
    runs: tuple[tuple[int, int], ...] = ()

    def filled(self, count: int, length: int, per_seq: int) -> SequenceLayout:
        """Return a layout for ``count`` of these sequences, each with ``per_seq`` more pieces."""
        return SequenceLayout(
            count, self.free - length * per_seq, (*self.runs, (length, per_seq))
        )


def plan_layouts(
    histogram: Mapping[int, int], capacity: int, num_groups: int, small_fraction: float
) -> list[SequenceLayout]:
    """Plan layouts that hold exactly the pieces in a length-to-count histogram."""
    large = {
        length: n
        for length, n in histogram.items()
        if length > small_fraction * capacity
    }
    groups = linear_groups(large, num_groups)
    demands = {size: lengths.total() for size, lengths in groups.items()}
    layouts = [
        layout
        for sizes, count in optimise_configurations(demands, capacity)
        for layout in _substitute_actual_lengths(sizes, count, groups, capacity)
    ]
    small = Counter(
        {length: n for length, n in histogram.items() if length not in large}
    )
    return pack_best_fit(layouts, sum(groups.values(), small), capacity)


def linear_groups(histogram: Mapping[int, int], num_groups: int) -> dict[int, Counter]:
    """Partition the sorted pieces into groups of equal count, keyed by their maximum length."""
    cardinality = math.ceil(sum(histogram.values()) / num_groups)
    groups: dict[int, Counter] = defaultdict(Counter)
    size, free_slots = 0, 0
    for length, count in sorted(histogram.items(), reverse=True):
        while count:
            if not free_slots:
                size, free_slots = length, cardinality
            assigned = min(free_slots, count)
            groups[size][length] += assigned
            free_slots = free_slots - assigned
            count = count - assigned
    return groups


def optimise_configurations(
    demands: Mapping[int, int], capacity: int
) -> list[tuple[list[int], int]]:
    """Return the (sizes, count) configurations that cover the demands with the fewest sequences.

    Solves the cutting-stock LP by column generation with knapsack pricing (Gilmore and Gomory,
    1961). Counts are rounded down, leaving at most one configuration's worth of pieces per size.
    """
    if not demands:
        return []
    sizes, quantities = np.array(sorted(demands.items(), reverse=True)).T
    basis = _greedy_basis(sizes, quantities, capacity)
    inverse = np.linalg.inv(basis)
    lower_bound = sizes @ quantities / capacity
    for _ in range(_PIVOTS_PER_SIZE * len(sizes)):
        dual_prices, counts = inverse.sum(axis=0), np.maximum(inverse @ quantities, 0)
        column = _solve_knapsack(sizes, dual_prices, capacity)
        lower_bound = max(lower_bound, counts.sum() / max(dual_prices @ column, 1))
        if counts.sum() - lower_bound <= max(_OPTIMALITY_GAP * lower_bound, 0.5):
            break
        direction = inverse @ column
        rows = np.flatnonzero(direction > 1e-6)
        leaving = rows[np.argmin((counts[rows] + _EPSILON) / direction[rows])]
        pivot_row = inverse[leaving] / direction[leaving]
        inverse -= np.outer(direction, pivot_row)
        inverse[leaving], basis[:, leaving] = pivot_row, column
    counts = np.floor(np.linalg.solve(basis, quantities) + 1e-6).astype(np.int64)
    used = np.flatnonzero(counts > 0)
    return [
        (np.repeat(sizes, basis[:, index]).tolist(), int(counts[index]))
        for index in used
    ]


def pack_best_fit(
    layouts: Iterable[SequenceLayout], histogram: Mapping[int, int], capacity: int
) -> list[SequenceLayout]:
    """Pack pieces by best-fit decreasing, opening new sequences when none has enough space."""

    def get_free(layout: SequenceLayout) -> int:
        return layout.free

    bins = sorted(layouts, key=get_free)
    for length, remaining in sorted(histogram.items(), reverse=True):
        while remaining:
            index = bisect_left(bins, length, key=get_free)
            layout = (
                bins.pop(index)
                if index < len(bins)
                else SequenceLayout(remaining, capacity)
            )
            per_seq = min(layout.free // length, remaining)
            count = min(layout.count, remaining // per_seq)
            insort(bins, layout.filled(count, length, per_seq), key=get_free)
            if layout.runs and count < layout.count:
                insort(bins, replace(layout, count=layout.count - count), key=get_free)
            remaining -= count * per_seq
    return bins


def _substitute_actual_lengths(
    sizes: list[int], count: int, groups: dict[int, Counter], capacity: int
) -> list[SequenceLayout]:
    """Replace a configuration's rounded sizes with actual lengths, removed from ``groups``."""
    count = min(
        count, *(groups[size].total() // n for size, n in Counter(sizes).items())
    )
    layouts = [SequenceLayout(count, capacity)]
    for size in sizes:
        lengths, extended = groups[size], []
        for layout in layouts:
            remaining = layout.count
            while remaining:
                length = max(lengths)
                assigned = min(remaining, lengths[length])
                extended.append(layout.filled(assigned, length, 1))
                lengths -= {length: assigned}
                remaining -= assigned
        layouts = extended
    return layouts


def _greedy_basis(
    sizes: np.ndarray, quantities: np.ndarray, capacity: int
) -> np.ndarray:
    """Build an initial feasible basis greedily.

    Each step fills a configuration around the largest active size and repeats it until the demand
    for one of its sizes is exhausted.
    """
    basis = np.zeros((len(sizes), len(sizes)), np.int64)
    remaining = quantities.astype(float)
    is_active = np.ones(len(sizes), bool)
    while is_active.any():
        largest = is_active.argmax()
        # Among equally full configurations, prefer fewer, larger sizes to leave more flexibility.
        column = _solve_knapsack(
            sizes, is_active * sizes**1.0001, capacity - sizes[largest]
        )
        column[largest] += 1
        used = np.flatnonzero(column)
        exhausted = used[np.argmin(remaining[used] / column[used])]
        remaining -= column * remaining[exhausted] / column[exhausted]
        basis[:, exhausted], is_active[exhausted] = column, False
    return basis


def _solve_knapsack(sizes: np.ndarray, values: np.ndarray, capacity: int) -> np.ndarray:
    """Solve the unbounded knapsack problem and return the item count for each size."""
    counts = np.zeros(len(sizes), np.int64)
    candidates = np.flatnonzero((values > _EPSILON) & (sizes <= capacity))
    if not len(candidates):
        return counts
    lengths = sizes[candidates]
    profits = values[candidates]
    step = int(lengths.min())
    # best[capacity + c] is the maximum value for capacity c; negative capacities are infeasible.
    best = np.concatenate([np.full(capacity, -np.inf), np.zeros(capacity + step)])
    blocks = sliding_window_view(best, step)
    for index in range(capacity + step, 2 * capacity + 1, step):
        best[index : index + step] = (blocks[index - lengths] + profits[:, None]).max(
            axis=0
        )
    index = 2 * capacity
    while index >= capacity + step:
        choice = np.argmax(best[index - lengths] + profits)
        counts[candidates[choice]] += 1
        index -= lengths[choice]
    return counts
