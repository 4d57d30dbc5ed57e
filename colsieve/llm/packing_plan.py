"""Build a bin-packing plan from a histogram of chunk lengths, using linear grouping.

Based on de la Vega and Lueker, "Bin Packing Can Be Solved Within 1 + e in Linear Time" (1981):

1. Split large chunks into groups of equal cardinality and round lengths up within each group.
2. Solve a linear program for how often to use each configuration of these rounded sizes.
3. Substitute the actual lengths for the rounded sizes, which frees some capacity.
4. Place small chunks and any remaining large chunks using best-fit decreasing.

Sequences with the same layout are handled as one run. The running time and plan size depend on
the capacity and the number of groups, not on the number of chunks.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections import Counter, deque
from collections.abc import Mapping
from typing import NamedTuple

import numpy as np

_GRID_SIZE = 2048
_PIVOTS_PER_SIZE = 20
_TOLERANCE = 1e-7


class Placement(NamedTuple):
    """An assignment of ``n_pieces`` chunks of one length, starting at rank ``first_rank``.

    The chunks fill consecutive sequences from ``first_sequence``. Each sequence holds
    ``per_sequence`` of them, starting at ``offset``.
    """

    length: int
    first_rank: int
    n_pieces: int
    first_sequence: int
    per_sequence: int
    offset: int


class _SequenceRun(NamedTuple):
    """Consecutive sequences with the same remaining capacity."""

    room: int
    first: int
    size: int


def plan_packing(
    histogram: Mapping[int, int], capacity: int, groups: int, large_share: float
) -> list[Placement]:
    """Return placements for all chunks, given their counts by length.

    Chunks longer than ``large_share * capacity`` are treated as large.
    """
    if any(length is None or not 0 < length <= capacity for length in histogram):
        raise ValueError(f"every length must be between 1 and the capacity, {capacity}")
    plan = _PackingPlan(histogram, capacity)
    large_counts = {
        length: n for length, n in histogram.items() if length > large_share * capacity
    }
    if queues := _build_linear_groups(large_counts, groups):
        sizes = np.array(list(queues))
        demands = np.array([sum(n for _, n in queue) for queue in queues.values()])
        for configuration, n_sequences in zip(
            *_generate_configurations(sizes, demands, capacity)
        ):
            plan.substitute(
                [queues[size] for size in np.repeat(sizes, configuration)],
                int(n_sequences),
            )
    for length in sorted(histogram, reverse=True):
        plan.best_fit(length)
    return plan.placements


class _PackingPlan:
    def __init__(self, histogram: Mapping[int, int], capacity: int):
        self.placements: list[Placement] = []
        self._histogram = histogram
        self._capacity = capacity
        self._placed: Counter[int] = Counter()
        self._runs: list[_SequenceRun] = []
        self._n_sequences = 0

    def substitute(self, slots: list[deque[tuple[int, int]]], n_sequences: int) -> None:
        """Open new sequences and fill each slot with the next chunks from its group's queue."""
        runs = [self._open(n_sequences)]
        for queue in slots:
            next_runs = []
            for run in runs:
                while run.size and queue:
                    length, remaining = queue.popleft()
                    filled, run = self._fill(run, length, min(remaining, run.size), 1)
                    next_runs.append(filled)
                    if remaining > filled.size:
                        queue.appendleft((length, remaining - filled.size))
                next_runs.append(run)
            runs = next_runs
        self._keep(*runs)

    def best_fit(self, length: int) -> None:
        """Place each remaining chunk of this length in the fullest sequence that can hold it."""
        while remaining := self._histogram[length] - self._placed[length]:
            index = bisect_left(self._runs, (length,))
            if index == len(self._runs):
                self._keep(self._open(-(-remaining // (self._capacity // length))))
            run = self._runs.pop(index)
            per_sequence = min(run.room // length, remaining)
            self._keep(
                *self._fill(
                    run, length, min(remaining // per_sequence, run.size), per_sequence
                )
            )

    def _open(self, n_sequences: int) -> _SequenceRun:
        self._n_sequences += n_sequences
        return _SequenceRun(
            self._capacity, self._n_sequences - n_sequences, n_sequences
        )

    def _keep(self, *runs: _SequenceRun) -> None:
        for run in runs:
            if run.size and run.room:
                insort(self._runs, run)

    def _fill(
        self, run: _SequenceRun, length: int, n_sequences: int, per_sequence: int
    ) -> tuple[_SequenceRun, _SequenceRun]:
        """Place ``per_sequence`` chunks in each of the first ``n_sequences`` of a run.

        Returns two runs: the sequences that received chunks and those that did not.
        """
        rank = self._placed[length]
        offset = self._capacity - run.room
        self.placements.append(
            Placement(
                length,
                rank,
                n_sequences * per_sequence,
                run.first,
                per_sequence,
                offset,
            )
        )
        self._placed[length] += n_sequences * per_sequence
        filled = _SequenceRun(run.room - per_sequence * length, run.first, n_sequences)
        return filled, _SequenceRun(
            run.room, run.first + n_sequences, run.size - n_sequences
        )


def _build_linear_groups(
    histogram: Mapping[int, int], groups: int
) -> dict[int, deque[tuple[int, int]]]:
    """Return a queue of (length, count) pairs per group, keyed by the group's maximum length."""
    cardinality = -(-sum(histogram.values()) // groups)
    queues, free_slots = {}, 0
    for length, remaining in sorted(histogram.items(), reverse=True):
        while remaining:
            if not free_slots:
                queue = queues.setdefault(length, deque())
                free_slots = cardinality
            n_assigned = min(remaining, free_slots)
            queue.append((length, n_assigned))
            remaining = remaining - n_assigned
            free_slots = free_slots - n_assigned
    return queues


def _generate_configurations(
    sizes: np.ndarray, demands: np.ndarray, capacity: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return configurations (counts per size) and the number of whole sequences to fill with each.

    Uses the column generation method of Gilmore and Gomory (1961). Every iteration is feasible,
    so reaching the iteration limit may use extra sequences but never drops chunks.
    """
    step = -(-capacity // _GRID_SIZE)
    scaled_capacity = capacity // step
    sizes = np.minimum(-(-sizes // step), scaled_capacity)
    basis = np.diag(scaled_capacity // sizes)
    inverse = np.diag(1 / (scaled_capacity // sizes))
    for _ in range(_PIVOTS_PER_SIZE * len(sizes)):
        dual_prices = inverse.sum(axis=0)
        entering = _solve_knapsack(sizes, dual_prices, scaled_capacity)
        if dual_prices @ entering <= 1 + _TOLERANCE:
            break
        direction = inverse @ entering
        candidates = np.flatnonzero(direction > _TOLERANCE)
        leaving = candidates[
            np.argmin(inverse[candidates] @ demands / direction[candidates])
        ]
        pivot = inverse[leaving] / direction[leaving]
        inverse -= np.outer(direction, pivot)
        basis[leaving], inverse[leaving] = entering, pivot
    return basis, np.floor(np.maximum(inverse @ demands, 0) + _TOLERANCE)


def _solve_knapsack(sizes: np.ndarray, values: np.ndarray, capacity: int) -> np.ndarray:
    """Solve an unbounded knapsack by dynamic programming, in blocks of the smallest item size."""
    best_values = np.zeros(capacity + 1)
    min_size = sizes.min()
    for low in range(min_size, capacity - min_size + 1, min_size):
        high = min(low + min_size, capacity - min_size + 1)
        eligible = (sizes < high) & (values > 0)
        remaining = np.arange(low, high) - sizes[eligible, None]
        candidates = best_values[remaining] + values[eligible, None]
        best_values[low:high] = candidates.max(axis=0, where=remaining >= 0, initial=0)
    configuration = np.zeros(len(sizes), np.int64)
    while (
        candidates := np.where(
            sizes <= capacity, best_values[capacity - sizes] + values, 0
        )
    ).max() > 0:
        configuration[best_item := candidates.argmax()] += 1
        capacity -= sizes[best_item]
    return configuration
