"""Plan a bin packing from a histogram of piece lengths using linear grouping.

Follows Fernandez de la Vega and Lueker (1981). Large pieces are sorted into groups of equal
cardinality and rounded up to the maximum length in their group. A linear program over these few
sizes, solved by column generation (Gilmore and Gomory, 1961), determines how many times to use each
configuration. Actual pieces then replace the rounded ones, and the rest are placed by best fit.

All steps operate on runs of identical sequences, so runtime and plan size do not grow with the corpus.
"""

from bisect import bisect_left, insort
from collections import deque
from collections.abc import Iterator, Mapping
from itertools import accumulate
from typing import NamedTuple

import numpy as np

NUM_SIZE_GROUPS = 256
SMALL_PIECE_FRACTION = 1 / 8
# The LP solver stops once its solution is provably within this relative gap of the optimum.
OPTIMALITY_GAP = 2e-4
# Every basis is a valid packing, so hitting this limit can only increase the sequence count.
MAX_PRICING_ROUNDS = 500
# Number of recent pricing rounds whose configurations are kept as candidates.
CACHED_PRICING_ROUNDS = 6
# Padding value for configurations that have fewer pieces than others.
VACANT = -1


class Placement(NamedTuple):
    """Consecutive pieces of one length, assigned ``per_sequence`` at a time to consecutive sequences.

    A piece's rank is its index among all pieces sorted by ascending length.
    """

    length: int
    first_rank: int
    pieces: int
    first_sequence: int
    per_sequence: int
    first_offset: int


class _SequenceRun(NamedTuple):
    """Consecutive sequences with the same remaining capacity."""

    room: int
    first_sequence: int
    sequences: int


def plan_packing(
    length_counts: Mapping[int, int],
    capacity: int,
    groups: int = NUM_SIZE_GROUPS,
    small_fraction: float = SMALL_PIECE_FRACTION,
) -> list[Placement]:
    """Return placements for all pieces, given the piece count for each length from 1 to ``capacity``."""
    if not all(
        length is not None and 0 < length <= capacity for length in length_counts
    ):
        raise ValueError(f"Every length must be between 1 and {capacity}.")
    packing = _PackingState(length_counts, capacity)
    large_counts = {
        length: count
        for length, count in length_counts.items()
        if small_fraction * capacity < length < capacity
    }
    if large_counts:
        size_groups = _linear_groups(large_counts, groups)
        demands = np.array(
            [sum(count for _, count in group) for group in size_groups.values()]
        )
        for sizes, num_sequences in _solve_fractional_packing(
            np.array(list(size_groups)), demands, capacity
        ):
            packing.substitute([size_groups[size] for size in sizes], num_sequences)
    for length in sorted(length_counts, reverse=True):
        packing.best_fit(length)
    return packing.placements


def _linear_groups(
    length_counts: Mapping[int, int], groups: int
) -> dict[int, deque[tuple[int, int]]]:
    """Map each rounded size to the (length, count) pairs it represents, longest first."""
    cardinality = -(-sum(length_counts.values()) // groups)
    size_groups, free_slots, size = {}, 0, 0
    for length, count in sorted(length_counts.items(), reverse=True):
        while count:
            if not free_slots:
                size, free_slots = length, cardinality
            num_assigned = min(count, free_slots)
            size_groups.setdefault(size, deque()).append((length, num_assigned))
            count = count - num_assigned
            free_slots = free_slots - num_assigned
    return size_groups


def _solve_fractional_packing(
    sizes: np.ndarray, demands: np.ndarray, capacity: int
) -> Iterator[tuple[list[int], int]]:
    """Solve the LP relaxation and yield each configuration's sizes and its usage count, rounded down."""
    # Perturb the demands, since ties stall the simplex method. Adding less than one piece changes no rounded result.
    perturbed_demands = demands + np.random.default_rng(0).uniform(
        0.001, 0.01, len(sizes)
    )
    basis = _SimplexBasis(capacity // sizes, perturbed_demands)
    candidate_pool = deque(maxlen=CACHED_PRICING_ROUNDS)
    lower_bound = (sizes * perturbed_demands).sum() / capacity
    for _ in range(MAX_PRICING_ROUNDS):
        candidate_pool.append(_solve_knapsack(sizes, basis.prices, capacity))
        lower_bound = max(
            lower_bound, basis.uses.sum() / basis.values_of(candidate_pool[-1]).max()
        )
        if basis.uses.sum() <= lower_bound * (1 + OPTIMALITY_GAP):
            break
        basis.improve(np.concatenate(candidate_pool))
    for configuration, usage_count in zip(basis.configurations, basis.uses):
        if usage_count >= 1:
            yield sizes[configuration].tolist(), int(usage_count)


class _SimplexBasis:
    """Revised simplex state: as many configurations as there are sizes, and their usage counts.

    Configurations are stored as short arrays of size indices to avoid matrix multiplication.
    Thousands of tiny multithreaded matrix products could take minutes on a busy machine.
    """

    def __init__(self, max_pieces: np.ndarray, demands: np.ndarray):
        self.configurations = [
            np.full(count, size_index) for size_index, count in enumerate(max_pieces)
        ]
        self.inverse = np.diag(1 / max_pieces)
        self.uses = demands / max_pieces
        self.prices = 1 / max_pieces

    def values_of(self, candidates: np.ndarray) -> np.ndarray:
        """Return the total dual price of each configuration's pieces, in units of sequences."""
        return np.append(self.prices, 0)[candidates].sum(axis=1)

    def improve(self, candidates: np.ndarray) -> None:
        """Pivot candidate configurations into the basis while any has a value above one sequence."""
        for _ in self.configurations:
            values = self.values_of(candidates)
            if values.max() <= 1 + OPTIMALITY_GAP / 2:
                return
            entering = candidates[values.argmax()]
            entering = entering[entering != VACANT]
            direction = self.inverse[:, entering].sum(axis=1)
            ratios = np.where(
                direction > 1e-7, self.uses / np.maximum(direction, 1e-7), np.inf
            )
            leaving = ratios.argmin()
            pivot_row = self.inverse[leaving] / direction[leaving]
            self.inverse -= np.outer(direction, pivot_row)
            self.uses = np.maximum(self.uses - ratios[leaving] * direction, 0)
            self.prices -= (values.max() - 1) * pivot_row
            self.inverse[leaving], self.uses[leaving], self.configurations[leaving] = (
                pivot_row,
                ratios[leaving],
                entering,
            )


def _solve_knapsack(sizes: np.ndarray, prices: np.ndarray, capacity: int) -> np.ndarray:
    """Return the highest-value configuration containing each size, using the knapsack recurrence."""
    min_size = sizes.min()
    values = np.zeros(capacity + 1)
    contents = np.full((capacity + 1, capacity // min_size), VACANT)
    for block_start in range(min_size, capacity + 1, min_size):
        capacities = np.arange(block_start, min(block_start + min_size, capacity + 1))
        remaining = capacities[:, None] - sizes
        totals = np.where(remaining >= 0, values[np.maximum(remaining, 0)] + prices, 0)
        is_positive = totals.max(axis=1) > 0
        capacities = capacities[is_positive]
        best_indices = totals.argmax(axis=1)[is_positive]
        values[capacities] = (
            values[capacities - sizes[best_indices]] + prices[best_indices]
        )
        contents[capacities] = np.column_stack(
            [best_indices, contents[capacities - sizes[best_indices], :-1]]
        )
    return np.column_stack([np.arange(len(sizes)), contents[capacity - sizes, :-1]])


class _PackingState:
    """Tracks the open sequences and the unplaced pieces."""

    def __init__(self, length_counts: Mapping[int, int], capacity: int):
        lengths = sorted(length_counts)
        self.capacity = capacity
        self.unplaced = dict(length_counts)
        self.end_ranks = dict(
            zip(lengths, accumulate(length_counts[length] for length in lengths))
        )
        self.placements: list[Placement] = []
        self.by_room: list[_SequenceRun] = []
        self.opened = 0

    def substitute(
        self, slots: list[deque[tuple[int, int]]], num_sequences: int
    ) -> None:
        """Open sequences for one configuration and fill each slot with the next pieces from its size group."""
        runs = [self._open(num_sequences)]
        for group in slots:
            filled_runs = []
            while runs and group:
                run, (length, count) = runs.pop(), group.popleft()
                num_assigned = min(count, run.sequences)
                filled_runs.append(self._place(length, run, num_assigned, 1))
                runs += _remaining_runs(run, num_assigned)
                if count > num_assigned:
                    group.appendleft((length, count - num_assigned))
            runs += filled_runs
        for run in runs:
            insort(self.by_room, run)

    def best_fit(self, length: int) -> None:
        """Assign each unplaced piece of this length to the fullest sequence it fits in."""
        while count := self.unplaced[length]:
            best_index = bisect_left(self.by_room, (length,))
            if best_index < len(self.by_room):
                run = self.by_room.pop(best_index)
            else:
                run = self._open(max(count // (self.capacity // length), 1))
            per_sequence = min(run.room // length, count)
            num_sequences = min(run.sequences, count // per_sequence)
            for new_run in [
                self._place(length, run, num_sequences, per_sequence),
                *_remaining_runs(run, num_sequences),
            ]:
                insort(self.by_room, new_run)

    def _open(self, num_sequences: int) -> _SequenceRun:
        self.opened += num_sequences
        return _SequenceRun(self.capacity, self.opened - num_sequences, num_sequences)

    def _place(
        self, length: int, run: _SequenceRun, num_sequences: int, per_sequence: int
    ) -> _SequenceRun:
        """Add pieces to the first ``num_sequences`` sequences of a run and return those sequences as a new run."""
        first_rank = self.end_ranks[length] - self.unplaced[length]
        num_pieces = num_sequences * per_sequence
        offset = self.capacity - run.room
        self.placements.append(
            Placement(
                length, first_rank, num_pieces, run.first_sequence, per_sequence, offset
            )
        )
        self.unplaced[length] -= num_pieces
        return _SequenceRun(
            run.room - per_sequence * length, run.first_sequence, num_sequences
        )


def _remaining_runs(run: _SequenceRun, num_used: int) -> list[_SequenceRun]:
    return (
        [
            _SequenceRun(
                run.room, run.first_sequence + num_used, run.sequences - num_used
            )
        ]
        if num_used < run.sequences
        else []
    )
