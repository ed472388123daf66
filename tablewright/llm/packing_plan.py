"""Bin packing of pieces into sequences, planned from the histogram of piece lengths alone.

The plan operates on runs of identical sequences, so its size and cost depend on the capacity and not on
the number of pieces.
"""

from collections import Counter, defaultdict
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

MAX_COMPLEMENT = 3


class SlotAssignment(NamedTuple):
    """An assignment of same-length pieces with ranks in ``[first_rank, end_rank)`` to consecutive sequences.

    Each sequence from ``first_sequence`` onward holds ``copies`` pieces, starting at ``first_offset``.
    """

    length: int
    first_rank: int
    end_rank: int
    copies: int
    first_sequence: int
    first_offset: int


class PieceInventory:
    """Counts of unassigned pieces, with an index of the sums reachable with one, two or three of their lengths."""

    def __init__(self, counts: dict[int, int], capacity: int):
        self.counts = np.zeros(capacity + 1, np.int64)
        # ``ways[n, total]`` is the number of multisets of n available lengths that sum to ``total``.
        self.ways = np.zeros((MAX_COMPLEMENT + 1, capacity + 1), np.int64)
        self.ways[0, 0] = 1
        for length, count in counts.items():
            self.change(length, count)

    def change(self, length: int, delta: int) -> None:
        """Add or remove pieces. The index is updated only when a length's count changes to or from zero."""
        old_count, self.counts[length] = (
            self.counts[length],
            self.counts[length] + delta,
        )
        if not old_count and delta:
            for n in range(1, MAX_COMPLEMENT + 1):
                self.ways[n, length:] += self.ways[n - 1, :-length]
        elif old_count and not self.counts[length]:
            for n in range(MAX_COMPLEMENT, 0, -1):
                self.ways[n, length:] -= self.ways[n - 1, :-length]

    def longest(self, max_length: int) -> int:
        """Return the largest available length up to ``max_length``, or 0 if there is none."""
        return int(np.flatnonzero(self.counts[: max_length + 1]).max(initial=0))

    def complement(self, gap: int) -> list[int] | None:
        """Return the lengths of the fewest available pieces (at most three) that fill ``gap`` exactly, or None."""
        candidates = (
            lengths
            for n in range(MAX_COMPLEMENT + 1)
            for lengths in self._sums(gap, n, 1)
        )
        return next(
            (
                lengths
                for lengths in candidates
                if all(lengths.count(x) <= self.counts[x] for x in lengths)
            ),
            None,
        )

    def _sums(self, total: int, n: int, min_length: int) -> Iterator[list[int]]:
        """Yield sorted lists of n lengths that sum to ``total``, most balanced first because short pieces are scarce."""
        if not self.ways[n, total]:
            return
        if n == 0:
            yield []
            return
        candidates = np.arange(total // n, min_length - 1, -1)
        for first in candidates[
            (self.counts[candidates] > 0) & (self.ways[n - 1, total - candidates] > 0)
        ].tolist():
            yield from (
                [first, *rest] for rest in self._sums(total - first, n - 1, first)
            )


class PackingPlan:
    """The slots assigned so far, and the runs of sequences grouped by remaining capacity."""

    def __init__(self, capacity: int):
        self.capacity, self.sequences = capacity, 0
        self.slots: list[SlotAssignment] = []
        self.placed: Counter[int] = Counter()
        self.runs_by_room: dict[int, list[range]] = defaultdict(list)

    def add_full(self, pattern: Counter[int], count: int) -> None:
        """Allocate ``count`` sequences and fill each with ``pattern``."""
        run, free_space = self._open(count), self.capacity
        for length, copies in pattern.items():
            free_space = self._fill(run, free_space, length, copies)

    def best_fit(self, length: int, count: int) -> None:
        """Assign each piece where it leaves the least free space, allocating new sequences only when it fits nowhere."""
        while count:
            free_space = min(
                (space for space in self.runs_by_room if space >= length),
                default=self.capacity,
            )
            copies = min(free_space // length, count)
            run = (
                self._open(count // copies)
                if free_space == self.capacity
                else self._take(free_space, count // copies)
            )
            self.runs_by_room[self._fill(run, free_space, length, copies)].append(run)
            count -= copies * len(run)

    def _open(self, count: int) -> range:
        self.sequences += count
        return range(self.sequences - count, self.sequences)

    def _take(self, free_space: int, max_sequences: int) -> range:
        run = self.runs_by_room[free_space].pop()
        if run[max_sequences:]:
            self.runs_by_room[free_space].append(run[max_sequences:])
        elif not self.runs_by_room[free_space]:
            del self.runs_by_room[free_space]
        return run[:max_sequences]

    def _fill(self, run: range, free_space: int, length: int, copies: int) -> int:
        first_rank = self.placed[length]
        self.placed[length] += copies * len(run)
        self.slots.append(
            SlotAssignment(
                length,
                first_rank,
                self.placed[length],
                copies,
                run.start,
                self.capacity - free_space,
            )
        )
        return free_space - copies * length


def _find_exact_pattern(
    inventory: PieceInventory, capacity: int
) -> Counter[int] | None:
    """Find lengths that fill a sequence exactly, greedily taking the longest that fits until the gap has a complement."""
    selected, complement = [], None
    while complement is None and (
        length := inventory.longest(capacity - sum(selected))
    ):
        selected.append(length)
        inventory.change(length, -1)
        complement = inventory.complement(capacity - sum(selected))
    for length in selected:
        inventory.change(length, 1)
    return None if complement is None else Counter(selected + complement)


def plan_packing(counts: dict[int, int], capacity: int) -> PackingPlan:
    """Fill sequences exactly, longest pieces first, then pack the remainder with best-fit decreasing."""
    inventory = PieceInventory(counts, capacity)
    plan = PackingPlan(capacity)
    residual = {}
    while longest := inventory.longest(capacity):
        if pattern := _find_exact_pattern(inventory, capacity):
            count = min(
                int(inventory.counts[length]) // copies
                for length, copies in pattern.items()
            )
            plan.add_full(pattern, count)
            for length, copies in pattern.items():
                inventory.change(length, -copies * count)
        else:
            residual[longest] = int(inventory.counts[longest])
            inventory.change(longest, -residual[longest])
    for length, count in residual.items():
        plan.best_fit(length, count)
    return plan
