"""Which lengths go together: the configuration program of bin packing over a histogram of lengths.

A pattern is a multiset of lengths that fit one sequence. The program asks how often to use each pattern so
that every document is covered with the fewest sequences. Its fractional form is solved by multiplicative
weights: lengths covered less weigh more, and the next pattern is the heaviest that fits, found by dynamic
programming over the capacity. Rounded down it gives whole sequences, and what is left goes where it fits best.

Work and memory depend on the capacity alone, not on the number of documents: documents of one length are
handled as a count, and sequences filled alike as a range.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator

import numpy as np


def heaviest_pattern(sizes: np.ndarray, weights: np.ndarray, room: int) -> list[int]:
    """Positions in `sizes` (ascending; repeats allowed) that fit `room` together and weigh most."""
    best, taken = np.zeros(room + 1), np.full(room + 1, -1)
    fits = np.searchsorted(sizes, np.arange(room + 1), side="right")
    for r in range(int(sizes[0]), room + 1):
        values = best[r - sizes[: fits[r]]] + weights[: fits[r]]
        taken[r] = values.argmax()
        best[r] = values[taken[r]]
    pattern = []
    while room >= sizes[0]:
        pattern.append(int(taken[room]))
        room -= sizes[taken[room]]
    return pattern


def fractional_patterns(sizes: np.ndarray, counts: np.ndarray, room: int, step: float) -> dict[tuple[int, ...], float]:
    """How often to use each pattern so that every size is covered. A round covers at most the share `step` of
    any size's documents; smaller steps take longer and come closer to the fewest sequences."""
    covered = np.zeros(len(sizes))
    used: dict[tuple[int, ...], float] = defaultdict(float)
    while covered.min() < 1:
        weights = np.exp((covered.min() - covered) / step) / counts
        pattern = heaviest_pattern(sizes, weights, room)
        kinds, times = np.unique(pattern, return_counts=True)
        amount = step * (counts[kinds] / times).min()
        covered[kinds] += amount * times / counts[kinds]
        used[tuple(sorted(pattern, reverse=True))] += amount
    return used


class Packing:
    """Sequences under construction, as ranges of equally filled ones, and the plan that fills them."""

    def __init__(self, histogram: dict[int, int], capacity: int) -> None:
        self.left = dict(sorted(histogram.items(), reverse=True))
        self.total = dict(self.left)
        self.capacity, self.sequences = capacity, 0
        self.rows: list[tuple[int, int, int, int, int]] = []
        self.open: list[list[tuple[int, int]]] = [[] for _ in range(capacity + 1)]  # by room left: (first sequence, how many)

    def new(self, count: int) -> tuple[int, int]:
        self.sequences += count
        return self.sequences - count, count

    def put(self, length: int, first: int, count: int, room: int) -> None:
        """One document of `length` into each of `count` sequences."""
        self.rows.append((length, self.total[length] - self.left[length], count, first, self.capacity - room))
        self.left[length] -= count

    def use(self, lengths: list[list[int]], count: int) -> None:
        """Fill `count` new sequences with a document from each list of interchangeable lengths. The last one of
        a sequence is the longest document of any length that fits, so that rounding leaves no gap."""
        ranges = [(*self.new(count), self.capacity)]
        for choice in lengths[:-1]:
            ranges = [filled for part in ranges for filled in self._fill(*part, choice)]
        for part in ranges:
            for first, n, room in self._fill(*part, range(part[2], 0, -1)):
                self.open[room].append((first, n))

    def _fill(self, first: int, count: int, room: int, choice: Iterable[int]) -> Iterator[tuple[int, int, int]]:
        """Put a document of the first length of `choice` that is left into each sequence of a range."""
        for length in choice:
            if not count:
                return
            if k := min(count, self.left.get(length, 0)):
                self.put(length, first, k, room)
                yield first, k, room - length
                first, count = first + k, count - k
        if count:
            yield first, count, room

    def best_fit(self) -> None:
        """What is left, longest first, each into the fullest sequence that still has room."""
        for length in self.left:
            room = length
            while self.left[length]:
                while room <= self.capacity and not self.open[room]:
                    room += 1
                if room > self.capacity:
                    each = self.capacity // length
                    self.open[self.capacity].append(self.new(-(-self.left[length] // each)))
                    room = self.capacity
                first, n = self.open[room].pop()
                k = min(n, self.left[length])
                self.put(length, first, k, room)
                if k < n:
                    self.open[room].append((first + k, n - k))
                self.open[room - length].append((first, k))
                room = max(length, room - length) if room - length >= length else room


def plan_packing(histogram: dict[int, int], capacity: int, grain: int = 16, step: float = 0.2, shares: tuple[float, ...] = (1.0, 0.5, 0.2, 0.1, 0.0)) -> np.ndarray:
    """Rows (length, first, count, sequence, offset): of the documents of `length`, those numbered from `first`
    on go one each to the `count` sequences from `sequence` on, at `offset`.

    The program sees lengths rounded up to multiples of `grain`. Its patterns are used for a share of their fractional
    number, and best fit places the rest, which needs short documents to close gaps. All `shares` are tried, and the
    plan with the fewest sequences is kept; 0 is best fit alone.
    """
    classes: dict[int, list[int]] = defaultdict(list)
    for length in sorted(histogram, reverse=True):
        if (size := -(-length // grain)) <= capacity // grain:  # longer ones fill a sequence alone
            classes[size].append(length)
    sizes = np.array(sorted(classes))
    counts = np.array([sum(histogram[x] for x in classes[s]) for s in sizes])
    patterns = fractional_patterns(sizes, counts, capacity // grain, step) if len(sizes) else {}
    best, least = np.empty((0, 5), np.int64), np.inf
    for share in shares:
        packing = Packing(histogram, capacity)
        for pattern, times in sorted(patterns.items(), key=lambda x: -x[1]):
            kinds, each = np.unique(pattern, return_counts=True)
            whole = min(int(times * share), *(int(sum(packing.left[x] for x in classes[sizes[k]]) // n) for k, n in zip(kinds, each, strict=True)))
            if whole:
                packing.use([classes[sizes[k]] for k in pattern], whole)
        packing.best_fit()
        plan = np.array(packing.rows, np.int64).reshape(-1, 5)
        sequences = (plan[:, 3] + plan[:, 2]).max(initial=0)
        if sequences < least:
            best, least = plan, sequences
    return best
