"""Planning how texts of given lengths fill sequences completely, with few texts cut.

This is the cutting-stock problem: sequences are the stock, texts the pieces ordered from it.
A pattern is a choice of lengths that share a sequence. There are far too many to list, so a
linear program starts with a few and the prices it gives to lengths lead to the next pattern
worth having. Sequences with a gap are filled up with parts of the texts that no pattern took.

All depends on the number of texts of each length alone. So the size of a plan and its cost
are bounded by the capacity, however many texts there are.
"""

from __future__ import annotations

from bisect import bisect_right
from collections import Counter
from collections.abc import Mapping
from typing import NamedTuple

import numpy as np

_CLASSES = 128  # lengths are taken in so many classes by the linear program


def best_pattern(items: np.ndarray, prices: np.ndarray, size: int) -> tuple[float, np.ndarray]:
    """The items (each any number of times) of the highest total price that fit in `size`.

    `items` are rising whole sizes. Returns the total and how often each item is used.
    """
    best, chosen = np.zeros(size + 1), np.full(size + 1, -1)
    for room in range(int(items[0]), size + 1):
        fits = np.searchsorted(items, room, "right")
        value = best[room - items[:fits]] + prices[:fits]
        i = int(value.argmax())
        best[room], chosen[room] = (value[i], i) if value[i] > best[room - 1] else (best[room - 1], -1)
    used, room = np.zeros(len(items)), size
    while room > 0:
        if chosen[room] < 0:
            room -= 1
        else:
            used[chosen[room]] += 1
            room -= items[chosen[room]]
    return best[size], used


def fit_patterns(demand: Mapping[int, int], size: int) -> list[tuple[float, dict[int, int]]]:
    """Patterns, with how often to repeat each, that hold `demand[item]` items in the fewest sequences of `size`.

    Repeats are fractions: this solves the linear program. Each step adds the pattern that the
    present prices value most, until none is worth more than a sequence.
    """
    items = np.array(sorted(demand))
    if not len(items):
        return []
    wanted = np.array([demand[i] for i in items.tolist()], float)
    basis = np.diag(size // items).astype(float)
    for _ in range(50 * len(items)):
        value, used = best_pattern(items, np.linalg.solve(basis.T, np.ones(len(items))), size)
        if value <= 1 + 1e-6:
            break
        repeats, change = np.linalg.solve(basis, np.stack([wanted, used], 1)).T
        ratio = np.where(change > 1e-9, np.maximum(repeats, 0) / np.maximum(change, 1e-9), np.inf)
        basis[:, int(ratio.argmin())] = used
    return [(float(x), {int(i): int(k) for i, k in zip(items, column) if k})
            for x, column in zip(np.linalg.solve(basis, wanted), basis.T)]


class Run(NamedTuple):
    """`count` texts of one length, from the `first` (from 0) on: text i goes to `sequence` + i, at `offset`."""

    first: int
    count: int
    sequence: int
    offset: int


class Gap(NamedTuple):
    """`count` gaps of `room` in the sequences from `sequence` on, at `offset`. They follow `start` others' room."""

    start: int
    count: int
    room: int
    sequence: int
    offset: int


class Plan:
    """Where texts go, by their length and their number (from 0) among those of that length."""

    def __init__(self, counts: Mapping[int, int], capacity: int):
        self.capacity = capacity
        self.left = {n: k for n, k in counts.items() if k > 0 and n < capacity}
        whole = counts.get(capacity, 0)
        self.sequences = whole
        self.runs: dict[int, list[Run]] = {capacity: [Run(0, whole, 0, 0)]} if whole else {}
        gaps = self._place(self._groups())
        self._cut_rest(gaps)

    def _groups(self) -> list[tuple[int, list[int]]]:
        """How often (first) to put which lengths (second) together, from patterns of classes of lengths."""
        width = max(1, self.capacity // _CLASSES)
        demand = Counter()
        for n, k in self.left.items():
            demand[-(-n // width)] += k
        free, groups = Counter(self.left), []

        def longest(most: int, least: int, taken: Counter) -> int | None:
            return next((n for n in range(most, least - 1, -1) if free[n] > taken[n]), None)

        for repeats, pattern in sorted(fit_patterns(demand, self.capacity // width), key=lambda p: -p[0]):
            *others, last = sorted((c for c, k in pattern.items() for _ in range(k)), reverse=True)
            wanted = int(repeats + 1e-6)
            while wanted > 0:
                taken: Counter[int] = Counter()
                for c in others:
                    if (n := longest(c * width, (c - 1) * width + 1, taken)) is None:
                        break
                    taken[n] += 1
                else:  # the last one fills the sequence to the end, if there is such a text
                    if n := longest(self.capacity - sum(k * n for n, k in taken.items()), (last - 1) * width + 1, taken):
                        taken[n] += 1
                        count = min(wanted, *(free[n] // k for n, k in taken.items()))
                        groups.append((count, list(taken.elements())))
                        free.subtract({n: count * k for n, k in taken.items()})
                        wanted -= count
                        continue
                break
        return groups

    def _place(self, groups: list[tuple[int, list[int]]]) -> list[tuple[int, int, int, int]]:
        """Give the groups their sequences. Those with the largest gaps are given up if too little is left to fill all."""
        groups = sorted(groups, key=lambda g: sum(g[1]))
        rest = sum(n * k for n, k in self.left.items()) - sum(count for count, _ in groups) * self.capacity
        self.placed, gaps = Counter(), []
        for count, lengths in groups:
            given_up = min(count, max(0, -(rest // self.capacity)))
            rest += given_up * self.capacity
            count -= given_up
            if not count:
                continue
            offset = 0
            for n in lengths:
                self.runs.setdefault(n, []).append(Run(self.placed[n], count, self.sequences, offset))
                self.placed[n] += count
                offset += n
            if offset < self.capacity:
                gaps.append((self.capacity - offset, count, self.sequences, offset))
            self.sequences += count
        return gaps

    def _cut_rest(self, gaps: list[tuple[int, int, int, int]]) -> None:
        """Line up all other texts, longest first, and the rooms that they fill, largest first."""
        self.stream, total = {}, 0
        for n in sorted(self.left, reverse=True):
            self.stream[n] = total
            total += n * (self.left[n] - self.placed[n])
        self.rest = sum(self.left.values()) - sum(self.placed.values())
        total -= sum(room * count for room, count, _, _ in gaps)
        gaps.append((self.capacity, total // self.capacity, self.sequences, 0))
        self.sequences += total // self.capacity
        total %= self.capacity
        while total:  # sequences that are as long as a power of two need no padding
            room = 1 << (total.bit_length() - 1)
            gaps.append((room, 1, self.sequences, 0))
            self.sequences += 1
            total -= room
        self.gaps, start = [], 0
        for room, count, sequence, offset in sorted(gaps, reverse=True):
            if count:
                self.gaps.append(Gap(start, count, room, sequence, offset))
                start += room * count

    def places(self, length: int, number: int) -> list[tuple[int, int, int, int]]:
        """Parts of a text, in order: (start in the text, length, sequence, offset)."""
        if length == self.capacity or number < self.placed[length]:
            runs = self.runs[length]
            run = runs[bisect_right(runs, number, key=lambda r: r.first) - 1]
            return [(0, length, run.sequence + number - run.first, run.offset)]
        at, found, start = self.stream[length] + (number - self.placed[length]) * length, [], 0
        group = bisect_right(self.gaps, at, key=lambda g: g.start) - 1
        while start < length:
            gap = self.gaps[group]
            i, used = divmod(at - gap.start, gap.room)
            if i >= gap.count:
                group += 1
                continue
            part = min(length - start, gap.room - used)
            found.append((start, part, gap.sequence + i, gap.offset + used))
            start += part
            at += part
        return found
