"""Planning how texts of given lengths share sequences of a fixed capacity.

The plan depends on the number of texts of each length alone. So its size and its cost are
bounded by the capacity, however many texts there are.
"""

from __future__ import annotations

from bisect import bisect_left
from collections import defaultdict
from collections.abc import Iterator, Mapping
from typing import NamedTuple

import numpy as np


class Run(NamedTuple):
    """Where `count` texts of one length go, starting with the `first` of them (from 0).

    Text i of the run goes to sequence `sequence` + i // per, at `offset` + i % per * length.
    """

    length: int
    first: int
    count: int
    sequence: int
    per: int
    offset: int


def patterns(total: int, least: int, parts: int) -> Iterator[tuple[int, ...]]:
    """All falling lists of 2 to `parts` whole numbers, each at least `least`, with the sum `total`."""

    def extend(left: int, most: int, places: int) -> Iterator[tuple[int, ...]]:
        if least <= left <= most:
            yield (left,)
        if places > 1:
            for x in range(min(most, left - least), least - 1, -1):
                for rest in extend(left - x, x, places - 1):
                    yield (x, *rest)

    return (p for p in extend(total, total, parts) if len(p) > 1)


def nonnegative_least_squares(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The x >= 0 for which a @ x is closest to b, by the active-set method of Lawson and Hanson."""
    x = np.zeros(a.shape[1])
    free = np.zeros(a.shape[1], bool)
    tolerance = 1e-9 * max(1.0, float(np.abs(a.T @ b).max(initial=0)))
    for _ in range(3 * a.shape[1]):
        gain = a.T @ (b - a @ x)
        gain[free] = -np.inf
        best = int(gain.argmax())
        if gain[best] <= tolerance:
            break
        free[best] = True
        while True:
            trial = np.zeros_like(x)
            trial[free] = np.linalg.lstsq(a[:, free], b, rcond=None)[0]
            low = free & (trial <= 0)
            if not low.any():
                break
            step = (x[low] / np.maximum(x[low] - trial[low], 1e-300)).min()
            x += step * (trial - x)
            free &= x > 1e-12 * max(1.0, x.max())
            x[~free] = 0
            if not free.any():
                return x
        x = trial
    return x


class _Packer:
    """Texts still to place, by length, and sequences with room left, by room."""

    def __init__(self, counts: Mapping[int, int], capacity: int):
        self.capacity = capacity
        self.left = dict(counts)
        self.placed: dict[int, int] = defaultdict(int)
        self.rooms: dict[int, list[tuple[int, int]]] = {}
        self.sizes: list[int] = []
        self.sequences = 0
        self.runs: list[Run] = []

    def open(self, count: int) -> int:
        self.sequences += count
        return self.sequences - count

    def put(self, length: int, count: int, sequence: int, per: int, offset: int) -> None:
        self.runs.append(Run(length, self.placed[length], count, sequence, per, offset))
        self.placed[length] += count
        self.left[length] -= count

    def add_room(self, room: int, sequence: int, count: int) -> None:
        if room and count:
            if room not in self.rooms:
                self.rooms[room] = []
                self.sizes.insert(bisect_left(self.sizes, room), room)
            self.rooms[room].append((sequence, count))

    def take_room(self, least: int) -> tuple[int, int, int]:
        """The tightest sequences with room for `least`, or new ones for all texts of that length."""
        at = bisect_left(self.sizes, least)
        if at == len(self.sizes):
            count = -(-self.left[least] // (self.capacity // least))
            return self.capacity, self.open(count), count
        room = self.sizes[at]
        sequence, count = self.rooms[room].pop()
        if not self.rooms[room]:
            del self.rooms[room], self.sizes[at]
        return room, sequence, count

    def fill_patterns(self, width: int, parts: int) -> None:
        """Fit repeat counts of patterns of `parts` texts at most to the lengths, and place those."""
        total = self.capacity // width  # a pattern may leave less than a class unused
        least = total // 16 + 1
        classes = defaultdict(list)
        for length in sorted(self.left, reverse=True):
            classes[-(-length // width)].append(length)
        known = [p for p in patterns(total, least, parts) if all(c in classes for c in p)]
        if not known:
            return
        have = np.array([sum(self.left[n] for n in classes.get(c, ())) for c in range(total + 1)], float)
        table = np.zeros((total + 1, len(known)))
        for j, pattern in enumerate(known):
            np.add.at(table[:, j], list(pattern), 1)
        used = np.flatnonzero(have)
        repeats = np.floor(nonnegative_least_squares(table[used], have[used]) + 1e-6).astype(int)
        for j in np.argsort(-repeats, kind="stable"):
            pattern = known[j]
            # Rounding and the fit's remainder may ask for more of a class than there is.
            wanted = min(int(repeats[j]), *(sum(self.left[n] for n in classes[c]) // pattern.count(c) for c in pattern))
            while wanted > 0:
                lengths, taken = [], {}
                for c in pattern:
                    length = next(n for n in classes[c] if self.left[n] > taken.get(n, 0))
                    taken[length] = taken.get(length, 0) + 1
                    lengths.append(length)
                count = min(wanted, *(self.left[n] // k for n, k in taken.items()))
                sequence, offset = self.open(count), 0
                for length in lengths:
                    self.put(length, count, sequence, 1, offset)
                    offset += length
                self.add_room(self.capacity - offset, sequence, count)
                wanted -= count

    def fill_best_fit(self) -> None:
        """Place all other texts, longest first, each where it leaves the least room."""
        for length in sorted(self.left, reverse=True):
            while (texts := self.left[length]) > 0:
                room, sequence, count = self.take_room(length)
                per, used = room // length, self.capacity - room
                full = min(count, texts // per)
                if full:
                    self.put(length, full * per, sequence, per, used)
                    self.add_room(room - per * length, sequence, full)
                rest = min(self.left[length], per - 1) if full < count else 0
                if rest:
                    self.put(length, rest, sequence + full, per, used)
                    self.add_room(room - rest * length, sequence + full, 1)
                    full += 1
                self.add_room(room, sequence + full, count - full)


def plan(counts: Mapping[int, int], capacity: int) -> list[Run]:
    """Runs that place `counts[length]` texts of each length, 1 to `capacity`, in few sequences.

    Lengths are first taken in about 256 classes. Patterns of two or three classes that fill a
    sequence are enumerated, the number of times to repeat each is fitted to the class counts
    by non-negative least squares, and the whole repeats are placed. Short texts are left out
    of the patterns: together with what the fit leaves over they go, longest first, into the
    tightest room there is.
    """
    packer = _Packer({n: k for n, k in counts.items() if k > 0}, capacity)
    packer.fill_patterns(max(1, capacity // 256), 3)
    packer.fill_best_fit()
    return packer.runs
