"""Words and word runs of many texts at once, as 64-bit hashes in numpy arrays.

A word is a maximal run of bytes other than space and the controls 0x09 to 0x0D. Other
white space of Unicode is part of a word. Equal words have equal hashes in every process and
on every machine. Texts come as Arrow string arrays, so no text becomes a Python object.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

_FACTOR = np.uint64(0x9E3779B97F4A7C15)
_SPACES = [0x20, *range(0x09, 0x0E)]
_PLAIN = np.arange(256, dtype=np.uint8)
_PLAIN[_SPACES] = 0x20
_LOWER = _PLAIN.copy()
_LOWER[ord("A"):ord("Z") + 1] += 32
# The lowest 0 to 8 bytes of a little-endian 64-bit value.
_MASK = np.array([(1 << (8 * k)) - 1 for k in range(9)], np.uint64)


class Words(NamedTuple):
    """Words of an array of texts, in order.

    `doc` is the index of each word's text; `start` and `end` are byte places in `data`, the
    texts' UTF-8 one after another.
    """

    doc: np.ndarray
    hash: np.ndarray
    start: np.ndarray
    end: np.ndarray
    data: np.ndarray


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over the whole value."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def utf8(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of the texts and the place where each begins, with the end last; null is empty."""
    texts = texts.cast(pa.large_string()).fill_null("")
    places = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = texts.buffers()[2]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return data[places[0]:places[-1]], places - places[0]


def slices(texts: pa.Array, size: int = 1_000_000) -> Iterator[tuple[int, pa.Array]]:
    """The texts in consecutive parts of about `size` bytes, one text at least, with their index."""
    begin, (_, places) = 0, utf8(texts)
    while begin < len(texts):
        end = max(begin + 1, int(np.searchsorted(places, places[begin] + size, "right")) - 1)
        yield begin, texts.slice(begin, end - begin)
        begin = end


def split_words(texts: pa.Array, lower: bool = False) -> Words:
    """All words of the texts. `lower` lower-cases A to Z only."""
    raw, places = utf8(texts)
    data = np.concatenate([(_LOWER if lower else _PLAIN)[raw], np.full(8, 0x20, np.uint8)])
    solid = data != 0x20
    first = solid.copy()
    first[1:] &= ~solid[:-1]
    last = solid.copy()
    last[:-1] &= ~solid[1:]
    inner = places[1:-1]
    first[inner] = solid[inner]
    inner = inner[inner > 0]
    last[inner - 1] = solid[inner - 1]
    start, end = np.flatnonzero(first), np.flatnonzero(last) + 1
    doc = np.searchsorted(places, start, "right") - 1
    return Words(doc, _hashes(data, start, end), start, end, data)


def _hashes(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Hash of every word, eight bytes at a time; each round has only the words still unfinished."""
    eight = np.ndarray(len(data) - 7, "<u8", data.tobytes(), strides=(1,))
    left = end - start
    out = left.astype(np.uint64)
    out = mix(out * _FACTOR + (eight[start] & _MASK[np.minimum(left, 8)]))
    at, rest = 8, np.flatnonzero(left > 8)
    while len(rest):
        part = eight[start[rest] + at] & _MASK[np.minimum(left[rest] - at, 8)]
        out[rest] = mix(out[rest] * _FACTOR + part)
        at += 8
        rest = rest[left[rest] > at]
    return out


def _fold(parts: list[np.ndarray]) -> np.ndarray:
    """One hash for the parts' values at each place, in order."""
    value = np.full(len(parts[0]), len(parts), np.uint64)
    for part in parts:
        value = value * _FACTOR + part
    return value


def run_hashes(words: Words, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every run of n consecutive words of one text, and the index of its first word."""
    count = max(0, len(words.hash) - n + 1)
    first = np.flatnonzero(words.doc[:count] == words.doc[n - 1:][:count])
    return mix(_fold([words.hash[i:i + count] for i in range(n)])[first]), first


def run_hashes_at(words: Words, n: int, first: np.ndarray) -> np.ndarray:
    """Hash of the run of n words from each of the given words on."""
    return mix(_fold([words.hash[first + i] for i in range(n)]))
