"""Finding tokenizer files, and remembering what was found out about words that come again."""

from __future__ import annotations

import gc
import os
from collections.abc import Callable, Iterable, Sequence
from functools import wraps

import pyarrow as pa

_latest: dict = {}  # the model that this process used last


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a tokenizer file in a folder, by default the one TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def keep_latest(load: Callable) -> Callable:
    """Load a model once per process, and give up the one used before, whatever loaded it.

    Spark's Python workers live on from job to job. Without this, one that scores toxicity, then
    languages, then tokens would hold the word memories of all three.
    """

    @wraps(load)
    def loaded(*args):
        key = load.__module__, load.__qualname__, args
        if key not in _latest:
            forget_latest()
            _latest[key] = load(*args)
        return _latest[key]

    return loaded


def forget_latest() -> None:
    """Give up the model that this process used last, before work that needs none, but room.

    A model and its word memory refer to each other, so they stay until garbage is collected. That
    rarely happens by itself, since it is not set off by strings.
    """
    _latest.clear()
    gc.collect()
    pa.default_memory_pool().release_unused()


class Memo(dict):
    """Values of a function by argument, a string.

    It starts afresh at `limit` entries and does not remember strings over `longest` characters
    (whole paragraphs, where words have no space between them), so memory is bounded.
    """

    longest = 100

    def __init__(self, function: Callable, limit: int = 500_000):
        super().__init__()
        self.function, self.limit = function, limit

    def __missing__(self, key):
        if len(key) > self.longest:
            return self.function(key)
        if len(self) >= self.limit:
            self.clear()
        value = self[key] = self.function(key)
        return value

    def learn(self, keys: Iterable, function: Callable[[list], Sequence]) -> None:
        """Add the keys that are missing, with one call of a function from keys to values."""
        new = self.missing(keys)
        self.update(zip(new, function(new)))

    def missing(self, keys: Iterable) -> list:
        """The keys to remember a value for. All of them, if there is no room for more and it starts afresh."""
        keys = {k for k in keys if len(k) <= self.longest}
        new = [k for k in keys if k not in self]
        if len(new) + len(self) > self.limit:
            self.clear()
            new = list(keys)
        return new
