"""Fill-in-the-middle examples: a text cut in three, its middle moved behind the rest.

A model that is trained on such texts learns to write what is missing between two parts. The
units between which a text may be cut are words with the white space before them. Where they
end is kept in a compressed set of positions, from which the position of any unit is read
without going over the text again.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.llm.words import slices, split_words, utf8
from fleetlens.sources.tables import read_table

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
PLAIN, PSM, SPM = "plain", "psm", "spm"


class ArrayContainer:
    """Up to 65,536 positions as they are."""

    def __init__(self, values: np.ndarray):
        self.values = values.astype(np.uint16)

    def select(self, rank: int) -> int:
        return int(self.values[rank])


class RunContainer:
    """Positions as runs of neighbours: where each run starts and how many positions precede it."""

    def __init__(self, values: np.ndarray):
        self.before = np.flatnonzero(np.diff(values, prepend=-2) != 1)
        self.starts = values[self.before]

    def select(self, rank: int) -> int:
        run = int(np.searchsorted(self.before, rank, "right")) - 1
        return int(self.starts[run]) + rank - int(self.before[run])


class BitmapContainer:
    """One bit for each of 65,536 possible positions, with the count of bits before each 64."""

    def __init__(self, values: np.ndarray):
        bits = np.zeros(1 << 16, np.uint8)
        bits[values] = 1
        self.words = np.packbits(bits, bitorder="little").view("<u8")
        self.before = np.cumsum(np.bitwise_count(self.words), dtype=np.int64) - np.bitwise_count(self.words)

    def select(self, rank: int) -> int:
        word = int(np.searchsorted(self.before, rank, "right")) - 1
        bits = int(self.words[word])
        for _ in range(rank - int(self.before[word])):
            bits &= bits - 1
        return 64 * word + (bits & -bits).bit_length() - 1


class PositionSet:
    """A set of positions that gives its k-th smallest one.

    Positions with the same upper bits share a container of the kind that takes the least room.
    """

    def __init__(self, positions: np.ndarray):
        high = positions >> 16
        first = np.flatnonzero(np.diff(high, prepend=-1))
        self.base = high[first] << 16
        self.before = first
        self.containers = [self._container(part & 0xFFFF) for part in np.split(positions, first[1:])]

    @staticmethod
    def _container(values: np.ndarray) -> ArrayContainer | RunContainer | BitmapContainer:
        size = {ArrayContainer: 2 * len(values), BitmapContainer: 1 << 13,
                RunContainer: 4 * (1 + np.count_nonzero(np.diff(values) != 1))}
        return min(size, key=size.get)(values)

    def select(self, rank: int) -> int:
        at = int(np.searchsorted(self.before, rank, "right")) - 1
        return int(self.base[at]) + self.containers[at].select(rank - int(self.before[at]))


def _draws(doc_id: str, seed: int) -> list[F.Column]:
    """Four whole numbers of 32 bits for each document, the same in every run."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(doc_id).cast("string"), F.lit(""))).cast("binary"), 256)
    return [F.conv(F.substring(digest, 8 * i + 1, 8), 16, 10).cast("long").alias(f"draw{i}") for i in range(4)]


def fill_in_middle(docs: DataFrame, rate: int = 50, spm_rate: int = 80, seed: int = 42) -> DataFrame:
    """Texts rearranged so that the middle comes last.

    Returns doc_id, n (units of the text), form, prefix_chars, middle_chars and output, a row for
    each row of `docs`. `rate` percent of the texts are cut at two of their n + 1 places, which
    the seed and the doc_id fix; `spm_rate` percent of those begin with the suffix (form `spm`),
    the others with the prefix (`psm`). All others stay as they are (`plain`, without counts of
    characters), as do empty and null texts and those that hold one of the marks themselves.
    Repeated rows have the same result; rows without a doc_id are cut at the same draws.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            draws = np.stack([batch.column(f"draw{i}").to_numpy(zero_copy_only=False) for i in range(4)], 1)
            for begin, texts in slices(batch.column("text")):
                data, places = utf8(texts)
                words = split_words(texts)
                first = np.searchsorted(words.doc, np.arange(len(texts) + 1))
                units, forms, prefixes, middles, outputs = [], [], [], [], []
                for i in range(len(texts)):
                    start, end = places[i], places[i + 1]
                    text = data[start:end].tobytes()
                    ends = words.end[first[i]:first[i + 1]] - start
                    tail = int(len(text) > (ends[-1] if len(ends) else 0))
                    n = len(ends) + tail
                    a, b, c, d = draws[begin + i].tolist()
                    units.append(n)
                    if not text or c % 100 >= rate or any(m.encode() in text for m in (PREFIX, SUFFIX, MIDDLE)):
                        forms.append(PLAIN)
                        prefixes.append(None)
                        middles.append(None)
                        outputs.append(text)
                        continue
                    cuts = PositionSet(np.concatenate([[0], ends, [len(text)] * tail]).astype(np.int64))
                    low, high = (cuts.select(k) for k in sorted((a % (n + 1), b % (n + 1))))
                    prefix, middle, suffix = text[:low], text[low:high], text[high:]
                    forms.append(SPM if d % 100 < spm_rate else PSM)
                    prefixes.append(len(prefix.decode()))
                    middles.append(len(middle.decode()))
                    prefix, suffix = PREFIX.encode() + prefix, SUFFIX.encode() + suffix
                    outputs.append((suffix + prefix if forms[-1] == SPM else prefix + suffix) + MIDDLE.encode() + middle)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").slice(begin, len(texts)), pa.array(units, pa.int64()), pa.array(forms, pa.string()),
                     pa.array(prefixes, pa.int64()), pa.array(middles, pa.int64()), pa.array(outputs, pa.binary()).cast(pa.string())],
                    ["doc_id", "n", "form", "prefix_chars", "middle_chars", "output"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text", *_draws("doc_id", seed)).mapInArrow(
        run, f"doc_id {kind}, n long, form string, prefix_chars long, middle_chars long, output string")


def restore(output: str = "output", form: str = "form") -> F.Column:
    """The text that an output was made from."""
    part = F.split(output, f"{PREFIX}|{SUFFIX}|{MIDDLE}")
    return (F.when(F.col(form) == PSM, F.concat(part[1], part[3], part[2]))
            .when(F.col(form) == SPM, F.concat(part[2], part[3], part[1])).otherwise(F.col(output)))


def run_fill_in_middle(spark: SparkSession, folder: str) -> DataFrame:
    """Every document as a fill-in-the-middle example, with digests of the output and of the text read back from it."""
    made = fill_in_middle(read_table(spark, folder, "documents"))
    return made.select("doc_id", "n", "form", "prefix_chars", "middle_chars",
                       F.sha2(F.col("output").cast("binary"), 256).alias("output_sha256"),
                       F.sha2(restore().cast("binary"), 256).alias("restored_sha256"))
