"""Quality of documents: counts for plain rules, and isolation forests over them.

The rules refuse very short texts and texts that mostly repeat themselves. What they let pass is
judged by how unusual each of its counts is: random splits set an odd value apart after a few
steps, an ordinary one after many. How odd is too odd is learned for each count from labelled
documents, good and bad. A forest over all counts together would hide a single odd one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.llm.samples import is_held_out
from fleetlens.llm.words import mix, run_hashes, slices, split_words, utf8
from fleetlens.session import scratch_path
from fleetlens.sources.tables import read_table

WINDOW = 8
_SYMBOL = np.zeros(256, bool)
_SYMBOL[list(b"#*$%&|<>")] = True
STATISTICS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def text_statistics(texts: pa.Array) -> np.ndarray:
    """The STATISTICS of each text, a row each; see `rule_statistics`."""
    words = split_words(texts)
    n, count = len(texts), len(words.hash)
    out = np.zeros((n, len(STATISTICS)), np.int64)
    out[:, 0] = np.bincount(words.doc, minlength=n)
    # Every character has one byte that does not continue another.
    characters = np.r_[0, np.cumsum((words.data & 0xC0) != 0x80)]
    out[:, 1] = np.bincount(words.doc, characters[words.end] - characters[words.start], n)
    data, places = utf8(texts)
    symbols = np.r_[0, np.cumsum(_SYMBOL[data])]
    out[:, 2] = np.diff(symbols[places])
    for i, text in enumerate(texts.to_pylist()):
        lines = [line for line in (text or "").split("\n") if line.strip(" \t\r\v\f")]
        out[i, 3] = len(lines) - len(set(lines))
    runs, first = run_hashes(words, WINDOW)
    _, inverse, times = np.unique(mix(runs + words.doc[first].astype(np.uint64)), return_inverse=True, return_counts=True)
    first = first[times[inverse] > 1]
    covered = np.zeros(count + WINDOW + 1, np.int64)
    np.add.at(covered, first, 1)
    np.add.at(covered, first + WINDOW, -1)
    out[:, 4] = np.bincount(words.doc[np.cumsum(covered)[:count] > 0], minlength=n)
    return out


def rule_statistics(docs: DataFrame) -> DataFrame:
    """Counts that the quality rules use, a row for each row of `docs`; a null text counts as empty.

    Returns doc_id and, as long: n_words; word_chars (characters in words); n_symbols (of
    # * $ % & | < >); n_dup_lines (lines with a word that are equal to an earlier line); and
    n_repeat_words (words in runs of eight words that the text has more than once).
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for begin, texts in slices(batch.column("text")):
                columns = [pa.array(c) for c in text_statistics(texts).T]
                yield pa.RecordBatch.from_arrays([batch.column("doc_id").slice(begin, len(texts)), *columns],
                                                 ["doc_id", *STATISTICS])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, " + ", ".join(f"{c} long" for c in STATISTICS))


def _features(statistics: np.ndarray) -> np.ndarray:
    """What is judged of each text. Ten binary digits are kept, so that any number of texts has few different values."""
    words, chars, symbols, lines, repeats = statistics.T.astype(float)
    many = np.maximum(words, 1)
    exact = np.stack([np.log1p(words), chars / many, symbols / np.maximum(chars, 1), lines / many, repeats / many], 1)
    fraction, exponent = np.frexp(exact)
    return np.ldexp(np.round(fraction * 1024), exponent - 10)


class IsolationForest:
    """Random splits that set values apart; a value that needs few splits is an anomaly.

    Each tree is grown from all values: `values` has the different ones in rising order, `counts`
    how many there are of each. A part with less than 1 / `parts` of them is not split further, and
    takes as many more splits as random values of that number do.
    """

    def __init__(self, values: np.ndarray, counts: np.ndarray, trees: int = 100, parts: int = 256, seed: int = 7):
        random = np.random.default_rng(seed)
        before = [0, *np.cumsum(counts).tolist()]
        borders, steps = [], []
        for _ in range(trees):
            last, waiting = 0.0, [(0, len(values), -np.inf, 0)]
            while waiting:  # from left to right
                begin, end, border, depth = waiting.pop()
                size = before[end] - before[begin]
                if end - begin == 1 or size * parts < before[-1]:
                    length = depth + _mean_path(size)
                    borders.append(border)
                    steps.append(length - last)
                    last = length
                    continue
                split = random.uniform(values[begin], values[end - 1])
                middle = min(int(np.searchsorted(values, split, "right")), end - 1)
                waiting += [(middle, end, split, depth + 1), (begin, middle, border, depth + 1)]
        # Between two neighbouring borders all values score the same.
        order = np.argsort(borders, kind="stable")
        self.borders = np.array(borders)[order]
        self.scores = 2.0 ** -(np.cumsum(np.array(steps)[order]) / trees / max(_mean_path(before[-1]), 1e-9))

    def anomaly(self, values: np.ndarray) -> np.ndarray:
        """Between 0 and 1 for each value; ordinary ones have about 0.5 or less."""
        return self.scores[np.searchsorted(self.borders, values) - 1]


def _mean_path(n: int) -> float:
    """Mean number of splits that set one of n random rows apart."""
    return 0.0 if n < 2 else 2 * (np.log(n - 1) + np.euler_gamma) - 2 * (n - 1) / n if n > 2 else 1.0


class OddValues:
    """How unusual the values of one feature are, and from where on they speak against a document.

    The limit lies above all but the share `false_alarms` of the good values, halfway to the
    least unusual bad value beyond them if there is one. `counts` says how often each value occurs,
    by default once.
    """

    def __init__(self, values: np.ndarray, good: np.ndarray, false_alarms: float, counts: np.ndarray | None = None):
        counts = np.ones(len(values), np.int64) if counts is None else counts
        different, place = np.unique(values, return_inverse=True)
        self.forest = IsolationForest(different, np.bincount(place, counts).astype(np.int64))
        scores = self.anomaly(values)
        order = np.flatnonzero(good)[np.argsort(scores[good])]
        upto = np.cumsum(counts[order])
        self.limit = scores[order[np.searchsorted(upto, np.ceil((upto[-1] - 1) * (1 - false_alarms)), "right")]]
        beyond = scores[~good & (scores > self.limit)]
        if len(beyond):
            self.limit = (self.limit + beyond.min()) / 2

    def anomaly(self, values: np.ndarray) -> np.ndarray:
        return self.forest.anomaly(values)


def _base_failed() -> F.Column:
    return (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))


def _feature_batch(batch: pa.RecordBatch) -> np.ndarray:
    """A row for each feature of the texts whose STATISTICS the batch has."""
    return _features(np.stack([batch.column(c).to_numpy() for c in STATISTICS], 1)).T


def learn_limits(statistics: DataFrame, labels: DataFrame, false_alarms: float) -> list[OddValues]:
    """A judge for each feature, from every labelled document that passes the rules and is not held out.

    Only the number of documents with each value goes to the driver. A document with several labels
    counts once, as good if all of them say so.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns = [pa.array(c) for c in _feature_batch(batch)]
            yield pa.RecordBatch.from_arrays([batch.column("good"), *columns], ["good", *STATISTICS])

    known = (labels.where(F.col("quality").isNotNull() & ~is_held_out())
             .groupBy("doc_id").agg(F.min(F.col("quality") == 1).alias("good")))
    counts = (statistics.where(~_base_failed()).join(known, "doc_id")
              .mapInArrow(run, "good boolean, " + ", ".join(f"{c} double" for c in STATISTICS))
              .unpivot("good", STATISTICS, "feature", "value").groupBy("feature", "value", "good").count()
              .orderBy("feature", "value", "good").toPandas())
    if counts.loc[counts["good"], "count"].sum() <= len(STATISTICS):  # one good document at most
        return []
    features = [counts[counts["feature"] == c] for c in STATISTICS]
    return [OddValues(f["value"].to_numpy(), f["good"].to_numpy(bool), false_alarms / len(features), f["count"].to_numpy())
            for f in features]


def judge_quality(docs: DataFrame, labels: DataFrame, false_alarms: float = 0.002) -> DataFrame:
    """Which documents are worth keeping.

    Returns doc_id, the STATISTICS, anomaly (0 to 1, of the most unusual feature), base_failed
    (under 20 words, or over 30 % of the words repeated) and kept. `labels` has doc_id and quality
    (1 good, 0 bad). A forest and a limit for each feature are learned from all labelled documents
    but the held-out ones; together the limits refuse at most about the share `false_alarms`
    of the good ones. Without labelled good documents only the rules count.
    """
    path = scratch_path(docs.sparkSession, "quality-counts")
    rule_statistics(docs).write.parquet(path)
    statistics = docs.sparkSession.read.parquet(path)
    judges = learn_limits(statistics, labels, false_alarms)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            score, usual = np.zeros(batch.num_rows), np.ones(batch.num_rows, bool)
            for judge, column in zip(judges, _feature_batch(batch)):
                odd = judge.anomaly(column)
                score, usual = np.maximum(score, odd), usual & (odd <= judge.limit)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(score), pa.array(usual)],
                                             [*batch.schema.names, "anomaly", "usual"])

    scored = statistics.mapInArrow(run, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, "
                                   + ", ".join(f"{c} long" for c in STATISTICS) + ", anomaly double, usual boolean")
    return (scored.withColumn("base_failed", _base_failed())
            .withColumn("kept", ~F.col("base_failed") & F.col("usual")).drop("usual"))


def run_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's quality counts and whether it is good enough to train on."""
    return judge_quality(read_table(spark, folder, "documents"), read_table(spark, folder, "labels"))
