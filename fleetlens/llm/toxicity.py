"""Toxic documents, found by words that resemble insults.

Words are compared by the subsequences of three letters that they share; a subsequence counts
less the more letters lie between its first and last. So an insult with letters left out, put in
or spread with marks still resembles itself. A support vector machine over the similarity to
some landmark words (a Nyström map) separates insults from other words. Since it is linear in
the subsequences, it becomes one table of weights by three letters, and scoring a word is a sum
over its subsequences. A text is as toxic as its worst word.
"""

from __future__ import annotations

import pickle
import re
from collections import Counter
from collections.abc import Iterable, Iterator, Sequence
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from fleetlens.llm.language_id import letters
from fleetlens.llm.samples import is_held_out, labelled_sample
from fleetlens.llm.tokenizers import Memo, keep_latest
from fleetlens.llm.words import slices
from fleetlens.sources.tables import read_table

DECAY = 0.6
_AT_ONCE = 4096
_ROWS = 128  # words held at once with a column for every subsequence of the landmarks
WIDTH = 12  # letters compared at once; longer words are read through overlapping windows
#: Single characters with spaces between them, as in a word spelled out.
_SPELLED = re.compile(r"(?<!\S)\S(?: \S){2,}(?!\S)")


def windows(word: str) -> list[str]:
    """A word, or its overlapping parts of WIDTH letters if it is longer."""
    return [word[i:i + WIDTH] for i in range(0, max(1, len(word) - WIDTH // 2), WIDTH // 2)]


def letter_runs(word: str) -> set[str]:
    """All runs of four letters in a word; the word itself if it is shorter."""
    return {word[i:i + 4] for i in range(max(1, len(word) - 3))}


def subsequences(word: str) -> dict[str, float]:
    """Weight of each subsequence of three letters, scaled to length 1."""
    found: dict[str, float] = {}
    for i, j, k in combinations(range(len(word)), 3):
        triple = word[i] + word[j] + word[k]
        found[triple] = found.get(triple, 0) + DECAY ** (k - i + 1)
    length = sum(v * v for v in found.values()) ** 0.5
    return {t: v / length for t, v in found.items()} if length else {}


def self_similarity(codes: np.ndarray) -> np.ndarray:
    """Sum of the squared weights of the subsequences of each row, by dynamic programming."""
    n, length = codes.shape
    same = codes[:, :, None] == codes[:, None, :]
    inner = np.ones((n, length + 1, length + 1))
    for _ in range(2):
        outer = np.zeros_like(inner)
        for s in range(length):
            run = np.zeros(n)
            for t in range(length):
                run = DECAY * run + DECAY * DECAY * same[:, s, t] * inner[:, s, t]
                outer[:, s + 1, t + 1] = DECAY * outer[:, s, t + 1] + run
        inner = outer
    return DECAY * DECAY * (same * inner[:, :-1, :-1]).sum((1, 2))


class WordScorer:
    """Decision values of words: a weight for every three letters of an alphabet, and a threshold."""

    def __init__(self, weights: dict[str, float], bias: float, scale: float = 5.0):
        self.weights, self.bias, self.scale = weights, bias, scale
        self.alphabet = {c: i for i, c in enumerate(sorted(set("".join(weights))), 1)}
        # Only pairs of letters that some subsequence begins with have a row of weights by the third
        # letter; a table by all three would be too large for scripts of many letters.
        size = len(self.alphabet) + 1
        begins = {pair: i for i, pair in enumerate(sorted({t[:2] for t in weights}), 1)}
        self.row, self.table = np.zeros((size, size), np.int64), np.zeros((len(begins) + 1, size))
        for pair, row in begins.items():
            self.row[self.alphabet[pair[0]], self.alphabet[pair[1]]] = row
        for triple, weight in weights.items():
            self.table[begins[triple[:2]], self.alphabet[triple[2]]] = weight
        self.known = Memo(lambda word: self.pack([word])[0], 250_000)

    def values(self, words: Sequence[str]) -> np.ndarray:
        """How much each word, given as letters, resembles an insult; over 0 if it counts as one."""
        out = np.full(len(words), -np.inf)
        by_length: dict[int, tuple[list[int], list[str]]] = {}
        for i, word in enumerate(words):
            for part in windows(word):
                owners, parts = by_length.setdefault(len(part), ([], []))
                owners.append(i)
                parts.append(part)
        for length, (owners, parts) in by_length.items():
            for begin in range(0, len(parts), _AT_ONCE):
                own = np.array(owners[begin:begin + _AT_ONCE])
                np.maximum.at(out, own, self._similarity(parts[begin:begin + _AT_ONCE], length))
        return out - self.bias

    def _similarity(self, parts: list[str], length: int) -> np.ndarray:
        """Weighted subsequences of words of one length, relative to all they have."""
        value = np.zeros(len(parts))
        if length < 3:
            return value
        text = np.frombuffer("".join(parts).encode("utf-32-le", "surrogatepass"), np.uint32).reshape(-1, length)
        seen, at = np.unique(text, return_inverse=True)
        codes = np.ascontiguousarray(np.array([self.alphabet.get(chr(c), 0) for c in seen])[at].reshape(text.shape).T)
        table, row, size = self.table.ravel(), self.row.ravel(), len(self.row)
        least = 0.0
        for i, j in combinations(range(length - 1), 2):
            pair = row.take(codes[i] * size + codes[j]) * size
            for k in range(j + 1, length):
                weight = DECAY ** (k - i + 1)
                value += weight * table.take(pair + codes[k])
                least += weight * weight
        # Repeated letters only make a word's own similarity larger than that of a word without
        # any. So the exact one matters only where the value may come near the threshold.
        value /= least ** 0.5
        near = np.flatnonzero(value > self.bias - 1 / self.scale)
        value[near] *= np.sqrt(least / self_similarity(text[near]))
        return value

    def pack(self, words: Sequence[str]) -> list[bytes]:
        return [v.tobytes() for v in self.values([letters(w) for w in words]).astype(np.float32)]

    def scores(self, texts: Sequence[str | None]) -> np.ndarray:
        """Toxicity of each text, 0 to 1; 0 if it has no word."""
        words = [(t or "").split() + [s.replace(" ", "") for s in _SPELLED.findall(t or "")] for t in texts]
        self.known.learn(set().union(*words), self.pack)
        worst = [np.frombuffer(b"".join(map(self.known.__getitem__, own)), np.float32).max(initial=-np.inf) for own in words]
        return np.where(np.isneginf(worst), 0.0, 1 / (1 + np.exp(np.clip(-self.scale * np.array(worst, float), None, 700))))


def linear_svm(rows: np.ndarray, signs: np.ndarray, cost: np.ndarray, rounds: int = 30) -> np.ndarray:
    """Weights of a linear support vector machine, by coordinate descent on its dual."""
    weights, alpha = np.zeros(rows.shape[1]), np.zeros(len(rows))
    squares = (rows * rows).sum(1) + 1e-12
    order = np.random.default_rng(3)
    for _ in range(rounds):
        for i in order.permutation(len(rows)):
            step = np.clip(alpha[i] - (signs[i] * (rows[i] @ weights) - 1) / squares[i], 0, cost[i]) - alpha[i]
            if step:
                alpha[i] += step
                weights += step * signs[i] * rows[i]
    return weights


def disguises(word: str) -> Iterator[str]:
    """A word with one letter put in or left out, the first and the last staying in place."""
    for i in range(1, len(word)):
        yield f"{word[:i]}x{word[i:]}"
        if 1 < i and len(word) > 5:
            yield word[:i - 1] + word[i:]


def _fit_words(insults: list[str], disguised: list[str], others: list[str], landmarks: int) -> WordScorer:
    """A scorer that separates insults, plain or disguised, from other words; landmarks come first."""
    marks = [*insults[:landmarks // 2], *others[:landmarks // 2]]
    triples = {t: i for i, t in enumerate(sorted(set().union(*map(subsequences, marks))))}

    def dense(words: list[str]) -> np.ndarray:
        out = np.zeros((len(words), len(triples)))
        for row, word in zip(out, words):
            for triple, weight in subsequences(word).items():
                if triple in triples:
                    row[triples[triple]] = weight
        return out

    basis = dense(marks)
    size, vectors = np.linalg.eigh(basis @ basis.T)
    good = size > 1e-6 * size.max()
    root = vectors[:, good] / np.sqrt(size[good])
    insults = [*insults, *disguised]
    words = [*insults, *others]
    mapped = np.concatenate([dense(words[i:i + _ROWS]) @ basis.T @ root for i in range(0, len(words), _ROWS)])
    mapped = np.c_[mapped, np.ones(len(words))]
    signs = np.r_[np.ones(len(insults)), -np.ones(len(others))]
    weights = linear_svm(mapped, signs, np.where(signs > 0, 10.0, 10.0 * max(1, len(insults)) / len(others)))
    return WordScorer(dict(zip(triples, (basis.T @ root @ weights[:-1]).tolist())), -float(weights[-1]))


def words_before(texts: Iterable[str]) -> dict[str, int]:
    """For each run of four letters, how many different words come right before a word that has it."""
    numbers, pairs = {"": 0}, [np.zeros(0, np.int64)]
    for text in texts:
        own = np.array([0, *(numbers.setdefault(letters(w), len(numbers)) for w in text.split())])
        pairs.append(np.unique(own[1:] << 32 | own[:-1]))
    # Words as numbers: as pairs of strings they would take many times the memory of the texts.
    follower, before = np.divmod(np.unique(np.concatenate(pairs)), 1 << 32)
    first = np.searchsorted(follower, np.arange(len(numbers) + 1))
    having: dict[str, list[np.ndarray]] = {}
    for word, i in numbers.items():
        for run in letter_runs(word):
            having.setdefault(run, []).append(before[first[i]:first[i + 1]])
    counts = {run: len(np.unique(np.concatenate(found))) for run, found in having.items()}
    return {run: n for run, n in counts.items() if n}


def fit(texts: Sequence[str], toxic: Sequence[bool], rounds: int = 4, landmarks: int = 160) -> WordScorer:
    """Learn from texts of which only the whole is labelled.

    A word stands out if it has four letters in a row that come after many different words in toxic
    texts and after few or none in others; counting the words before them keeps copies of a text
    from counting again. Words that
    stand out clearly are taken for insults, and so is the most telling word of each toxic text, at
    first by the same measure and then by the scorer's own value. Words of other texts that look
    like insults are added to the examples against.
    """
    units, known = [], {}  # known: each word once, for all texts that have it
    for text in texts:
        parts = {part for w in text.split() for part in windows(letters(w)) if len(part) >= 3}
        units.append([known.setdefault(part, part) for part in sorted(parts)])
    bad, fine = ([u for u, x in zip(units, toxic) if bool(x) == flag and u] for flag in (True, False))
    if not bad or not fine:
        return WordScorer({}, 1.0)
    runs_bad, runs_fine = (words_before(t for t, x in zip(texts, toxic) if bool(x) == flag) for flag in (True, False))
    telling = {run: np.log((n + 0.5) / len(bad)) - np.log((runs_fine.get(run, 0) + 0.5) / len(fine)) for run, n in runs_bad.items()}
    in_bad, in_fine = (Counter(w for u in part for w in u) for part in (bad, fine))
    odds = {w: max(telling[run] for run in letter_runs(w)) for w in in_bad}
    clear = {w: n for w, n in in_bad.items() if odds[w] > np.log(50) and w not in in_fine}
    insults = Counter(clear) + Counter(max(u, key=odds.__getitem__) for u in bad)
    spoiled = {v for w in clear for v in disguises(w) if v not in in_fine}
    others = dict.fromkeys(w for w, _ in in_fine.most_common(1500))
    everything = sorted(known)
    for _ in range(rounds):
        scorer = _fit_words([w for w, _ in insults.most_common(1500) if w not in in_fine] or list(insults), sorted(spoiled), list(others), landmarks)
        value = dict(zip(everything, scorer.values(everything).tolist()))
        insults = Counter(clear) + Counter(max(u, key=value.__getitem__) for u in bad)
        others.update(dict.fromkeys(sorted(in_fine, key=value.__getitem__, reverse=True)[:500]))
    worst = np.array([max(map(value.__getitem__, u)) for u in [*bad, *fine]])
    label = np.r_[np.ones(len(bad), bool), np.zeros(len(fine), bool)]
    # The threshold with the fewest errors, closer to the toxic side of a gap; a false alarm
    # counts as much as three misses.
    limits = np.unique(worst)
    limits = np.r_[0.3 * limits[:-1] + 0.7 * limits[1:], limits[-1] + 1]
    errors = [3 * (worst[~label] > x).sum() + (worst[label] <= x).sum() for x in limits]
    best = np.flatnonzero(np.array(errors) == min(errors))
    return WordScorer(scorer.weights, scorer.bias + float(limits[best[len(best) // 2]]))


@keep_latest
def _restore(model: bytes) -> WordScorer:
    return WordScorer(*pickle.loads(model))


def train(docs: DataFrame, labels: DataFrame, sample: int = 1000) -> bytes:
    """A model for `score_toxicity`, learned from labelled documents.

    `labels` has doc_id and toxic (1 or 0). At most `sample` documents of either label are used,
    none of them held out.
    """
    rows = labelled_sample(docs, labels, "toxic", sample).select("label", "text").toPandas()
    scorer = fit(rows["text"].tolist(), (rows["label"] == 1).tolist())
    return pickle.dumps((scorer.weights, scorer.bias))


def score_toxicity(docs: DataFrame, model: bytes, keep: Sequence[str] = ("doc_id",)) -> DataFrame:
    """Toxicity of every text: the columns to `keep` and score, 0 to 1, a row for each row of `docs`.

    From 0.5 on a text counts as toxic. A null text, or one without a word, has score 0.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scorer = _restore(model)
        for batch in batches:
            for begin, texts in slices(batch.column("text")):
                yield pa.RecordBatch.from_arrays([*(batch.column(c).slice(begin, len(texts)) for c in keep),
                                                  pa.array(scorer.scores(texts.to_pylist()))], [*keep, "score"])

    kind = StructType([docs.schema[c] for c in keep]).add("score", "double")
    return docs.select(*dict.fromkeys([*keep, "text"])).mapInArrow(run, kind)


def run_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, with the fifth of the documents kept from training marked."""
    docs = read_table(spark, folder, "documents")
    scored = score_toxicity(docs, train(docs, read_table(spark, folder, "labels")))
    return scored.select("doc_id", is_held_out().alias("held_out"), "score",
                         (scored["score"] >= 0.5).cast("int").alias("predicted"))
