"""Language of texts, from the pieces that words can be built of.

Each language has a probability for every piece of a fixed vocabulary. A word can be cut into
pieces in many ways; its probability in a language is the sum over all of them, which one pass
over the word finds. A text belongs to the language that makes its words most likely together.
"""

from __future__ import annotations

import pickle
from collections import Counter
from collections.abc import Iterable, Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from fleetlens.llm.samples import is_held_out, labelled_sample
from fleetlens.llm.tokenizers import Memo, keep_latest, tokenizer_file
from fleetlens.llm.words import slices
from fleetlens.sources.tables import read_table

UNDETERMINED = "und"
_FACTOR = np.uint64(0x9E3779B97F4A7C15)
_STRETCH = 32  # letters of a long word that are read at once, so that probabilities don't vanish


def letters(word: str) -> str:
    """The letters of a word in lower case, without digits and marks."""
    word = word.lower()
    return word if word.isalpha() else "".join(filter(str.isalpha, word))


def stretches(word: str) -> list[str]:
    """A word in parts of _STRETCH letters; without spaces between words, a whole sentence is one."""
    return [word[i:i + _STRETCH] for i in range(0, len(word), _STRETCH)]


def vocabulary(model: str) -> frozenset[str]:
    """Pieces of a sentencepiece model that consist of letters, in lower case."""
    pieces = sentencepiece.SentencePieceProcessor(model_file=model)
    names = (pieces.id_to_piece(i).lstrip("▁").lower() for i in range(pieces.get_piece_size()))
    return frozenset(p for p in names if p.isalpha())


def by_length(words: Iterable[str]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The stretches of all words, those of one length together: numbers of their words, and their letters as rows."""
    found: dict[int, tuple[list[int], list[str]]] = {}
    for i, word in enumerate(words):
        for part in stretches(word):
            owners, parts = found.setdefault(len(part), ([], []))
            owners.append(i)
            parts.append(part)
    for length, (owners, parts) in found.items():
        text = np.frombuffer("".join(parts).encode("utf-32-le", "surrogatepass"), np.uint32)
        yield np.array(owners), text.reshape(-1, length).astype(np.uint64)


class SegmentModel:
    """Piece probabilities of some languages: `pieces` has an array over `languages` for each piece.

    Many words of one length are read at once. Pieces are rows of a table, found by a hash of
    their letters; its last two rows stand for a letter that no piece has and for no piece.
    """

    def __init__(self, languages: list[str], pieces: dict[str, np.ndarray], unknown: float = 1e-7):
        self.languages, self.pieces = languages, pieces
        self.table = np.array([*pieces.values(), np.full(len(languages), unknown), np.zeros(len(languages))])
        self.no_letter, self.no_piece = len(pieces), len(pieces) + 1
        self.longest = max(map(len, pieces), default=1)
        self.index = {}
        for owners, text in by_length(pieces):
            value = np.zeros(len(text), np.uint64)
            for column in text.T:
                value = value * _FACTOR + column
            order = np.argsort(value)
            self.index[text.shape[1]] = value[order], owners[order]
        self.words = Memo(lambda word: self.pack([word])[0], 200_000)

    def rows(self, text: np.ndarray) -> list[np.ndarray]:
        """For one letter, two letters and so on, the table row of the piece that begins at each place."""
        found, value = [], np.zeros_like(text)
        for k in range(1, min(self.longest, text.shape[1]) + 1):
            value = value[:, :text.shape[1] - k + 1] * _FACTOR + text[:, k - 1:]
            missing = self.no_letter if k == 1 else self.no_piece
            if k not in self.index:
                found.append(np.full(value.shape, missing))
                continue
            hashes, owners = self.index[k]
            at = np.minimum(np.searchsorted(hashes, value), len(hashes) - 1)
            found.append(np.where(hashes[at] == value, owners[at], missing))
        return found

    def _steps(self, rows: list[np.ndarray]) -> Iterator[tuple[int, int, np.ndarray]]:
        """Begin, end and table rows of all places where some word has a piece, by rising end."""
        used = [(row != self.no_piece).any(0) for row in rows]
        for end in range(1, rows[0].shape[1] + 1):
            for k in range(1, min(end, len(rows)) + 1):
                if used[k - 1][end - k]:
                    yield end - k, end, rows[k - 1][:, end - k]

    def forward(self, rows: list[np.ndarray], table: np.ndarray) -> np.ndarray:
        """For every prefix of the words, the summed probability of all its segmentations."""
        sums = np.zeros((rows[0].shape[1] + 1, len(rows[0]), table.shape[1]))
        sums[0] = 1
        for begin, end, row in self._steps(rows):
            sums[end] += sums[begin] * table[row]
        return sums

    def read(self, words: list[str]) -> np.ndarray:
        """For each word its log-likelihood in each language, its number of letters and how many of them no piece has."""
        out = np.zeros((len(words), len(self.languages) + 2))
        for owners, text in by_length(words):
            at_once = max(1, 2_000_000 // (text.shape[1] * (len(self.languages) + 1)))
            for i in range(0, len(text), at_once):
                rows = self.rows(text[i:i + at_once])
                strange = (rows[0] == self.no_letter).sum(1)
                value = np.c_[np.log(self.forward(rows, self.table)[-1]), np.full(len(strange), text.shape[1]), strange]
                np.add.at(out, owners[i:i + at_once], value)
        return out

    def log_likelihood(self, word: str) -> np.ndarray:
        return self.read([word])[0, :-2]

    def pack(self, words: list[str]) -> list[bytes]:
        return [v.tobytes() for v in self.read([letters(w) for w in words]).astype(np.float32)]

    def totals(self, texts: list[str]) -> np.ndarray:
        """The sums over each text's words of what `read` gives."""
        words = [text.split() for text in texts]
        self.words.learn(set().union(*words), self.pack)
        return np.array([np.frombuffer(b"".join(map(self.words.__getitem__, own)), np.float32)
                         .reshape(-1, len(self.languages) + 2).sum(0, dtype=float) for own in words])

    def posterior(self, text: str) -> np.ndarray:
        """Probability of each language for a text, all being equally likely before it is read."""
        return shares(self.totals([text])[:, :-2])[0]

    def expected_counts(self, words: Mapping[str, int], language: int) -> np.ndarray:
        """How often each piece is used in words with these counts, over all segmentations."""
        table, used = self.table[:, [language]], np.zeros(len(self.table))
        times = np.array(list(words.values()), float)
        for owners, text in by_length(words):
            for i in range(0, len(text), 50_000):
                rows = self.rows(text[i:i + 50_000])
                before = self.forward(rows, table)[:, :, 0]
                after = np.zeros_like(before)
                after[-1] = times[owners[i:i + 50_000]] / before[-1]
                for begin, end, row in reversed(list(self._steps(rows))):
                    share = table[row, 0] * after[end]
                    after[begin] += share
                    used += np.bincount(row, before[begin] * share, minlength=len(used))
        return used[:self.no_letter]


def shares(likelihoods: np.ndarray) -> np.ndarray:
    """Rows of log-likelihoods as probabilities."""
    likely = np.exp(likelihoods - likelihoods.max(1, keepdims=True))
    return likely / likely.sum(1, keepdims=True)


def fit(texts: Iterable[tuple[str, str]], pieces: frozenset[str], rounds: int = 2) -> SegmentModel:
    """Learn piece probabilities from all words of (language, text) pairs, by expectation maximisation."""
    counts: dict[str, Counter[str]] = {}
    for language, text in texts:
        counts.setdefault(language, Counter()).update(
            part for word in text.split() for part in stretches(letters(word)))
    languages = sorted(counts)
    if not languages:
        return SegmentModel([], {})
    # Single characters are always pieces, so every word seen has a segmentation.
    longest = max(map(len, pieces), default=1)
    known = sorted({w[i:j] for c in counts.values() for w in c for i in range(len(w)) for j in range(i + 1, min(len(w), i + longest) + 1)
                    if j == i + 1 or w[i:j] in pieces})
    model = SegmentModel(languages, {p: np.full(len(languages), 1 / len(known)) for p in known})
    for _ in range(rounds):
        table = np.stack([model.expected_counts(counts[x], i) for i, x in enumerate(languages)], 1) + 0.05
        model = SegmentModel(languages, dict(zip(known, table / table.sum(0))))
    return model


@keep_latest
def _restore(model: bytes) -> SegmentModel:
    return SegmentModel(*pickle.loads(model))


def train(docs: DataFrame, vocabulary_model: str, language: str = "lang", sample: int = 200) -> bytes:
    """A model of the languages that a column of `docs` names, for `identify`.

    It is learned from at most `sample` documents of each language, none of them held out.
    """
    rows = labelled_sample(docs, docs, language, sample).select("label", "text").toPandas()
    model = fit(zip(rows["label"], rows["text"]), vocabulary(vocabulary_model))
    return pickle.dumps((model.languages, model.pieces))


def identify(docs: DataFrame, model: bytes, keep: Sequence[str] = ("doc_id",)) -> DataFrame:
    """Language of every text.

    Returns the columns to `keep`, lang_pred, score (its probability against the other languages of the model)
    and known_letters (the share of its letters that any learned word has), a row for each row of
    `docs`. A text that is null or has no letter is `und` with score 0, and so is every text if
    the model has no language. Repeated rows are judged alike.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = _restore(model)
        for batch in batches:
            for begin, texts in slices(batch.column("text")):
                names, scores, letters_known = [UNDETERMINED] * len(texts), np.zeros(len(texts)), np.zeros(len(texts))
                totals = known.totals([t or "" for t in texts.to_pylist()])
                told = np.flatnonzero(totals[:, -2]) if known.languages else []
                if len(told):
                    likely = shares(totals[told, :-2])
                    scores[told], letters_known[told] = likely.max(1), 1 - totals[told, -1] / totals[told, -2]
                    for i, best in zip(told, likely.argmax(1)):
                        names[i] = known.languages[best]
                yield pa.RecordBatch.from_arrays(
                    [*(batch.column(c).slice(begin, len(texts)) for c in keep), pa.array(names, pa.string()), pa.array(scores), pa.array(letters_known)],
                    [*keep, "lang_pred", "score", "known_letters"])

    kind = (StructType([docs.schema[c] for c in keep]).add("lang_pred", "string").add("score", "double").add("known_letters", "double"))
    return docs.select(*dict.fromkeys([*keep, "text"])).mapInArrow(run, kind)


def run_language_id(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Every document's language by its text, with the fifth of the documents kept from training marked."""
    docs = read_table(spark, folder, "documents")
    found = identify(docs, train(docs, tokenizer_file("piece_bpe_32k.model", tokenizers)))
    return found.select("doc_id", is_held_out().alias("held_out"), "lang_pred", "score")
