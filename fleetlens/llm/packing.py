"""Packing tokenized documents into training sequences of a fixed length."""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from fleetlens.llm.packing_plan import plan
from fleetlens.llm.tokenizers import Memo, keep_latest, tokenizer_file
from fleetlens.llm.words import slices
from fleetlens.operators.numbering import ordinal
from fleetlens.session import scratch_path
from fleetlens.sources.tables import read_table

_MARK = "\x01"
# Punctuation right after a letter or digit. Marks of which special tokens consist are left out.
_WORD_END = re.compile(r"[!#$%&*,.:;?](?<=[A-Za-z0-9].)")


class WordEncoder:
    """Encodes texts with a tokenizer that drops white space and splits words from punctuation, a word at a time.

    Words and the punctuation after them are encoded alone, since no token reaches across. New
    words are encoded many at a time, with a mark between them that is a token of its own.
    """

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        self.mark = self.ids(_MARK)
        self.words = Memo(lambda word: np.array(self.ids(word), "<u4").tobytes())

    def ids(self, text: str) -> list[int]:
        return self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids  # without places in the text

    def learn(self, texts: list[list[str]]) -> None:
        """Encode the words not seen so far."""
        new = [w for w in self.words.missing(set().union(*texts)) if _MARK not in w]
        for i in range(0, len(new), 50):
            part = new[i:i + 50]
            ids = np.array(self.ids(f" {_MARK} ".join(part)), "<u4")
            cuts = np.flatnonzero(ids == self.mark[0])
            if len(self.mark) == 1 and len(cuts) == len(part) - 1:
                data, ends = ids.tobytes(), [*(4 * cuts).tolist(), 4 * len(ids)]
                begins = [0, *(4 * cuts + 4).tolist()]
                self.words.update((w, data[a:b]) for w, a, b in zip(part, begins, ends))

    def encode(self, words: list[str]) -> bytes:
        """Ids of a text's words as little-endian unsigned 32-bit numbers."""
        return b"".join(map(self.words.__getitem__, words))


@keep_latest
def load_encoder(path: str) -> WordEncoder:
    return WordEncoder(path)


def token_pieces(docs: DataFrame, tokenizer: str, capacity: int, end_id: int) -> DataFrame:
    """Token ids of every text with `end_id` after them, cut into pieces of `capacity` at most.

    Returns doc_id, piece (from 0), start (ids of the text before it), length and ids (binary,
    little-endian unsigned 32-bit). A null or empty text is one piece that holds `end_id` alone.
    Only the last piece of a text may be shorter than `capacity`.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, end = load_encoder(tokenizer), np.array([end_id], "<u4").tobytes()
        for batch in batches:
            for begin, texts in slices(batch.column("text")):
                words = [split_parts(t or "") for t in texts.to_pylist()]
                encoder.learn(words)
                row, start, ids = [], [], []
                for i, own in enumerate(words):
                    data = encoder.encode(own) + end
                    for at in range(0, len(data), 4 * capacity):
                        row.append(begin + i)
                        start.append(at // 4)
                        ids.append(data[at:at + 4 * capacity])
                start = pa.array(start, pa.int64())
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").take(pa.array(row)), pa.array(np.asarray(start) // capacity, pa.int32()),
                     start, pa.array([len(x) // 4 for x in ids], pa.int64()), pa.array(ids, pa.binary())],
                    ["doc_id", "piece", "start", "length", "ids"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        run, f"doc_id {kind}, piece int, start long, length long, ids binary")


def split_parts(text: str) -> list[str]:
    """Parts of a text between its most common white space, which the tokenizer drops, and before punctuation.

    A word is thus the same with and without a comma, so that fewer have to be remembered.
    """
    return _WORD_END.sub(r" \g<0>", text).replace("\n", " ").replace("\t", " ").replace("\r", " ").split(" ")


def pack(pieces: DataFrame, capacity: int) -> DataFrame:
    """`pieces` with the sequence each goes to and its place there.

    `pieces` has doc_id, piece and length (1 to `capacity`); its other columns are kept. Adds
    sequence_id (from 0) and offset (long). The pieces of a sequence follow each other without
    gaps from 0, and few sequences are used.

    Only the number of pieces of each length goes to the driver, `capacity` rows at most, and
    the plan that comes back is bounded likewise. Pieces are numbered in order of length over
    range partitions, so that a length which many pieces share is spread over tasks.
    """
    path = scratch_path(pieces.sparkSession, "pieces")
    pieces.write.parquet(path)
    pieces = pieces.sparkSession.read.parquet(path)
    counts = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}
    lengths = sorted(counts)
    before = dict(zip(lengths, np.cumsum([0, *(counts[n] for n in lengths)]).tolist()))
    runs = [(r.length, before[r.length] + r.first, r.count, r.sequence, r.per, r.offset) for r in plan(counts, capacity)]
    # As an Arrow table: for a list of rows, executors would start more Python processes.
    columns = [pa.array(c) for c in np.array(runs, np.int64).reshape(-1, 6).T]
    places = pieces.sparkSession.createDataFrame(
        pa.table(columns, ["length", "__first", "__count", "__sequence", "__per", "__offset"]))
    numbered = ordinal(pieces, [F.col("length"), F.col("doc_id"), F.col("piece")], "__number")
    at = F.col("__number") - 1 - F.col("__first")
    return (numbered.join(F.broadcast(places), "length").where((at >= 0) & (at < F.col("__count")))
            .withColumn("sequence_id", F.col("__sequence") + F.floor(at / F.col("__per")))
            .withColumn("offset", F.col("__offset") + at % F.col("__per") * F.col("length"))
            .select(*pieces.columns, "sequence_id", "offset"))


def pack_documents(docs: DataFrame, tokenizer: str, capacity: int = 4096, end_id: int = 1) -> DataFrame:
    """Where every piece of every document goes, with a checksum of its ids in place of them."""
    pieces = token_pieces(docs, tokenizer, capacity, end_id)
    return pack(pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32")), capacity)


def run_packing(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """The layout of a training set: each document's pieces in 4096-token sequences."""
    return pack_documents(read_table(spark, folder, "documents"), tokenizer_file("word_bpe_49k.json", tokenizers))
