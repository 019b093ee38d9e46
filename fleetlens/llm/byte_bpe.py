"""Byte-level byte-pair encoding and decoding, exact for texts of any shape.

A text is cut by a split pattern, and each match is encoded by merging adjacent parts, the
lowest merge rank first and the leftmost of equal ranks. A queue made for this order keeps a
bucket of positions for each rank and a two-level bitmap of the buckets in use: finding the
first set bit gives the next rank. A merge only adds entries; those that it made out of date
are skipped when they come up. So a match of a million bytes costs about as much per byte as a
short word.
"""

from __future__ import annotations

import base64
from array import array
from collections.abc import Iterator
from heapq import heappop, heappush

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.llm.tokenizers import Memo, keep_latest, tokenizer_file
from fleetlens.llm.words import slices
from fleetlens.sources.tables import read_table

#: How the public rank files split a text before merging.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
_LEAF_BITS = 8
_LEAF_MASK = (1 << _LEAF_BITS) - 1


class RankQueue:
    """Priority queue of positions by small whole ranks: lowest rank first, then leftmost."""

    def __init__(self, ranks: int):
        self.top = 0
        self.leaves = [0] * ((ranks >> _LEAF_BITS) + 1)
        self.buckets: list[list[int] | None] = [None] * (ranks + 1)

    def push(self, rank: int, position: int) -> None:
        bucket = self.buckets[rank]
        if bucket:
            heappush(bucket, position)
            return
        self.buckets[rank] = [position]
        leaf = rank >> _LEAF_BITS
        self.leaves[leaf] |= 1 << (rank & _LEAF_MASK)
        self.top |= 1 << leaf

    def drain(self) -> Iterator[tuple[int, int]]:
        """Take entries until none is left; more may be pushed meanwhile."""
        leaves, buckets = self.leaves, self.buckets
        while self.top:
            leaf = (self.top & -self.top).bit_length() - 1
            bits = leaves[leaf]
            rank = leaf << _LEAF_BITS | (bits & -bits).bit_length() - 1
            bucket = buckets[rank]
            position = heappop(bucket)
            if not bucket:
                leaves[leaf] = bits = bits & (bits - 1)
                if not bits:
                    self.top &= self.top - 1
            yield rank, position


class ByteBpe:
    """Encoder and decoder for one table of merge ranks."""

    def __init__(self, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN):
        self.ranks = ranks
        self.tokens = {rank: token for token, rank in ranks.items()}
        self.pattern = regex.compile(pattern)
        self.queue = RankQueue(max(ranks.values(), default=0) + 1)
        self.parts = Memo(lambda part: array("i", self.encode_part(part.encode())).tobytes())
        self.stretches = Memo(lambda s: b"".join(map(self.parts.__getitem__, self.pattern.findall(s))))

    def encode_part(self, part: bytes) -> list[int]:
        """Ids of one match of the split pattern."""
        ranks, rank_of, push = self.ranks, self.ranks.get, self.queue.push
        if part in ranks:
            return [ranks[part]]
        n = len(part)
        after = list(range(1, n + 3))
        before = list(range(-1, n + 1))
        pair = [rank_of(part[i:i + 2]) for i in range(n - 1)] + [None, None]
        for i, rank in enumerate(pair):
            if rank is not None:
                push(rank, i)
        for rank, i in self.queue.drain():
            if pair[i] != rank:
                continue
            gone = after[i]
            after[i] = end = after[gone]
            before[end] = i
            pair[gone] = None
            pair[i] = rank = rank_of(part[i:after[end]]) if end < n else None
            if rank is not None:
                push(rank, i)
            if i:
                left = before[i]
                pair[left] = rank = rank_of(part[left:end])
                if rank is not None:
                    push(rank, left)
        ids, i = [], 0
        while i < n:
            ids.append(ranks[part[i:after[i]]])
            i = after[i]
        return ids

    def encode(self, text: str) -> bytes:
        """Ids of a text as 32-bit whole numbers.

        The text is first cut before every space that a character other than white space
        follows. The split pattern never matches across such a place, and most stretches
        between them come again and again.
        """
        stretches = text.split(" ")
        if len(stretches) == 1 or _WIDE_SPACE.search(text):
            stretches = _STRETCH.findall(text)
        else:
            stretches[1:] = [" " + s for s in stretches[1:]]
        return b"".join(map(self.stretches.__getitem__, stretches))

    def decode(self, ids: np.ndarray) -> bytes:
        return b"".join(map(self.tokens.__getitem__, ids.tolist()))


_WIDE_SPACE = regex.compile(r" (?:\s|$)")
_STRETCH = regex.compile(r".+?(?= \S|\Z)", regex.DOTALL)


@keep_latest
def load_ranks(path: str) -> ByteBpe:
    """The encoder of a rank file: on each line a token in base64 and its rank."""
    with open(path, "rb") as file:
        return ByteBpe({base64.b64decode(a): int(b) for a, b in map(bytes.split, file)})


def encode_and_decode(docs: DataFrame, ranks: str) -> DataFrame:
    """Token ids of every text, and the bytes that the ids stand for.

    Returns doc_id, ids (array of int) and decoded (binary), a row for each row of `docs`.
    A null text counts as empty and has no ids. `ranks` is the path of a rank file, which
    every executor must be able to read.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = load_ranks(ranks)
        for batch in batches:
            for begin, texts in slices(batch.column("text")):
                ids = [np.frombuffer(bpe.encode(t or ""), np.int32) for t in texts.to_pylist()]
                ends = np.cumsum([0, *map(len, ids)], dtype=np.int32)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").slice(begin, len(texts)),
                     pa.ListArray.from_arrays(ends, np.concatenate(ids)),
                     pa.array([bpe.decode(i) for i in ids], pa.binary())],
                    ["doc_id", "ids", "decoded"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, ids array<int>, decoded binary")


def run_byte_bpe(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Digests of every document's token ids and of the text read back from them.

    Two corpora were tokenized alike when their digests agree; a decoded digest that differs
    from the text's own shows a damaged rank file.
    """
    coded = encode_and_decode(read_table(spark, folder, "documents"),
                              tokenizer_file("byte_bpe_multi_50k.tiktoken", tokenizers))
    return coded.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ",").cast("binary"), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))
