"""Packing tokenized documents into sequences without padding, cutting few documents."""

from __future__ import annotations

import base64
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.llm.byte_bpe import SPLIT_PATTERN
from fleetlens.llm.cutting_stock import Plan
from fleetlens.llm.tokenizers import keep_latest, tokenizer_file
from fleetlens.llm.words import slices
from fleetlens.operators.numbering import ordinal
from fleetlens.session import scratch_path
from fleetlens.sources.tables import read_table

SPECIAL = "<|endoftext|>"
_BROADCAST_ROWS = 100_000


@keep_latest
def load_encoding(ranks: str) -> tiktoken.Encoding:
    """The tokenizer of a rank file; its special token, also where a text spells it out, has the first free id."""
    with open(ranks, "rb") as lines:
        table = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding("ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=table, special_tokens={SPECIAL: len(table)})


def token_pieces(docs: DataFrame, ranks: str, capacity: int, end_id: int) -> DataFrame:
    """Token ids of every text with `end_id` after them, cut after each `capacity` ids.

    Returns doc_id, start (ids of the text before the piece), length, doc_tokens (of the whole
    text) and ids (binary, little-endian unsigned 32-bit). A null or empty text is `end_id` alone.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = load_encoding(ranks)
        for batch in batches:
            for begin, texts in slices(batch.column("text")):
                row, start, total, ids = [], [], [], []
                for i, text in enumerate(texts.to_pylist()):
                    own = np.array([*encoding.encode(text or "", allowed_special="all"), end_id], "<u4")
                    for at in range(0, len(own), capacity):
                        row.append(begin + i)
                        start.append(at)
                        total.append(len(own))
                        ids.append(own[at:at + capacity].tobytes())
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").take(pa.array(row)), pa.array(start, pa.int64()),
                     pa.array([len(x) // 4 for x in ids], pa.int64()), pa.array(total, pa.int64()), pa.array(ids, pa.binary())],
                    ["doc_id", "start", "length", "doc_tokens", "ids"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        run, f"doc_id {kind}, start long, length long, doc_tokens long, ids binary")


def pack_full(docs: DataFrame, ranks: str, capacity: int = 2048, end_id: int = 1) -> DataFrame:
    """Where every part of every document goes, with a checksum of its ids.

    Returns doc_id, start, length, ids_crc32, doc_tokens, sequence_id and offset. The parts of a
    sequence follow each other without gaps from 0. Every sequence is full, but for at most one
    of each power of two below `capacity`, so none needs padding. Few documents are cut more than
    their length demands. Repeated rows and ids are packed like any other.

    Only the number of pieces of each length goes to the driver. Ids are not shuffled, except
    those of the documents that are cut to fill gaps.
    """
    spark = docs.sparkSession
    path = scratch_path(spark, "token-pieces")
    (token_pieces(docs, ranks, capacity, end_id)
     .select(F.monotonically_increasing_id().alias("piece"), "doc_id", "start", "length", "doc_tokens",
             F.crc32("ids").alias("ids_crc32"), F.when(F.col("length") < capacity, F.col("ids")).alias("ids"))
     .write.parquet(path))
    pieces = spark.read.parquet(path)
    counts = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}
    plan = Plan(counts, capacity)
    lengths = sorted(counts)
    before = dict(zip(lengths, np.cumsum([0, *(counts[n] for n in lengths)]).tolist()))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            row, found = [], []
            for i, (length, number) in enumerate(zip(batch.column("length").to_pylist(), batch.column("number").to_pylist())):
                parts = plan.places(length, number - 1 - before[length])
                row += [i] * len(parts)
                found += parts
            row, found = pa.array(row, pa.int64()), np.array(found, np.int64).reshape(-1, 4)
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c).take(row) for c in ("piece", "doc_id", "start", "length", "doc_tokens", "ids_crc32")),
                 *map(pa.array, found.T)],
                ["piece", "doc_id", "begin", "whole", "doc_tokens", "ids_crc32", "skip", "length", "sequence_id", "offset"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    numbered = ordinal(pieces.drop("ids"), [F.col("length"), F.col("piece")], "number")
    placed = numbered.mapInArrow(
        place, f"piece long, doc_id {kind}, begin long, whole long, doc_tokens long, ids_crc32 long, "
               "skip long, length long, sequence_id long, offset long")
    cut = placed.where("length < whole").drop("ids_crc32")
    if plan.rest + len(plan.gaps) <= _BROADCAST_ROWS:
        cut = F.broadcast(cut)
    own = F.substring("ids", (4 * F.col("skip") + 1).cast("int"), (4 * F.col("length")).cast("int"))
    cut = pieces.select("piece", "ids").join(cut, "piece").withColumn("ids_crc32", F.crc32(own))
    return placed.where("length = whole").unionByName(cut.drop("ids")).select(
        "doc_id", (F.col("begin") + F.col("skip")).alias("start"), "length", "ids_crc32", "doc_tokens", "sequence_id", "offset")


def run_full_packing(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """The layout of a training set of 2048-token sequences without padding."""
    return pack_full(read_table(spark, folder, "documents"), tokenizer_file("byte_bpe_50k.tiktoken", tokenizers))
