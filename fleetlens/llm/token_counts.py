"""Token counts of texts, kept in a cache so that no text is encoded twice."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.llm.tokenizers import Memo, keep_latest, tokenizer_file
from fleetlens.llm.words import slices
from fleetlens.session import scratch_path
from fleetlens.sources.tables import read_table

CACHE_DDL = "tokenizer string, content string, n_tokens long"


class PieceCounter:
    """Counts the pieces of texts as sentencepiece does."""

    def __init__(self, model: str):
        self.model = sentencepiece.SentencePieceProcessor(model_file=model)
        self.words = Memo(lambda word: len(self.model.encode(word)))
        pieces = (self.model.id_to_piece(i) for i in range(self.model.get_piece_size()))
        self.by_word = not any("▁" in piece.lstrip("▁") for piece in pieces)

    def count(self, text: str) -> int:
        """Number of pieces of a text.

        If no piece goes on past the end of a word, a text with single spaces has the pieces of
        its words, each of which the model starts with a space of its own.
        """
        if not self.by_word or not text or "  " in text or "▁" in text or text[0] == " " or text[-1] == " ":
            return len(self.model.encode(text))
        return sum(map(self.words.__getitem__, text.split(" ")))


@keep_latest
def load_counter(model: str) -> PieceCounter:
    return PieceCounter(model)


def count_tokens(docs: DataFrame, model: str, cache: str) -> DataFrame:
    """Number of tokens of every text, without begin, end or other added tokens.

    Returns doc_id, n_bytes (of UTF-8) and n_tokens, a row for each row of `docs`; a null text
    counts as empty and has none. `model` is the path of a sentencepiece model that every
    executor can read. `cache` is the folder of a table that grows with every call: it holds
    the counts of texts by digest of the text and of the tokenizer. Only texts that it lacks
    are encoded, each different one once.
    """
    spark = docs.sparkSession
    with open(model, "rb") as file:
        version = hashlib.sha256(file.read()).hexdigest()
    text = F.coalesce("text", F.lit(""))
    keyed = docs.select("doc_id", text.alias("text"), F.sha2(text.cast("binary"), 256).alias("content"))
    spark.createDataFrame([], CACHE_DDL).write.mode("append").parquet(cache)

    def known() -> DataFrame:
        stored = spark.read.schema(CACHE_DDL).parquet(cache)
        return stored.where(F.col("tokenizer") == version).groupBy("content").agg(F.first("n_tokens").alias("n_tokens"))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = load_counter(model)
        for batch in batches:
            for begin, texts in slices(batch.column("text")):
                yield pa.RecordBatch.from_arrays(
                    [pa.array([version] * len(texts)), batch.column("content").slice(begin, len(texts)),
                     pa.array([counter.count(t) for t in texts.to_pylist()], pa.int64())],
                    ["tokenizer", "content", "n_tokens"])

    misses = (keyed.select("content", "text").distinct()
              .join(known().select("content"), "content", "left_anti"))
    misses.mapInArrow(encode, CACHE_DDL).write.mode("append").parquet(cache)
    return (keyed.select("doc_id", F.octet_length("text").cast("long").alias("n_bytes"), "content")
            .join(known(), "content").select("doc_id", "n_bytes", "n_tokens"))


def run_token_counts(spark: SparkSession, folder: str, tokenizers: str | None = None,
                     cache: str | None = None) -> DataFrame:
    """Token count of every document, and whether it is longer than a 4096-token context.

    Without `cache` the counts go to a new table of this run; name a folder on shared storage
    to reuse them in later runs.
    """
    counts = count_tokens(read_table(spark, folder, "documents"), tokenizer_file("piece_bpe_32k.model", tokenizers),
                          cache or scratch_path(spark, "token-counts"))
    return counts.withColumn("over_limit", F.col("n_tokens") > 4096)
