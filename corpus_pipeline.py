"""From raw documents to packed training sequences, one stage after another.

Each stage reads what the one before it kept, as a table of its own, so a run that breaks off
loses one stage at most. All stages but the last return documents with the columns they came with.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.llm import exact_dedup, language_id, ngram_join, packing, toxicity
from fleetlens.llm.tokenizers import tokenizer_file
from fleetlens.session import scratch_path
from fleetlens.sources.tables import read_table


_ROW = ["doc_id", "text"]


def _whole_rows(docs: DataFrame) -> DataFrame:
    """Texts with the rest of their row in place of the id, so that each row is judged by itself and comes back as it was."""
    return docs.select(F.struct(*(c for c in docs.columns if c != "text")).alias("doc_id"), "text")


def _as_before(judged: DataFrame, docs: DataFrame) -> DataFrame:
    """Whole rows with the columns of `docs` again."""
    return judged.select(*(F.col("text") if c == "text" else F.col("doc_id").getField(c).alias(c) for c in docs.columns))


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without insults."""
    model = toxicity.train(docs, read_table(spark, folder, "labels"))
    return _as_before(toxicity.score_toxicity(_whole_rows(docs), model, _ROW).where("score < 0.5"), docs)


def drop_unknown_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents with letters, at least half of which occur in one of the learned languages."""
    model = language_id.train(docs, tokenizer_file("piece_bpe_32k.model"))
    told = language_id.identify(_whole_rows(docs), model, _ROW)
    return _as_before(told.where((F.col("lang_pred") != language_id.UNDETERMINED) & (F.col("known_letters") >= 0.5)), docs)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The latest document of each text."""
    return exact_dedup.drop_duplicates(docs, keep="largest")


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The first document of each group of near copies."""
    key = F.struct("doc_id", F.md5(F.col("text").cast("binary")).alias("digest"))  # ids may be repeated
    groups = ngram_join.near_duplicates(docs.select(key.alias("doc_id"), "text"))
    kept = groups.where(F.col("doc_id").eqNullSafe(F.col("component_id"))).select(F.col("doc_id").alias("__kept")).distinct()
    return docs.join(kept, key.eqNullSafe(F.col("__kept")), "left_semi")


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Where each piece of each document goes in sequences of 4096 tokens."""
    return packing.pack_documents(docs, tokenizer_file("word_bpe_49k.json"))


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("toxicity", drop_toxic),
    ("language", drop_unknown_language),
    ("exact copies", drop_exact_copies),
    ("near copies", drop_near_copies),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of a folder."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        path = scratch_path(spark, name.replace(" ", "-"))
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
