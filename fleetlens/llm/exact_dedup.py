"""Exact duplicates of documents, found by a content hash and proved by comparing bytes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.sources.tables import read_table


def duplicate_groups(docs: DataFrame, keep: str = "smallest") -> DataFrame:
    """For every document, the equal document that stays and the size of its group.

    Texts are equal when their bytes are; a null text counts as empty. Of equal texts the one
    with the smallest (or, with keep="largest", the largest) doc_id stays, and a null doc_id
    only when the group has no other. Returns doc_id, keep_id, group_size, kept and
    text_sha256, a row for each row of `docs`. If a kept doc_id is repeated, each of its rows
    is kept.

    Groups are formed on a 128-bit hash and the text itself, so texts with the same hash stay
    apart. Copies are combined before the shuffle, which then carries one row for each
    different text and task, whatever the size of a group.
    """
    pick = {"smallest": F.min, "largest": F.max}[keep]
    text = F.coalesce("text", F.lit(""))
    rows = docs.select("doc_id", text.alias("text"), F.md5(text.cast("binary")).alias("content_key"))
    groups = (rows.groupBy("content_key", "text")
              .agg(pick("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("group_size"))
              .select("content_key", F.sha2(F.col("text").cast("binary"), 256).alias("text_sha256"),
                      "keep_id", "group_size"))
    return (rows.select("doc_id", "content_key", F.sha2(F.col("text").cast("binary"), 256).alias("text_sha256"))
            .join(groups, ["content_key", "text_sha256"])
            .select("doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
                    "text_sha256"))


def drop_duplicates(docs: DataFrame, keep: str = "smallest") -> DataFrame:
    """One row of `docs` for each different text, with all its columns.

    It is the row with the smallest (or largest) doc_id, one without only if all are; of repeated
    rows or ids with the same text one stays.
    """
    pick = {"smallest": F.min_by, "largest": F.max_by}[keep]
    known = F.col("doc_id").isNotNull()
    rank = F.struct(known if keep == "largest" else ~known, F.col("doc_id"))
    text = F.coalesce("text", F.lit(""))
    rest = [c for c in docs.columns if c != "text"]
    kept = (docs.select(F.md5(text.cast("binary")).alias("content_key"), text.alias("content"), rank.alias("rank"),
                        F.struct(*rest, F.col("text").isNull().alias("__null")).alias("row"))
            .groupBy("content_key", "content").agg(pick("row", "rank").alias("row")))
    return kept.select(*[F.when(~F.col("row.__null"), F.col("content")).alias("text") if c == "text" else F.col("row")[c].alias(c)
                         for c in docs.columns])


def run_exact_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents repeat another word for word, keeping the latest copy of each text."""
    return duplicate_groups(read_table(spark, folder, "documents"), keep="largest")


#: The same result in plain SQL, to compare with.
EXACT_DEDUP_SQL = """
SELECT doc_id,
       max(doc_id) OVER same AS keep_id,
       count(*) OVER same AS group_size,
       doc_id = max(doc_id) OVER same AS kept,
       sha256(coalesce(text, '')) AS text_sha256
FROM documents
WINDOW same AS (PARTITION BY coalesce(text, ''))
"""
