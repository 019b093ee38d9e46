"""Bounded samples of labelled rows, for fitting small models on the driver."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def is_held_out(doc_id: str = "doc_id") -> F.Column:
    """True for the fifth of all ids that no model learns from."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 5 == 0, F.lit(True))


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, size: int) -> DataFrame:
    """At most `size` documents of each value of a label, the same ones every time.

    Documents are taken in the order of a hash of their id. Held-out ids and null labels are
    left out, and a repeated id counts once. Returns doc_id, text and label. Only ids are ranked; at most `size` ids for each
    value of the label are sent to the tasks that read the texts.
    """
    known = labels.select("doc_id", F.col(label).alias("label")).where(F.col("label").isNotNull() & ~is_held_out())
    # Each task passes on its first ids of a label only, so a label that most rows have is no harder.
    order = Window.partitionBy("label").orderBy(F.xxhash64("doc_id"), "doc_id")
    chosen = known.withColumn("place", F.row_number().over(order)).where(F.col("place") <= size).drop("place")
    return docs.select("doc_id", "text").where(F.col("text").isNotNull()).join(
        F.broadcast(chosen.dropDuplicates(["doc_id"])), "doc_id")
