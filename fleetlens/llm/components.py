"""Connected components of a graph given as links, without gathering it in one place."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlens.session import checkpoint_root


def connected_components(links: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """Component of every node that has a link: node and component, its smallest node.

    Each round joins every node's larger neighbours, then its smaller ones, to the smallest
    node near it (large star and small star). The links end up as one star for each component,
    after a number of rounds that grows with the logarithm of its size. Only minimums are
    gathered by node, so a node with very many links is no harder than others. Every round is
    checkpointed to the shared checkpoint folder.
    """
    checkpoint_root(links.sparkSession)
    stars = (links.select(F.greatest(a, b).alias("node"), F.least(a, b).alias("near"))
             .where("node != near").distinct().checkpoint())
    seen = None
    while (now := _fingerprint(stars)) != seen:
        seen = now
        both = stars.unionByName(stars.select(F.col("near").alias("node"), F.col("node").alias("near")))
        lowest = both.groupBy("node").agg(F.min("near").alias("low")).select("node", F.least("node", "low").alias("low"))
        large = (both.join(lowest, "node").where("near > node")
                 .select(F.col("near").alias("node"), F.col("low").alias("near")).distinct())
        lowest = large.groupBy("node").agg(F.min("near").alias("low"))
        small = large.join(lowest, "node").select(F.col("near").alias("node"), F.col("low").alias("near")).where("node != near")
        stars = small.unionByName(lowest.select("node", F.col("low").alias("near"))).distinct().checkpoint()
    members = stars.select("node", F.col("near").alias("component"))
    return members.unionByName(members.select(F.col("component").alias("node"), "component").distinct())


def _fingerprint(links: DataFrame) -> tuple:
    # The sum of hashes does not depend on the order of rows; decimals cannot overflow.
    return tuple(links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("node", "near").cast("decimal(20,0)"))).first())
