"""Thinning repeats: of events that come close together, keep one for each stretch of time.

The first event of a group counts. After each event that counts, the next is the first one later
than the delay. So every time has one successor, found by search inside buckets as long as the
delay, and the times that count are those on the walk from the first one. No task walks a group
row by row: a window holds the events of one group within one delay.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetlens.operators.graph import walk_from
from fleetlens.operators.intervals import micros


def _successors(times: DataFrame, delay_us: int) -> DataFrame:
    """For each time ``t`` of a group, the group's first time ``next`` that is later than the delay."""
    events = times.withColumn("bucket", F.col("t") - F.pmod("t", F.lit(delay_us)))
    # The end of an event's delay always lies in the bucket after its own.
    ends = events.select("group", (F.col("bucket") + delay_us).alias("bucket"), (F.col("t") + delay_us).alias("at"),
                         F.col("t").alias("node"), F.lit(None).cast("bigint").alias("t"))
    marks = ends.unionByName(events.select("group", "bucket", F.col("t").alias("at"),
                                           F.lit(None).cast("bigint").alias("node"), "t"))
    later = Window.partitionBy("group", "bucket").orderBy(F.col("at").desc(), F.col("node").asc_nulls_last())
    near = (marks.withColumn("next", F.min("t").over(later.rowsBetween(Window.unboundedPreceding, 0)))
                 .where("node is not null").select("group", (F.col("bucket") - delay_us).alias("bucket"), "node", "next"))
    # Beyond that bucket, it is the first time of the next bucket that has any: one row for each bucket.
    order = Window.partitionBy("group").orderBy("bucket")
    far = (events.groupBy("group", "bucket").agg(F.min("t").alias("first"))
                 .withColumn("far", F.when(F.lead("bucket").over(order) > F.col("bucket") + delay_us,
                                           F.lead("first").over(order)).otherwise(F.lead("first", 2).over(order)))
                 .drop("first"))
    return (near.join(far, ["group", "bucket"]).select("group", F.col("node").alias("t"), F.coalesce("next", "far").alias("next"))
                .where("next is not null"))


def drop_repeats(events: DataFrame, group: Sequence[str], time: str, order: Sequence[str], delay_s: float) -> DataFrame:
    """Events of each group without those within ``delay_s`` seconds after the last event kept.

    Of events at the same time, the first by ``order`` (a unique key) counts. Events without a
    time are all kept and suppress nothing. Nulls in ``group`` are equal. With a delay of zero or
    less, all events are kept.
    """
    delay_us = round(delay_s * 1_000_000)
    if delay_us <= 0:
        return events
    marked = events.withColumn("__group", F.struct(*group)).withColumn("__t", micros(time))
    firsts = (marked.where("__t is not null").groupBy(F.col("__group").alias("group"), F.col("__t").alias("t"))
                    .agg(F.min(F.struct(*order)).alias("__first")))
    starts = firsts.groupBy("group").agg(F.min("t").alias("t"))
    kept = (walk_from(starts, _successors(firsts.select("group", "t"), delay_us), ["group"], "t", "next")
            .join(firsts, ["group", "t"]).select(F.col("group").alias("__group"), F.col("t").alias("__t"), "__first"))
    timed = marked.withColumn("__first", F.struct(*order)).join(kept, ["__group", "__t", "__first"], "left_semi")
    return timed.select(*events.columns).unionByName(marked.where("__t is null").select(*events.columns))
