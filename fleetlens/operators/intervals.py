"""Joining time spans that overlap, without comparing every span with every other.

Time is cut into buckets at several sizes, each twice the last. A span lies in at most two
buckets of the smallest size that is at least its length, however long it is. The other side
lists the buckets that its spans touch at every size, so it should be the one with fewer spans.
Spans that share a bucket are then found by an ordinary join on equal keys.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_LEAST, _MOST = 28, 62  # sizes as powers of two, in microseconds: from four and a half minutes on


def micros(c) -> Column:
    """A zone-less timestamp as microseconds since 1970, untouched by the session's time zone."""
    t = F.col(c) if isinstance(c, str) else c
    seconds = F.unix_date(F.to_date(t)) * F.lit(86400).cast("bigint") + F.hour(t) * 3600 + F.minute(t) * 60
    return seconds * 1000000 + (F.extract(F.lit("SECOND"), t) * 1000000).cast("bigint")


def join_overlapping(many: DataFrame, few: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Pairs of rows with equal keys whose spans overlap or touch; each pair once.

    ``many`` has its span in the columns ``start_us`` and ``end_us``, ``few`` in ``from_us`` and
    ``to_us``, all in whole microseconds. A span may end before it starts; it then overlaps
    those that hold both its ends.
    """
    low, high = F.least("start_us", "end_us"), F.greatest("start_us", "end_us")
    a = (many.withColumn("__size", F.greatest(F.lit(_LEAST), F.length(F.bin(high - low))))
             .withColumn("__first", F.call_function("shiftright", low, F.col("__size")))
             .withColumn("__bucket", F.explode(F.sequence(
                 "__first", F.call_function("shiftright", high, F.col("__size"))))))
    b = (few.withColumn("__size", F.explode(F.sequence(F.lit(_LEAST), F.lit(_MOST))))
            .withColumn("__from", F.call_function("shiftright", F.col("from_us"), F.col("__size")))
            .withColumn("__bucket", F.explode(F.sequence(
                "__from", F.call_function("shiftright", F.col("to_us"), F.col("__size"))))))
    pairs = a.join(b, [*keys, "__size", "__bucket"])
    first_common = F.col("__bucket") == F.greatest("__first", "__from")
    return (pairs.where(first_common & (F.col("start_us") <= F.col("to_us")) & (F.col("end_us") >= F.col("from_us")))
                 .drop("__size", "__bucket", "__first", "__from"))


_CHUNK = 86_400_000_000  # one day


def series_start(times: DataFrame, key: str, gap_us: int) -> DataFrame:
    """Add ``start_us``, where the series of each time begins: times at most ``gap_us`` apart belong together.

    ``times`` has each time ``t`` of a key once, in microseconds. Windows hold one day of a key;
    what a day needs from earlier ones comes from a table with one row per day.
    """
    e = times.withColumn("__day", F.col("t") - F.pmod("t", F.lit(_CHUNK)))
    within, across = Window.partitionBy(key, "__day").orderBy("t"), Window.partitionBy(key).orderBy("__day")
    last = e.groupBy(key, "__day").agg(F.max("t").alias("__last"))
    e = e.join(last.select(key, "__day", F.lag("__last").over(across).alias("__before")), [key, "__day"])
    previous = F.coalesce(F.lag("t").over(within), F.col("__before"))
    e = e.withColumn("__begins", F.when(previous.isNull() | (F.col("t") - previous > gap_us), F.col("t")))
    begun = (e.groupBy(key, "__day").agg(F.max("__begins").alias("__begins"))
              .select(key, "__day", F.max("__begins").over(across.rowsBetween(Window.unboundedPreceding, -1)).alias("__open")))
    start = F.coalesce(F.max("__begins").over(within.rowsBetween(Window.unboundedPreceding, 0)), F.col("__open"))
    return e.join(begun, [key, "__day"]).withColumn("start_us", start).drop("__day", "__before", "__begins", "__open")
