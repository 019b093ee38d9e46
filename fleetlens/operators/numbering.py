"""Global numbering without a single-partition window.

A window with no ``partitionBy`` (or one partitioned by a hot key) sends every
row to one task. These helpers instead range-partition the rows on the sort
keys, number rows inside each range partition, and add the counts of all
earlier partitions. The per-partition totals are one row per partition, so the
broadcast that carries them is bounded by the partition count, not the data.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetlens.session import checkpoint_root, shuffle_partitions

_PID = "__range_pid"
_LOCAL = "__local_ordinal"


def _ranged(df: DataFrame, order: Sequence[Column], partitions: int | None) -> DataFrame:
    n = partitions or shuffle_partitions(df.sparkSession)
    ranged = df.repartitionByRange(n, *order).sortWithinPartitions(*order)
    # monotonically_increasing_id holds the partition id in its upper bits and the
    # row's position within the (sorted) partition in the lower 33 bits.
    mid = F.monotonically_increasing_id()
    return (ranged.withColumn(_PID, F.spark_partition_id())
                  .withColumn(_LOCAL, mid - F.shiftleft(F.col(_PID).cast("long"), 33) + 1))


def _stable(df: DataFrame) -> DataFrame:
    """Materialize a numbered frame so that both of its uses see the same numbers."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def ordinal(df: DataFrame, order: Sequence[Column], name: str = "ordinal",
            partitions: int | None = None) -> DataFrame:
    """Add ``name`` = 1-based position of each row in ``order`` over the whole frame.

    The order must be total (unique sort keys) for the numbering to be stable.
    """
    tagged = _stable(_ranged(df, order, partitions))
    totals = tagged.groupBy(_PID).agg(F.count(F.lit(1)).alias("__n"))
    w = Window.orderBy(_PID).rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(_PID, F.coalesce(F.sum("__n").over(w), F.lit(0)).alias("__off"))
    return (tagged.join(F.broadcast(offsets), _PID)
                  .withColumn(name, F.col("__off") + F.col(_LOCAL))
                  .drop(_PID, _LOCAL, "__off"))


def running_sum(df: DataFrame, order: Sequence[Column], values: str | Sequence[str],
                names: str | Sequence[str], partitions: int | None = None) -> DataFrame:
    """Add running sums (``names``) of ``values`` over all rows up to this one in ``order``."""
    values = [values] if isinstance(values, str) else list(values)
    names = [names] if isinstance(names, str) else list(names)
    n = partitions or shuffle_partitions(df.sparkSession)
    ranged = df.repartitionByRange(n, *order).withColumn(_PID, F.spark_partition_id())
    local_w = Window.partitionBy(_PID).orderBy(*order).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    tagged = ranged
    for v in values:
        tagged = tagged.withColumn(f"__local_{v}", F.sum(v).over(local_w))
    tagged = _stable(tagged)
    totals = tagged.groupBy(_PID).agg(*[F.sum(v).alias(f"__t_{v}") for v in values])
    w = Window.orderBy(_PID).rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(_PID, *[F.coalesce(F.sum(f"__t_{v}").over(w), F.lit(0))
                                    .alias(f"__off_{v}") for v in values])
    out = tagged.join(F.broadcast(offsets), _PID)
    for v, name in zip(values, names):
        out = out.withColumn(name, F.col(f"__off_{v}") + F.col(f"__local_{v}"))
    return out.drop(_PID, *[f"__local_{v}" for v in values], *[f"__off_{v}" for v in values])


def dense_rank_within(df: DataFrame, group_cols: Sequence[str], order_col: str,
                      descending: bool = True, name: str = "dense_rank") -> DataFrame:
    """Dense rank of ``order_col`` within each group, without one task per group.

    Distinct (group, value) pairs are numbered globally in (group, value) order;
    a value's rank is its number minus the number of its group's first value.
    A group holding most of the rows is split across range partitions.
    """
    o = F.col(order_col).desc_nulls_last() if descending else F.col(order_col).asc_nulls_first()
    values = df.select(*group_cols, order_col).distinct()
    numbered = ordinal(values, [*(F.col(g).asc_nulls_first() for g in group_cols), o], "__ord")
    first = numbered.groupBy(*group_cols).agg(F.min("__ord").alias("__first"))
    ranks = (numbered.join(first, [*group_cols] if group_cols else [], "inner")
                     .select(*group_cols, order_col,
                             (F.col("__ord") - F.col("__first") + 1).alias(name)))
    return df.join(ranks, [*group_cols, order_col], "left") if order_col else df
