"""Change-data operators: replaying a change log, diffing versions, merging sites.

A change row carries a full row image, so replay needs no ordering inside a
key beyond "the highest log sequence number wins". That is an aggregate
(``max_by`` over ``lsn``), which Spark combines on the map side before the
shuffle - a key changed millions of times still sends one row per partition.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetlens.functions.text import wall_clock
from fleetlens.operators.numbering import running_sum
from fleetlens.operators.relational import distinct_by

VALID_OPS = ["I", "U", "D"]


def counted_changes(changes: DataFrame, stop_at=None) -> DataFrame:
    """Committed, well-formed changes (up to ``stop_at``), one row per lsn."""
    c = changes.where(F.coalesce(F.col("committed"), F.lit(False)) & F.col("op").isin(VALID_OPS))
    if stop_at is not None:
        c = c.where(F.col("commit_ts") <= wall_clock(stop_at))
    return distinct_by(c, ["lsn"])


def winning_changes(changes: DataFrame, key: str, columns: Sequence[str]) -> DataFrame:
    """Per key, the op and row image of the change with the highest lsn."""
    image = F.struct(F.col("op").alias("__op"), *[F.col(c) for c in columns])
    return changes.groupBy(key).agg(F.max_by(image, "lsn").alias("__w")) \
                  .select(key, "__w.*")


def apply_changes(base: DataFrame, changes: DataFrame, key: str, stop_at=None) -> DataFrame:
    """The table after replaying committed changes (up to ``stop_at``); last change per key wins.

    One full outer join of the table with the per-key winners: a key with a
    winning insert or update takes its image, a winning delete removes it, and
    a key without counted changes keeps its row.
    """
    columns = [c for c in base.columns if c != key]
    w = winning_changes(counted_changes(changes, stop_at), key, columns)
    wcols = [F.col(c).alias(f"__n_{c}") for c in columns]
    j = base.join(w.select(key, "__op", *wcols), key, "full_outer")
    changed = F.col("__op").isNotNull()
    out = j.where(~changed | (F.col("__op") != "D")).select(
        key, *[F.when(changed, F.col(f"__n_{c}")).otherwise(F.col(c)).alias(c) for c in columns])
    return out.select(*base.columns)


def version_history(base: DataFrame, changes: DataFrame, key: str) -> DataFrame:
    """Every state that each row went through, with the changes that began and ended it.

    ``from_lsn`` and ``valid_from`` are null for the base copy, ``to_lsn`` for the current state.
    The states of all keys are put in one order, in range partitions, so that a key with a great
    many changes is shared by several tasks.
    """
    columns = [c for c in base.columns if c != key]
    states = counted_changes(changes).select(key, "lsn", "commit_ts", "op", *columns).unionByName(
        base.select(key, *columns), allowMissingColumns=True)
    ended = F.coalesce(F.col("op") == "D", F.lit(False))
    states = states.withColumn("__one", F.lit(1)).withColumn("__row", (~ended).cast("int"))
    n = running_sum(states, [F.col(key), F.col("lsn").asc_nulls_first()], ["__one", "__row"], ["__place", "__rows"])
    after = n.select((F.col("__place") - 1).alias("__place"), F.col(key).alias("__key"), F.col("lsn").alias("to_lsn"),
                     F.col("commit_ts").alias("valid_to"))
    before = n.groupBy(key).agg(F.min(F.col("__rows") - F.col("__row")).alias("__before"))
    same = F.col("__key") == F.col(key)
    return (n.join(after, "__place", "left").where("__row = 1").join(before, key)
             .select(key, (F.col("__rows") - F.col("__before")).cast("int").alias("version"), F.col("lsn").alias("from_lsn"),
                     F.when(same, F.col("to_lsn")).alias("to_lsn"), F.col("commit_ts").alias("valid_from"),
                     F.when(same, F.col("valid_to")).alias("valid_to"),
                     F.when(same, F.col("to_lsn")).isNull().alias("is_current"), *columns))


def table_diff(base: DataFrame, current: DataFrame, key: str) -> DataFrame:
    """Inserts, updates and deletes that turn ``base`` into ``current`` (nulls compare equal)."""
    columns = [c for c in base.columns if c != key]
    b = base.select(key, *[F.col(c).alias(f"__b_{c}") for c in columns], F.lit(True).alias("__inb"))
    c = current.select(key, *columns, F.lit(True).alias("__inc"))
    j = b.join(c, key, "full_outer")
    same = F.lit(True)
    for col in columns:
        same = same & F.col(col).eqNullSafe(F.col(f"__b_{col}"))
    change = (F.when(F.col("__inb").isNull(), "insert")
               .when(F.col("__inc").isNull(), "delete")
               .when(~same, "update"))
    return j.withColumn("change", change).where(F.col("change").isNotNull()).select(
        key, "change", *[F.when(F.col("change") == "delete", None).otherwise(F.col(c)).alias(c)
                         for c in columns])


def without_changes_of(changes: DataFrame, site: str, since, until) -> DataFrame:
    """The log without what ``site`` committed from ``since`` up to, but not at, ``until``.

    A change without a commit time stays.
    """
    faulty = (F.col("site") == site) & (F.col("commit_ts") >= wall_clock(since)) & (F.col("commit_ts") < wall_clock(until))
    return changes.where(~F.coalesce(faulty, F.lit(False)))


def apply_diff(base: DataFrame, diff: DataFrame, key: str) -> DataFrame:
    """Apply a ``table_diff`` result to ``base`` (upsert inserts and updates, drop deletes)."""
    columns = [c for c in base.columns if c != key]
    kept = base.join(diff.select(key), key, "left_anti")
    return kept.unionByName(diff.where(F.col("change") != "delete").select(key, *columns))


def site_rank(site: Column, priority: Sequence[str]) -> Column:
    """Rank of a site in ``priority`` (first is highest); unknown sites rank lowest."""
    rank = F.lit(0)
    for i, s in enumerate(priority):
        rank = F.when(site == s, F.lit(len(priority) - i)).otherwise(rank)
    return rank


def merge_replicas(changes: DataFrame, key: str, priority: Sequence[str]) -> DataFrame:
    """Per key, the winning change across sites (latest commit, then site priority, then lsn)."""
    c = counted_changes(changes)
    order = F.struct(F.coalesce(F.col("commit_ts"), F.lit("0001-01-01 00:00:00").cast("timestamp_ntz")),
                     site_rank(F.col("site"), priority), F.col("lsn"))
    g = c.groupBy(key).agg(F.max_by(F.struct("lsn", "site", "op"), order).alias("w"),
                           F.count_distinct("site").alias("sites"))
    return g.select(key, "w.lsn", "w.site", "w.op", "sites", (F.col("sites") > 1).alias("conflict"))


def point_in_time_counts(base: DataFrame, changes: DataFrame, key: str) -> DataFrame:
    """Live rows at the end of every day from the first to the last commit date.

    Changes are first reduced to the per-key, per-day winner (an aggregate that
    combines a hot key on the map side); a key's timeline then has at most one
    row per day, and each day's total is the base count plus the running sum
    of the per-day deltas.
    """
    days = changes.where(F.coalesce(F.col("committed"), F.lit(False)) & F.col("commit_ts").isNotNull()) \
        .agg(F.min(F.to_date("commit_ts")).alias("lo"), F.max(F.to_date("commit_ts")).alias("hi"))
    calendar = days.where(F.col("lo").isNotNull()).select(
        F.explode(F.sequence("lo", "hi")).alias("day"))
    c = counted_changes(changes).where(F.col("commit_ts").isNotNull()) \
        .withColumn("day", F.to_date("commit_ts"))
    per_day = c.groupBy(key, "day").agg(F.max_by(F.struct("lsn", "op"), "lsn").alias("w"))
    in_base = base.select(key).distinct().withColumn("__base", F.lit(1))
    timeline = per_day.join(in_base, key, "left")
    w = Window.partitionBy(key).orderBy("day")
    upto = Window.partitionBy(key).orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    live = (F.max("w").over(upto)["op"] != "D").cast("int")
    t = timeline.withColumn("__live", live)
    prev = F.coalesce(F.lag("__live").over(w), F.coalesce(F.col("__base"), F.lit(0)))
    deltas = t.select("day", (F.col("__live") - prev).alias("delta")) \
        .groupBy("day").agg(F.sum("delta").alias("delta"))
    base_count = base.agg(F.count(F.lit(1)).alias("__n"))
    daily = calendar.join(deltas, "day", "left").crossJoin(F.broadcast(base_count))
    run = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return daily.select("day", (F.col("__n") + F.coalesce(F.sum("delta").over(run), F.lit(0)))
                        .cast("bigint").alias("live_rows"))
