"""Table changes as new table versions.

Parquet files are immutable, so every change (insert, update, delete, reload)
produces the new table state as a DataFrame, and the writers store it at a new
location. A writer never overwrites a path that its own plan reads, since Spark
would delete the input before reading it.
"""

from __future__ import annotations

import os
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fleetlens.operators.numbering import ordinal


def _norm(path: str) -> str:
    p = path[len("file:"):] if path.startswith("file:") else path
    return os.path.normpath(p).rstrip("/")


def _same_or_inside(a: str, b: str) -> bool:
    a, b = _norm(a), _norm(b)
    return a == b or a.startswith(b + "/") or b.startswith(a + "/")


def write_new_version(df: DataFrame, source: str | Sequence[str], target: str,
                      partition_by: Sequence[str] = ()) -> DataFrame:
    """Write ``df`` as a new table at ``target`` (which must not exist) and read it back."""
    sources = [source] if isinstance(source, str) else list(source)
    for s in sources:
        if _same_or_inside(s, target):
            raise ValueError(f"refusing to write {target}: the plan reads {s}")
    w = df.write.mode("errorifexists")
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(target)
    return df.sparkSession.read.schema(df.schema).parquet(target).select(*df.columns)


def select_into(df: DataFrame, target: str) -> DataFrame:
    """Create a new table from a query; fails (changing nothing) when the target exists."""
    df.write.mode("errorifexists").parquet(target)
    return df.sparkSession.read.schema(df.schema).parquet(target)


def with_defaults(rows: DataFrame, schema_of: DataFrame, defaults: Mapping[str, object]) -> DataFrame:
    """Shape ``rows`` like ``schema_of``: omitted columns get their default or null."""
    cols = []
    for f in schema_of.schema.fields:
        if f.name in rows.columns:
            cols.append(F.col(f.name).cast(f.dataType).alias(f.name))
        else:
            cols.append(F.lit(defaults.get(f.name)).cast(f.dataType).alias(f.name))
    return rows.select(*cols)


def insert_rows(table: DataFrame, rows: DataFrame, defaults: Mapping[str, object]) -> DataFrame:
    """The table state after appending ``rows`` (omitted columns defaulted)."""
    return table.unionByName(with_defaults(rows, table, defaults))


def append_rows(spark: SparkSession, target: str, rows: DataFrame,
                defaults: Mapping[str, object]) -> DataFrame:
    """Append ``rows`` to the table stored at ``target`` and return its new state."""
    current = spark.read.parquet(target)
    with_defaults(rows, current, defaults).write.mode("append").parquet(target)
    return spark.read.schema(current.schema).parquet(target)


def update_where(table: DataFrame, assignments: Mapping[str, Column], cond: Column) -> DataFrame:
    """Apply ``assignments`` to rows where ``cond`` is true; false or null leaves a row as is."""
    cols = [F.when(cond, assignments[c]).otherwise(F.col(c)).cast(t).alias(c)
            if c in assignments else F.col(c)
            for c, t in table.dtypes]
    return table.select(*cols)


def delete_where(table: DataFrame, cond: Column) -> DataFrame:
    """Rows for which ``cond`` is not true (a null condition keeps the row)."""
    return table.where(~F.coalesce(cond, F.lit(False)))


def path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


def append_new(batch: DataFrame, target: str, keys: Sequence[str],
               partition_by: Sequence[str] = ()) -> None:
    """Append the rows whose keys ``target`` lacks; repeating an append adds nothing.

    Null keys match each other. Existing keys are read only from the days the
    rows belong to: the distinct values of date partition columns, one for each
    day, are collected first and prune the scan of the target.
    With partition columns, rows are rebalanced on them: each table partition
    is written by one task, except that adaptive execution splits a partition
    holding a large share of the rows across several tasks and merges small
    ones - balanced files without a separate sampling pass over the input.
    """
    spark = batch.sparkSession
    if path_exists(spark, target):
        have = spark.read.parquet(target).select(*partition_by, *keys)
        for c in partition_by:
            if batch.schema[c].dataType == T.DateType() and have.schema[c].dataType == T.DateType():
                days = [r[c] for r in batch.select(c).distinct().collect()]
                have = have.where(F.col(c).isin([d for d in days if d is not None])
                                  | (F.col(c).isNull() if None in days else F.lit(False)))
        same = [batch[c].eqNullSafe(have[c]) for c in (*partition_by, *keys)]
        batch = batch.join(have, same, "left_anti")
    w = batch
    if partition_by:
        w = batch.hint("rebalance", *partition_by)
    writer = w.write.mode("append")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(target)


def table_versions(spark: SparkSession, table: str) -> list[int]:
    """Version numbers of a versioned table folder (``<table>/v=<n>``), ascending."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(table)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(p):
        return []
    return sorted(int(st.getPath().getName()[2:]) for st in fs.listStatus(p)
                  if st.getPath().getName().startswith("v="))


def read_current(spark: SparkSession, table: str) -> DataFrame:
    """The latest version of a versioned table."""
    return spark.read.parquet(f"{table}/v={table_versions(spark, table)[-1]}")


def truncate_reload(spark: SparkSession, table: str, query: DataFrame) -> DataFrame:
    """Empty a versioned table keeping its schema, then load ``query`` into it.

    The emptied table is a new version holding only the schema; the load
    appends to that version. Earlier versions stay as they are.
    """
    versions = table_versions(spark, table)
    schema = spark.read.parquet(f"{table}/v={versions[-1]}").schema
    target = f"{table}/v={versions[-1] + 1}"
    spark.createDataFrame([], schema).write.mode("errorifexists").parquet(target)
    query.select(*[F.col(f.name).cast(f.dataType) for f in schema.fields]) \
        .write.mode("append").parquet(target)
    return spark.read.schema(schema).parquet(target)


def assign_identity(df: DataFrame, order_by: Sequence[Column], seed: DataFrame | int,
                    step: int = 1, name: str = "new_id") -> DataFrame:
    """Dense identity values ``seed + step * (k - 1)`` in ``order_by`` order.

    Positions come from range partitions and per-partition offsets, so no task
    sees more than its range. ``seed`` is a number, or a one-row frame with a
    ``__seed`` column (such as ``max(id) + 1`` of the target table).
    """
    numbered = ordinal(df, order_by, "__k")
    if isinstance(seed, DataFrame):
        seed_frame = seed.select("__seed")
        # A one-row aggregate: joining it broadcasts a single row.
        numbered = numbered.crossJoin(F.broadcast(seed_frame))
        seed_col = F.col("__seed")
    else:
        seed_col = F.lit(seed)
    return numbered.withColumn(name, (seed_col + F.lit(step) * (F.col("__k") - 1)).cast("bigint")) \
                   .drop("__k", "__seed")


def constraint_violations(df: DataFrame, primary_key: str, not_null: Sequence[str],
                          max_length: Mapping[str, int], unique: Sequence[str] = ()) -> DataFrame:
    """One row per broken rule: repeated keys, nulls in required columns, overlong values.

    A repeated primary key gives one row; a repeated ``unique`` key gives one for each row that
    has it. A row with a null in its unique key breaks none.
    """
    dup = (df.where(F.col(primary_key).isNotNull()).groupBy(primary_key)
             .agg(F.count(F.lit(1)).alias("bad_count")).where(F.col("bad_count") > 1)
             .select(F.lit("primary_key").alias("rule"), F.lit(primary_key).alias("column_name"),
                     F.col(primary_key).alias("people_id"), "bad_count"))
    checks = [F.when(F.col(c).isNull(), F.struct(F.lit("not_null").alias("rule"),
                                                 F.lit(c).alias("column_name"),
                                                 F.lit(1).cast("bigint").alias("bad_count")))
              for c in not_null]
    checks += [F.when(F.length(c) > n, F.struct(F.lit("max_length").alias("rule"),
                                                F.lit(c).alias("column_name"),
                                                F.length(c).cast("bigint").alias("bad_count")))
               for c, n in max_length.items()]
    per_row = (df.select(F.col(primary_key).alias("people_id"),
                         F.explode(F.array(*checks)).alias("v"))
                 .where(F.col("v").isNotNull())
                 .select("v.rule", "v.column_name", "people_id", "v.bad_count"))
    found = dup.unionByName(per_row)
    if unique:
        counts = df.groupBy(*unique).agg(F.count(F.lit(1)).alias("bad_count")).where("bad_count > 1")
        found = found.unionByName(
            df.select(F.col(primary_key).alias("people_id"), *unique).join(counts, list(unique))
              .select(F.lit("unique").alias("rule"), F.lit(",".join(unique)).alias("column_name"), "people_id", "bad_count"))
    return found


def table_checksum(a: DataFrame, b: DataFrame) -> DataFrame:
    """Compare two copies as multisets of rows (nulls equal) in one shuffle."""
    cols = a.columns
    tagged = (a.select(*cols, F.lit(1).alias("__a"), F.lit(0).alias("__b"))
               .unionByName(b.select(*cols, F.lit(0).alias("__a"), F.lit(1).alias("__b"))))
    per_row = tagged.groupBy(*cols).agg(F.sum("__a").alias("na"), F.sum("__b").alias("nb"))
    s = per_row.agg(
        F.coalesce(F.sum("na"), F.lit(0)).cast("bigint").alias("rows_a"),
        F.coalesce(F.sum("nb"), F.lit(0)).cast("bigint").alias("rows_b"),
        F.coalesce(F.sum(F.greatest(F.col("na") - F.col("nb"), F.lit(0))), F.lit(0))
         .cast("bigint").alias("only_in_a"),
        F.coalesce(F.sum(F.greatest(F.col("nb") - F.col("na"), F.lit(0))), F.lit(0))
         .cast("bigint").alias("only_in_b"))
    return s.withColumn("same", (F.col("only_in_a") == 0) & (F.col("only_in_b") == 0))


def take_snapshot(df: DataFrame, path: str) -> DataFrame:
    """Save a full copy at ``path`` (never replacing one) and return it as read back."""
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
