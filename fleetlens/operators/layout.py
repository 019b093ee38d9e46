"""Sorted table layouts: clustered writes, narrow covering copies, overlap and rebuild.

A clustered write range-partitions the rows on the keys and sorts inside each
partition, so every output file is sorted and the files' key ranges do not
overlap; Parquet min/max statistics then let equality and range lookups on the
leading key skip most files. Comparisons that ignore case and trailing spaces
cannot be pushed to Parquet, so lookups go through a stored folded key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetlens.functions.text import fold
from fleetlens.operators.tables import path_exists
from fleetlens.session import shuffle_partitions

FILE = "_metadata.file_path"
LISTED = "version-files"  # table of the files and folders that make up a version


def add_lookup_key(df: DataFrame, source: str = "lname", name: str = "lname_key") -> DataFrame:
    """Store the folded (lower-cased, right-trimmed) form of ``source`` for pushed-down lookups."""
    return df.withColumn(name, fold(source))


def clustered_write(df: DataFrame, keys: Sequence[str], path: str,
                    files: int | None = None) -> DataFrame:
    """Write ``df`` sorted on ``keys`` into files with non-overlapping key ranges."""
    n = files or shuffle_partitions(df.sparkSession)
    order = [F.col(k).asc_nulls_first() for k in keys]
    df.repartitionByRange(n, *order).sortWithinPartitions(*order) \
      .write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def read_version(spark: SparkSession, path: str, schema=None) -> DataFrame:
    """Read a table version: the files that it lists, or else every Parquet file under its folder."""
    r = spark.read.option("recursiveFileLookup", "true")
    if schema is not None:
        r = r.schema(schema)
    if path_exists(spark, f"{path}/{LISTED}"):
        return r.parquet(*[x.file for x in spark.read.parquet(f"{path}/{LISTED}").collect()])
    return r.parquet(path)


def file_key_ranges(spark: SparkSession, path: str, key: str) -> DataFrame:
    """Min and max of ``key`` per data file (files without a key value are left out)."""
    df = read_version(spark, path).select(key, F.col(FILE).alias("file"))
    return (df.where(F.col(key).isNotNull()).groupBy("file")
              .agg(F.min(key).alias("min_key"), F.max(key).alias("max_key")))


def _with_overlap(ranges: DataFrame) -> DataFrame:
    # The table of files is one row per file, small next to the data it describes.
    w = Window.orderBy("min_key", "max_key", "file")
    before = w.rowsBetween(Window.unboundedPreceding, -1)
    return ranges.withColumn("__prev_max", F.max("max_key").over(before)) \
                 .withColumn("__next_min", F.lead("min_key").over(w)) \
                 .withColumn("overlaps", F.coalesce(F.col("min_key") <= F.col("__prev_max"), F.lit(False)))


def layout_fragmentation(spark: SparkSession, path: str, key: str = "people_id") -> DataFrame:
    """Files, overlapping files and their percentage for a stored table."""
    r = _with_overlap(file_key_ranges(spark, path, key))
    return r.agg(F.count(F.lit(1)).cast("bigint").alias("files"),
                 F.count(F.when(F.col("overlaps"), 1)).cast("bigint").alias("overlapping_files")) \
            .withColumn("fragmentation_pct",
                        F.when(F.col("files") == 0, F.lit(0.0))
                         .otherwise(100.0 * F.col("overlapping_files") / F.col("files")))


def layout_rebuild(spark: SparkSession, path: str, key: str, out: str,
                   mode: str = "rebuild") -> DataFrame:
    """Rewrite a stored table in key order as a new version at ``out``.

    ``rebuild`` rewrites every file. ``reorganize`` rewrites only files whose
    key range overlaps another file's, group by group of overlapping files
    (each group into its own folder, so a rewritten group never spans a file
    that was kept). All other files stay where they are, and the new version
    lists them, so don't delete the old version's files while the new one is in use.
    """
    src = read_version(spark, path)
    if mode == "rebuild":
        return clustered_write(src, [key], out)
    if mode != "reorganize":
        raise ValueError(f"unknown mode {mode!r}")
    r = _with_overlap(file_key_ranges(spark, path, key))
    # Groups of overlapping files: a new group starts where a file's min key is
    # above every earlier max key.
    w = Window.orderBy("min_key", "max_key", "file")
    groups = r.withColumn("group", F.sum(F.when(F.col("overlaps"), 0).otherwise(1)).over(w)) \
              .withColumn("group_files", F.count(F.lit(1)).over(Window.partitionBy("group")))
    moved = groups.where(F.col("group_files") > 1).select("file", "group")
    rows = src.withColumn("file", F.col(FILE)).join(moved, "file").drop("file")
    order = [F.col("group"), F.col(key).asc_nulls_first()]
    (rows.repartitionByRange(shuffle_partitions(spark), *order).sortWithinPartitions(*order)
         .write.mode("errorifexists").partitionBy("group").parquet(f"{out}/rewritten"))
    # One row per file: the files that overlap nothing, or have no key value at all, are shared.
    kept = src.select(F.col(FILE).alias("file")).distinct().join(moved, "file", "left_anti")
    (kept.unionByName(spark.createDataFrame([(f"{out}/rewritten",)], "file string"))
         .coalesce(1).write.mode("errorifexists").parquet(f"{out}/{LISTED}"))
    return read_version(spark, out, src.schema)


def covering_copy(df: DataFrame, key_source: str, key_name: str, row_key: str,
                  include: Sequence[str], path: str) -> DataFrame:
    """Write a narrow copy (folded key, row key, source column, includes) sorted on the key."""
    cols = list(dict.fromkeys([row_key, key_source, *include]))
    narrow = add_lookup_key(df.select(*cols), key_source, key_name)
    return clustered_write(narrow, [key_name, row_key], path)


def covering_lookup(copy: DataFrame, key_name: str, value: str) -> DataFrame:
    """Rows of a covering copy whose stored key equals the folded ``value`` (pushed to Parquet)."""
    # fold() of a literal is constant-folded, so the comparison reaches the scan.
    return copy.where(F.col(key_name) == fold(F.lit(value)))
