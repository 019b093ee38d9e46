"""Boilerplate lines: lines that many sites share, and documents without them."""

from __future__ import annotations

import hashlib
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.sources.tables import read_table

_KEY = "__line_key"
_PARTS = 32  # a line's rows are matched in that many parts, since a third of all texts may have it
_BLANK = hashlib.md5(b"").hexdigest()


def _even_spaces(line: F.Column) -> F.Column:
    """A line with each run of white space made one space, and none at its ends."""
    # Few lines have such runs, and looking for them is much cheaper than replacing by a pattern.
    uneven = reduce(or_, (F.contains(line, F.lit(x)) for x in ("  ", "\t", "\r", "\f", "\v")))
    return F.trim(F.when(uneven, F.regexp_replace(line, r"\s+", " ")).otherwise(line))


def _line_keys(text: str) -> F.Column:
    """A 128-bit key for each line of a text, in order; _BLANK for lines without a visible character."""
    return F.transform(F.split(text, "\n", -1), lambda line: F.md5(_even_spaces(line).cast("binary")))


def _on_lines(rows: DataFrame, lines: DataFrame) -> DataFrame:
    """Those of the rows whose line is among `lines`."""
    parts = lines.withColumn("__part", F.explode(F.sequence(F.lit(0), F.lit(_PARTS - 1))))
    rows = rows.withColumn("__part", F.spark_partition_id() % _PARTS)
    return rows.join(parts, [_KEY, "__part"], "left_semi").drop("__part")


def widespread_lines(docs: DataFrame, site: str, min_sites: int = 5, margin: float = 0.2) -> DataFrame:
    """Keys of the lines that occur on at least `min_sites` different sites.

    A sketch of the sites of each line, merged before and after the shuffle, gives the count
    within a few percent. Lines within `margin` of the limit, and none besides, are then
    counted exactly, so the result is exact but for lines whose sketch is off by more than
    the margin. Lines are compared without regard to the amount of white space. Rows without
    a site count for none.
    """
    pairs = (docs.where(F.col(site).isNotNull())
             .select(F.col(site).cast("string").alias("site"), F.explode(F.array_distinct(_line_keys("text"))).alias(_KEY))
             .where(F.col(_KEY) != _BLANK))
    spread = (pairs.groupBy(_KEY).agg(F.hll_sketch_estimate(F.hll_sketch_agg(F.concat(F.lit("s"), "site"), F.lit(12)))
                                      .alias("sites"))
              .where(F.col("sites") >= min_sites * (1 - margin)))
    sure = spread.where(F.col("sites") > min_sites * (1 + margin)).select(_KEY)
    near = spread.where(F.col("sites") <= min_sites * (1 + margin)).select(_KEY)
    exact = (_on_lines(pairs, near).distinct()
             .groupBy(_KEY).agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= min_sites).select(_KEY))
    return sure.unionByName(exact)


def remove_boilerplate(docs: DataFrame, site: str = "source", min_sites: int = 5) -> DataFrame:
    """Documents without the lines that `min_sites` or more sites share.

    Returns doc_id, text (the other lines in order, joined by line feeds), n_lines and
    n_removed, a row for each row of `docs`. A null text has no lines and stays null; blank
    lines stay; a document of boilerplate alone gets an empty text.
    """
    docs = docs.select("doc_id", "text", F.col(site).alias("site"))
    lines = widespread_lines(docs, "site", min_sites)
    # Rows are told apart by doc_id too, so that copies of one text don't meet in one task.
    row = F.xxhash64("doc_id", "text").alias("__row")
    hits = (_on_lines(docs.select(row, F.explode(F.array_distinct(_line_keys("text"))).alias(_KEY)), lines)
            .groupBy("__row").agg(F.collect_set(_KEY).alias("drop")))
    both = F.arrays_zip(F.split("text", "\n", -1).alias("line"), _line_keys("text").alias("key"))
    left = F.filter(both, lambda x: ~F.array_contains(F.col("drop"), x["key"]))
    found = (docs.select("*", row).join(hits, "__row", "left")
             .select("doc_id", "text", F.coalesce(F.array_size(F.split("text", "\n", -1)), F.lit(0)).alias("n_lines"),
                     F.when(F.col("drop").isNotNull(), F.transform(left, lambda x: x["line"])).alias("left")))
    return found.select(
        "doc_id", F.when(F.col("left").isNull(), F.col("text")).otherwise(F.array_join("left", "\n")).alias("text"),
        F.col("n_lines").cast("long").alias("n_lines"),
        F.when(F.col("left").isNull(), 0).otherwise(F.col("n_lines") - F.size("left")).cast("long").alias("n_removed"))


def run_line_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without cross-site boilerplate such as notices and menus."""
    return remove_boilerplate(read_table(spark, folder, "documents"))


#: The same result in plain SQL, to compare with.
LINE_DEDUP_SQL = r"""
WITH lines AS (
    SELECT doc_id, source, place, lines[place] AS line,
           nullif(trim(regexp_replace(lines[place], '[ \t\n\x0B\f\r]+', ' ', 'g')), '') AS key
    FROM (SELECT doc_id, source, string_split(text, chr(10)) AS lines,
                 unnest(range(1, len(string_split(text, chr(10))) + 1)) AS place
          FROM documents WHERE text IS NOT NULL)
), shared AS (
    SELECT key FROM lines WHERE key IS NOT NULL GROUP BY key HAVING count(DISTINCT source) >= 5
), cleaned AS (
    SELECT doc_id, coalesce(string_agg(line, chr(10) ORDER BY place) FILTER (shared.key IS NULL), '') AS text,
           count(*) AS n_lines, count(shared.key) AS n_removed
    FROM lines LEFT JOIN shared USING (key) GROUP BY doc_id
)
SELECT doc_id, cleaned.text, coalesce(n_lines, 0) AS n_lines, coalesce(n_removed, 0) AS n_removed
FROM documents LEFT JOIN cleaned USING (doc_id)
"""
