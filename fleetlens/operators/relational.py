"""Small relational building blocks shared by the reports.

Collectors redeliver whole chunks, so most inputs carry exact copies of rows.
``distinct_by`` keeps one row per identifying key. Because rows with equal keys
are identical copies, this is a plain DISTINCT over whole rows, which Spark
runs as a hash aggregate (rows as grouping keys, no buffers) with a map-side
partial step; the rows are hash-partitioned on the identifying key alone,
into the session's shuffle partition count, so the CPU-heavy work that follows
(XML parsing, regular expressions) keeps its parallelism even on small inputs.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fleetlens.session import shuffle_partitions


def distinct_by(df: DataFrame, keys: Sequence[str], fence: bool = False,
                columns: Sequence[str] | None = None) -> DataFrame:
    """One row per key, for inputs whose rows with equal keys are identical copies.

    ``columns`` names the other columns the caller needs: the DISTINCT then runs
    over the key and those columns only, so the scan reads nothing else (a
    DISTINCT over all columns would keep every column, statement texts
    included, alive down to the scan). Later filters are pushed below a
    DISTINCT (valid, since copies are equal), so cheap predicates shrink the
    shuffle. With ``fence`` the deduplication keeps later filters above it
    instead: use it when those filters are costly (parsing a document), so that
    each row is evaluated once, after the copies are gone.
    """
    if columns is not None:
        df = df.select(*dict.fromkeys([*keys, *columns]))
    keyed = df.repartition(shuffle_partitions(df.sparkSession), *keys)
    if fence or any(isinstance(f.dataType, T.MapType) for f in df.schema.fields):
        return keyed.dropDuplicates(list(keys))
    return keyed.distinct()


def pivot_names(df: DataFrame, name: str) -> list[str]:
    """Distinct non-null values of ``name``, folded to lower case and sorted.

    The result is one short row per distinct name; each becomes a column.
    """
    rows = (df.select(F.lower(F.col(name)).alias("n")).where(F.col("n").isNotNull())
              .distinct().collect())
    return sorted(r["n"] for r in rows)


def dynamic_pivot(df: DataFrame, keys: Sequence[str], name: str, value: str,
                  names: Sequence[str] | None = None) -> DataFrame:
    """One row per key, one column per name (case folded), holding the greatest value.

    Without ``names`` they are discovered from the data. The pivot is a grouped
    aggregate, combined on the map side before the shuffle on the keys.
    """
    folded = df.withColumn("__name", F.lower(F.col(name)))
    names = list(dict.fromkeys(n.lower() for n in (names if names is not None
                                                   else pivot_names(df, name))))
    quoted = [F.col("`" + n.replace("`", "``") + "`") for n in names]
    return (folded.groupBy(*keys).pivot("__name", names).agg(F.max(value))
                  .select(*keys, *quoted))
