"""Column profiling: exact and approximate statistics, histograms, key advice.

Exact distinct counts over many columns are computed from one long-form
aggregate ((column, value) -> count) instead of one COUNT(DISTINCT) per column,
which Spark would expand into a copy of every row per column. The approximate
profile uses HyperLogLog sketches that merge on the map side.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fleetlens.operators.numbering import running_sum


def _as_text(df: DataFrame, c: str) -> F.Column:
    dtype = df.schema[c].dataType
    if isinstance(dtype, (T.ArrayType, T.MapType, T.StructType)):
        return F.to_json(F.col(c))
    if isinstance(dtype, T.BinaryType):
        return F.hex(F.col(c))
    return F.col(c).cast("string")


def column_stats(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Rows, nulls, distinct values, density and mean text length of each column."""
    columns = list(columns or df.columns)
    long = df.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), _as_text(df, c).alias("value"))
        for c in columns])).alias("kv")).select("kv.*")
    per_value = long.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("n"))
    g = per_value.groupBy("column_name").agg(
        F.sum("n").alias("rows"),
        F.coalesce(F.sum(F.when(F.col("value").isNull(), F.col("n"))), F.lit(0)).alias("nulls"),
        F.count("value").alias("distinct_values"),
        F.sum(F.when(F.col("value").isNotNull(), F.length("value") * F.col("n"))).alias("__len"),
        F.sum(F.when(F.col("value").isNotNull(), F.col("n"))).alias("__nn"))
    return g.select("column_name", F.col("rows").cast("bigint"), F.col("nulls").cast("bigint"),
                    F.col("distinct_values").cast("bigint"),
                    F.when(F.col("distinct_values") == 0, None)
                     .otherwise(1.0 / F.col("distinct_values")).alias("density"),
                    (F.col("__len") / F.col("__nn")).alias("avg_length"))


def approx_column_stats(df: DataFrame, table_name: str, lg_k: int = 14) -> DataFrame:
    """Exact rows and nulls, and estimated distinct values, for every column of a table.

    Distinct values come from HyperLogLog sketches with 2^lg_k buckets
    (relative standard error about 1.04 / sqrt(2^lg_k): 0.8% at the default),
    merged on the map side, so the cost is one scan and one tiny shuffle.
    """
    aggs = [F.count(F.lit(1)).alias("__rows")]
    for i, c in enumerate(df.columns):
        aggs.append(F.count(F.when(F.col(c).isNull(), 1)).alias(f"__n{i}"))
        aggs.append(F.coalesce(F.hll_sketch_estimate(F.hll_sketch_agg(F.concat(F.lit("="), _as_text(df, c)), lg_k)),
                               F.lit(0)).alias(f"__d{i}"))
    one = df.agg(*aggs)
    stacked = one.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(f"__n{i}").alias("nulls"),
                 F.col(f"__d{i}").alias("approx_distinct"))
        for i, c in enumerate(df.columns)])).alias("s"), "__rows")
    return stacked.select(F.lit(table_name).alias("table_name"), "s.column_name",
                          F.col("__rows").cast("bigint").alias("rows"),
                          F.col("s.nulls").cast("bigint").alias("nulls"),
                          F.col("s.approx_distinct").cast("bigint").alias("approx_distinct"))


def column_histogram(df: DataFrame, column: str, steps: int = 200) -> DataFrame:
    """Equal-depth histogram: per step its upper key, equal rows, range rows, distinct range values.

    Value counts are numbered and accumulated over range partitions (no single
    task sees all values); only the step ends - at most ``steps`` rows - meet in
    one window to compute each step's range against the previous end.
    """
    vc = (df.where(F.col(column).isNotNull())
            .groupBy(F.col(column).cast("string").alias("v")).agg(F.count(F.lit(1)).alias("cnt"))
            .withColumn("one", F.lit(1).cast("long")))
    acc = running_sum(vc, [F.col("v").asc()], ["cnt", "one"], ["cum", "ord"])
    total = vc.agg(F.sum("cnt").alias("__total"))
    x = acc.crossJoin(F.broadcast(total))
    # A value ends a step when some target ceil(s * total / steps) falls in
    # (cum - cnt, cum]; in integers: (cum * steps) div total grows across it.
    ends = x.where(F.expr(f"(cum * {int(steps)}) div __total > ((cum - cnt) * {int(steps)}) div __total"))
    w = Window.orderBy("v")
    prev_cum = F.coalesce(F.lag("cum").over(w), F.lit(0))
    prev_ord = F.coalesce(F.lag("ord").over(w), F.lit(0))
    return ends.select(
        F.row_number().over(w).cast("int").alias("step"),
        F.col("v").alias("upper_key"), F.col("cnt").cast("bigint").alias("eq_rows"),
        (F.col("cum") - F.col("cnt") - prev_cum).cast("bigint").alias("range_rows"),
        (F.col("ord") - prev_ord - 1).cast("bigint").alias("distinct_range_values"))


def key_advisor(df: DataFrame, workload: DataFrame,
                max_null_fraction: float = 0.5, min_distinct: int = 10) -> DataFrame:
    """Rank candidate key columns by workload use and selectivity.

    ``workload`` has one row per column use: (column_name, use) with use one of
    'equality', 'range', 'order' or 'select'. Equality and range predicates make
    a column a key candidate; a mostly-null column or one with few distinct values
    is rejected; selected-only columns become includes.
    Candidates are ranked by equality uses, then range uses, then selectivity
    (most distinct values first).
    """
    # Only the columns the workload names are profiled (the workload is a short list).
    used = [r["column_name"] for r in workload.select("column_name").distinct().collect()
            if r["column_name"] in df.columns]
    stats = column_stats(df, used)
    uses = workload.groupBy("column_name").agg(
        F.count(F.when(F.col("use") == "equality", 1)).alias("equality_uses"),
        F.count(F.when(F.col("use") == "range", 1)).alias("range_uses"),
        F.count(F.when(F.col("use") == "order", 1)).alias("order_uses"),
        F.count(F.when(F.col("use") == "select", 1)).alias("select_uses"))
    j = stats.join(uses, "column_name")
    null_frac = F.col("nulls") / F.col("rows")
    predicate = (F.col("equality_uses") + F.col("range_uses") + F.col("order_uses")) > 0
    role = (F.when(~predicate, "include")
             .when(null_frac > max_null_fraction, "rejected: mostly null")
             .when(F.col("distinct_values") < min_distinct, "rejected: few values")
             .otherwise("key"))
    j = j.withColumn("role", role).withColumn("null_fraction", null_frac)
    w = Window.partitionBy(F.col("role") == "key").orderBy(
        F.col("equality_uses").desc(), F.col("range_uses").desc(), F.col("order_uses").desc(),
        F.col("distinct_values").desc(), F.col("column_name"))
    return j.select("column_name", "role",
                    F.when(F.col("role") == "key", F.row_number().over(w)).cast("int").alias("key_rank"),
                    "equality_uses", "range_uses", "order_uses", "select_uses", "rows",
                    "distinct_values", "density", "null_fraction")


def workload_frame(spark, uses: Mapping[str, Sequence[str]]) -> DataFrame:
    """A workload table from {column: [uses...]}."""
    rows = [(c, u) for c, us in uses.items() for u in us]
    return spark.createDataFrame(rows, "column_name string, use string")
